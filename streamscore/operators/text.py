"""Text features: tokens, stop words, vocabulary, document frequencies and
TF-IDF weights.

Tokenizing and stop-word removal are MLlib's ``Tokenizer`` and
``StopWordsRemover``. The vocabulary is ranked in Spark (total count
descending, then term), which makes it independent of partitioning, and the
same aggregation yields document frequencies, so the inverse document
frequencies need no second pass over the corpus. The fitted featurizer is a
plain ``PipelineModel``: tokenizer, stop-word remover, a
``CountVectorizerModel`` built from the ranked vocabulary and an
``ElementwiseProduct`` holding the IDF weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel, ElementwiseProduct, StopWordsRemover, Tokenizer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.operators.ranking import rank_with_limit
from streamscore.schema import VOCABULARY_LIMIT
from streamscore.session import shared_folder

# Column names the featurizer stages write.
WORDS, FILTERED, COUNTS, FEATURES = "words", "filtered_words", "raw_features", "features"
# Upper bound on a stop-word list collected to the driver.
MAX_STOP_WORDS = 100_000


def tokenizer(text_col: str) -> Tokenizer:
    """Lower-cases the text and splits it at each whitespace character
    (space, tab, newline, vertical tab, form feed, carriage return):
    punctuation stays attached, leading or repeated whitespace yields empty
    tokens, trailing whitespace none. Null text throws, so callers drop it."""
    return Tokenizer(inputCol=text_col, outputCol=WORDS)


def stop_words_remover(stop_words: list[str]) -> StopWordsRemover:
    """Removes tokens equal to a stop word, ignoring case; order and repeats
    of the other tokens are kept, empty tokens included."""
    return StopWordsRemover(inputCol=WORDS, outputCol=FILTERED, stopWords=stop_words,
                            caseSensitive=False)


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Collect a stop-word table, refusing one too large to ship with a model."""
    rows = (stop_words.where(F.col(column).isNotNull()).select(column).distinct()
            .limit(MAX_STOP_WORDS + 1).collect())
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table exceeds {MAX_STOP_WORDS} words")
    return sorted(r[0] for r in rows)


def filtered_tokens(docs: DataFrame, text_col: str, stop_words: list[str]) -> DataFrame:
    """Add ``words`` and ``filtered_words`` to rows with non-null text."""
    words = tokenizer(text_col).transform(docs)
    return stop_words_remover(stop_words).transform(words)


def term_counts(tokens: DataFrame, id_col: str, tokens_col: str = FILTERED) -> DataFrame:
    """(id, term, term_count): occurrences of each term in each document.

    A document is one row, so nothing is shuffled: sorting its tokens puts
    repeats side by side, and a term's count is the length of its run. Rows with
    equal ids are documents of their own."""
    ordered = tokens.select(id_col, F.sort_array(tokens_col).alias("ordered"))
    starts = ordered.select("*", F.filter(F.transform("ordered", lambda term, i: F.when(
        (i == 0) | (F.get("ordered", i - 1) != term), i)), F.isnotnull).alias("starts"))
    runs = starts.select(id_col, F.transform("starts", lambda start, i: F.struct(
        F.get("ordered", start).alias("term"),
        (F.coalesce(F.get("starts", i + 1), F.size("ordered")) - start).cast("long").alias(
            "term_count"))).alias("runs"))
    return (runs.select(id_col, F.explode_outer("runs").alias("run"))
            .where(F.col("run").isNotNull()).select(id_col, "run.*"))


def stored_term_counts(tokens: DataFrame, id_col: str, tokens_col: str = FILTERED) -> DataFrame:
    """``term_counts`` written once to the shared checkpoint folder, for jobs
    that read the counts twice (the vocabulary, then the weights): the
    corpus is tokenized once and the lineage ends there."""
    shared_folder(tokens.sparkSession)
    return term_counts(tokens, id_col, tokens_col).checkpoint(eager=True)


def explode_terms(tokens: DataFrame, tokens_col: str, *keep: str) -> DataFrame:
    """One row per token: (keep..., term).

    ``explode`` would make the optimizer infer a non-empty-array filter on
    the token column and push it towards the scan, which runs the tokenizer
    a second time there; ``explode_outer`` with a null filter above it keeps
    tokenizing to one pass.
    """
    return (tokens.select(*keep, F.explode_outer(tokens_col).alias("term"))
            .where(F.col("term").isNotNull()))


def term_totals(tokens: DataFrame, tokens_col: str = FILTERED) -> DataFrame:
    """(term, corpus_count, doc_freq) over rows that are documents.

    Sorting a document's tokens puts repeats side by side, so the first of
    each term can be marked in place. The shuffle then carries at most one row
    per term and task, not one per document and term.
    """
    ordered = tokens.select(F.sort_array(tokens_col).alias("ordered"))
    marked = ordered.select(F.transform("ordered", lambda term, i: F.struct(
        term.alias("term"),
        ((i == 0) | (F.get("ordered", i - 1) != term)).cast("int").alias("first"))).alias("terms"))
    return (marked.select(F.explode_outer("terms").alias("token"))
            .where(F.col("token").isNotNull()).groupBy("token.term")
            .agg(F.count(F.lit(1)).alias("corpus_count"), F.sum("token.first").alias("doc_freq")))


def vocabulary(counts: DataFrame, limit: int = VOCABULARY_LIMIT) -> DataFrame:
    """The ranked vocabulary (see ``ranked_terms``) of ``term_counts``."""
    return ranked_terms(counts.groupBy("term").agg(
        F.sum("term_count").alias("corpus_count"), F.count(F.lit(1)).alias("doc_freq")), limit)


def ranked_terms(terms: DataFrame, limit: int = VOCABULARY_LIMIT) -> DataFrame:
    """(term, term_index, corpus_count, doc_freq) of the ``limit`` most frequent
    terms, ranked by total count descending, then term in code-point order.

    Only terms that can make the cut are ranked: a histogram of total counts
    (one row per distinct count, of which at most ``limit`` are read) gives
    the smallest count c that still fits, and only terms counted at least c
    times go into the exact distributed rank (see ``ranking``). No task ever
    holds more than its share of the term table.
    """
    # Read twice below; the ranked result is checkpointed, so the cache is
    # released before returning.
    terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        histogram = terms.groupBy("corpus_count").agg(F.count(F.lit(1)).alias("terms"))
        # One small row per distinct count value, and counts are sums of
        # occurrences, so there are at most about sqrt(2 x tokens) of them.
        levels = histogram.orderBy(F.desc("corpus_count")).limit(limit).collect()
        floor, kept = 0, 0
        for row in sorted(levels, key=lambda r: -r["corpus_count"]):
            floor, kept = row["corpus_count"], kept + row["terms"]
            if kept >= limit:
                break
        candidates = terms.where(F.col("corpus_count") >= floor)
        ranked = rank_with_limit(candidates, [F.desc("corpus_count"), F.asc("term")], limit,
                                 "term_index")
    finally:
        terms.unpersist()
    return ranked.select("term", F.col("term_index").cast("int").alias("term_index"),
                         "corpus_count", "doc_freq")


def idf(doc_freq: Column | str, n_docs: int) -> Column:
    """ln((N + 1) / (doc_freq + 1)): 0 for a term in every document."""
    doc_freq = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log((F.lit(n_docs) + 1.0) / (doc_freq + 1.0))


def tfidf(counts: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """(id..., term, term_count, weight) for vocabulary terms; weight =
    term_count x idf, not normalized. The vocabulary side is broadcast: its
    size is bounded by the vocabulary cap."""
    weights = vocab.select("term", idf("doc_freq", n_docs).alias("idf"))
    return (counts.join(F.broadcast(weights), "term")
            .withColumn("weight", F.col("term_count") * F.col("idf")).drop("idf"))


def featurizer(text_col: str, stop_words: list[str], terms: list[str],
               weights: list[float]) -> PipelineModel:
    """The fitted text featurizer as one pipeline. ``terms`` in index order,
    ``weights`` their IDF values."""
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=FILTERED, outputCol=COUNTS)
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=COUNTS,
                                outputCol=FEATURES)
    return PipelineModel(stages=[tokenizer(text_col), stop_words_remover(stop_words),
                                 counter, scaler])


def fit_featurizer(docs: DataFrame, text_col: str, stop_words: list[str],
                   limit: int = VOCABULARY_LIMIT) -> tuple[PipelineModel, DataFrame]:
    """Learn vocabulary and IDF from ``docs`` (non-null text) in one
    aggregation and return the featurizer with its vocabulary table."""
    n_docs = docs.count()
    vocab = ranked_terms(term_totals(filtered_tokens(docs, text_col, stop_words)), limit)
    ranked = vocab.select("term", idf("doc_freq", n_docs).alias("idf")).orderBy(
        "term_index").collect()
    model = featurizer(text_col, stop_words, [r[0] for r in ranked], [r[1] for r in ranked])
    return model, vocab


# ------------------------------------------------------------ heavy terms


def _misra_gries(counts: dict, capacity: int) -> dict:
    """Shrink a counter map to ``capacity`` entries: subtract the
    (capacity+1)-th largest count from all and keep the positive ones. Each
    estimate drops by at most (removed mass) / (capacity + 1)."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {t: c - cut for t, c in counts.items() if c > cut}


def heavy_term_summaries(tokens: DataFrame, tokens_col: str, capacity: int) -> DataFrame:
    """Per task, a Misra-Gries summary of at most ``capacity`` terms, plus one
    row with a null term holding the task's token total.

    Each Arrow batch is counted exactly with pandas, merged into the task's
    summary and shrunk again, so task memory is bounded by the summary plus
    one batch.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        total = 0
        for batch in batches:
            flat = batch[tokens_col].explode().dropna()
            total += len(flat)
            for term, n in flat.value_counts(sort=False).items():
                summary[term] = summary.get(term, 0) + int(n)
            summary = _misra_gries(summary, capacity)
        yield pd.DataFrame({"term": list(summary.keys()) + [None],
                            "count": pd.Series(list(summary.values()) + [total],
                                               dtype="int64")})

    return tokens.select(tokens_col).mapInPandas(summarize, "term string, count bigint")


def heavy_terms(tokens: DataFrame, tokens_col: str, support: float = 0.001,
                error: float = 0.0005) -> DataFrame:
    """(term, estimated_count, total_tokens): every term above ``support`` x T
    occurrences, none below ``error`` x T, each estimate within ``error`` x T
    below the truth.

    The corpus is tokenized once: the task summaries (at most capacity + 1
    rows per task) are checkpointed, then merged the same way as within a
    task, summed by term and shrunk by the (capacity+1)-th largest sum.
    """
    capacity = int(1.0 / error) + 1
    shared_folder(tokens.sparkSession)
    summaries = heavy_term_summaries(tokens, tokens_col, capacity).checkpoint(eager=True)
    total = summaries.where(F.col("term").isNull()).agg(F.sum("count")).first()[0] or 0
    sums = (summaries.where(F.col("term").isNotNull())
            .groupBy("term").agg(F.sum("count").alias("count")))
    top = rank_with_limit(sums, [F.desc("count"), F.asc("term")], capacity + 1, "rank")
    cut_row = top.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).collect()[0]
    cut = cut_row["m"] if cut_row["n"] > capacity else 0
    estimates = sums.select("term", (F.col("count") - F.lit(cut)).alias("estimated_count"))
    return (estimates.where(F.col("estimated_count") > F.lit(error * total))
            .select("term", "estimated_count", F.lit(total).cast("bigint").alias("total_tokens")))
