"""Toxicity scores by weak supervision.

Voters are mined from a labelled sample: words (the lexicon) and word beginnings
(patterns, which also catch inflected and compound forms) that occur mostly in
toxic texts. A generative label model estimates their accuracies and
correlations and turns their votes into a chance per document (see
``label_model``). A sparse linear classifier over words and word beginnings is
trained on these chances, so it also learns terms that no voter knows, and
scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.llm.label_model import LabelModel
from streamscore.session import shared_folder
from streamscore.sources.tables import read_table

TRAINING_ROWS = 10_000  # labelled documents that are learned from, at most
VOTERS, FEATURES = 300, 20_000  # terms that vote, terms that the classifier weighs
STEMS = (4, 5, 6)  # letters of a word beginning that is a term of its own
LEAST_TEXTS = 3  # texts a term must occur in to be learned from
LEAST_EXCESS = 6.0  # deviations above chance of a voter's share of toxic texts
REMEMBERED = 500_000  # words whose terms a task remembers
PUNCTUATION = ".,;:!?\"'()[]"
LETTERS = re.compile(r"[^\W\d_]+")


def terms(word: str) -> set[str]:
    """The words and word beginnings (marked by *) of a stretch of text."""
    found = set(LETTERS.findall(word))
    return found | {w[:n] + "*" for w in found for n in STEMS if len(w) > n}


def words(text: str | None) -> set[str]:
    """The different words of a text, in lower case and without punctuation."""
    return {word.strip(PUNCTUATION) for word in set((text or "").lower().split())}


def present(found: Iterable[Set[str]]) -> set[str]:
    """The terms of a text from those of its different words: words that occur,
    and beginnings that two words or more share. One word may begin so by chance."""
    once, twice = set(), set()
    for held in found:
        twice |= once & held
        once |= held
    return {term for term in once if term[-1] != "*" or term in twice}


class Terms(dict):
    """Words to those of their terms that are in ``known``."""

    def __init__(self, known: set[str]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> frozenset[str]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = frozenset(terms(word) & self.known)
        return found

    def of(self, text: str | None) -> set[str]:
        """The known terms of a whole text."""
        return present(filter(None, map(self.__getitem__, words(text))))


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        counts = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(present(map(terms, words(text))))
        found = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": found, "clean": [counts[0][t] for t in found],
                            "toxic": [counts[1][t] for t in found]})


def fit_weights(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of terms and the intercept, from (text, label 0 or 1)."""
    spark = labelled.sparkSession
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return {}, float("-inf") if totals.get(0) or not totals else float("inf")
    counted = (labelled.mapInPandas(count_terms, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS))
    # How far a term's share of toxic texts exceeds chance, in deviations.
    base = totals[1] / (totals[0] + totals[1])
    n = F.col("clean") + F.col("toxic")
    excess = (F.col("toxic") - base * n) / F.sqrt(base * (1 - base) * n)
    top = counted.withColumn("excess", excess).orderBy(
        F.desc(F.abs("excess")), "term").limit(FEATURES).toPandas()
    voters = top[top["excess"] >= LEAST_EXCESS]["term"].head(VOTERS).tolist()
    features = top["term"].tolist()
    if not voters:
        return {}, float(np.log(base / (1 - base)))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Terms(set(features))
        for batch in slices(batches):
            held = [found.of(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "terms": [sorted(h) for h in held],
                                "votes": [[v in h for v in voters] for h in held]})

    rows = (labelled.mapInPandas(seen, "id long, terms array<string>, votes array<boolean>")
            .checkpoint(eager=True))
    said = rows.select("id", "votes").toPandas()
    votes = np.where(np.array(said["votes"].tolist(), bool), 1, -1)
    silent = (votes < 0).all(axis=1)
    votes = np.column_stack([votes, np.where(silent, 0, -1)])  # no voter: a vote for clean
    chance = LabelModel(votes, np.where(silent, 0.05, 0.95)).chances(votes)
    chances = spark.createDataFrame(pd.DataFrame({"id": said["id"], "chance": chance}))
    both = rows.join(F.broadcast(chances), "id").select(
        "terms", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("w")),
                                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias(
                                       "w")))).alias("side")).select("terms", "side.*")
    counter = CountVectorizerModel.from_vocabulary(features, inputCol="terms", outputCol="features")
    model = LogisticRegression(weightCol="w", regParam=0.5 / len(said), elasticNetParam=1.0,
                               standardization=False, maxIter=60).fit(
        counter.transform(both.where("w > 0.001")).select("features", "label", "w").coalesce(
            spark.sparkContext.defaultParallelism))
    weights = model.coefficients.toArray()
    return {features[i]: float(weights[i]) for i in np.nonzero(weights)[0]}, model.intercept


def with_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (double, 0 to 1; replaced if present), learned
    from ``labelled`` (id long, text, label 0 or 1).

    Every text is scored whole, by its words alone; null and empty texts get
    the score of a text without known terms. With labels of one kind only,
    every text gets that label, and without labels 0."""
    shared_folder(docs.sparkSession)
    weights, intercept = fit_weights(labelled)

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = Terms(set(weights))
        for texts in parts:
            odds = np.array([intercept + sum(map(weights.__getitem__, found.of(text)))
                             for text in texts], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return docs.withColumn("toxicity", toxicity(docs[text_col]))


def held_out(id_col: str) -> Column:
    """A fifth of the ids, set aside to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, and whether its label was held out of
    training. Labels of the other documents are learned from."""
    shared_folder(spark)
    docs = read_table(spark, folder, "documents")
    labels = (read_table(spark, folder, "labels").where(~held_out("doc_id") & F.col("toxic").isin(
        0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    labelled = docs.join(F.broadcast(labels), "doc_id").select(
        F.col("doc_id").alias("id"), "text", "label").checkpoint(eager=True)
    return with_toxicity(docs, labelled).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
