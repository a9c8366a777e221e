"""Labelled reviews: profiling, text features, the training job and checks.

The training job drops reviews with a null text or label, learns vocabulary
and IDF (over all documents by default, or over training documents only),
featurizes, splits by a hash of ``review_id``, fits logistic regression on
the training side, scores the test side and saves the featurizer and the
classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.functions.split import is_training, split_bucket, split_name
from streamscore.operators import profiling
from streamscore.operators import text as tx
from streamscore.operators.metrics import classification_metrics, confusion_cells, metric_row
from streamscore.operators.models import fit_cached, logistic_regression, scored
from streamscore.operators.validation import held_out_predictions
from streamscore.plans.sqlparts import train_sql
from streamscore.schema import REVIEWS, VOCABULARY_LIMIT, TextSpec
from streamscore.session import run_folder
from streamscore.sources.artifacts import (
    data_version, load_classifier, load_pipeline, publish, save_classifier, save_pipeline)
from streamscore.sources.csv import read_review_csv_records
from streamscore.sources.tables import read_table, table_path, write_side_table

RECORDS = "review_records"
STOP_WORDS = "stop_words"
JOB_MAX_ITER = 100
# What tuning tries, and the folds of its cross-validation.
STRENGTHS, FOLDS = (0.0, 0.01, 0.1, 1.0), 3
# Registry name of the text job's featurizer and classifier.
ARTIFACT_KIND = "review-featurizer-classifier-v1"


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def load_stop_words(spark: SparkSession, folder: str) -> list[str]:
    return tx.stop_word_list(read_table(spark, folder, STOP_WORDS))


def documents(records: DataFrame, spec: TextSpec = REVIEWS) -> DataFrame:
    """Rows the text job trains on: non-null text and label 0 or 1."""
    return records.where(F.col(spec.text).isNotNull()
                         & F.coalesce(F.col(spec.label).isin(0, 1), F.lit(False)))


@dataclass
class TrainedText:
    featurizer: PipelineModel
    classifier: LogisticRegressionModel
    scores: DataFrame
    metrics: DataFrame
    train_rows: int
    vocabulary_size: int

    def summary(self) -> DataFrame:
        return metric_row(self.metrics, self.train_rows)


def train_text_classifier(records: DataFrame, stop_words: list[str], spec: TextSpec = REVIEWS,
                          holdout_vocabulary: bool = False, max_iter: int = JOB_MAX_ITER,
                          limit: int = VOCABULARY_LIMIT, reg_param: float = 0.0) -> TrainedText:
    """Featurize, split, fit and evaluate the text classifier.

    With ``holdout_vocabulary`` the vocabulary, document counts and N come
    from training documents only, so test text cannot leak into the
    features; otherwise they come from all documents.
    """
    docs = documents(records, spec)
    train_docs = docs.where(is_training(spec.id_col))
    source = train_docs if holdout_vocabulary else docs
    featurizer, vocab = tx.fit_featurizer(source, spec.text, stop_words, limit)
    train = featurizer.transform(train_docs).select(spec.label, tx.FEATURES)
    test = featurizer.transform(docs.where(~is_training(spec.id_col))).select(
        spec.id_col, spec.label, tx.FEATURES)
    lr = logistic_regression(spec.label, max_iter, reg_param=reg_param, features=tx.FEATURES)
    classifier, fitted = fit_cached(train, lr)
    scores = scored(classifier, test, [spec.id_col, spec.label])
    metrics = classification_metrics(scores, spec.label, "prediction")
    vocabulary_size = len(featurizer.stages[2].vocabulary)
    return TrainedText(featurizer, classifier, scores, metrics, fitted, vocabulary_size)


def save_text_models(trained: TrainedText, featurizer_path: str, classifier_path: str,
                     overwrite_classifier: bool = False) -> None:
    """The featurizer replaces an earlier one; the classifier is written
    separately and refuses to overwrite unless asked."""
    save_pipeline(trained.featurizer, featurizer_path)
    save_classifier(trained.classifier, classifier_path, overwrite=overwrite_classifier)


def score_text(featurizer: PipelineModel, classifier, df: DataFrame, keep: list[str]) -> DataFrame:
    """Featurize and classify non-null text; P(1) and prediction per row."""
    return scored(classifier, featurizer.transform(df), keep)


# ---------------------------------------------------------------- queries


def _trained(spark: SparkSession, folder: str, **kwargs) -> TrainedText:
    return train_text_classifier(load_reviews(spark, folder), load_stop_words(spark, folder),
                                 **kwargs)


def input_version(spark: SparkSession, folder: str) -> str:
    """Fingerprint of the files the text job reads."""
    return data_version(spark, table_path(folder, RECORDS), table_path(folder, STOP_WORDS))


def train_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the sentiment featurizer and classifier."""
    trained = _trained(spark, folder)
    work = run_folder(spark, "review-training")
    save_text_models(trained, f"{work}/featurizer", f"{work}/classifier")
    publish(spark, ARTIFACT_KIND, input_version(spark, folder),
            [f"{work}/featurizer", f"{work}/classifier"])
    return trained.summary()


def train_review_classifier_holdout_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Train with vocabulary and IDF learned from training documents only and
    save featurizer and classifier as one pipeline."""
    trained = _trained(spark, folder, holdout_vocabulary=True)
    path = f"{run_folder(spark, 'review-holdout')}/model"
    save_pipeline(PipelineModel(stages=trained.featurizer.stages + [trained.classifier]), path)
    return trained.summary().select(
        "train_rows", "test_rows",
        F.lit(trained.vocabulary_size).cast("bigint").alias("vocabulary_size"),
        "precision", "recall", "f1")


def load_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Labelled reviews from the CSV files under ``path``, damaged records
    included. Sound records go to a table for training, damaged ones as they
    stood to a quarantine table, so that loading loses nothing silently."""
    work = run_folder(spark, "review-files")
    # Stored whole first, so that the files are parsed once.
    rows = write_side_table(read_review_csv_records(spark, path), f"{work}/all")
    sound = F.col("record").isNull()
    write_side_table(rows.where(sound).select("review_id", "review", "label"), f"{work}/reviews")
    write_side_table(rows.where(~sound).select("review_id", "reason", "record"), f"{work}/quarantine")
    return rows


def tune_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the regularization strength by three-fold cross-validation on the
    training reviews, refit with it, evaluate on the test reviews and save the
    classifier apart from the served one."""
    docs = documents(load_reviews(spark, folder))
    featurizer, _ = tx.fit_featurizer(docs, "review", load_stop_words(spark, folder))
    features = featurizer.transform(docs).select(
        "review_id", "label", tx.FEATURES, (split_bucket("review_id") % FOLDS).alias("fold"))
    test = features.where(~is_training("review_id"))
    train = features.where(is_training("review_id")).persist(StorageLevel.MEMORY_AND_DISK)

    try:
        # Only the chosen fit is brought to the driver, to be saved.
        judged = held_out_predictions(train, "label", tx.FEATURES, "fold", STRENGTHS, JOB_MAX_ITER)
        scores = classification_metrics(judged.groupBy("strength", "fold"), "label",
                                        "prediction").collect()
        tried = []
        for strength in STRENGTHS:
            folds = [m for m in scores if m["strength"] == strength]
            tried.append((strength, sum(m["rows"] for m in folds),
                          sum(m["f1"] for m in folds) / FOLDS))
        best = max(tried, key=lambda row: (row[2], -row[0]))[0]
        model = logistic_regression("label", JOB_MAX_ITER, reg_param=best,
                                    features=tx.FEATURES).fit(train)
    finally:
        train.unpersist()
    save_classifier(model, f"{run_folder(spark, 'review-tuning')}/classifier")
    test_f1 = classification_metrics(scored(model, test, ["label"]), "label",
                                     "prediction").first()["f1"]
    return spark.createDataFrame(
        [(*row, row[0] == best, test_f1 if row[0] == best else None) for row in tried],
        "strength double, documents bigint, cv_f1 double, chosen boolean, test_f1 double")


def review_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """P(1) and prediction of each test document beside its label."""
    return _trained(spark, folder).scores.select("review_id", "label", "probability",
                                                 "prediction")


def review_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The four confusion cells of the review classifier on the test split."""
    return confusion_cells(_trained(spark, folder).scores, "label", "prediction", "int")


def review_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save featurizer (overwrite) and classifier (no overwrite), try a second
    classifier save, load both and compare test scores."""
    records = load_reviews(spark, folder)
    trained = _trained(spark, folder)
    work = run_folder(spark, "review-roundtrip")
    featurizer_path, classifier_path = f"{work}/featurizer", f"{work}/classifier"
    save_pipeline(trained.featurizer, featurizer_path)
    save_text_models(trained, featurizer_path, classifier_path)
    try:
        save_classifier(trained.classifier, classifier_path)
        refused = False
    except Exception:
        refused = True
    featurizer, classifier = load_pipeline(featurizer_path), load_classifier(classifier_path)
    test = documents(records).where(~is_training("review_id"))
    after = score_text(featurizer, classifier, test, ["review_id"]).select(
        "review_id", F.col("probability").alias("p_after"), F.col("prediction").alias("y_after"))
    before = trained.scores.select("review_id", F.col("probability").alias("p_before"),
                                   F.col("prediction").alias("y_before"))
    both = before.join(after, "review_id", "full_outer")
    return both.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.coalesce(F.max(F.abs(F.col("p_before") - F.col("p_after"))),
                   F.lit(0.0)).alias("max_abs_difference"),
        F.count_if(~F.col("y_before").eqNullSafe(F.col("y_after"))).alias(
            "predictions_differing"),
        F.lit(refused).alias("second_save_refused"))


def review_split(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, split) for every row."""
    return load_reviews(spark, folder).select("review_id", split_name("review_id").alias("split"))


REVIEW_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN {train_sql('review_id')} THEN 'train' ELSE 'test' END AS split
FROM review_records
"""


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case whitespace tokens of each non-null review."""
    reviews = load_reviews(spark, folder).where(F.col("review").isNotNull())
    return tx.tokenizer("review").transform(reviews).select(
        "review_id", F.col(tx.WORDS).alias("tokens"))


# DuckDB's split keeps trailing empty tokens and its \s omits the vertical
# tab; this expression matches the tokenizer on both counts.
TOKENS_SQL = r"""CASE WHEN review = '' THEN ['']
     WHEN regexp_full_match(review, '[\s\x0b]+') THEN []
     ELSE string_split_regex(regexp_replace(lower(review), '[\s\x0b]+$', ''), '[\s\x0b]')
END"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, {TOKENS_SQL} AS tokens FROM review_records WHERE review IS NOT NULL
"""

FILTERED_SQL = f"list_filter({TOKENS_SQL}, lambda x: NOT list_contains(sw.words, x))"
STOP_CTE = "sw AS (SELECT list(lower(word)) AS words FROM stop_words)"


def review_filtered_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's tokens without stop words, order and repeats kept."""
    reviews = load_reviews(spark, folder).where(F.col("review").isNotNull())
    return tx.filtered_tokens(reviews, "review", load_stop_words(spark, folder)).select(
        "review_id", F.col(tx.FILTERED).alias("tokens"))


REVIEW_FILTERED_TOKENS_SQL = f"""
WITH {STOP_CTE}
SELECT review_id, {FILTERED_SQL} AS tokens FROM review_records, sw WHERE review IS NOT NULL
"""

def docs_sql(source: str = "review_records", id_col: str = "review_id",
             text_col: str = "review", where: str = "AND label IN (0, 1)",
             label: str = "label") -> str:
    """CTEs: documents with filtered tokens, N, term counts and the vocabulary."""
    tokens = FILTERED_SQL.replace("review", text_col)
    return f"""{STOP_CTE},
docs AS (SELECT {id_col} AS doc, {label} AS label, {tokens} AS toks FROM {source}, sw
         WHERE {text_col} IS NOT NULL {where}),
n_docs AS (SELECT count(*) AS n FROM docs),
tc AS (SELECT doc, term, count(*) AS term_count
       FROM (SELECT doc, unnest(toks) AS term FROM docs) GROUP BY doc, term),
terms AS (SELECT term, sum(term_count) AS corpus_count, count(*) AS doc_freq
          FROM tc GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY corpus_count DESC, term) - 1 AS INTEGER)
                 AS term_index, corpus_count, doc_freq FROM terms
          QUALIFY row_number() OVER (ORDER BY corpus_count DESC, term) <= {VOCABULARY_LIMIT})"""


DOCS_SQL = docs_sql()


def _review_counts(spark: SparkSession, folder: str, stored: bool = False):
    docs = documents(load_reviews(spark, folder))
    tokens = tx.filtered_tokens(docs, "review", load_stop_words(spark, folder))
    counts = tx.stored_term_counts if stored else tx.term_counts
    return docs, tokens, counts(tokens, "review_id")


def review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked vocabulary with corpus and document counts."""
    _, tokens, _ = _review_counts(spark, folder)
    return tx.ranked_terms(tx.term_totals(tokens))


REVIEW_VOCABULARY_SQL = f"""
WITH {DOCS_SQL}
SELECT term, term_index, CAST(corpus_count AS BIGINT) AS corpus_count, doc_freq FROM vocab
"""


def review_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term."""
    docs, tokens, _ = _review_counts(spark, folder)
    n_docs = docs.count()
    return tx.ranked_terms(tx.term_totals(tokens)).select("term", "doc_freq",
                                        tx.idf("doc_freq", n_docs).alias("idf"))


REVIEW_IDF_SQL = f"""
WITH {DOCS_SQL}
SELECT term, doc_freq, ln((n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab, n_docs
"""


def review_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vocabulary term in each review."""
    _, _, counts = _review_counts(spark, folder, stored=True)
    vocab = tx.vocabulary(counts).select("term")
    return counts.join(F.broadcast(vocab), "term").select("review_id", "term", "term_count")


REVIEW_TERM_COUNTS_SQL = f"""
WITH {DOCS_SQL}
SELECT doc AS review_id, term, term_count FROM tc WHERE term IN (SELECT term FROM vocab)
"""


def review_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each review."""
    docs, _, counts = _review_counts(spark, folder, stored=True)
    n_docs = docs.count()
    return tx.tfidf(counts, tx.vocabulary(counts), n_docs).select("review_id", "term", "weight")


REVIEW_TFIDF_SQL = f"""
WITH {DOCS_SQL}
SELECT doc AS review_id, tc.term, term_count * ln((n + 1.0) / (doc_freq + 1.0)) AS weight
FROM tc JOIN vocab USING (term), n_docs
"""


def review_top_terms_by_label(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The most frequent filtered terms among each label's reviews.

    The rank filter lets Spark keep only each task's best rows per label
    before the shuffle, so no task ranks a label's whole term list.
    """
    _, tokens, _ = _review_counts(spark, folder)
    counts = (tx.explode_terms(tokens, tx.FILTERED, "label")
              .where(F.col("term") != "")
              .groupBy("label", "term").agg(F.count(F.lit(1)).alias("term_count")))
    order = Window.partitionBy("label").orderBy(F.desc("term_count"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("label", F.col("rank").cast("int").alias("rank"), "term", "term_count"))


REVIEW_TOP_TERMS_BY_LABEL_SQL = f"""
WITH {DOCS_SQL},
lt AS (SELECT label, term, count(*) AS term_count
       FROM (SELECT label, unnest(toks) AS term FROM docs) WHERE term <> ''
       GROUP BY label, term)
SELECT label, CAST(rank AS INTEGER) AS rank, term, term_count FROM (
  SELECT label, term, term_count,
         row_number() OVER (PARTITION BY label ORDER BY term_count DESC, term) AS rank FROM lt)
WHERE rank <= 50
"""


def review_heavy_terms_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent filtered terms with counts estimated in bounded memory."""
    _, tokens, _ = _review_counts(spark, folder)
    return tx.heavy_terms(tokens, tx.FILTERED)


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Review length in tokens per label value."""
    reviews = load_reviews(spark, folder).where(F.col("review").isNotNull())
    lengths = tx.tokenizer("review").transform(reviews).select(
        "label", F.size(tx.WORDS).alias("n"))
    return lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("n").cast("bigint").alias("total_tokens"),
        F.max("n").cast("bigint").alias("max_tokens"), F.avg("n").alias("mean_tokens"))


REVIEW_LENGTH_STATS_SQL = f"""
SELECT label, count(*) AS reviews, CAST(sum(len(t)) AS BIGINT) AS total_tokens,
       CAST(max(len(t)) AS BIGINT) AS max_tokens, avg(len(t)) AS mean_tokens
FROM (SELECT label, {TOKENS_SQL} AS t FROM review_records WHERE review IS NOT NULL)
GROUP BY label
"""


def review_drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no null in any column."""
    return load_reviews(spark, folder).dropna(how="any")


REVIEW_DROP_NULLS_SQL = """
SELECT review_id, review, label FROM review_records
WHERE review_id IS NOT NULL AND review IS NOT NULL AND label IS NOT NULL
"""


def review_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row of null counts per column."""
    return profiling.null_profile(load_reviews(spark, folder))


REVIEW_NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE review_id IS NULL) AS review_id,
       count(*) FILTER (WHERE review IS NULL) AS review,
       count(*) FILTER (WHERE label IS NULL) AS label
FROM review_records
"""


def review_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label value and whether the classifier may train on it."""
    return profiling.label_check(load_reviews(spark, folder), "label", [0, 1])


REVIEW_LABEL_CHECK_SQL = """
SELECT label, count(*) AS row_count, coalesce(label IN (0, 1), false) AS valid
FROM review_records GROUP BY label
"""


def review_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty rows with the smallest review_id."""
    return profiling.preview(load_reviews(spark, folder), "review_id", 20)


REVIEW_PREVIEW_SQL = "SELECT * FROM review_records ORDER BY review_id LIMIT 20"


def review_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, without nulls, and per split."""
    reviews = load_reviews(spark, folder)
    non_null = F.col("review_id").isNotNull() & F.col("review").isNotNull() \
        & F.col("label").isNotNull()
    trainable = non_null & F.col("label").isin(0, 1)
    return profiling.stage_counts(reviews, {
        "loaded": F.lit(True),
        "non_null": non_null,
        "train": trainable & is_training("review_id"),
        "test": trainable & ~is_training("review_id"),
    })


REVIEW_ROW_COUNTS_SQL = f"""
SELECT 'loaded' AS stage, count(*) AS row_count FROM review_records
UNION ALL SELECT 'non_null', count(*) FROM review_records
  WHERE review_id IS NOT NULL AND review IS NOT NULL AND label IS NOT NULL
UNION ALL SELECT 'train', count(*) FROM review_records
  WHERE review_id IS NOT NULL AND review IS NOT NULL AND label IN (0, 1) AND {train_sql('review_id')}
UNION ALL SELECT 'test', count(*) FROM review_records
  WHERE review_id IS NOT NULL AND review IS NOT NULL AND label IN (0, 1)
    AND NOT {train_sql('review_id')}
"""


def documents_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of every shared document with text, vocabulary and IDF
    learned over all of them."""
    docs = read_table(spark, folder, "documents").where(F.col("text").isNotNull()).select(
        "doc_id", F.col("text").alias("review"))
    tokens = tx.filtered_tokens(docs, "review", load_stop_words(spark, folder))
    counts = tx.stored_term_counts(tokens, "doc_id")
    return tx.tfidf(counts, tx.vocabulary(counts), docs.count()).select(
        "doc_id", "term", "term_count", "weight")


DOCUMENTS_TFIDF_SQL = f"""
WITH {docs_sql("documents", "doc_id", "text", "", "NULL")}
SELECT doc AS doc_id, tc.term, term_count, term_count * ln((n + 1.0) / (doc_freq + 1.0)) AS weight
FROM tc JOIN vocab USING (term), n_docs
"""
