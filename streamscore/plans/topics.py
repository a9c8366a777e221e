"""Message topics: decoding, parsing, quarantine, batch and stream scoring,
and delivery monitoring of the clinical and review input topics.

Every query reads its topic through a transport; here the topic is the
``heart_messages`` or ``review_messages`` table of a folder, read by the file
transport with the same envelope Kafka delivers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.functions.messages import (
    decode_utf8, truncate_utc, verdict, with_repaired_fields)
from streamscore.functions.split import is_training
from streamscore.functions.vectors import component_sum
from streamscore.operators import messages as msg
from streamscore.operators import text as tx
from streamscore.operators.features import category_indexer, seen_categories
from streamscore.operators.metrics import classification_metrics
from streamscore.plans import clinical, reviews
from streamscore.plans.sqlparts import category_index_cte, seen_sql
from streamscore.schema import (
    CLINICAL, CLINICAL_FEATURES, CLINICAL_INPUT_TOPIC, CLINICAL_OUTPUT_TOPIC,
    REVIEW_INPUT_TOPIC, REVIEW_OUTPUT_TOPIC, RISK_PHRASES, message_field_name)
from streamscore.session import run_folder
from streamscore.sources.artifacts import (
    data_version, load_classifier, load_pipeline, lookup, publish)
from streamscore.sources.tables import read_table, table_path, write_side_table
from streamscore.sources.topics import (
    FileTransport, read_topic, stream_topic, topic_folder, write_topic)
from streamscore.streaming import monitor, serve

HEART_MESSAGES = "heart_messages"
REVIEW_MESSAGES = "review_messages"


def topic_files(folder: str, table: str) -> FileTransport:
    """The file transport over one message table of ``folder``, all of it,
    whether the table is one file or a folder of files. Its name is written as a
    pattern because a stream can't read a single file by its plain path."""
    return FileTransport(table_path(folder, f"{{{table}}}"), one_topic=False)


def heart_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The clinical topic as a table."""
    return read_topic(spark, topic_files(folder, HEART_MESSAGES), CLINICAL_INPUT_TOPIC)


def review_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The review topic as a table."""
    return read_topic(spark, topic_files(folder, REVIEW_MESSAGES), REVIEW_INPUT_TOPIC)


def clinical_artifact(spark: SparkSession, folder: str) -> str:
    """The clinical pipeline trained on the folder's records: the published
    one for the same record files, else a new fit that is then published."""
    version = data_version(spark, table_path(folder, clinical.RECORDS))
    found = lookup(spark, clinical.ARTIFACT_KIND, version)
    if found:
        return found[0]
    path = f"{run_folder(spark, 'clinical-model')}/model"
    clinical.train_tabular_classifier(clinical.load_records(spark, folder), CLINICAL,
                                      artifact=path)
    publish(spark, clinical.ARTIFACT_KIND, version, [path])
    return path


def review_artifacts(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Featurizer and classifier trained on the folder's reviews: the
    published pair for the same input files, else a new fit."""
    version = reviews.input_version(spark, folder)
    found = lookup(spark, reviews.ARTIFACT_KIND, version)
    if found:
        return found[0], found[1]
    work = run_folder(spark, "review-model")
    trained = reviews.train_text_classifier(reviews.load_reviews(spark, folder),
                                            reviews.load_stop_words(spark, folder))
    reviews.save_text_models(trained, f"{work}/featurizer", f"{work}/classifier")
    publish(spark, reviews.ARTIFACT_KIND, version, [f"{work}/featurizer", f"{work}/classifier"])
    return f"{work}/featurizer", f"{work}/classifier"


# ------------------------------------------------------- decode and parse


def heart_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value of each clinical message as text, with its position."""
    return msg.decoded(heart_topic(spark, folder))


def heart_message_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven clinical fields parsed from each message's JSON value."""
    return msg.parsed_clinical(heart_topic(spark, folder),
                               ("topic", "partition", "offset"))


def review_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Key and review text of each review message, with its position."""
    return msg.decoded(review_topic(spark, folder), "review").select(
        "topic", "partition", "offset", "key", "review")


def heart_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical messages that cannot be scored, with the first reason,
    written to a quarantine table."""
    records = clinical.load_records(spark, folder)
    indexer = category_indexer(CLINICAL).fit(clinical.training_rows(records))
    parsed = msg.parsed_clinical(heart_topic(spark, folder),
                                 ("topic", "partition", "offset", "key", "value"))
    reason = msg.clinical_reject_reason(seen_categories(indexer, CLINICAL))
    rejects = parsed.select("topic", "partition", "offset", "key", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return write_side_table(rejects, run_folder(spark, "clinical-quarantine"))


def review_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Review messages with a null value (tombstones), written to a
    quarantine table; all other messages are scored."""
    rejects = msg.decoded(review_topic(spark, folder)).where(F.col("value").isNull()).select(
        "topic", "partition", "offset", "key", F.lit("null_value").alias("reason"))
    return write_side_table(rejects, run_folder(spark, "review-quarantine"))


# ------------------------------------------------------------- scoring


def _scored_heart(spark: SparkSession, folder: str) -> DataFrame:
    model = load_pipeline(clinical_artifact(spark, folder))
    return serve.clinical_verdicts(heart_topic(spark, folder), model)


def _scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    featurizer_path, classifier_path = review_artifacts(spark, folder)
    return serve.review_verdicts(review_topic(spark, folder),
                                 load_pipeline(featurizer_path),
                                 load_classifier(classifier_path))


SCORE_COLUMNS = ("topic", "partition", "offset", "key", "probability", "prediction", "verdict")


def score_heart_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Risk probability, prediction and verdict per scorable clinical message."""
    return _scored_heart(spark, folder).select(*SCORE_COLUMNS)


def score_review_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment probability, prediction and verdict per review message."""
    return _scored_reviews(spark, folder).select(*SCORE_COLUMNS)


def heart_verdicts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scored clinical messages and risk verdicts per hour."""
    return msg.verdicts_per_hour(_scored_heart(spark, folder), "risk")


def review_verdicts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scored review messages and positive verdicts per hour."""
    return msg.verdicts_per_hour(_scored_reviews(spark, folder), "positive")


def heart_risk_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: distinct scored messages and the share judged at risk."""
    return msg.share_by_key(_scored_heart(spark, folder))


def replay_heart_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Score rejected clinical messages whose readings are complete but wrongly
    written: in an array of their own, with other letter case in field names, or
    with quoted numbers. Their verdicts go to the verdict topic; messages that
    stay rejected go to a quarantine table with the first reason."""
    model, work = load_pipeline(clinical_artifact(spark, folder)), run_folder(spark, "clinical-replay")
    seen, place = seen_categories(model.stages[0], CLINICAL), ("topic", "partition", "offset", "key")
    rejected = msg.parsed_clinical(heart_topic(spark, folder)).where(
        msg.clinical_reject_reason(seen).isNotNull())
    envelope = rejected.select("topic", "partition", "offset", "timestamp", "key", "value")
    # Stored, as it is read for the verdicts and for the quarantine.
    repaired = write_side_table(
        msg.parsed_clinical(envelope, (*place, "value"), with_repaired_fields).withColumn(
            "reason", msg.clinical_reject_reason(seen)), f"{work}/repaired")
    write_side_table(repaired.where(F.col("reason").isNotNull()).select(*place, "reason"),
                     f"{work}/quarantine")
    scored = write_side_table(
        model.transform(repaired.where(F.col("reason").isNull()).drop("value", "reason")).select(
            *place, *CLINICAL_FEATURES, verdict("prediction", RISK_PHRASES).alias("value")),
        f"{work}/scored")
    write_topic(scored.select(*serve.VERDICT_COLUMNS), FileTransport(work), CLINICAL_OUTPUT_TOPIC)
    return scored


# --------------------------------------------------------------- streams


def serve_heart_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the clinical topic through the saved model into the verdict
    topic; returns the verdict messages committed by the run."""
    model = load_pipeline(clinical_artifact(spark, folder))
    work = run_folder(spark, "clinical-serving")
    out = FileTransport(work)
    stream = stream_topic(spark, topic_files(folder, HEART_MESSAGES), CLINICAL_INPUT_TOPIC)
    serve.run_to_end(serve.start(serve.clinical_verdicts(stream, model), out,
                                 CLINICAL_OUTPUT_TOPIC, f"{work}/checkpoint"))
    return serve.read_output(spark, topic_folder(out, CLINICAL_OUTPUT_TOPIC))


def serve_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review topic through the saved featurizer and classifier
    into the verdict topic; returns the committed verdict messages."""
    featurizer_path, classifier_path = review_artifacts(spark, folder)
    featurizer, classifier = load_pipeline(featurizer_path), load_classifier(classifier_path)
    work = run_folder(spark, "review-serving")
    out = FileTransport(work)
    stream = stream_topic(spark, topic_files(folder, REVIEW_MESSAGES), REVIEW_INPUT_TOPIC)
    serve.run_to_end(serve.start(serve.review_verdicts(stream, featurizer, classifier), out,
                                 REVIEW_OUTPUT_TOPIC, f"{work}/checkpoint"))
    return serve.read_output(spark, topic_folder(out, REVIEW_OUTPUT_TOPIC))


def _dedup(spark: SparkSession, folder: str, table: str, topic: str) -> DataFrame:
    work = run_folder(spark, f"{table}-dedup")
    stream = stream_topic(spark, topic_files(folder, table), topic)
    serve.run_to_end(monitor.start_dedup(stream, f"{work}/messages", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/messages")


def heart_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The clinical stream without redelivered copies."""
    return _dedup(spark, folder, HEART_MESSAGES, CLINICAL_INPUT_TOPIC)


def review_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The review stream without redelivered copies."""
    return _dedup(spark, folder, REVIEW_MESSAGES, REVIEW_INPUT_TOPIC)


def heart_messages_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, distinct messages and devices per minute of create time."""
    work = run_folder(spark, "clinical-per-minute")
    stream = stream_topic(spark, topic_files(folder, HEART_MESSAGES), CLINICAL_INPUT_TOPIC)
    for query in monitor.start_minute_counts(stream, work):
        serve.run_to_end(query)
    return monitor.minute_counts(spark, work)


# ------------------------------------------------------ delivery checks


def heart_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, missing offsets and redeliveries per clinical partition."""
    return msg.offset_gaps(heart_topic(spark, folder))


def review_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, missing offsets and redeliveries per review partition."""
    return msg.offset_gaps(review_topic(spark, folder))


def heart_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical messages more than a minute behind earlier offsets."""
    return msg.late_messages(heart_topic(spark, folder))


def heart_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest clinical devices and their share of messages."""
    return msg.top_keys(heart_topic(spark, folder))


def message_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, keyless messages and estimated distinct keys per topic."""
    both = heart_topic(spark, folder).unionByName(review_topic(spark, folder))
    return msg.key_cardinality(both)


def message_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from sender to broker per partition of both topics, and stored
    messages that were never delivered."""
    messages = heart_topic(spark, folder).unionByName(review_topic(spark, folder))
    appends = read_table(spark, folder, "heart_appends").unionByName(
        read_table(spark, folder, "review_appends"))
    return msg.delivery_delay(messages, appends)


# ------------------------------------------- SQL statements of the results

HEART_MESSAGE_DECODE_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM heart_messages
"""


def _json_field_sql(field: str) -> str:
    path = '$."' + field + '"'
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
            f" THEN CAST(json_extract(j, '{path}') AS DOUBLE)"
            f" WHEN json_type(j, '{path}') = 'VARCHAR'"
            f" AND json_extract_string(j, '{path}') IN ('NaN', 'Infinity', '-Infinity')"
            f" THEN CAST(json_extract_string(j, '{path}') AS DOUBLE) END")


def parsed_messages_cte(extra: str = "") -> str:
    """CTE ``p``: each clinical message's position, ``extra`` columns and its
    eleven parsed fields."""
    fields = ", ".join(f"{_json_field_sql(message_field_name(c))} AS {c}"
                       for c in CLINICAL_FEATURES)
    return f"""m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM heart_messages),
p AS (SELECT topic, "partition", "offset"{extra}, {fields} FROM m)"""


HEART_MESSAGE_PARSE_SQL = f"""
WITH {parsed_messages_cte()}
SELECT * FROM p
"""

COMPLETE_SQL = "(" + " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))"
                                  for c in CLINICAL_FEATURES) + ")"

HEART_MESSAGE_REJECTS_SQL = f"""
WITH {category_index_cte('heart_records', 'record_id')},
{parsed_messages_cte(', decode(key) AS key, value IS NULL AS null_value')},
r AS (SELECT topic, "partition", "offset", key,
  CASE WHEN null_value THEN 'null_value'
       WHEN {" AND ".join(f"{c} IS NULL" for c in CLINICAL_FEATURES)} THEN 'not_json_object'
       WHEN {" OR ".join(f"{c} IS NULL" for c in CLINICAL_FEATURES)} THEN 'missing_field'
       WHEN {" OR ".join(f"isnan({c})" for c in CLINICAL_FEATURES)} THEN 'nan_field'
       WHEN NOT {seen_sql()} THEN 'unseen_category' END AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
"""


OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered
FROM {table} GROUP BY topic, "partition"
"""
HEART_OFFSET_GAPS_SQL = OFFSET_GAPS_SQL.format(table=HEART_MESSAGES)
REVIEW_OFFSET_GAPS_SQL = OFFSET_GAPS_SQL.format(table=REVIEW_MESSAGES)

DEDUP_SQL = "SELECT DISTINCT * FROM {table}"
HEART_MESSAGE_DEDUP_SQL = DEDUP_SQL.format(table=HEART_MESSAGES)
REVIEW_MESSAGE_DEDUP_SQL = DEDUP_SQL.format(table=REVIEW_MESSAGES)

HEART_LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM heart_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60
"""

HEART_TOP_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM heart_messages),
k AS (SELECT key, count(*) AS messages FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank,
       decode(key) AS key, messages, messages / (SELECT count(*) FROM d) AS share
FROM k ORDER BY messages DESC, key LIMIT 10
"""

REVIEW_MESSAGE_REJECTS_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, 'null_value' AS reason
FROM review_messages WHERE value IS NULL
"""

HEART_MESSAGES_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS window_start, count(*) AS deliveries,
       count(DISTINCT ("topic", "partition", "offset")) AS messages,
       count(DISTINCT key) AS devices
FROM heart_messages GROUP BY 1
"""


def review_model_top_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each vocabulary term's weight in the served review classifier, ranked
    among the terms that speak for the same label."""
    featurizer_path, classifier_path = review_artifacts(spark, folder)
    classifier = load_classifier(classifier_path)
    # As many rows as the vocabulary cap allows.
    weights = spark.createDataFrame(pd.DataFrame({
        "term": load_pipeline(featurizer_path).stages[2].vocabulary,
        "weight": classifier.coefficients.toArray()}), "term string, weight double")
    label = F.when(F.col("weight") > 0, 1).when(F.col("weight") < 0, 0)
    order = Window.partitionBy("label").orderBy(F.desc(F.abs("weight")), F.asc("term"))
    return (weights.join(reviews.review_idf(spark, folder), "term").withColumn("label", label)
            .select("term", "label", F.when(F.col("label").isNotNull(),
                                            F.row_number().over(order)).alias("rank"),
                    "weight", "doc_freq", "idf", F.lit(classifier.intercept).alias("intercept")))


def review_repeat_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """The served review classifier's metrics on test reviews, apart for those
    whose tokens also make up a training review and for new ones."""
    featurizer_path, classifier_path = review_artifacts(spark, folder)
    docs = reviews.documents(reviews.load_reviews(spark, folder))
    # Tokens hold no white space; their number tells no token from an empty one.
    words = F.sha2(F.concat_ws(" ", F.size(tx.WORDS).cast("string"), tx.WORDS), 256).alias("words")
    known = (tx.tokenizer("review").transform(docs.where(is_training("review_id")))
             .select(words).distinct().withColumn("repeated", F.lit(True)))
    scores = reviews.score_text(load_pipeline(featurizer_path), load_classifier(classifier_path),
                                docs.where(~is_training("review_id")), ["label", words])
    marked = scores.join(known, "words", "left").withColumn(
        "repeated", F.coalesce("repeated", F.lit(False)))
    return classification_metrics(marked.groupBy("repeated"), "label", "prediction").select(
        "repeated", "rows", "precision", "recall", "f1")


def review_vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of create time: distinct scored review messages, their
    filtered tokens, how many of those the trained vocabulary knows, and that
    share, to see served text drift away from the training corpus."""
    featurizer_path, _ = review_artifacts(spark, folder)
    featurizer = load_pipeline(featurizer_path)
    texts = msg.distinct_messages(review_topic(spark, folder)).where(
        F.col("value").isNotNull()).select("timestamp", decode_utf8("value").alias("review"))
    counted = featurizer.transform(texts).select(
        truncate_utc("timestamp", 3600).alias("hour_start"),
        F.size(tx.FILTERED).alias("tokens"),
        component_sum(tx.COUNTS).alias("known"))
    return counted.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("known").cast("bigint").alias("known_tokens"),
    ).withColumn("coverage", F.try_divide(F.col("known_tokens").cast("double"),
                                          F.col("tokens").cast("double")))


def review_serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the text being served against the training reviews: per
    source ('training' or the hour of create time), texts, mean and maximum
    length in tokens, and the shares of empty, blank and JSON-looking texts,
    to catch producers that change what they send."""
    def shape(texts: DataFrame) -> DataFrame:
        words = tx.tokenizer("review").transform(texts)
        trimmed = F.trim(F.regexp_replace("review", r"\s", " "))
        return words.groupBy("source").agg(
            F.count(F.lit(1)).alias("texts"),
            F.avg(F.size(tx.WORDS)).alias("mean_tokens"),
            F.max(F.size(tx.WORDS)).alias("max_tokens"),
            F.avg((F.col("review") == "").cast("double")).alias("empty_share"),
            F.avg(((F.col("review") != "") & (trimmed == "")).cast("double")).alias("blank_share"),
            F.avg(trimmed.startswith("{").cast("double")).alias("json_share"))

    training = reviews.documents(reviews.load_reviews(spark, folder)).where(
        is_training("review_id")).select(
        F.lit("training").alias("source"), "review")
    served = msg.distinct_messages(review_topic(spark, folder)).where(
        F.col("value").isNotNull()).select(
        F.date_format(truncate_utc("timestamp", 3600), "yyyy-MM-dd'T'HH:00'Z'").alias("source"),
        decode_utf8("value").alias("review"))
    return shape(training).unionByName(shape(served))
