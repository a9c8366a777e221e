"""Scoring messages with saved models, as a batch table or a stream.

The same functions build the batch and the streaming plan: only the source
(``read_topic`` or ``stream_topic``) differs, so a stream's verdicts equal the
batch's for the same messages. Both plans are stateless from source to sink.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamscore.functions.messages import decode_utf8, verdict
from streamscore.functions.vectors import positive_probability
from streamscore.operators.messages import parsed_clinical
from streamscore.schema import RISK_PHRASES, SENTIMENT_PHRASES
from streamscore.sources.topics import topic_sink, write_topic

VERDICT_COLUMNS = ("topic", "partition", "offset", "key", "value")
KEEP = ("topic", "partition", "offset", "timestamp", "key", "value")


def clinical_verdicts(messages: DataFrame, model: PipelineModel,
                      phrases: tuple[str, str] = RISK_PHRASES) -> DataFrame:
    """Parse each JSON message and score it with the clinical pipeline.

    Messages with a missing or NaN feature, or a category the model never
    saw, are skipped by the pipeline itself and give no row.
    """
    parsed = parsed_clinical(messages, KEEP)
    out = model.transform(parsed)
    return out.select("topic", "partition", "offset", "timestamp", "key",
                      positive_probability().alias("probability"), "prediction",
                      verdict("prediction", phrases).alias("verdict"))


def review_verdicts(messages: DataFrame, featurizer: PipelineModel, classifier,
                    phrases: tuple[str, str] = SENTIMENT_PHRASES) -> DataFrame:
    """Decode each text message and score it with featurizer and classifier.

    A null value (a tombstone) is not scored; empty, blank or JSON-looking
    text is scored like any other text, and text with no known term gets the
    intercept alone.
    """
    texts = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", decode_utf8("key").alias("key"),
        decode_utf8("value").alias("review"))
    out = classifier.transform(featurizer.transform(texts))
    return out.select("topic", "partition", "offset", "timestamp", "key",
                      positive_probability().alias("probability"), "prediction",
                      verdict("prediction", phrases).alias("verdict"))


def verdict_messages(verdicts: DataFrame) -> DataFrame:
    """One outgoing message per verdict: the source position, key and text."""
    return verdicts.select("topic", "partition", "offset", "key",
                           F.col("verdict").alias("value"))


def start(verdicts: DataFrame, transport, output_topic: str, checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start appending verdict messages to ``output_topic``.

    Progress is recorded in ``checkpoint`` (one per query), so a restarted
    query resumes after the last committed batch. ``trigger`` is passed to
    ``DataStreamWriter.trigger``; the default processes what is available
    and stops.
    """
    writer = topic_sink(verdict_messages(verdicts), transport, output_topic)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def with_delivery(verdicts: DataFrame, batch: int) -> DataFrame:
    """Verdict messages with ``delivery``, which names the delivery each answers:
    the batch and a number among the copies of one message in it. A batch that is
    written again gives the same names, and a redelivered message others."""
    copy = F.row_number().over(Window.partitionBy("topic", "partition", "offset").orderBy("key"))
    return verdicts.withColumn("delivery", F.concat_ws("-", F.lit(batch), copy))


def start_numbered(verdicts: DataFrame, transport, output_topic: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Like ``start``, with the delivery in each message, so that readers can drop
    what a retry wrote again: a topic keeps the messages of a failed batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(with_delivery(batch, batch_id), transport, output_topic)

    return (verdict_messages(verdicts).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a file-transport sink has committed."""
    return spark.read.parquet(folder).select(*VERDICT_COLUMNS)
