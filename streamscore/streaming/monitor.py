"""Stateful stream monitors: dropping redelivered copies and counting
messages per minute, with state kept in the query checkpoint so a restarted
query carries on where it stopped.

Neither monitor uses a watermark: copies and late messages can arrive at any
distance, and both results must be exact whatever the arrival order, so the
state keeps every message id seen (one small entry per message, kept in the
RocksDB state store when the session selects it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamscore.functions.messages import truncate_utc
from streamscore.schema import ENVELOPE_COLUMNS, MESSAGE_ID, VERDICT_SCHEMA
from streamscore.sources.artifacts import hadoop_path


def start_dedup(stream: DataFrame, output: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append each (topic, partition, offset) once; later copies are dropped
    by the offsets recorded in the checkpointed state."""
    return (stream.dropDuplicates(list(MESSAGE_ID)).select(*ENVELOPE_COLUMNS)
            .writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _append_updates(path: str):
    """foreachBatch writer keeping every batch's updated groups in a folder of its
    own; a retried batch writes the same rows again, which the reader collapses."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.partitionBy("batch_id").mode(
            "append").parquet(f"{path}/updates")
    return write


def _start_updates(groups: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    return (groups.writeStream.outputMode("update").foreachBatch(_append_updates(path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch of the newest finished snapshot."""
    files, pattern = hadoop_path(spark, f"{path}/snapshot-*/_SUCCESS")
    return max((int(found.getPath().getParent().getName().split("-")[1])
                for found in files.globStatus(pattern) or []), default=None)


def _updates(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot's groups, if there is one, and the updates of later
    batches; older ones are not read."""
    updates = spark.read.parquet(f"{path}/updates")
    taken = _newest_snapshot(spark, path)
    if taken is None:
        return updates
    return updates.where(F.col("batch_id") > taken).unionByName(
        spark.read.parquet(f"{path}/snapshot-{taken}"))


def _latest(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def _compact(spark: SparkSession, path: str, keys: list[str], value: str) -> None:
    newest = spark.read.parquet(f"{path}/updates").agg(F.max("batch_id")).first()[0]
    # The newest batch may still be being written.
    updates = _updates(spark, path).where(F.col("batch_id") < F.lit(newest))
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is not None and last != _newest_snapshot(spark, path):
        _latest(updates, keys, value).withColumn("batch_id", F.lit(last)).write.parquet(
            f"{path}/snapshot-{last}")


def start_minute_counts(stream: DataFrame, folder: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Two update-mode aggregations per minute of create time.

    One counts deliveries (copies included) per minute; the other drops
    copies and counts messages per minute and key, which also yields the
    distinct devices. Updated groups of each batch are appended under
    ``folder``; ``minute_counts`` reads the latest value of each group.
    """
    minute = truncate_utc("timestamp", 60).alias("window_start")
    deliveries = stream.groupBy(minute).agg(F.count(F.lit(1)).alias("deliveries"))
    keyed = (stream.dropDuplicates(list(MESSAGE_ID))
             .groupBy(truncate_utc("timestamp", 60).alias("window_start"), "key")
             .agg(F.count(F.lit(1)).alias("messages")))
    return [_start_updates(frame, f"{folder}/{name}", f"{folder}/checkpoint-{name}", trigger)
            for name, frame in (("deliveries", deliveries), ("keyed", keyed))]


# Keys and value of each log of updated groups.
MINUTE_LOGS = {"deliveries": (["window_start"], "deliveries"),
               "keyed": (["window_start", "key"], "messages")}


def compact_minute_counts(spark: SparkSession, folder: str) -> None:
    """Store a snapshot of the counts under ``folder``, so that ``minute_counts``
    reads it and later batches only. The queries may run on meanwhile, and readers
    take the snapshot once it is finished. Run it from time to time, one at once."""
    for name, (keys, value) in MINUTE_LOGS.items():
        _compact(spark, f"{folder}/{name}", keys, value)


def minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, deliveries, messages, devices) from the latest state."""
    deliveries, keyed = (_latest(_updates(spark, f"{folder}/{name}"), *log)
                         for name, log in MINUTE_LOGS.items())
    per_minute = keyed.groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count("key").alias("devices"))
    return deliveries.join(per_minute, "window_start", "full_outer").select(
        "window_start", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


def start_verdict_counts(stream: DataFrame, folder: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Count how often each delivery's verdict stands in an output topic
    (``stream_verdicts``). A retried write repeats a verdict with its delivery; a
    redelivered message has a delivery of its own."""
    counted = stream.groupBy(*VERDICT_SCHEMA.names).agg(F.count(F.lit(1)).cast("int").alias("written"))
    return _start_updates(counted, f"{folder}/verdicts", f"{folder}/checkpoint-verdicts", trigger)


def verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery that got a verdict, with ``written``, how often it
    was published."""
    return _latest(_updates(spark, f"{folder}/verdicts"), VERDICT_SCHEMA.names, "written").drop(
        "delivery")
