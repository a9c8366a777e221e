"""Operators over message envelopes: decoding, parsing, acceptance, and the
delivery checks (redeliveries, offset gaps, late messages, key skew)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscore.functions.messages import decode_utf8, truncate_utc, with_parsed_fields
from streamscore.operators.features import complete_features
from streamscore.schema import (
    CLINICAL_FEATURES, CLINICAL_MESSAGE_SCHEMA, MESSAGE_ID, message_field_name)

# Offsets per slice when a running maximum is computed over a topic partition.
OFFSET_SLICE = 1 << 20


def decoded(messages: DataFrame, value_name: str = "value") -> DataFrame:
    """Envelope with key and value decoded as UTF-8 text."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           decode_utf8("key").alias("key"),
                           decode_utf8("value").alias(value_name))


def parsed_clinical(messages: DataFrame, keep: tuple[str, ...] = (
        "topic", "partition", "offset", "timestamp", "key", "value"),
        parse: Callable[..., DataFrame] = with_parsed_fields) -> DataFrame:
    """Envelope columns ``keep`` plus the eleven clinical features parsed from
    the JSON value (columns named as in the records table). The key is
    decoded text; ``value`` stays the raw bytes. ``parse`` may be
    ``with_repaired_fields``, for messages that a producer wrote wrongly."""
    names = {message_field_name(c): c for c in CLINICAL_FEATURES}
    base = messages.select(*[decode_utf8("key").alias("key") if c == "key" else F.col(c)
                             for c in keep],
                           decode_utf8("value").alias("_json"))
    return parse(base, "_json", CLINICAL_MESSAGE_SCHEMA, names).drop("_json")


def clinical_reject_reason(seen: Column) -> Column:
    """First reason a parsed clinical message cannot be scored, else null."""
    all_null = F.lit(True)
    for c in CLINICAL_FEATURES:
        all_null = all_null & F.col(c).isNull()
    any_null = F.greatest(*[F.col(c).isNull() for c in CLINICAL_FEATURES])
    any_nan = F.coalesce(F.greatest(*[F.isnan(F.col(c)) for c in CLINICAL_FEATURES]),
                         F.lit(False))
    return (F.when(F.col("value").isNull(), "null_value")
            .when(all_null, "not_json_object")
            .when(any_null, "missing_field")
            .when(any_nan, "nan_field")
            .when(~seen, "unseen_category"))


def accepted_clinical(seen: Column) -> Column:
    """True when a parsed message can be scored."""
    return complete_features(CLINICAL_FEATURES) & seen


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, offsets
    missing from the range and redelivered rows.

    Every task marks the offsets it sees in bitmaps, one per range of 32,768
    offsets, so a shuffled row stands for a whole range and a hot partition is
    spread over the cluster by its ranges.
    """
    ranges = messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("offsets"),
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    out = ranges.groupBy("topic", "partition").agg(
        F.sum("rows").alias("rows"), F.sum("offsets").alias("distinct_offsets"),
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"))
    return out.select(
        "*", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("redelivered"))


def late_messages(messages: DataFrame, threshold_seconds: float = 60.0,
                  slice_size: int = OFFSET_SLICE) -> DataFrame:
    """Distinct messages whose create time lags the latest earlier-offset
    message of the same partition by more than ``threshold_seconds``.

    The running maximum is a two-level scan, so no task holds a whole topic
    partition: offsets are cut into slices of ``slice_size``; each slice's
    maximum timestamp is computed, a running maximum over slice maxima (one
    small row per slice) gives what came before each slice, and within a
    slice a windowed running maximum finishes the job.
    """
    distinct = distinct_messages(messages).select(
        "topic", "partition", "offset", "timestamp",
        F.floor(F.col("offset") / slice_size).alias("slice"))
    slice_max = distinct.groupBy("topic", "partition", "slice").agg(
        F.max("timestamp").alias("slice_max"))
    before = Window.partitionBy("topic", "partition").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_slices = slice_max.select("topic", "partition", "slice",
                                    F.max("slice_max").over(before).alias("before_slice"))
    within = Window.partitionBy("topic", "partition", "slice").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    running = distinct.withColumn("within_slice", F.max("timestamp").over(within))
    joined = running.join(prior_slices, ["topic", "partition", "slice"])
    prior_max = F.greatest("within_slice", "before_slice")
    lateness = (F.unix_micros(prior_max) - F.unix_micros("timestamp")) / 1e6
    return (joined.select("topic", "partition", "offset", "timestamp",
                          lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


def top_keys(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct messages (ties by key bytes) and
    their share of all distinct messages, keyless ones included in the total.
    """
    # The rollup's total (level 1) is the first row, so one pass serves both.
    counted = (distinct_messages(messages).rollup("key")
               .agg(F.count(F.lit(1)).alias("messages"), F.grouping_id().alias("level"))
               .where("level = 1 or key is not null")
               .orderBy(F.desc("level"), F.desc("messages"), F.asc("key")).limit(n + 1))
    order = Window.orderBy(F.desc("level"), F.desc("messages"), F.asc("key"))
    return (counted.select((F.row_number().over(order) - 1).alias("rank"),
                           decode_utf8("key").alias("key"), "messages",
                           (F.col("messages") / F.first("messages").over(order)).alias("share"))
            .where("rank > 0"))


def delivery_delay(messages: DataFrame, appends: DataFrame) -> DataFrame:
    """Per topic and partition: messages, those with a known append time, log
    entries without a message, and the delay from create to append time in
    seconds (mean, median, 95th percentile, maximum).

    One grouping by message id both matches the two sides and removes copies.
    """
    key = ["topic", F.col("partition").cast("bigint").alias("partition"), "offset"]
    sent = messages.select(*key, "timestamp", F.lit(None).cast("timestamp").alias("append_time"),
                           F.lit(True).alias("delivered"))
    stored = appends.select(*key, F.lit(None).cast("timestamp").alias("timestamp"), "append_time",
                            F.lit(False).alias("delivered"))
    each = sent.unionByName(stored).groupBy("topic", "partition", "offset").agg(
        *(F.max(c).alias(c) for c in ("timestamp", "append_time", "delivered")))
    delay = F.when(F.col("delivered"), F.unix_micros("append_time") - F.unix_micros("timestamp"))
    share = lambda part: F.percentile_approx("delay", part, 10_000) / 1e6
    return each.withColumn("delay", delay).groupBy("topic", "partition").agg(
        F.count_if("delivered").alias("messages"), F.count("delay").alias("timed"),
        F.count_if(~F.col("delivered")).alias("undelivered"),
        (F.avg("delay") / 1e6).alias("mean_seconds"), share(0.5).alias("median_seconds"),
        share(0.95).alias("p95_seconds"), (F.max("delay") / 1e6).alias("max_seconds"))


def key_cardinality(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact messages and keyless counts, and the number of
    distinct keys estimated with HyperLogLog++ (relative standard error
    ``rsd``), mergeable across tasks in fixed memory."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
        F.approx_count_distinct("key", rsd).alias("distinct_keys"))


def verdicts_per_hour(scored: DataFrame, positive_name: str) -> DataFrame:
    """Per hour of create time: distinct scored messages and those predicted 1."""
    distinct = distinct_messages(scored)
    return distinct.groupBy(truncate_utc("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias(positive_name))


def share_by_key(scored: DataFrame) -> DataFrame:
    """Per non-null key: distinct scored messages and the share predicted 1."""
    distinct = distinct_messages(scored).where(F.col("key").isNotNull())
    return distinct.groupBy("key").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.when(F.col("prediction") == 1, 1.0).otherwise(0.0)).alias("risk_share"))
