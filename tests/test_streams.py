"""Streams equal batch, restarts resume from the checkpoint, and the stateful
monitors are exact whatever the batch boundaries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from streamscore.operators import messages as msg
from streamscore.plans import topics
from streamscore.schema import (
    CLINICAL_INPUT_TOPIC, CLINICAL_OUTPUT_TOPIC, ENVELOPE_COLUMNS, VERDICT_SCHEMA)
from streamscore.sources.artifacts import load_pipeline
from streamscore.sources.tables import read_table
from streamscore.sources.topics import (
    FileTransport, kafka_records, stream_topic, stream_verdicts, topic_folder, verdict_rows, write_topic)
from streamscore.streaming import monitor, serve
from tests.conftest import as_rows


def test_stream_equals_batch(spark, small):
    stream = topics.serve_heart_stream(spark, small)
    batch = topics.score_heart_batch(spark, small).select(
        "topic", "partition", "offset", "key", F.col("verdict").alias("value"))
    assert as_rows(stream.collect()) == as_rows(batch.collect())


def test_restart_resumes_and_idle_run_adds_nothing(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = load_pipeline(topics.clinical_artifact(spark, small))
    messages = read_table(spark, small, "heart_messages").select(*ENVELOPE_COLUMNS)
    halves = [messages.where(F.col("offset") % 2 == 0), messages.where(F.col("offset") % 2 == 1),
              None]
    out = FileTransport(work)
    counts = []
    for half in halves:
        if half is not None:
            half.write.mode("append").parquet(f"{work}/inbox")
        stream = stream_topic(spark, FileTransport(f"{work}/inbox"), CLINICAL_INPUT_TOPIC)
        serve.run_to_end(serve.start(serve.clinical_verdicts(stream, model), out,
                                     CLINICAL_OUTPUT_TOPIC, f"{work}/checkpoint"))
        counts.append(spark.read.parquet(topic_folder(out, CLINICAL_OUTPUT_TOPIC)).count())
    assert counts[2] == counts[1] == topics.score_heart_batch(spark, small).count()


def test_dedup_and_minute_counts_across_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, odd, "heart_messages").select(*ENVELOPE_COLUMNS)
    for part in range(3):
        messages.where(F.col("offset") % 3 == part).write.mode("append").parquet(f"{work}/inbox")
    stream = stream_topic(spark, FileTransport(f"{work}/inbox"), CLINICAL_INPUT_TOPIC,
                          max_files_per_trigger=1)
    serve.run_to_end(monitor.start_dedup(stream, f"{work}/dedup", f"{work}/ck"))
    assert as_rows(spark.read.parquet(f"{work}/dedup").collect()) == \
        as_rows(messages.distinct().collect())
    for q in monitor.start_minute_counts(stream, f"{work}/minutes"):
        serve.run_to_end(q)
    got = monitor.minute_counts(spark, f"{work}/minutes")
    want = messages.groupBy(F.date_trunc("minute", "timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("topic", "partition", "offset").alias("messages"),
        F.count_distinct("key").alias("devices"))
    assert as_rows(got.collect()) == as_rows(want.collect())


def test_late_messages_do_not_depend_on_slices(spark, odd):
    messages = topics.heart_topic(spark, odd)
    whole = msg.late_messages(messages, slice_size=1 << 40)
    sliced = msg.late_messages(messages, slice_size=7)
    assert as_rows(whole.collect()) == as_rows(sliced.collect())


def test_key_cardinality_within_five_percent(spark, odd):
    got = {r.topic: r for r in topics.message_key_cardinality(spark, odd).collect()}
    both = topics.heart_topic(spark, odd).unionByName(topics.review_topic(spark, odd))
    exact = {r.topic: r.n for r in both.groupBy("topic").agg(
        F.count_distinct("key").alias("n")).collect()}
    for topic, n in exact.items():
        assert abs(got[topic].distinct_keys - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, odd):
    from streamscore.plans import clinical
    out = {r.column_name: r for r in clinical.heart_numeric_quantiles(spark, odd).collect()}
    records = clinical.load_records(spark, odd)
    for column, r in out.items():
        values = sorted(v[0] for v in records.select(column).collect()
                        if v[0] is not None and v[0] == v[0])
        n = len(values)
        assert r.values == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= got <= hi


def test_monitors_keep_state_across_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, odd, "heart_messages").select(*ENVELOPE_COLUMNS)
    # Copies of one message land in both installments, so the second run must
    # remember offsets and window counts from the first.
    installments = [messages.where(F.col("offset") % 2 == 0), messages]
    for part in installments:
        part.write.mode("append").parquet(f"{work}/inbox")
        stream = stream_topic(spark, FileTransport(f"{work}/inbox"), CLINICAL_INPUT_TOPIC)
        serve.run_to_end(monitor.start_dedup(stream, f"{work}/dedup", f"{work}/ck"))
        for q in monitor.start_minute_counts(stream, f"{work}/minutes"):
            serve.run_to_end(q)
    delivered = installments[0].unionByName(installments[1])
    assert as_rows(spark.read.parquet(f"{work}/dedup").collect()) == \
        as_rows(delivered.distinct().collect())
    want = delivered.groupBy(F.date_trunc("minute", "timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("topic", "partition", "offset").alias("messages"),
        F.count_distinct("key").alias("devices"))
    assert as_rows(monitor.minute_counts(spark, f"{work}/minutes").collect()) == \
        as_rows(want.collect())


def test_snapshots_do_not_change_the_counts(spark, small, tmp_path):
    messages = topics.heart_topic(spark, small)
    inbox, work = f"{tmp_path}/inbox", f"{tmp_path}/work"

    def deliver(part):
        (messages.where(F.col("offset") % 4 == part).coalesce(1).write.mode("append").parquet(inbox))
        stream = stream_topic(spark, FileTransport(inbox), "heartinput")
        for query in monitor.start_minute_counts(stream, work):
            serve.run_to_end(query)

    def counts():
        return sorted(map(tuple, monitor.minute_counts(spark, work).collect()), key=repr)

    deliver(0)
    monitor.compact_minute_counts(spark, work)  # one batch, which may still be written: no snapshot
    assert not os.path.exists(f"{work}/keyed/snapshot-0")
    for part in (1, 2):
        deliver(part)
        before = counts()
        monitor.compact_minute_counts(spark, work)
        assert counts() == before
    assert os.path.exists(f"{work}/keyed/snapshot-1")
    os.mkdir(f"{work}/keyed/snapshot-2")  # as an unfinished one
    deliver(3)
    assert counts() == sorted(map(tuple, topics.heart_messages_per_minute(
        spark, small).collect()), key=repr)


def test_a_retried_batch_repeats_verdicts_with_their_delivery(spark, tmp_path):
    rows = [("heartinput", 0, 7, None, "x"), ("heartinput", 0, 7, None, "x"), (
        "heartinput", 1, 7, "k", "y")]  # made-up verdicts, the first for a redelivered message
    verdicts = spark.createDataFrame(
        rows, "topic string, partition int, offset long, key string, value string")
    out = FileTransport(str(tmp_path))
    for batch in (4, 4, 5):
        write_topic(serve.with_delivery(verdicts, batch), out, "heartoutput")
    serve.run_to_end(monitor.start_verdict_counts(
        stream_verdicts(spark, out, "heartoutput"), f"{tmp_path}/counts"))
    found = monitor.verdict_counts(spark, f"{tmp_path}/counts").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(*row, written) for row in rows for written in (1, 2)], key=repr)


def test_kafka_records_of_verdicts_come_back(spark):
    verdicts = spark.createDataFrame([("heartinput", 3, 17, "k", "x", "4-1"), (
        "heartinput", 0, 5, None, "y", "4-2")], VERDICT_SCHEMA)
    back = verdict_rows(kafka_records(verdicts, "heartoutput"))
    assert back.columns == VERDICT_SCHEMA.names
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, verdicts.collect()), key=repr)


def test_numbered_serving_publishes_every_verdict(spark, small, tmp_path):
    model = load_pipeline(topics.clinical_artifact(spark, small))
    stream = stream_topic(spark, topics.topic_files(small, topics.HEART_MESSAGES), "heartinput")
    out = FileTransport(str(tmp_path))
    serve.run_to_end(serve.start_numbered(serve.clinical_verdicts(stream, model), out, "heartoutput",
                                          f"{tmp_path}/checkpoint"))
    found = spark.read.parquet(f"{tmp_path}/heartoutput")
    assert found.count() == topics.score_heart_batch(spark, small).count()
    assert found.select("topic", "partition", "offset", "delivery").distinct().count() == found.count()
