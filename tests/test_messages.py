"""Message decoding and parsing, quarantine laws and the parse-once plan."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscore.functions.messages import with_parsed_fields
from streamscore.operators import messages as msg
from streamscore.plans import topics
from streamscore.schema import ENVELOPE_SCHEMA

SCHEMA = T.StructType([T.StructField("a b", T.DoubleType()), T.StructField("c", T.DoubleType())])


def test_json_fields(spark):
    texts = ['{"a b":1,"c":2}', '{"a b":1}', '{"a b":"1","c":2}', '{"a b":true,"c":2}',
             '{"A B":1,"c":2,"z":3}', '{"a b":"NaN","c":2}', 'oops', '[{"a b":1,"c":2}]', None,
             '{"\\u0061 b":4,"c":1}', '', '{"a b":1,"c":2']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = with_parsed_fields(df, "t", SCHEMA, {"a b": "a", "c": "c"}).orderBy("i").collect()
    got = [(r.a, r.c) for r in out]
    assert got[0] == (1.0, 2.0) and got[1] == (1.0, None)
    assert got[2] == (None, 2.0) and got[3] == (None, 2.0) and got[4] == (None, 2.0)
    assert math.isnan(got[5][0]) and got[5][1] == 2.0
    assert got[6:9] == [(None, None)] * 3
    assert got[9] == (4.0, 1.0)
    assert got[10:] == [(None, None)] * 2


def test_json_parsed_once_in_scoring_plan(spark, small):
    model_path = topics.clinical_artifact(spark, small)
    from streamscore.sources.artifacts import load_pipeline
    from streamscore.streaming.serve import clinical_verdicts
    plan = clinical_verdicts(topics.heart_topic(spark, small),
                             load_pipeline(model_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.count("variant_get") == 22  # each field as text and as a number


def test_rejects_plus_scored_equal_delivered(spark, odd):
    rejected = topics.heart_message_rejects(spark, odd).count()
    scored = topics.score_heart_batch(spark, odd).count()
    assert rejected + scored == topics.heart_topic(spark, odd).count()
    review_rejected = topics.review_message_rejects(spark, odd).count()
    review_scored = topics.score_review_batch(spark, odd).count()
    assert review_rejected + review_scored == topics.review_topic(spark, odd).count()


def test_decode_keeps_empty_and_null(spark):
    df = spark.createDataFrame([(None, b""), (b"k", None)], "key binary, value binary") \
        .withColumns({"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(1).cast("long"),
                      "timestamp": F.current_timestamp()})
    rows = msg.decoded(df).collect()
    assert (rows[0].key, rows[0].value) == (None, "")
    assert (rows[1].key, rows[1].value) == ("k", None)


def test_parse_record_of_non_object_has_no_fields(spark):
    df = spark.createDataFrame([("[1]",), ("7",), ('"text"',)], "t string")
    for row in with_parsed_fields(df, "t", SCHEMA, {}).drop("t").collect():
        assert tuple(row) == (None, None)


def test_kafka_records_carry_source_position(spark):
    from streamscore.sources.topics import kafka_records

    df = spark.createDataFrame([("heartinput", 3, 17, "dev-1", "Risk of Heart Disease"),
                                ("heartinput", 0, 5, None, "No Risk of Heart Disease")],
                               "topic string, partition int, offset long, key string, value string")
    out = kafka_records(df, "heartoutput").orderBy("value").collect()
    assert [f for f in kafka_records(df, "t").columns] == ["key", "value", "topic", "headers"]
    assert out[1].key == b"dev-1" and out[1].topic == "heartoutput"
    assert {h.key: bytes(h.value) for h in out[1].headers} == {
        "source_topic": b"heartinput", "source_partition": b"3", "source_offset": b"17"}
    assert out[0].key is None and bytes(out[0].value) == b"No Risk of Heart Disease"


@pytest.mark.parametrize("text,want", [  # made-up messages
    ('{"a b":1,"c":2}', (1.0, 2.0)), ('{"a b":1,"c":2} junk', (None, None)),
    ('{"a b":1,"c":2}{"a b":5}', (None, None)), ('{"a b":1,"c":2}]', (None, None)),
    ("{'a b':1,'c':2}", (None, None)), ('{"a b":NaN,"c":2}', (None, None)),
    ('{"a b":"+INF","c":2}', (None, 2.0)), ('{"a b":"-Infinity","c":true}', (float("-inf"), None)),
    ('[{"a b":1,"c":2}]', (None, None)), ("", (None, None)), (None, (None, None))])
def test_only_one_strict_object_is_parsed(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string")
    assert tuple(with_parsed_fields(df, "text", SCHEMA, {}).drop("text").first()) == want


def test_all_topics_of_a_message_table_are_read(spark, tmp_path):
    rows = [(b"k", b"{}", topic, 0, 5, None, 0) for topic in ("heartinput", "other")]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(
        f"{tmp_path}/heart_messages.parquet")
    for query in (topics.heart_offset_gaps, topics.heart_message_dedup):
        found = query(spark, str(tmp_path)).collect()
        assert {r["topic"] for r in found} == {"heartinput", "other"}
