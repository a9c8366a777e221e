"""Replay of rejected clinical messages, on made-up messages beside the
prepared tables."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from streamscore.functions.messages import with_parsed_fields, with_repaired_fields
from streamscore.plans import topics
from streamscore.schema import (
    CLINICAL_FEATURES, ENVELOPE_SCHEMA, message_field_name)
from tests.test_messages import SCHEMA


@pytest.mark.parametrize("text, strict, repaired", [  # made-up messages
    ('{"a b":1,"c":2}', (1.0, 2.0), (1.0, 2.0)),
    ('{"a b":1,"c":2},{"_end":1}] junk', (None, None), (None, None)),
    ('[{"a b":1,"c":"2.5e1"}]', (None, None), (1.0, 25.0)),
    (' \n[ {"A B":1,"C":-2} ]', (None, None), (1.0, -2.0)),
    ('[{"a b":1,"c":2},{}]', (None, None), (None, None)),
    ('[[{"a b":1,"c":2}]]', (None, None), (None, None)),
    ('{"A B":1,"a b":2,"c":"2"}', (2.0, None), (None, 2.0)),
    ('{"a b":"02","c":"2\\n"}', (None, None), (None, None)),
    ('{"a b":" 2","c":true}', (None, None), (None, None)),
    ('{"a b":1,"c":2},{"a b":1}', (None, None), (None, None)),
    ("[]", (None, None), (None, None)), (None, (None, None), (None, None))])
def test_repairs(spark, text, strict, repaired):
    df = spark.createDataFrame([(text,)], "text string")
    assert tuple(with_parsed_fields(df, "text", SCHEMA, {}).drop("text").first()) == strict
    assert tuple(with_repaired_fields(df, "text", SCHEMA, {}).drop("text").first()) == repaired


def test_wrongly_written_readings_get_the_verdict_of_right_ones(spark, small, tmp_path):
    scored = topics.score_heart_batch(spark, small).select("topic", "partition", "offset", "verdict")
    sound = topics.heart_message_parse(spark, small).join(
        scored, ["topic", "partition", "offset"]).limit(30).collect()
    rows = []
    for i, row in enumerate(sound):
        reading = {message_field_name(c): row[c] for c in CLINICAL_FEATURES}
        written = [json.dumps([reading]), json.dumps({k.upper(): v for k, v in reading.items()}),
                   json.dumps({k: str(v) for k, v in reading.items()}),
                   json.dumps([reading, reading])][i % 4]
        rows.append((None, written.encode(), "heartinput", 0, i, None, 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/heart_messages.parquet")
    shutil.copy(os.path.join(small, "heart_records.parquet"), tmp_path)
    found = {r["offset"]: r for r in topics.replay_heart_rejects(spark, str(tmp_path)).collect()}
    assert sorted(found) == [i for i in range(len(sound)) if i % 4 != 3]
    assert all(row["value"] == sound[i]["verdict"] for i, row in found.items())
    assert all(row[c] == sound[i][c] for i, row in found.items() for c in CLINICAL_FEATURES)


def test_replayed_messages_were_not_scored_before(spark, odd):
    found = topics.replay_heart_rejects(spark, odd)
    assert found.columns == ["topic", "partition", "offset", "key", *CLINICAL_FEATURES, "value"]
    place = ["topic", "partition", "offset"]
    assert found.count() > 0
    assert found.join(topics.score_heart_batch(spark, odd), place).count() == 0
    assert found.join(topics.heart_message_rejects(spark, odd), place, "left_anti").count() == 0
