"""Header CSV under a declared schema."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from streamscore.sources.csv import read_csv, read_review_csv_records

SCHEMA = T.StructType([T.StructField("t", T.StringType()), T.StructField("l", T.IntegerType())])


def _read(spark, body: str, **options):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("header_a,header_b\n" + body)
    return [tuple(r) for r in read_csv(spark, folder, SCHEMA, **options).collect()]


def test_cells_bind_by_position_and_bad_cells_are_null(spark):
    rows = _read(spark, '"a, b",0\nword,positive\nfl,1.0\n,0\nshort\nlong,1,9\n"",1\n')
    assert rows == [("a, b", 0), ("word", None), ("fl", None), (None, 0), ("short", None),
                    ("long", 1), ("", 1)]


def test_multiline_cells_when_asked(spark):
    body = '"two\nlines",1\n"say ""hi"", ok",0\n'
    assert _read(spark, body, multi_line=True, escape='"') == [("two\nlines", 1),
                                                                 ('say "hi", ok', 0)]


def test_damaged_review_records_are_kept_as_they_stood(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    body = '1,"a ""b"", c\nd\\",1\n2,,0\n3,"",\n4,"x\ny",good\n5,"z"\n6,"z",1,x\nsix,"z",1\n'
    with open(os.path.join(folder, "part.csv"), "w") as f:  # made-up reviews
        f.write("review_id,review,label\n" + body)
    rows = sorted(map(tuple, read_review_csv_records(spark, folder).collect()), key=repr)
    assert rows == sorted([
        (1, 'a "b", c\nd\\', 1, None, None), (2, None, 0, None, None), (3, "", None, None, None),
        (4, None, None, "bad_label", '4,"x\ny",good'), (5, None, None, "missing_cell", '5,"z"'),
        (6, None, None, "extra_cell", '6,"z",1,x'), (None, None, None, "bad_id", 'six,"z",1')], key=repr)
