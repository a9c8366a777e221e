"""Distributed rank with a cap against a sorted list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamscore.operators.ranking import rank_with_limit


@pytest.mark.parametrize("limit", [0, 1, 37, 500, 5000])
def test_rank_with_limit_equals_sorted_prefix(spark, limit):
    rows = [(f"t{i:04d}", (i * 7919) % 23) for i in range(1000)]
    df = spark.createDataFrame(rows, "term string, n long").repartition(6)
    got = rank_with_limit(df, [F.desc("n"), F.asc("term")], limit, "rank").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:limit]
    assert sorted((r.rank, r.term, r.n) for r in got) == [
        (i, t, n) for i, (t, n) in enumerate(want)]


def test_rank_with_limit_on_empty_input(spark):
    df = spark.createDataFrame([], "term string, n long")
    assert rank_with_limit(df, [F.asc("term")], 10, "rank").count() == 0
