"""Split, category numbering, one-hot width and feature assembly."""

from __future__ import annotations

import math

import duckdb
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from streamscore.functions.split import is_training, split_bucket
from streamscore.operators.features import category_index, category_indexer, feature_stages
from streamscore.plans.sqlparts import train_sql
from streamscore.schema import TabularSpec


def test_split_matches_sql_and_ignores_partitioning(spark):
    ids = [-5, -1, 0, 1, 2, 42, 10**12, 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    one = {r.id: r.b for r in df.select("id", split_bucket("id").alias("b")).collect()}
    many = {r.id: r.b for r in df.repartition(5).select("id", split_bucket("id").alias("b")).collect()}
    assert one == many
    con = duckdb.connect()
    for i in ids:
        want = con.execute(f"SELECT {train_sql(str(i))}").fetchone()[0]
        assert (one[i] < 80) == want


def test_split_is_about_eighty_percent(spark):
    df = spark.range(20000).select(is_training("id").alias("t"))
    share = df.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.78 < share < 0.82


def test_categories_by_falling_count_ties_by_text(spark):
    spec = TabularSpec("id", ("c",), (), "y")
    df = spark.createDataFrame(
        [(1, 2.0, 0.0), (2, 10.0, 0.0), (3, 3.0, 1.0), (4, 3.0, 1.0), (5, None, 0.0)],
        "id long, c double, y double")
    rows = category_index(df.where(F.col("c").isNotNull()), spec).orderBy("category_index").collect()
    assert [r.category for r in rows] == ["3.0", "10.0", "2.0"]
    model = category_indexer(spec).fit(df)
    assert list(model.labelsArray[0]) == ["3.0", "10.0", "2.0"]
    applied = model.transform(spark.createDataFrame([(3.0,), (7.0,), (None,)], "c double"))
    assert [r.c_index for r in applied.collect()] == [0.0]


def test_one_hot_is_k_wide_and_assembly_order(spark):
    spec = TabularSpec("id", ("c",), ("x", "z"), "y")
    train = spark.createDataFrame(
        [(1, 3.0, 1.0, 2.0, 1.0), (2, 10.0, 0.0, 1.0, 0.0), (3, 2.0, 5.0, 0.0, 1.0)],
        "id long, c double, x double, z double, y double")
    model = Pipeline(stages=feature_stages(spec)).fit(train)
    probe = spark.createDataFrame(
        [(1, 3.0, 1.0, float("inf")), (2, 10.0, None, 1.0), (3, 2.0, float("nan"), 1.0),
         (4, 2.0, 4.0, 0.0)], "id long, c double, x double, z double")
    out = {r.id: r.v for r in model.transform(probe).select(
        "id", vector_to_array("features").alias("v")).collect()}
    assert set(out) == {1, 4}
    # All three categories tie, so text order gives 10.0, 2.0, 3.0.
    assert out[4] == [0.0, 1.0, 0.0, 4.0, 0.0]
    assert out[1][:3] == [0.0, 0.0, 1.0] and math.isinf(out[1][4])
