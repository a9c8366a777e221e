"""Profiling a loaded table: null counts, distinct values, column statistics,
quantiles, label checks and a repeatable preview.

Each profile is one aggregation over the table (all columns at once) and is
unpivoted afterwards, so it costs one scan however many columns it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: per column the number of nulls (NaN and zero are not null;
    0 on an empty table)."""
    columns = columns or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def _present(c: str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: present, nulls, nans, zeros, min, max, mean and
    sample stddev over the values that are neither null nor NaN."""
    aggs = []
    for i, c in enumerate(columns):
        v = _present(c)
        aggs += [
            F.count(v).alias(f"present_{i}"),
            F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"),
            F.count_if(F.isnan(F.col(c))).alias(f"nans_{i}"),
            F.count_if(F.col(c) == 0).alias(f"zeros_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"stddev_{i}"),
        ]
    wide = df.agg(*aggs)
    fields = ("present", "nulls", "nans", "zeros", "min", "max", "mean", "stddev")
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def numeric_quantiles(df: DataFrame, columns: list[str], probabilities=(0.25, 0.5, 0.75),
                      accuracy: int = 10_000) -> DataFrame:
    """Per column: the exact count of present values and approximate
    quantiles (rank error at most 1/accuracy of the count), all columns in
    one pass with bounded memory per task."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(_present(c)).alias(f"values_{i}"),
                 F.percentile_approx(_present(c), list(probabilities), accuracy).alias(f"q_{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"values_{i}").alias("values"),
                 *[F.col(f"q_{i}").getItem(j).alias(f"q{int(round(p * 100))}")
                   for j, p in enumerate(probabilities)])
        for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def distinct_values(df: DataFrame, columns: list[str], value_type: str = "double") -> DataFrame:
    """(column_name, value): the distinct values of each column, null and NaN
    each counted as one value; one scan for all columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).distinct()


def label_check(df: DataFrame, label: str, valid_values: list) -> DataFrame:
    """Rows per label value (null and NaN each one group) and whether a
    binary classifier may train on it."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    valid = F.coalesce(F.col(label).isin(valid_values), F.lit(False))
    return counts.select(label, "row_count", valid.alias("valid"))


def preview(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """The n rows with the smallest ``order_by``: a repeatable sample, planned
    as a distributed top-n."""
    return df.orderBy(F.asc(order_by)).limit(n)


def stage_counts(df: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """(stage, row_count) for several row conditions in one aggregation."""
    wide = df.agg(*[F.count_if(cond).alias(f"s{i}") for i, cond in enumerate(stages.values())])
    rows = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(f"s{i}").alias("row_count"))
                     for i, name in enumerate(stages)])
    return wide.select(F.inline(rows))
