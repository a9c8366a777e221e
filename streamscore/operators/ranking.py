"""Exact global ranking with a cap, without funnelling rows into one task.

``orderBy(...).limit(k)`` merges every task's best k rows in a single task,
which grows with the number of partitions. Here the rows are range-partitioned
and sorted in parallel, the sorted table is checkpointed (which fixes the
partition boundaries and cuts the lineage), and only one small row per
partition (its size and first row id) reaches the driver. Each row's global
rank is then its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.session import shared_folder


def rank_with_limit(df: DataFrame, order: list[Column], limit: int, rank_col: str) -> DataFrame:
    """Rows whose 0-based rank under ``order`` is below ``limit``, with that
    rank (bigint) in ``rank_col``. ``order`` must be a total order (ties broken by a
    unique column) for the ranks to be unique."""
    spark = df.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = sorted((r["_part"], r["n"], r["first"]) for r in ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect())
    offsets, start = {}, 0
    for part, n, first in stats:
        if start >= limit:
            break
        offsets[part] = start - first
        start += n
    if not offsets:
        return ranged.where(F.lit(False)).withColumn(rank_col, F.lit(0).cast("int")).drop(
            "_part", "_row")
    shift = F.create_map(*[x for part, off in offsets.items() for x in (F.lit(part), F.lit(off))])
    rank = (shift[F.col("_part")] + F.col("_row")).cast("bigint")
    return (ranged.where(F.col("_part").isin(list(offsets)))
            .withColumn(rank_col, rank).where(F.col(rank_col) < limit)
            .drop("_part", "_row"))
