"""Parquet tables stored one per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Write a side table (quarantine, skipped rows) and return it read back,
    so callers see exactly what was stored and the lineage ends there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
