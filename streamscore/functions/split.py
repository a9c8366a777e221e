"""Reproducible train/test assignment by hashing a row key.

``randomSplit`` depends on partitioning; hashing the key does not, so a row
keeps its split however the table is stored or re-read, on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamscore.schema import SPLIT_SEED, TRAIN_PERCENT


def split_bucket(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """0..99: the first 8 hex digits of md5('<seed>:<key>') as an unsigned
    integer, modulo 100."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_training(key: Column | str, seed: int = SPLIT_SEED,
                train_percent: int = TRAIN_PERCENT) -> Column:
    """True for rows in the training split."""
    return split_bucket(key, seed) < train_percent


def split_name(key: Column | str, seed: int = SPLIT_SEED,
               train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test'."""
    return F.when(is_training(key, seed, train_percent), "train").otherwise("test")
