"""What operators share: bounded slices of the Arrow batches that Python stages
receive, names for columns of their own, and numbers packed for an exchange between
blocks of texts and buckets of keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have: longer than all it has."""
    return "_".join(["own", *df.columns])


def slices(batches: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``, so that what a stage makes
    of a frame stays small however many rows Spark sends at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each place differs from the one before it in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def packed(block: int, bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row (bucket, block, ...) per bucket, with its values of each column as bytes.
    The columns are sorted by bucket."""
    cuts = np.flatnonzero(changes(bucket))
    return pd.DataFrame({"bucket": bucket[cuts].astype(np.int64), "block": block} | {
        name: [part.tobytes() for part in np.split(values, cuts[1:])][:len(cuts)]
        for name, values in columns.items()})


def unpacked(values: Iterable[bytes], kind: str) -> np.ndarray:
    """The numbers of several packed values, one after another."""
    return np.frombuffer(b"".join(values), kind)
