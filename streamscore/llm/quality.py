"""Document quality by weak labels.

Overlapping heuristics about a text's words vote that it is prose or junk, or
abstain. Expectation-maximisation estimates how far each can be trusted (see
``label_model``), and the resulting labels train a linear scorer on hashed
word shapes, which then scores every document. No label is given by hand.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.llm.label_model import LabelModel
from streamscore.sources.tables import read_table

SAMPLE_ROWS = 10_000  # documents on which the label model and the scorer are fitted
BUCKETS = 256  # of hashed word shapes
REMEMBERED = 500_000  # words whose bucket a task remembers
RUNS = (re.compile(r"[^\W\d_]"), re.compile(r"\d+"), re.compile(r"(.)\1+"))


def shape(word: str) -> str:
    """A word's outline: 'a' and 'A' for letters, '0' for digits, other
    characters as they are, runs written once or, from two on, twice."""
    outline = RUNS[1].sub("0", RUNS[0].sub(lambda c: "A" if c[0].isupper() else "a", word))
    return RUNS[2].sub(lambda run: run[1] if run[1] in "aA" else run[1] * 2, outline)


class Buckets(dict):
    """Words to the buckets of their shapes."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[word] = zlib.crc32(shape(word).encode()) % (BUCKETS - 1)
        return bucket


def shape_shares(words: list[str], buckets: Buckets) -> np.ndarray:
    """The share of words per bucket; the last one counts repeated words."""
    found = np.bincount(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)),
                        minlength=BUCKETS)
    found[-1] = sum(map(str.__eq__, words, words[1:]))
    return (found / max(1, len(words))).astype(np.float32)


def votes(text: str) -> list[int]:
    """What each heuristic says: 1 junk, 0 prose, -1 nothing."""
    words = text.split()
    if not words:
        return [1] + [-1] * 8
    n = len(words)
    letters = sum(map(str.isalpha, text))
    capital = sum(map(str.isupper, text)) / max(1, letters)
    signs = sum(not c.isalnum() and not c.isspace() for c in text) / len(text)
    bare = sum(not any(map(str.isalnum, w)) for w in words) / n
    doubled = sum(len(w) > 2 and w[-1] == w[-2] and not w[-1].isalnum() for w in words) / n
    common = Counter(words).most_common(1)[0][1] / n
    again = sum(map(str.__eq__, words, words[1:])) / n
    faults = [capital >= 0.4, signs >= 0.15, bare >= 0.15, doubled >= 0.15,
              n >= 20 and common >= 0.3, again >= 0.15, len(set(words)) < 0.25 * n]
    plain = [capital < 0.2 and signs + bare + again < 0.12, bare + doubled + again < 0.05]
    return [1 if fault else -1 for fault in faults] + [0 if fine else -1 for fine in plain]


def fit_linear(features: np.ndarray, chance: np.ndarray, penalty: float = 1e-4,
               turns: int = 25) -> np.ndarray:
    """Weights, the intercept last, of the logistic model whose predictions
    are nearest to the given chances (Newton's method)."""
    rows = np.column_stack([features, np.ones(len(features), features.dtype)]).astype(np.float64)
    weights = np.zeros(rows.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - chance) / len(rows) + penalty * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows / len(rows)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_scorer(docs: DataFrame, text_col: str, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights per bucket, the intercept last, that score the chance of junk."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Buckets()
        for batch in slices(batches):
            yield pd.DataFrame({
                "votes": [votes(t) for t in batch["text"]],
                "shares": [shape_shares(t.split(), buckets).tobytes() for t in batch["text"]]})

    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    # A threshold on the text's hash draws the sample where the rows are. Copies
    # are drawn together, so each text counts once.
    share = min(1.0, sample_rows / max(1, docs.count()))
    drawn = texts.where((F.xxhash64("text") / float(1 << 63) + 1) / 2 <= share)
    found = drawn.distinct().mapInPandas(described, "votes array<int>, shares binary").limit(
        2 * sample_rows).toPandas()
    if not len(found):
        return np.zeros(BUCKETS + 1)
    said = np.array(found["votes"].tolist())
    start = 1 - 0.95 * 0.2 ** (said == 1).sum(axis=1)  # kinds of junk trip few voters each
    chance = LabelModel(said, start).chances(said)
    shares = np.frombuffer(b"".join(found["shares"]), np.float32).reshape(-1, BUCKETS)
    return fit_linear(shares, chance)


def with_quality(docs: DataFrame, text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``quality`` (double, 0 junk to 1 prose; replaced if
    present), by a scorer fitted to about ``sample_rows`` of them.

    Every text is scored whole. Null, empty and blank texts get 0."""
    weights = fit_scorer(docs, text_col, sample_rows)

    @F.pandas_udf("double")
    def quality(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = Buckets()
        for texts in parts:
            scores = []
            for text in texts:
                words = (text or "").split()
                odds = shape_shares(words, buckets) @ weights[:-1] + weights[-1]
                scores.append(1 / (1 + np.exp(np.clip(odds, -30, 30))) if words else 0.0)
            yield pd.Series(scores, dtype="float64")

    return docs.withColumn("quality", quality(docs[text_col]))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, and whether a corpus should keep it."""
    return with_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))
