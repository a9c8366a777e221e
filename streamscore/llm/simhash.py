"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set when most of its word shingles hash to
a value with that bit set, so similar texts have fingerprints at a small
Hamming distance. Fingerprints within that distance are found exactly with
vantage-point trees: points are parted by their distance to a vantage point,
and the triangle inequality tells which points near a boundary can have a
partner on the other side. The top of the tree, learned from a bounded sample,
deals fingerprints into shards; a fingerprint near a boundary also visits the
shards behind it. Each shard continues the tree on its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.llm.components import components
from streamscore.session import shared_folder
from streamscore.sources.tables import read_table

SEED = 42
SHARD_ROWS = 32_768  # distinct fingerprints a shard holds, about
SAMPLE_ROWS = 16_384  # fingerprints from which the dealing tree is learned
LEAF_ROWS = 128  # points compared directly
PAIRS_AT_ONCE = 1_000_000
SHINGLES_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the whole text's lower-cased word shingles, repeats
    included: A-Z are lowered, words end at white space of ASCII, and a text
    with fewer words than a shingle counts as one shingle. No word gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(size))))
    counts = np.zeros(64, np.int64)
    for some in batched(shingles, SHINGLES_AT_ONCE):
        hashes = b"".join(map(xxhash.xxh64_digest, some, repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(words) - size + 1).tobytes())


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint bigint) per row of ``docs``; null text has no words."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(hashed, f"id {kind}, fingerprint bigint")


def split_point(points: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and the median distance of the others to it."""
    vantage = points[0]
    return vantage, int(np.median(np.bitwise_count(points ^ vantage)))


def dealing_tree(points: np.ndarray, depth: int) -> list | None:
    """Nested [vantage, radius, inner, outer] of the given depth."""
    if depth == 0 or len(points) < 2:
        return None
    vantage, radius = split_point(points)
    inner = np.bitwise_count(points ^ vantage) <= radius
    return [vantage, radius, dealing_tree(points[inner], depth - 1),
            dealing_tree(points[~inner], depth - 1)]


def deal(tree: list | None, homes: np.ndarray, guests: np.ndarray, bits: int,
         name: str = "") -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(shard, homes, guests) for each leaf that points reach. Every point has
    one home. For a pair within ``bits`` that a boundary parts, the inner point
    is a guest where the outer one lives; guests go wherever a home may be
    within reach."""
    if not len(homes) and not len(guests):
        return
    if tree is None:
        yield name, homes, guests
        return
    vantage, radius, inner, outer = tree
    far, guests_far = np.bitwise_count(homes ^ vantage), np.bitwise_count(guests ^ vantage)
    over = homes[(far <= radius) & (far > radius - bits)]
    yield from deal(inner, homes[far <= radius], guests[guests_far <= radius + bits], bits,
                    name + "0")
    yield from deal(outer, homes[far > radius],
                    np.concatenate([guests[guests_far > radius - bits], over]), bits, name + "1")


class Groups:
    """Groups of linked positions, each named by its smallest position."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.pairs = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            self.waiting.append((left, right))
            self.pairs += len(left)
            if self.pairs >= PAIRS_AT_ONCE:
                self.settle()

    def settle(self) -> np.ndarray:
        if self.waiting:
            left, right = (np.concatenate(side) for side in zip(*self.waiting))
            self.waiting, self.pairs = [], 0
            while True:
                a, b = self.root[left], self.root[right]
                if not (apart := a != b).any():
                    break
                left, right, a, b = left[apart], right[apart], a[apart], b[apart]
                np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
                while (self.root != (up := self.root[self.root])).any():
                    self.root = up
        return self.root


def search(points: np.ndarray, homes: np.ndarray, guests: np.ndarray, bits: int,
           groups: Groups) -> None:
    """Link all pairs of positions within ``bits`` of which one is in
    ``homes`` and the other in ``homes`` or ``guests``."""
    vantage, radius = split_point(points[homes]) if len(homes) else (0, 0)
    far = np.bitwise_count(points[homes] ^ vantage)
    if len(homes) <= LEAF_ROWS or (far <= radius).all():
        for start in range(0, len(homes), LEAF_ROWS):
            some = homes[start:start + LEAF_ROWS]
            others = np.concatenate([homes[start:], guests])
            for at in range(0, len(others), 8192):
                part = others[at:at + 8192]
                near = np.bitwise_count(points[some][:, None] ^ points[part]) <= bits
                left, right = np.nonzero(near)
                groups.link(some[left], part[right])
        return
    guests_far = np.bitwise_count(points[guests] ^ vantage)
    over = homes[(far <= radius) & (far > radius - bits)]
    search(points, homes[far <= radius], guests[guests_far <= radius + bits], bits, groups)
    search(points, homes[far > radius],
           np.concatenate([guests[guests_far > radius - bits], over]), bits, groups)


def linked_fingerprints(distinct: DataFrame, bits: int) -> DataFrame:
    """(node, other): links that connect exactly those of the ``distinct``
    fingerprints that chains of steps of at most ``bits`` differing bits
    connect. A shard returns one link per grouped fingerprint, not all pairs."""
    count = distinct.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / SHARD_ROWS)))
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS)
    tree = dealing_tree(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64),
                        depth) if depth else None

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, homes, guests in deal(tree, points, points[:0], bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": np.concatenate(
                    [homes, guests]).view(np.int64), "home": np.arange(
                        len(homes) + len(guests)) < len(homes)})

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fingerprint")
        points = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        home = shard["home"].to_numpy(bool)
        groups = Groups(len(points))
        search(points, np.nonzero(home)[0], np.nonzero(~home)[0], bits, groups)
        root = groups.settle()
        tied = root != np.arange(len(root))
        return pd.DataFrame({"node": points[tied].view(np.int64),
                             "other": points[root[tied]].view(np.int64)})

    return (distinct.mapInPandas(dealt, "shard string, fingerprint bigint, home boolean")
            .groupBy("shard").applyInPandas(linked, "node bigint, other bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, bits: int = 3) -> DataFrame:
    """(id, fingerprint bigint, component_id) per row: documents whose
    fingerprints chains of at most ``bits`` differing bits connect share a
    component, named by its smallest id.

    Null and empty texts have fingerprint 0 and are linked like others. Rows
    with a null id take part; a component of such rows only has a null name.
    Repeated rows come back as often as given. No other column is read."""
    shared_folder(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle).checkpoint(eager=True)
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint(eager=True)
    links = components(linked_fingerprints(firsts.select("fingerprint"), bits))
    rooted = (firsts.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the
    smallest id; of rows with equal ids one stays. Rows without an id stay."""
    kept = (near_duplicates(docs, id_col, text_col, shingle, bits)
            .where(F.col(id_col) == F.col("component_id")).select(id_col).distinct())
    named = docs.where(docs[id_col].isNotNull())
    return (named.join(kept, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(docs[id_col].isNull())))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint of 3-word shingles in hexadecimal digits and
    its near-duplicate group at up to 3 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
