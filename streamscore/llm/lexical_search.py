"""Exact ranked search of texts by their words, with ball trees.

A document is a sparse vector with a weight for each of its terms that a query
asks for, and its score is the inner product with the query's 0/1 vector. Each
task puts its documents into ball trees. No document of a ball scores more than
the query's product with the centre plus the radius times the query's length,
so the subtrees of a query are searched best bound first, until none can reach
its best documents. Bounds are rounded up; scores are sums of integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

TOP = 10  # documents per query
QUERY_BLOCK = 256  # queries that the documents are searched for at once, about
TREE_CELLS, TREE_ROWS, LEAF_ROWS = 4_000_000, 4096, 64  # weights and documents of a tree, and of a leaf
SLACK = 1e-9  # relative, far above the rounding errors of a bound

# Bytes of a text: A-Z in lower case, other ASCII characters but digits and small
# letters as spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
             for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def weight(holders: int, documents: int) -> int:
    """A term's weight, by the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def matched_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) per text with any term: n of them, and which
    of ``places`` it holds how often."""
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for number, text in zip(batch["doc_id"], batch["text"]):
                if words := terms(text):
                    held = Counter(words)
                    known = held.keys() & places.keys()
                    rows.append((number, len(words), [places[w] for w in known],
                                 [held[w] for w in known]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.mapInPandas(match, "doc_id long, n long, terms array<int>, counts array<long>")


class BallTree:
    """A tree of balls around the rows of a matrix."""

    def __init__(self, rows: np.ndarray):
        self.centres, self.radii, self.children, self.members = [], [], [], []
        # Splits only need to be good, so they are found in single precision.
        self.rows, self.rough = rows, rows.astype(np.float32)
        self.grow(np.arange(len(rows)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def grow(self, members: np.ndarray) -> int:
        node = len(self.radii)
        held = self.rows[members]
        centre = held.mean(axis=0)
        distances = np.sqrt(np.square(held - centre).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(distances.max())
        self.members.append(members)
        self.children.append(())
        if len(members) > LEAF_ROWS:
            rough = self.rough[members]
            one = rough[distances.argmax()]
            other = rough[np.square(rough - one).sum(axis=1).argmax()]
            order = np.argsort(rough @ (other - one), kind="stable")
            half = len(order) // 2
            self.children[node] = (self.grow(members[order[:half]]), self.grow(members[order[half:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """What no row of a node can exceed, per query and node."""
        lengths = np.sqrt(queries.sum(axis=1))
        best = queries @ self.centres.T + lengths[:, None] * self.radii
        return best * (1 + SLACK) + 1


def search_tree(tree: BallTree, scores: np.ndarray, ids: np.ndarray, bounds: np.ndarray,
                asked: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The ``k`` first (-score, id) of ``best`` and the tree's documents, for a
    query of the columns ``asked``. Scores of 0 don't count."""
    queue = [(-bounds[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < (-best[k - 1][0] if len(best) >= k else 1):
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (max(bound, -bounds[child]), child))
            continue
        members = tree.members[node]
        found = scores[members[:, None], asked].sum(axis=1)
        near = np.flatnonzero(found >= (-best[k - 1][0] if len(best) >= k else 1))
        if len(near):
            best = heapq.nsmallest(k, [*best, *zip((-found[near]).tolist(), ids[members[near]].tolist())])
    return best


def best_documents(rows: DataFrame, queries: list[tuple[object, list[int]]], weights: np.ndarray,
                   documents: int, words: int, k: int, id_type: str) -> DataFrame:
    """(item_id, doc_id, score) of each task's ``k`` best documents per query."""
    asked = [np.array(terms, np.int64) for _, terms in queries]
    matrix = np.zeros((len(queries), len(weights)))
    for row, columns in zip(matrix, asked):
        row[columns] = 1
    size = max(1, min(TREE_ROWS, TREE_CELLS // max(1, len(weights))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in queries]
        for batch in slices(batches, size):
            row = np.repeat(np.arange(len(batch)), batch["terms"].map(len))
            column, count = (np.concatenate([*batch[name], np.empty(0, np.int64)]).astype(np.int64)
                             for name in ("terms", "counts"))
            m = 100 - 90 + 90 * batch["n"].to_numpy() * documents // words
            scores = np.zeros((len(batch), len(weights)), np.int64)
            scores[row, column] = weights[column] * (
                1_000_000_000 * count // (1000 * count + 8 * m[row]))
            tree, ids = BallTree(scores), batch["doc_id"].to_numpy()
            for i, bounds in enumerate(tree.bounds(matrix)):
                best[i] = search_tree(tree, scores, ids, bounds, asked[i], best[i], k)
        yield pd.DataFrame([(query[0], number, -score) for query, found in zip(queries, best)
                            for score, number in found], columns=["item_id", "doc_id", "score"])

    return rows.mapInPandas(search, f"item_id {id_type}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """(item_id, rank from 1, doc_id, score) of the ``k`` documents (doc_id, text)
    that score highest for each item (item_id, text), ties to the smaller id.

    Terms are stretches of digits, letters and non-ASCII characters, A-Z in lower
    case. Documents that hold none of an item's terms don't appear. A repeated
    item id is one item with the terms of all its texts; repeated documents
    appear each. Rows with a null id are left out, null texts have no terms. The
    documents are read once per QUERY_BLOCK items."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).where(
        "doc_id is not null")
    items = items.select(items["item_id"].alias("item_id"), items["text"].alias("text")).where(
        "item_id is not null")
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = max(1, math.ceil(items.select("item_id").distinct().count() / QUERY_BLOCK))
    found = []
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        asked = {}
        for item in texts:
            asked.setdefault(item["item_id"], set()).update(terms(item["text"]))
        places = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        rows = write_side_table(matched_terms(docs, places), f"{folder}/{block}")
        documents, words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row per term that an item of the block asks for.
        holders = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([weight(holders.get(i, 0), documents) for i in range(len(places))], np.int64)
        queries = [(item, [places[t] for t in asked[item]]) for item in asked]
        found.append(best_documents(rows.where(F.size("terms") > 0), queries, weights, documents,
                                    words, k, id_type))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come nearest to each benchmark item by their words."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
