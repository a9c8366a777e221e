"""Exact top-k search over sparse integer vectors.

Scores are inner products, accumulated term at a time: each candidate block
keeps a posting list per term, and a query's weight for the term is scattered
over the list into a dense array of scores. Every query meets every candidate
in exactly one cell of a grid of blocks; a cell returns its best k per query
and a ranking merges the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192  # rows per block, about
QUERIES_AT_ONCE = 64  # queries whose scores are accumulated together


def postings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, weight) of all terms, ordered by term."""
    row = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    term = np.concatenate([*rows["terms"], np.empty(0, np.int64)]).astype(np.int64)
    weight = np.concatenate([*rows["weights"], np.empty(0, np.int64)]).astype(np.int64)
    order = np.argsort(term, kind="stable")
    return term[order], row[order], weight[order]


def best_in_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of a block for each query of a block."""
    candidates = candidates.sort_values("id", ignore_index=True)
    ids = candidates["id"].to_numpy()
    terms, rows, weights = postings(candidates)
    starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else []
    lists = {terms[a]: (rows[a:b], weights[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])}
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries.iloc[start:start + QUERIES_AT_ONCE]
        asked, column, factor = postings(some)
        largest = (int(np.abs(factor).max(initial=0)) * int(np.abs(weights).max(initial=0))
                   * int(some["terms"].map(len).max()))
        kind = np.int32 if largest < 2 ** 31 else np.int64
        scores = np.zeros((len(ids), len(some)), kind)
        for term in np.unique(asked):
            if term not in lists:
                continue
            at, weight = lists[term]
            asking = slice(*np.searchsorted(asked, [term, term + 1]))
            wanted = np.zeros(len(some), kind)
            np.add.at(wanted, column[asking], factor[asking].astype(kind))
            if 2 * len(at) > len(ids):  # most rows have it: a full column
                full = np.zeros(len(ids), kind)
                np.add.at(full, at, weight.astype(kind))
                scores += full[:, None] * wanted
            else:
                np.add.at(scores, at, weight.astype(kind)[:, None] * wanted)
        for query, own in zip(some["id"], scores.T):
            others = np.flatnonzero(ids != query)
            own = own[others]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                near = np.flatnonzero(own >= least)
            else:
                near = np.arange(len(own))
            near = near[np.argsort(-own[near].astype(np.int64), kind="stable")][:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[near]],
                                       "score": own[near].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame(
        {"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score) of the ``k`` candidates with the
    highest inner product per query, ties to the smaller id.

    Both sides have (id long, terms array<int>, weights array<long>). A row
    without terms scores 0 with everything. A query never meets candidates with
    its own id. Rows with a null id, terms or weights are left out; a term
    given twice counts with the sum of its weights. Repeated rows are repeated
    candidates, but a query id is searched once, with its smallest row. Fewer than ``k`` candidates are all returned."""
    whole = "id is not null and terms is not null and weights is not null"
    queries, candidates = (side.select("id", "terms", "weights").where(whole)
                           for side in (queries, candidates))
    queries = queries.groupBy("id").agg(F.min(F.struct("terms", "weights")).alias("row")).select(
        "id", "row.*")
    rows = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    columns = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))

    def block(count: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    def every(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    asked = queries.select("*", block(rows, "row"), every(columns, "column"))
    offered = candidates.select("*", block(columns, "column"), every(rows, "row"))
    cells = asked.groupBy("row", "column").cogroup(offered.groupBy("row", "column")).applyInPandas(
        lambda q, c: best_in_cell(q, c, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return cells.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector, the 20 others with the highest inner product,
    components rounded down to 64ths. Incomplete vectors take no part."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x, i: F.struct(
        i.alias("term"), F.floor(x.cast("double") * 64).cast("long").alias("weight")))
    rows = (read_table(spark, folder, "embeddings").where(finite)
            .select(F.col("vec_id").alias("id"), F.filter(
                steps, lambda s: s["weight"] != 0).alias("steps"))
            .select("id", F.col("steps.term").alias("terms"), F.col("steps.weight").alias(
                "weights")))
    return top_scores(rows.where("id % 20 = 0"), rows, k=20)
