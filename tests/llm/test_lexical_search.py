"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from streamscore.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(docs, items, k):
    def split(text):
        return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    docs = [(number, Counter(split(text))) for number, text in docs if number is not None]
    docs = [(number, held) for number, held in docs if held]
    total = sum(sum(held.values()) for _, held in docs)
    holders = Counter(term for _, held in docs for term in held)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(split(text))
    found = []
    for item, words in asked.items():
        scores = []
        for number, held in docs:
            m = 100 - 90 + (90 * sum(held.values()) * len(docs)) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m)) for t in words if held[t])
            scores.append((-score, number))
        found += [(item, rank, number, -score) for rank, (score, number) in enumerate(
            sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found)


def made_up(seed, rows, longest):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ["Reef", "dune", "ÉCL", "x-7", "漢", "of"] for b in range(12)] + ["of"] * 9
    return [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(longest)))) for i in range(rows)]


@pytest.mark.parametrize("query_block, leaf_rows", [(7, 4), (256, 64)])
def test_search_equals_brute_force(spark, monkeypatch, query_block, leaf_rows):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", leaf_rows)
    docs = made_up(1, 300, 60)
    docs += [(1000 + i, docs[5][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "?!"), (
        None, "reef1"), (2003, "reef1 " * 3000), (7, docs[7][1])]
    items = made_up(2, 25, 12) + [(3, "dune4 dune4"), (50, None), (51, "absent"), (None, "reef1")]
    found = lexical_search.ranked_search(
        spark.createDataFrame([(i, t, 1, "own") for i, t in docs], "doc_id long, text string, n int, terms string"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 10)


def test_search_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "reef")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0


def test_search_of_all_documents(spark, small):
    rows = [spark.read.parquet(f"{small}/{name}.parquet").select(key, "text").collect()
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    found = lexical_search.documents_like_benchmark(spark, small)
    assert sorted(map(tuple, found.collect())) == brute_force(*rows, 10)
