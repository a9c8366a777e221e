"""Removal of repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from streamscore.llm import repeats

LENGTH = 50


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for alphabet in (b"ab", b"abc\0\xff", bytes(range(256))):
        for _ in range(500):
            text = bytes(rng.choice(alphabet) for _ in range(rng.randrange(60)))
            assert repeats.suffix_array(text).tolist() == sorted(
                range(len(text)), key=lambda i: text[i:])


def by_brute_force(rows):
    """The expected result rows for (id, text), from sets of all windows."""
    def windows(text):
        data = (text or "").encode()
        return [data[at:at + LENGTH] for at in range(len(data) - LENGTH + 1)]

    for doc, text in rows:
        earlier = {w for other, t in rows if other is not None and (doc is None or other < doc)
                   for w in windows(t)}
        data = (text or "").encode()
        gone = [False] * len(data)
        for at, window in enumerate(windows(text)):
            if window in earlier:
                gone[at:at + LENGTH] = [True] * LENGTH
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone]))
        yield doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd", [1000, 1])
def test_removal_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 900)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 9000)
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcd é漢") for _ in range(rng.randrange(20, 200)))
                for _ in range(12)]
    texts = ["".join(rng.choice(passages)[rng.randrange(9):] if rng.random() < .7
                     else str(rng.random()) for _ in range(rng.randrange(6))) for _ in range(100)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "a" * 3000), (203, "a" * 2500 + "b"),
            (204, texts[3]), (5, texts[5]), (5, texts[9]), (None, texts[9]), (None, texts[8] + "x")]
    # Other columns have names that the operator uses inside.
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows],
                                 "doc_id long, text string, id long, digest string")
    found = repeats.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, found)) == Counter(by_brute_force(rows))


def test_empty_table(spark):
    assert repeats.without_repeats(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0
