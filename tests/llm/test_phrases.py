"""Phrase mining against a brute-force version, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from streamscore.llm import phrases

ROWS = "doc_id long, text string, lang string, phrase string, block long"


def brute_force(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for start in range(len(words) - size + 1):
                    counts[lang, tuple(words[start:start + size])] += 1
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    covered = Counter()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for start in range(len(words) - size + 1):
                inner = lang, words[start:start + size]
                covered[inner] = max(covered[inner], a)
    found = []
    for (lang, words), a in frequent.items():
        if 100 * covered[lang, words] >= 80 * a:
            continue
        score, _, l, r = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]),
                              k, counts[lang, words[:k]], counts[lang, words[k:]])
                             for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    result = []
    for lang in totals:
        own = sorted(f for f in found if f[0] == lang)[:top]
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                   for rank, (_, score, a, p, l, r) in enumerate(own, 1)]
    return sorted(result)


def made_up_rows():
    rng = random.Random(4)
    words = "Salt salt\tsea gull Éclair tide\x85 \x00 rope of the long, quay. ! knot\n 漢 fog".split(" ")
    fixed = ["over the long quay wall", "salt and sea and salt", "A b A b A b"]
    rows = [(" ".join(rng.choice([*words, *fixed]) for _ in range(rng.randrange(30))),
             rng.choice(["en", "de", None, "und", "en"])) for _ in range(400)]
    return [*rows, *rows[:40], (None, "en"), ("", None), ("  \t ", "fr"), ("solo " * 4000, "en")]


@pytest.mark.parametrize("block_words", [500, 2_000_000])
def test_phrases_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 900)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, "own", 7) for i, (t, lang) in enumerate(rows)], ROWS)
    found = phrases.collocations(docs, least=6, top=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4, 6, 50)


def test_numbers_packed_by_byte_compress_and_come_back():
    ids = (7 << 32) + np.random.default_rng(1).integers(0, 60_000, 5000)
    values = ids.tobytes()
    packed = phrases.by_byte(values, 8)
    assert phrases.by_number(packed, 8) == values
    assert len(zlib.compress(packed, 1)) < 0.8 * len(zlib.compress(values, 1))
    assert phrases.by_number(phrases.by_byte(b"", 4), 4) == b""


def test_phrases_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], ROWS)).count() == 0


def test_phrases_of_all_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang").collect()
    found = phrases.document_phrases(spark, small)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, 4, 30, 2000)
