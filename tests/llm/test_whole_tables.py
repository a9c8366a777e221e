"""What the jobs over whole tables return, against independent plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from streamscore.llm import (
    line_templates, mixing, pieces, quality, simhash, top_scores, toxicity, warc)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory):
    """The small tables with made-up odd rows added."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    text = docs.where("text is not null").orderBy("doc_id").first()["text"]
    odd = [(90_000, None, None, None, None), (90_001, "", "en", "a", 0), (90_002, text, "en", "b", 1),
           (90_003, text + " end", "en", "b", 1), (90_004, "A b", "de", "a", 3),
           (90_005, "long " * 30_000, "en", None, 150_000)]
    docs.union(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{path}/documents.parquet")
    vectors = spark.read.parquet(f"{small}/embeddings.parquet")
    size = len(vectors.first()["embedding"])
    odd = [(90_000, None, 0), (90_020, [0.5] * size, 0), (90_040, [0.5] * size, None),
           (90_060, [None] * size, 0), (90_100, [math.nan] * size, 0), (90_200, [-0.25] * size, 1)]
    vectors.union(spark.createDataFrame(odd, vectors.schema)).write.parquet(
        f"{path}/embeddings.parquet")
    pages = spark.read.parquet(f"{small}/pages.parquet")
    odd = [(90_000, None, None), (90_001, "http://a", ""), (90_002, None, "é" * 500),
           (90_003, "http://b", "é" * 500), (90_004, "http://b", "x" * 999),
           (90_005, "http://b", "x" * 999), (90_006, None, "é" * 500)]
    pages.union(spark.createDataFrame(odd, pages.schema)).write.parquet(f"{path}/pages.parquet")
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(
        f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, folder):
    """Those whose components are all finite."""
    return {r["vec_id"]: r["embedding"] for r in spark.read.parquet(
        f"{folder}/embeddings.parquet").collect() if r["embedding"] and all(
            x is not None and math.isfinite(x) for x in r["embedding"])}


def test_highest_inner_products(spark, folder, vectors):
    steps = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for query in (i for i in steps if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], v)), i)
                        for i, v in steps.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    found = top_scores.similar_vectors(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_encoded_documents_equal_the_library(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = []
    for doc, text in texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc, len(ids), hashlib.sha256(packed).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    found = pieces.encoded_documents(spark, folder).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_archived_pages(spark, folder):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(
        f"{folder}/pages.parquet").collect()}
    holder = {}
    for page, payload in sorted(payloads.items()):
        holder[payload] = page
    expected = []
    for page, payload in payloads.items():
        revisit = len(payload) >= 1000 and holder[payload] != page
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if revisit else "response", holder[payload] if revisit else None))
    found = warc.archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(row[3] == "revisit" for row in expected) >= 2


def test_similar_documents(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64)
                          if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    found = simhash.similar_documents(spark, folder).select("doc_id", "fingerprint", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted(
        (doc, f"{value:016x}", group[doc]) for doc, value in prints.items())


def test_mixed_documents(spark, folder, texts):
    source_of = {r["doc_id"]: r["source"] for r in spark.read.parquet(
        f"{folder}/documents.parquet").collect()}
    size = {doc: len(WORDS.findall(text)) for doc, text in texts.items()}
    sums = defaultdict(int)
    for doc, source in source_of.items():
        sums[source] += size[doc]
    found = mixing.mixed_documents(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in found} == size and len(found) == len(size)
    assert all(r["source_size"] == sums[source_of[r["doc_id"]]] for r in found)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
    target = {source_of[r["doc_id"]]: r["target"] for r in found}
    assert abs(sum(target.values()) - 1.5 * sum(sums.values())) < 1e-3
    order = sorted(sums, key=lambda s: (s is None, s or ""))
    units = {s: target[s] / (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    shared = [units[s] for s in order if target[s] < 2 * sums[s] - 1e-6]
    assert shared and max(shared) - min(shared) < 1e-6 * max(shared)
    assert all(units[s] <= shared[0] * (1 + 1e-9) for s in order)


def test_toxic_documents_state_what_was_held_out(spark, folder, texts):
    found = {r["doc_id"]: r for r in toxicity.toxic_documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)


def test_scored_and_cleaned_documents_are_all_there(spark, folder, texts):
    scored = {r["doc_id"]: r for r in quality.scored_documents(spark, folder).collect()}
    assert scored.keys() == texts.keys()
    assert all(r["keep"] == (r["quality"] >= 0.5) for r in scored.values())
    assert not scored[90_000]["keep"] and not scored[90_001]["keep"]
    cleaned = line_templates.documents_without_recurring_lines(spark, folder).collect()
    assert {r["doc_id"] for r in cleaned} == texts.keys()
    assert all(r["text"] == texts[r["doc_id"]] for r in cleaned
               if not r["lines_dropped"] and r["text"] is not None)


def test_pipeline_returns_encoded_texts_and_takes_an_empty_table(spark, folder, texts, tmp_path):
    found = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in found.select("doc_id").collect()} < texts.keys()
    assert found.where(F.length("ids") >= 12).count() == found.count() > 0
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
