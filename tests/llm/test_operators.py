"""The training-data operators against brute force and exact round trips, on
small made-up rows with nulls, empty and long texts, repeats and ties."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from streamscore.llm import mixing, simhash, top_scores, warc
from streamscore.llm.components import components
from streamscore.llm.label_model import LabelModel
from streamscore.llm.line_templates import line_places, without_recurring_lines
from streamscore.llm.pieces import PieceCodec, encode_texts
from streamscore.llm.quality import with_quality
from streamscore.llm.toxicity import with_toxicity
from streamscore.session import run_folder

DOCS = "doc_id long, text string, source string, mix string, _drop string"


def docs(spark, texts, source="s"):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, source, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha bravo candle dune ember fjord grove harbour".split())
                    + rng.choice(["", "s", "ed"]) for _ in range(words))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_equals_the_library(model_file):
    with open(model_file, "rb") as file:
        model = file.read()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["", " ", "  a", "a  ", "\n\n", "▁", "x" * 5000, " " * 900 + "the", "\0", "é́"]
    texts += ["".join(rng.choice("  ▁\n\tabcdeth.-=*é漢ÿ🙂#") for _ in range(rng.randrange(40)))
              for _ in range(3000)]
    for text in texts:
        ids = library.encode(text)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == [1, *ids, 2], repr(text)
        assert codec.decode(codec.encode(text)) == library.decode(ids)


def test_encoding_keeps_every_row(spark, model_file):
    rows = docs(spark, [None, "", "a b", "a b"])
    found = encode_texts(rows, model_file).orderBy("doc_id").collect()
    assert [r["decoded"] for r in found] == ["", "", "a b", "a b"]
    assert encode_texts(rows.limit(0), model_file).count() == 0


def test_components_of_chains_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components(spark.createDataFrame(links + [(None, 3)], "node long, other long"))
    assert dict(map(tuple, found.collect())) == {
        **{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}


def test_components_make_their_links_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(link):
        made.add(1)
        return link

    links = spark.sparkContext.parallelize([(i, i + 1) for i in range(30)]).map(counted)
    assert components(spark.createDataFrame(links, "node long, other long")).count() == 30
    assert made.value == 30


@pytest.mark.parametrize("shingle", [1, 3])
def test_fingerprint_takes_the_majority_of_each_bit(shingle):
    rng = random.Random(2)
    texts = ["one", "One\ttwo", "a b c", "a\x0bB\x0cc\x85 É é\x00 d", "w " * 255, "w " * 256,
             " ".join(rng.choice("abcdefg") for _ in range(9000))]
    for text in texts:
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                  for i in range(max(1, len(words) - shingle + 1))]
        expected = sum(1 << bit for bit in range(64)
                       if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, shingle) == expected
    assert simhash.fingerprint(None, shingle) == simhash.fingerprint(" \n", shingle) == 0


def test_fingerprint_of_a_long_text_holds_few_shingles():
    text = " ".join(f"word{i % 999}" for i in range(200_000))
    tracemalloc.start()
    simhash.fingerprint(text, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 200_000


@pytest.mark.parametrize("shard_rows", [20, 32_768])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(simhash, "LEAF_ROWS", 8)
    texts = [prose(i % 60, 200) + (f" end{i}" if i % 3 else "") for i in range(180)]
    texts += [None, "", "one", "one", "One two", "a b c"]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        after = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
                 for a in prints]
        if after == group:
            break
        group = after
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.without_near_duplicates(docs(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs(spark, texts).columns


def test_near_duplicates_of_no_rows(spark):
    assert simhash.near_duplicates(docs(spark, ["a"]).limit(0)).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    def targets(sizes):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        return {r["source"]: r["target"] for r in mixing.targets(rows).collect()}

    found = targets({"a": 100, "b": 1000, None: 1000})
    assert found["a"] == 200 and abs(sum(found.values()) - 3150) < 1e-6
    assert abs(found[None] / found["b"] - 2) < 1e-9
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}


def test_mix_comes_near_its_targets_and_repeats_exactly(spark):
    rows = docs(spark, [prose(i, 20 + i % 50) for i in range(300)], "a").union(
        docs(spark, [prose(i, 30) for i in range(500)], None).withColumn(
            "doc_id", F.col("doc_id") + 1000)).union(docs(spark, [None, ""], "empty"))
    plan = mixing.with_copies(rows)
    sums = plan.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("mix.size")).alias("taken"),
                                      F.first("mix.target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.03 * r["target"] for r in sums)
    copies = Counter({r["doc_id"]: r["n"] for r in plan.where("source = 'a'").select(
        "doc_id", F.col("mix.copies").alias("n")).collect()})
    mix = mixing.mixed(rows).where("source = 'a'")
    assert Counter(r["doc_id"] for r in mix.collect()) == +copies
    assert mix.columns == rows.columns and {r["mix"] for r in mix.collect()} == {"own"}
    assert mixing.with_copies(rows.limit(0)).count() == 0


def test_mixed_documents_count_words_once(spark, tmp_path):
    rows = [(1, "a b\tc", "x"), (1, "a b\tc", "x"), (2, None, "x"), (None, " d ", None), (3, "", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = mixing.mixed_documents(spark, str(tmp_path))
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert Counter((r["doc_id"], r["size"], r["source_size"]) for r in found.collect()) == Counter(
        [(1, 3, 6), (1, 3, 6), (2, 0, 6), (None, 1, 1), (3, 0, 0)])


def test_recurring_templates_keep_their_first_line(spark):
    own = [prose(i, 12) + f" {chr(97 + i)}" for i in range(12)]
    texts = [f"{line}\nPage 1{i} of the weekly harbour news letter" for i, line in enumerate(own)]
    found = without_recurring_lines(docs(spark, [*texts, None, "", "\n"])).orderBy(
        "doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], *own[1:], None, "", "\n"]
    assert [r["lines_dropped"] for r in found] == [0] + [1] * 11 + [0] * 3
    assert without_recurring_lines(docs(spark, ["a"]).limit(0)).count() == 0


def test_texts_are_not_shuffled_to_drop_lines(spark):
    texts = [f"{prose(i, 12)}\nSubscribe to our letter" for i in range(12)]
    found = without_recurring_lines(docs(spark, texts))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # of the positions to drop
    assert sum(r["lines_dropped"] for r in found.collect()) == 11


def test_lines_are_counted_by_their_place_alone(spark):
    text = f"a b\n \n{prose(1, 55)}"
    places = line_places(spark.createDataFrame([(7, text), (8, None)], "row long, text string"))
    assert set(places.columns) == {"row", "pos", "leaf", "copy"}  # what each line shuffles
    assert sorted((r["row"], r["pos"], r["copy"]) for r in places.collect()) == [
        (7, 0, False), (7, 2, False), (7, 2, True)]


def test_a_leaf_has_several_templates(spark):
    names = "ada bo cy dee eli fay gus hal ivy jo kit lou mo ned oz pat quin ray sue ty".split()
    letters = [f"Subscribe to our weekly harbour letter written by {name} today" for name in names]
    other = "Subscribe to our channel if grove and dune please you"
    texts = [f"{prose(i, 12)}\n{line}" for i, line in enumerate([*letters, other, other])]
    found = without_recurring_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["lines_dropped"] for r in found] == [0] + [1] * 19 + [0] * 2


def test_rows_of_figures_go_only_as_exact_copies(spark):
    texts = [f"{prose(i, 12)}\n{i}.5 {i * 7} {i + 40}\n1 2 3 4" for i in range(12)]
    found = without_recurring_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0]] + [t[:-8] for t in texts[1:]]


def test_a_long_line_recurs_from_two_texts_on(spark):
    passage, short = prose(99, 55), prose(98, 40)
    texts = [f"{prose(i, 30)}\n{passage}\n{short}" for i in range(3)]
    found = without_recurring_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0]] + [
        f"{prose(i, 30)}\n{short}" for i in (1, 2)]


def test_label_model_finds_the_better_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = np.column_stack([np.where(rng.random(4000) < right, truth, ~truth)
                             for right in (0.95, 0.9, 0.85, 0.6)]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = -1
    model = LabelModel(votes, (votes == 1).mean(axis=1))
    assert model.accuracy.argmin() == 3
    assert ((model.chances(votes) > 0.5) == truth).mean() > 0.9


def test_quality_tells_junk_from_prose(spark):
    junk = [" ".join(w.upper() + "!!" for w in prose(i).split()) for i in range(30)]
    found = with_quality(docs(spark, [prose(i) + "." for i in range(90)] + junk + [None, " "]))
    scores = [r["quality"] for r in found.orderBy("doc_id").collect()]
    assert min(scores[:90]) > 0.5 > max(scores[90:])
    assert with_quality(docs(spark, ["a"]).limit(0)).count() == 0


def test_toxicity_on_texts_not_learned_from(spark):
    texts = [prose(i) + (" you grumblewort" if i % 5 == 0 else "") for i in range(400)]
    labelled = pd.DataFrame({"id": range(300), "text": texts[:300],
                             "label": [int(i % 5 == 0) for i in range(300)]})
    rows = docs(spark, [*texts[300:], None])
    found = with_toxicity(rows, spark.createDataFrame(labelled)).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in found] == [i % 5 == 0 for i in range(100)] + [False]
    nothing = spark.createDataFrame([], "id long, text string, label int")
    assert all(r["toxicity"] < 1e-9 for r in with_toxicity(rows, nothing).collect())


def test_pages_come_back_whole(spark):
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # made to look like a record
    html = [None, "", "short", "short", "x" * 2000, "x" * 2000, mark * 50, "é" * 90_000, "y\r\n" * 400]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://h/ {i}", h)
                                   for i, h in enumerate(html)], "page_id long, url string, html string")
    path = run_folder(spark, "archives")
    warc.write_archives(pages.repartition(2), path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(html) and found[4]["refers_to"] == 5 and found[4]["payload"] is None
    assert all(bytes(found[i]["payload"]).decode() == (h or "") for i, h in enumerate(html) if i != 4)


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(0)
    table = rng.integers(-2, 3, (150, 6)) * (rng.random((150, 6)) < 0.6)
    rows = [(i, np.flatnonzero(v).tolist(), v[v != 0].tolist()) for i, v in enumerate(table)]
    rows = spark.createDataFrame([*rows, (999, None, None)],
                                 "id long, terms array<int>, weights array<long>")
    found = top_scores.top_scores(rows.where("id % 5 = 0"), rows, 9).orderBy("query_id", "rank")
    want = [(q, n, i, s) for q in range(0, 150, 5) for n, (s, i) in enumerate(sorted(
        ((int(table[q] @ table[i]), i) for i in range(150) if i != q),
        key=lambda x: (-x[0], x[1]))[:9], 1)]
    assert [tuple(r) for r in found.collect()] == want
    assert top_scores.top_scores(rows.limit(0), rows.limit(0), 3).count() == 0


def test_a_repeated_page_in_segments_is_one_page(spark, tmp_path):
    page = (5, None, "<p>" + "long page " * 20_000)  # made-up pages
    rows = [page, page, (4, "http://a", page[2]), (5, None, "other " * 20_000), (6, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"])
                   for r in warc.archived_pages(spark, str(tmp_path)).collect())
    assert found == [(4, 200_003, "revisit", 5), (5, 120_000, "response", None),
                     (5, 200_003, "response", None), (6, 0, "response", None)]


def test_a_repeated_query_is_searched_once(spark):
    rows = spark.createDataFrame([(i, [1, 2], [i, 1]) for i in [1, 2, 3, 4, 5, 5]],
                                 "id long, terms array<int>, weights array<long>")
    found = top_scores.top_scores(rows.where("id = 5"), rows, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 4, 21), (2, 3, 16), (3, 2, 11)]


def test_one_suspicious_word_does_not_make_a_text_toxic(spark):
    rude = [f"grumbl{end}" for end in ("ick", "oft", "arn", "usk", "eep", "ald")]  # made-up words
    rng = random.Random(3)
    labelled = [(i, f"{prose(i)} {' '.join(rng.sample(rude, 3))}" if i % 4 == 0 else prose(i),
                 int(i % 4 == 0)) for i in range(400)]
    asked = [f"{prose(900)} grumblewood", f"{prose(901)} grumblick grumblusk grumbleep", None]
    found = with_toxicity(docs(spark, asked), spark.createDataFrame(
        labelled, "id long, text string, label int")).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in found] == [False, True, False]
