"""Tokens, stop words, vocabulary ranking, IDF and the fitted featurizer."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from streamscore.functions.vectors import component_sum
from streamscore.operators import text as tx


def _tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    return [r.words for r in tx.tokenizer("t").transform(df).orderBy("id").collect()]


def test_tokenizer_edges(spark):
    # Tab, vertical tab and a non-breaking space are made up for the test.
    assert _tokens(spark, ["Not  GOOD!", " a b  ", "", "   ", "x\ty\x0bz w"]) == [
        ["not", "", "good!"], ["", "a", "b"], [""], [], ["x", "y", "z w"]]


def test_null_text_throws(spark):
    df = spark.createDataFrame([(1, None)], "id long, t string")
    with pytest.raises(Exception):
        tx.tokenizer("t").transform(df).collect()


def test_stop_words_ignore_case_and_keep_order(spark):
    df = spark.createDataFrame([(1, "Not good THE good , film")], "id long, t string")
    out = tx.filtered_tokens(df, "t", ["not", "the"]).first()
    assert out.filtered_words == ["good", "good", ",", "film"]


def _docs(spark):
    return spark.createDataFrame(
        [(1, "good good film"), (2, "Not good"), (3, "bad film film good")],
        "id long, t string")


def test_vocabulary_idf_and_weights(spark):
    docs = _docs(spark)
    counts = tx.term_counts(tx.filtered_tokens(docs, "t", ["not"]), "id")
    vocab = {r.term: r for r in tx.vocabulary(counts).collect()}
    assert {t: (r.term_index, r.corpus_count, r.doc_freq) for t, r in vocab.items()} == {
        "good": (0, 4, 3), "film": (1, 3, 2), "bad": (2, 1, 1)}
    weights = {(r.id, r.term): r.weight for r in tx.tfidf(counts, tx.vocabulary(counts), 3).collect()}
    assert weights[(1, "good")] == 0.0
    assert weights[(3, "film")] == pytest.approx(2 * math.log(4 / 3))
    assert weights[(3, "bad")] == pytest.approx(math.log(2))


def test_vocabulary_cap_breaks_ties_by_term(spark):
    docs = spark.createDataFrame([(1, "b a c"), (2, "d")], "id long, t string")
    counts = tx.term_counts(tx.filtered_tokens(docs, "t", []), "id")
    for parts in (1, 3):
        kept = tx.vocabulary(counts.repartition(parts), limit=2).orderBy("term_index").collect()
        assert [r.term for r in kept] == ["a", "b"]


def test_featurizer_equals_dataframe_weights(spark):
    docs = _docs(spark)
    model, vocab = tx.fit_featurizer(docs, "t", ["not"])
    terms = model.stages[2].vocabulary
    out = model.transform(docs).select("id", "features").collect()
    counts = tx.term_counts(tx.filtered_tokens(docs, "t", ["not"]), "id")
    frame = {(r.id, r.term): r.weight for r in tx.tfidf(counts, vocab, 3).collect()}
    for row in out:
        vec = row.features.toArray()
        for i, term in enumerate(terms):
            assert vec[i] == pytest.approx(frame.get((row.id, term), 0.0))


def test_heavy_terms_guarantees(spark):
    # A made-up corpus: a few frequent words and many rare ones.
    words = ["alpha"] * 300 + ["beta"] * 120 + ["gamma"] * 40 + [f"w{i}" for i in range(2500)]
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)],
                                 "id long, t string").repartition(4)
    tokens = tx.filtered_tokens(docs, "t", [])
    exact = {r.term: r.n for r in tokens.select(F.explode(tx.FILTERED).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.term: r for r in tx.heavy_terms(tokens, tx.FILTERED, 0.01, 0.005).collect()}
    for term, n in exact.items():
        if n > 0.01 * total:
            assert term in got
        if n < 0.005 * total:
            assert term not in got
    for term, r in got.items():
        assert exact[term] - 0.005 * total <= r.estimated_count <= exact[term]
        assert r.total_tokens == total


def test_heavy_terms_on_reviews(spark, small):
    from streamscore.plans import reviews

    got = {r.term: r for r in reviews.review_heavy_terms_approx(spark, small).collect()}
    _, tokens, counts = reviews._review_counts(spark, small)
    exact = {r.term: r.n for r in counts.groupBy("term").agg(
        F.sum("term_count").alias("n")).collect()}
    total = sum(exact.values())
    for term, n in exact.items():
        if n > 0.001 * total:
            assert term in got
        if n < 0.0005 * total:
            assert term not in got
    for term, r in got.items():
        assert exact[term] - 0.0005 * total <= r.estimated_count <= exact[term]
        assert r.total_tokens == total


def test_vocabulary_cap_inside_a_count_level(spark):
    docs = spark.createDataFrame([(1, "x x x x x y y y z z z w w w v")], "id long, t string")
    counts = tx.term_counts(tx.filtered_tokens(docs, "t", []), "id")
    kept = tx.vocabulary(counts, limit=3).orderBy("term_index").collect()
    assert [(r.term, r.term_index, r.corpus_count) for r in kept] == [
        ("x", 0, 5), ("w", 1, 3), ("y", 2, 3)]
    everything = tx.vocabulary(counts, limit=100).orderBy("term_index").collect()
    assert [r.term for r in everything] == ["x", "w", "y", "z", "v"]


def test_component_sum_reads_stored_components_only(spark):
    """The long vector would take 16 GB as an array."""
    rows = spark.createDataFrame([(Vectors.sparse(2_000_000_000, [5, 7], [1.0, 2.0]),),
                                  (Vectors.dense([4.0, 0.0, 1.5]),),
                                  (Vectors.sparse(3, [], []),)], ["counts"])
    assert [r[0] for r in rows.select(component_sum("counts")).collect()] == [3.0, 5.5, 0.0]
