"""What the served review classifier's reports say, recomputed from its scores;
and delivery delays against DuckDB."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from streamscore.plans import reviews, topics
from tests.conftest import duck


@pytest.fixture(scope="module")
def scores(spark, small):
    return {r["review_id"]: r for r in reviews.review_test_scores(spark, small).collect()}


def ratio(part, whole):
    return part / whole if whole else 0.0


def weighted_f1(rows):
    total = 0.0
    for label in (0, 1):
        true = sum(r["label"] == label for r in rows)
        hit = sum(r["label"] == label == r["prediction"] for r in rows)
        precision = ratio(hit, sum(r["prediction"] == label for r in rows))
        recall = ratio(hit, true)
        total += true * ratio(2 * precision * recall, precision + recall)
    return ratio(total, len(rows))


def test_training_reports_the_metrics_of_its_scores(spark, small, scores):
    summary = reviews.train_review_classifier(spark, small).first()
    rows = list(scores.values())
    hits = sum(r["label"] == 1 == r["prediction"] for r in rows)
    assert summary["test_rows"] == len(rows)
    assert summary["precision"] == pytest.approx(hits / sum(r["prediction"] == 1 for r in rows))
    assert summary["recall"] == pytest.approx(hits / sum(r["label"] == 1 for r in rows))
    assert summary["f1"] == pytest.approx(weighted_f1(rows))


def test_weights_explain_the_scores(spark, small, scores):
    weights = {r["term"]: r for r in topics.review_model_top_weights(spark, small).collect()}
    assert weights.keys() == {r[0] for r in reviews.review_vocabulary(spark, small).select(
        "term").collect()}
    intercept = next(iter(weights.values()))["intercept"]
    margin = defaultdict(lambda: intercept)
    for r in reviews.review_term_counts(spark, small).collect():
        term = weights[r["term"]]
        margin[r["review_id"]] += r["term_count"] * term["idf"] * term["weight"]
    for doc, row in scores.items():
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-margin[doc])), abs=1e-6)
    for label, sign in ((1, 1), (0, -1)):
        ranked = sorted((r for r in weights.values() if r["weight"] * sign > 0),
                        key=lambda r: (-abs(r["weight"]), r["term"]))
        assert [(r["label"], r["rank"]) for r in ranked] == [
            (label, i + 1) for i in range(len(ranked))]


def test_repeated_reviews_are_evaluated_apart(spark, small, scores):
    tokens = {r["review_id"]: tuple(r["tokens"]) for r in reviews.review_tokens(
        spark, small).collect()}
    training = {tokens[r["review_id"]] for r in reviews.documents(reviews.load_reviews(
        spark, small)).collect() if r["review_id"] not in scores}
    groups = defaultdict(list)
    for doc, row in scores.items():
        groups[tokens[doc] in training].append(row)
    found = {r["repeated"]: r for r in topics.review_repeat_leakage(spark, small).collect()}
    assert {k: r["rows"] for k, r in found.items()} == {k: len(v) for k, v in groups.items()}
    for repeated, rows in groups.items():
        assert found[repeated]["f1"] == pytest.approx(weighted_f1(rows))


def test_tuning_chooses_the_best_strength(spark, small, scores):
    rows = reviews.tune_review_classifier(spark, small).collect()
    assert [r["strength"] for r in rows] == [0, 0.01, 0.1, 1]
    best = max(rows, key=lambda r: (r["cv_f1"], -r["strength"]))
    assert [r for r in rows if r["chosen"]] == [best]
    assert [r for r in rows if r["test_f1"] is not None] == [best]
    docs = reviews.documents(reviews.load_reviews(spark, small)).count()
    assert {r["documents"] for r in rows} == {docs - len(scores)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delivery_delay(spark, request, which):
    folder = request.getfixturevalue(which)
    matched = duck(folder).execute("""
        WITH m AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS t FROM
                   (FROM heart_messages UNION ALL BY NAME FROM review_messages)),
        a AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, append_time, true AS stored
              FROM (FROM heart_appends UNION ALL BY NAME FROM review_appends))
        SELECT topic, p, t IS NOT NULL, (epoch_us(append_time) - epoch_us(t)) / 1e6
        FROM m FULL JOIN a USING (topic, p, o)""").fetchall()
    found = topics.message_delivery_delay(spark, folder).collect()
    assert {(r["topic"], r["partition"]) for r in found} == {row[:2] for row in matched}
    for r in found:
        rows = [row for row in matched if row[:2] == (r["topic"], r["partition"])]
        delays = sorted(row[3] for row in rows if row[3] is not None)
        sent = sum(row[2] for row in rows)
        assert (r["messages"], r["undelivered"], r["timed"]) == (
            sent, len(rows) - sent, len(delays))
        if not delays:
            assert r["mean_seconds"] is r["median_seconds"] is r["max_seconds"] is None
            continue
        assert r["mean_seconds"] == pytest.approx(sum(delays) / len(delays))
        assert r["max_seconds"] == delays[-1]
        for name, share in (("median_seconds", 0.5), ("p95_seconds", 0.95)):
            rank = delays.index(r[name]) + 1
            assert abs(rank - share * len(delays)) <= max(1, 0.01 * len(delays))
