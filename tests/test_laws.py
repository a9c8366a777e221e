"""Queries without a SQL statement, checked by their laws and by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamscore.plans import clinical, reviews, topics


def _weighted_f1(pairs):
    """Frequency-weighted F1 over the labels present, from (label, prediction)."""
    labels = Counter(y for y, _ in pairs)
    total = 0.0
    for c, n in labels.items():
        tp = sum(1 for y, p in pairs if y == c and p == c)
        fp = sum(1 for y, p in pairs if y != c and p == c)
        fn = n - tp
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        total += n / len(pairs) * (2 * prec * rec / (prec + rec) if prec + rec else 0.0)
    return total


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clinical_metrics_follow_from_scores_and_beat_majority(spark, request, which):
    folder = request.getfixturevalue(which)
    records = clinical.load_records(spark, folder)
    trained = clinical.train_tabular_classifier(records)
    pairs = [(r.target, r.prediction) for r in trained.scores.collect()]
    summary = trained.summary().first()
    tp = sum(1 for y, p in pairs if y == 1 and p == 1)
    assert summary.test_rows == len(pairs)
    assert summary.precision == pytest.approx(tp / max(1, sum(1 for _, p in pairs if p == 1)))
    assert summary.recall == pytest.approx(tp / max(1, sum(1 for y, _ in pairs if y == 1)))
    assert summary.f1 == pytest.approx(_weighted_f1(pairs))
    train_labels = Counter(r.target for r in clinical.training_rows(records).collect())
    majority = max(train_labels, key=train_labels.get)
    assert summary.f1 >= _weighted_f1([(y, majority) for y, _ in pairs]) - 0.02


def test_probabilities_follow_from_published_coefficients(spark, small):
    from pyspark.ml.functions import vector_to_array

    from streamscore.sources.artifacts import load_pipeline

    coefficients = {r.position: r.coefficient
                    for r in clinical.heart_model_coefficients(spark, small).collect()}
    model = load_pipeline(topics.clinical_artifact(spark, small))
    test = clinical.test_rows(clinical.load_records(spark, small))
    rows = model.transform(test).select(vector_to_array("features").alias("x"),
                                        vector_to_array("probability").alias("p")).collect()
    w = np.array([coefficients[i] for i in range(len(coefficients) - 1)])
    for r in rows:
        margin = coefficients[-1] + float(np.dot(w, r.x))
        assert 1 / (1 + math.exp(-margin)) == pytest.approx(r.p[1], abs=1e-9)


def test_verdicts_per_hour_and_by_key_by_brute_force(spark, odd):
    scored = topics.score_heart_batch(spark, odd).collect()
    times = {(r.topic, r.partition, r.offset): r.timestamp
             for r in topics.heart_topic(spark, odd).collect()}
    hours, keys = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    seen = set()
    for r in scored:
        pos = (r.topic, r.partition, r.offset)
        if pos in seen:
            continue
        seen.add(pos)
        hour = times[pos].replace(minute=0, second=0, microsecond=0)
        hours[hour][0] += 1
        hours[hour][1] += r.prediction == 1
        if r.key is not None:
            keys[r.key][0] += 1
            keys[r.key][1] += r.prediction == 1
    got = {r.hour_start: (r.scored, r.risk)
           for r in topics.heart_verdicts_per_hour(spark, odd).collect()}
    assert got == {h: tuple(v) for h, v in hours.items()}
    by_key = {r.key: (r.scored, r.risk_share)
              for r in topics.heart_risk_by_key(spark, odd).collect()}
    assert set(by_key) == set(keys)
    for k, (n, pos) in keys.items():
        assert by_key[k][0] == n and by_key[k][1] == pytest.approx(pos / n)


def test_holdout_vocabulary_comes_from_training_documents(spark, small):
    from pyspark.sql import functions as F

    from streamscore.functions.split import is_training
    from streamscore.operators import text as tx

    row = reviews.train_review_classifier_holdout_vocab(spark, small).first()
    docs = reviews.documents(reviews.load_reviews(spark, small)).where(is_training("review_id"))
    terms = tx.filtered_tokens(docs, "review", reviews.load_stop_words(spark, small)).select(
        F.explode(tx.FILTERED).alias("t")).distinct().count()
    assert row.vocabulary_size == min(terms, 262_144)
    assert row.train_rows == docs.count()


def test_review_decode_equals_python_utf8(spark, odd):
    raw = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in topics.review_topic(spark, odd).collect()}
    rows = topics.review_message_decode(spark, odd).collect()
    assert len(rows) == topics.review_topic(spark, odd).count()
    for r in rows:
        key, value = raw[(r.topic, r.partition, r.offset)]
        assert r.key == (None if key is None else bytes(key).decode("utf-8"))
        if value is None:
            assert r.review is None
            continue
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        assert r.review == text


def test_review_confusion_cells_sum_to_label_counts(spark, small):
    cells = reviews.review_confusion_counts(spark, small).collect()
    assert len(cells) == 4
    scores = reviews.review_test_scores(spark, small).collect()
    for label in (0, 1):
        assert sum(c.rows for c in cells if c.label == label) == \
            sum(1 for s in scores if s.label == label)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_skipped_plus_used_equals_loaded(spark, request, which):
    folder = request.getfixturevalue(which)
    skipped = clinical.heart_skipped_records(spark, folder)
    counts = {r.stage: r.row_count for r in clinical.heart_row_counts(spark, folder).collect()}
    assert skipped.count() + counts["featurized_train"] + counts["scored_test"] == counts["loaded"]
    trained = clinical.train_tabular_classifier(clinical.load_records(spark, folder)).summary().first()
    assert (trained.train_rows, trained.test_rows) == (counts["featurized_train"],
                                                       counts["scored_test"])


def test_vocabulary_coverage_by_brute_force(spark, small):
    from streamscore.operators import text as tx
    from streamscore.sources.artifacts import load_pipeline

    featurizer = load_pipeline(topics.review_artifacts(spark, small)[0])
    vocabulary = set(featurizer.stages[2].vocabulary)
    messages = topics.review_topic(spark, small).dropDuplicates(
        ["topic", "partition", "offset"]).where("value IS NOT NULL")
    tokens = tx.filtered_tokens(messages.selectExpr("timestamp", "CAST(value AS STRING) AS t"),
                                "t", reviews.load_stop_words(spark, small)).collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in tokens:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        want[hour][0] += 1
        want[hour][1] += len(r.filtered_words)
        want[hour][2] += sum(1 for t in r.filtered_words if t in vocabulary)
    got = {r.hour_start: [r.messages, r.tokens, r.known_tokens]
           for r in topics.review_vocabulary_coverage(spark, small).collect()}
    assert got == dict(want)


def test_calibration_by_brute_force(spark, small):
    scores = clinical.heart_test_scores(spark, small).collect()
    want = defaultdict(list)
    for r in scores:
        want[min(int(r.probability * 10), 9)].append(r)
    got = {round(r.bin_start * 10): r for r in clinical.heart_model_calibration(spark, small).collect()}
    assert set(got) == set(want)
    for k, rows in want.items():
        assert got[k].rows == len(rows)
        assert got[k].mean_probability == pytest.approx(sum(r.probability for r in rows) / len(rows))
        assert got[k].observed_risk == pytest.approx(sum(r.target for r in rows) / len(rows))


def test_review_serving_drift_by_brute_force(spark, small):
    import re

    got = {r.source: r for r in topics.review_serving_drift(spark, small).collect()}
    seen, served = set(), defaultdict(list)
    for r in topics.review_topic(spark, small).collect():
        pos = (r.topic, r.partition, r.offset)
        if r.value is None or pos in seen:
            continue
        seen.add(pos)
        served[r.timestamp.strftime("%Y-%m-%dT%H:00Z")].append(
            bytes(r.value).decode("utf-8", errors="replace"))
    assert set(got) == set(served) | {"training"}
    for hour, texts in served.items():
        row = got[hour]
        assert row.texts == len(texts)
        blank = [t for t in texts if t and not re.sub(r"[ \t\n\x0b\f\r]", "", t)]
        assert row.empty_share == pytest.approx(sum(1 for t in texts if t == "") / len(texts))
        assert row.blank_share == pytest.approx(len(blank) / len(texts))
