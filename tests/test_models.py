"""Fitting, scoring and saving the classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamscore.operators.models import fit_tabular, scored
from streamscore.plans import clinical, reviews
from streamscore.schema import TabularSpec
from streamscore.sources.artifacts import load_classifier, save_classifier


def test_tie_gives_negative_prediction(spark):
    spec = TabularSpec("id", (), ("x",), "y")
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 0.0), (3, -1.0, 1.0), (4, -1.0, 0.0)],
                               "id long, x double, y double")
    out = scored(fit_tabular(df, spec, max_iter=100), df, ["id"]).collect()
    for r in out:
        assert r.probability == pytest.approx(0.5, abs=1e-6)
        assert r.prediction == 0.0


def test_single_factor_fit_is_the_observed_share(spark, small):
    out = clinical.heart_single_factor_fit(spark, small).collect()
    records = clinical.training_rows(clinical.load_records(spark, small))
    shares = {r.c: r.s for r in records.groupBy(F.col("chest_pain_type").cast("string").alias("c"))
              .agg(F.avg("target").alias("s")).collect()}
    assert out
    for r in out:
        assert r.probability == pytest.approx(shares[r.category], abs=1e-6)


def test_converged_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.5, -1.0]))))).astype(float)
    spec = TabularSpec("id", (), ("a", "b"), "y")
    df = spark.createDataFrame([(i, float(x[i, 0]), float(x[i, 1]), float(y[i]))
                                for i in range(400)], "id long, a double, b double, y double")
    got = {r.id: r.probability for r in scored(
        fit_tabular(df, spec, max_iter=1000, tol=1e-12), df, ["id"]).collect()}
    design = np.column_stack([np.ones(400), x])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        w += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (y - p))
    p = 1 / (1 + np.exp(-design @ w))
    assert max(abs(got[i] - p[i]) for i in range(400)) < 1e-6


def test_clinical_roundtrip_is_exact(spark, small):
    row = clinical.heart_model_roundtrip(spark, small).first()
    assert row.rows_compared > 0
    assert row.max_abs_difference == 0.0 and row.predictions_differing == 0


def test_review_roundtrip_and_refused_overwrite(spark, small, tmp_path):
    row = reviews.review_model_roundtrip(spark, small).first()
    assert row.rows_compared > 0 and row.max_abs_difference == 0.0
    assert row.predictions_differing == 0 and row.second_save_refused
    trained = reviews.train_text_classifier(reviews.load_reviews(spark, small),
                                            reviews.load_stop_words(spark, small), max_iter=5)
    path = str(tmp_path / "classifier")
    save_classifier(trained.classifier, path)
    with pytest.raises(Exception):
        save_classifier(trained.classifier, path)
    save_classifier(trained.classifier, path, overwrite=True)
    assert load_classifier(path).numFeatures == trained.classifier.numFeatures


def test_training_summaries(spark, small):
    heart = clinical.train_heart_classifier(spark, small).first()
    assert heart.train_rows > heart.test_rows > 0 and 0 <= heart.f1 <= 1
    text = reviews.train_review_classifier(spark, small).first()
    assert text.train_rows > text.test_rows > 0 and 0 <= text.f1 <= 1


def test_equal_text_gets_equal_probability_and_case_is_ignored(spark, small):
    trained = reviews.train_text_classifier(reviews.load_reviews(spark, small),
                                            reviews.load_stop_words(spark, small), max_iter=20)
    # Made-up reviews for the test.
    # Whitespace-only text has no tokens; an empty text has the empty token,
    # which is itself a vocabulary term.
    df = spark.createDataFrame([(1, "A fine film"), (2, "a FINE film"), (3, "  \t "),
                                (4, "zzzunknownzzz")], "id long, review string")
    p = {r.id: r.probability for r in reviews.score_text(
        trained.featurizer, trained.classifier, df, ["id"]).collect()}
    assert p[1] == pytest.approx(p[2]) and p[3] == pytest.approx(p[4])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_converged_clinical_scores_match_newton(spark, request, which):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from streamscore.operators.features import feature_stages
    from streamscore.schema import CLINICAL

    folder = request.getfixturevalue(which)
    records = clinical.load_records(spark, folder)
    train = clinical.training_rows(records)
    featurizer = Pipeline(stages=feature_stages(CLINICAL)).fit(train)

    def design(df, key):
        rows = featurizer.transform(df).select(key, vector_to_array("features").alias("v")).collect()
        return [r[0] for r in rows], np.column_stack([np.ones(len(rows)), [r.v for r in rows]])

    y, x = design(train, "target")
    y = np.array(y)
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p), rcond=None)[0]
        w += step
        if np.abs(step).max() < 1e-12:
            break
    ids, xt = design(clinical.test_rows(records), "record_id")
    want = dict(zip(ids, 1 / (1 + np.exp(-xt @ w))))
    got = {r.record_id: r.probability for r in clinical.heart_converged_scores(spark, folder).collect()}
    assert set(got) == set(want)
    assert max(abs(got[i] - want[i]) for i in got) < 1e-6


def test_fit_refuses_a_single_label(spark):
    spec = TabularSpec("id", (), ("x",), "y")
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 1.0)], "id long, x double, y double")
    with pytest.raises(ValueError, match="both labels"):
        fit_tabular(df, spec)
