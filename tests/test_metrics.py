"""Precision and recall for class 1 and frequency-weighted F1."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from streamscore.operators.metrics import classification_metrics, confusion_cells


def _rows(spark, tp, fn, fp, tn):
    data = [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fn + [(0.0, 1.0)] * fp + [(0.0, 0.0)] * tn
    return spark.createDataFrame(data, "label double, prediction double")


def test_metrics_match_definitions_and_mllib(spark):
    df = _rows(spark, 3, 1, 2, 4)
    m = classification_metrics(df, "label", "prediction").first()
    assert (m.tp, m.fn, m.fp, m.tn) == (3, 1, 2, 4)
    assert m.precision == pytest.approx(0.6)
    assert m.recall == pytest.approx(0.75)
    assert m.f1 == pytest.approx(0.703030, abs=1e-6)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert m.f1 == pytest.approx(ev.setMetricName("f1").evaluate(df))
    assert m.precision == pytest.approx(
        ev.setMetricName("precisionByLabel").setMetricLabel(1.0).evaluate(df))


def test_undefined_ratios_are_zero(spark):
    never_predicted = classification_metrics(_rows(spark, 0, 3, 0, 2), "label", "prediction").first()
    assert never_predicted.precision == 0.0
    absent = classification_metrics(_rows(spark, 0, 0, 2, 3), "label", "prediction").first()
    assert absent.recall == 0.0 and absent.precision == 0.0


def test_confusion_cells_are_zero_filled(spark):
    cells = {(r.label, r.prediction): r.rows
             for r in confusion_cells(_rows(spark, 2, 0, 0, 1), "label", "prediction").collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 2}
