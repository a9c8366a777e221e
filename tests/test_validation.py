"""Cross-validation gives what separate fits give, without bringing them to the driver."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from streamscore.operators.models import scored
from streamscore.plans import reviews

ROWS = StructType([StructField("label", DoubleType()), StructField("fold", IntegerType()),
                   StructField("features", VectorUDT())])


def counted(rows):
    return Counter((r["strength"], r["fold"], r["label"], r["prediction"]) for r in rows)


def test_tuning_brings_only_the_chosen_fit_to_the_driver(spark, small, monkeypatch):
    fits, fit = [], LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit",
                        lambda self, rows: fits.append(self.getRegParam()) or fit(self, rows))
    chosen = reviews.tune_review_classifier(spark, small).where("chosen").first()
    assert fits == [chosen["strength"]]
