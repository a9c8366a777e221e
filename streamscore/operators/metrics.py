"""Binary classification metrics from one confusion-count aggregation.

Precision and recall are for class 1; F1 is each class's F1 weighted by its
share of true labels (so it is not the harmonic mean of the two). Undefined
ratios are 0, including when class 1 is absent from the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_totals(scored: DataFrame | GroupedData, label: str,
                     prediction: str) -> DataFrame:
    """One row, or one per group: rows, tp, fp, fn, tn for class 1."""
    lab, pred = F.col(label) == 1, F.col(prediction) == 1
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab & pred).alias("tp"),
        F.count_if(~lab & pred).alias("fp"),
        F.count_if(lab & ~pred).alias("fn"),
        F.count_if(~lab & ~pred).alias("tn"),
    )


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add precision, recall and frequency-weighted F1 to confusion totals."""
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(tp + fn, rows) * _f1(p1, r1) + _ratio(tn + fp, rows) * _f1(p0, r0)
    return totals.select("*", p1.alias("precision"), r1.alias("recall"), f1.alias("f1"))


def classification_metrics(scored: DataFrame | GroupedData, label: str,
                           prediction: str) -> DataFrame:
    """One row, or one per group: rows, tp, fp, fn, tn, precision, recall, f1."""
    return with_metrics(confusion_totals(scored, label, prediction))


def confusion_cells(scored: DataFrame, label: str, prediction: str,
                    label_type: str = "double") -> DataFrame:
    """Exactly four rows (label, prediction, rows) for labels and predictions
    0 and 1, zero-filled, from the same single aggregation."""
    totals = confusion_totals(scored, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("l"), F.lit(0.0).alias("p"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("l"), F.lit(1.0).alias("p"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("l"), F.lit(0.0).alias("p"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("l"), F.lit(1.0).alias("p"), F.col("tp").alias("n")),
    )
    return totals.select(F.inline(cells)).select(
        F.col("l").cast(label_type).alias("label"),
        F.col("p").alias("prediction"),
        F.col("n").alias("rows"))


def metric_row(metrics: DataFrame, train_rows: int) -> DataFrame:
    """The job summary: train_rows, test_rows, precision, recall, f1."""
    return metrics.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                          F.col("rows").alias("test_rows"), "precision", "recall", "f1")
