"""Fitting and applying the logistic-regression classifiers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.functions.vectors import positive_probability
from streamscore.operators.features import feature_stages
from streamscore.schema import TabularSpec


def logistic_regression(label: str, max_iter: int, tol: float = 1e-6,
                        features: str = "features", reg_param: float = 0.0) -> LogisticRegression:
    """Binary logistic regression with an intercept and, by default, no
    regularization; prediction 1 only when P(1) > 0.5."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, tol=tol,
                              family="binomial", fitIntercept=True, standardization=True,
                              threshold=0.5)


def fit_cached(features: DataFrame, estimator):
    """Fit ``estimator`` on rows persisted once (memory, spilling to disk).

    The classifier reads its input twice before it caches its own blocks
    (feature statistics, then blocking); persisting the assembled rows first
    means the featurizing runs once. Counting them per label fills the cache,
    refuses training rows that lack label 0 or 1 (a binary fit would
    otherwise degenerate silently) and gives the number of rows fitted.
    Returns (model, rows).
    """
    cached = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label = estimator.getLabelCol()
        per_label = {r[0]: r[1] for r in cached.groupBy(label).count().collect()}
        if not {0, 1} <= set(per_label):
            raise ValueError(f"training rows need both labels 0 and 1, found {per_label}")
        rows = sum(per_label.values())
        model = estimator.fit(cached)
    finally:
        cached.unpersist()
    return model, rows


def fit_tabular_counted(train_rows: DataFrame, spec: TabularSpec, max_iter: int = 10,
                        tol: float = 1e-6) -> tuple[PipelineModel, int]:
    """Fit indexer, encoder and assembler, then the classifier on the
    assembled rows; returns the whole pipeline and the number of rows fitted.

    ``train_rows`` should already hold only usable rows (see
    ``features.usable``); the classifier throws on null or negative labels.
    """
    featurizer = Pipeline(stages=feature_stages(spec)).fit(train_rows)
    assembled = featurizer.transform(train_rows).select("features", spec.label)
    classifier, rows = fit_cached(assembled, logistic_regression(spec.label, max_iter, tol))
    return PipelineModel(stages=featurizer.stages + [classifier]), rows


def fit_tabular(train_rows: DataFrame, spec: TabularSpec, max_iter: int = 10,
                tol: float = 1e-6) -> PipelineModel:
    """The fitted clinical pipeline (see ``fit_tabular_counted``)."""
    return fit_tabular_counted(train_rows, spec, max_iter, tol)[0]


def scored(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted model and keep ``keep`` plus probability = P(1) and
    prediction."""
    out = model.transform(df)
    return out.select(*keep, positive_probability("probability").alias("probability"),
                      F.col("prediction"))
