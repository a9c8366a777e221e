"""Clinical records: profiling, features, the training job and model checks.

The training job reads labelled examinations, profiles them, splits them by a
hash of ``record_id``, keeps usable rows (label 0 or 1, every feature present),
fits indexer -> one-hot -> assembler -> logistic regression as one pipeline,
scores the test rows and saves the pipeline for the serving stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions.split import is_training, split_name
from streamscore.operators import profiling
from streamscore.operators.features import (
    category_index, category_indexer, category_text, feature_names,
    feature_stages, seen_categories, usable, valid_label)
from streamscore.operators.metrics import classification_metrics, confusion_cells, metric_row
from streamscore.operators.models import fit_tabular, fit_tabular_counted, scored
from streamscore.plans.sqlparts import category_index_cte, seen_sql, train_sql, usable_sql
from streamscore.schema import (
    CLINICAL, CLINICAL_CATEGORICAL, CLINICAL_FEATURES, CLINICAL_NUMERIC, TabularSpec)
from streamscore.session import run_folder
from streamscore.sources.artifacts import data_version, load_pipeline, publish, save_pipeline
from streamscore.sources.tables import read_table, table_path, write_side_table

RECORDS = "heart_records"
# Registry name of the clinical job's artifact.
ARTIFACT_KIND = "clinical-pipeline-v1"
# Iteration caps: the job's fit, and fits run to convergence.
JOB_MAX_ITER = 10
CONVERGED_MAX_ITER = 1000
CONVERGED_TOL = 1e-12


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def training_rows(records: DataFrame, spec: TabularSpec = CLINICAL) -> DataFrame:
    """Usable rows of the training split."""
    return records.where(is_training(spec.id_col) & usable(spec))


def test_rows(records: DataFrame, spec: TabularSpec = CLINICAL) -> DataFrame:
    """Usable rows of the test split (unseen categories are dropped when scored)."""
    return records.where(~is_training(spec.id_col) & usable(spec))


@dataclass
class TrainedTabular:
    model: PipelineModel
    scores: DataFrame
    metrics: DataFrame
    train_rows: int
    artifact: str | None

    def summary(self) -> DataFrame:
        return metric_row(self.metrics, self.train_rows)


def profile_records(records: DataFrame, spec: TabularSpec, path: str) -> None:
    """Write the load profile beside the artifact: stage row counts and null
    counts in one scan, the categorical values in another."""
    stages = {
        "loaded": F.lit(True),
        "train": is_training(spec.id_col),
        "test": ~is_training(spec.id_col),
        "usable": usable(spec),
        "invalid_label": ~valid_label(spec.label),
    }
    nulls = {f"null_{c}": F.col(c).isNull() for c in records.columns}
    profiling.stage_counts(records, {**stages, **nulls}).write.mode("overwrite").parquet(
        f"{path}/counts")
    profiling.distinct_values(records, list(spec.categorical)).write.mode(
        "overwrite").parquet(f"{path}/categories")


def train_tabular_classifier(records: DataFrame, spec: TabularSpec = CLINICAL,
                             artifact: str | None = None, max_iter: int = JOB_MAX_ITER,
                             tol: float = 1e-6, profile: str | None = None) -> TrainedTabular:
    """Fit the clinical pipeline on usable training rows and score the test rows.

    Rows with an invalid label or a missing feature are left out before
    fitting; test rows with a category unseen in training are skipped by the
    indexer. The artifact, when a path is given, replaces an earlier one.
    """
    if profile:
        profile_records(records, spec, profile)
    train = training_rows(records, spec)
    model, fitted = fit_tabular_counted(train, spec, max_iter=max_iter, tol=tol)
    if artifact:
        save_pipeline(model, artifact)
    scores = scored(model, test_rows(records, spec), [spec.id_col, spec.label])
    metrics = classification_metrics(scores, spec.label, "prediction")
    return TrainedTabular(model, scores, metrics, fitted, artifact)


# ---------------------------------------------------------------- queries


def train_heart_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the clinical classifier; one metrics row."""
    work = run_folder(spark, "clinical-training")
    trained = train_tabular_classifier(load_records(spark, folder), CLINICAL,
                                       artifact=f"{work}/model", profile=f"{work}/profile")
    publish(spark, ARTIFACT_KIND, data_version(spark, table_path(folder, RECORDS)),
            [f"{work}/model"])
    return trained.summary()


def heart_split(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, split) for every row."""
    return load_records(spark, folder).select("record_id", split_name("record_id").alias("split"))


HEART_SPLIT_SQL = f"""
SELECT record_id, CASE WHEN {train_sql('record_id')} THEN 'train' ELSE 'test' END AS split
FROM heart_records
"""


def heart_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Slot order of each categorical column over usable training rows."""
    return category_index(training_rows(load_records(spark, folder)), CLINICAL).select(
        "column_name", "category", "row_count", "category_index")


HEART_CATEGORY_INDEX_SQL = f"""
WITH {category_index_cte('heart_records', 'record_id')}
SELECT column_name, category, row_count, category_index FROM cat_index
"""


def heart_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, column_name, slot, width) for usable rows of either split
    whose categories were all seen in training."""
    records = load_records(spark, folder)
    indexer = category_indexer(CLINICAL).fit(training_rows(records))
    indexed = indexer.transform(records.where(usable(CLINICAL)))
    blocks = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}_index").cast("int").alias("slot"),
                 F.lit(len(labels)).alias("width"))
        for c, labels in zip(CLINICAL.categorical, indexer.labelsArray)])
    return indexed.select("record_id", F.inline(blocks))


HEART_ONE_HOT_SQL = f"""
WITH {category_index_cte('heart_records', 'record_id')},
r AS (SELECT * FROM heart_records WHERE {usable_sql()} AND {seen_sql()}),
widths AS (SELECT column_name, count(*) AS width FROM cat_index GROUP BY column_name),
long_r AS (
  {" UNION ALL ".join(f"SELECT record_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS category FROM r"
                      for c in CLINICAL_CATEGORICAL)})
SELECT l.record_id, l.column_name, CAST(c.category_index AS INTEGER) AS slot,
       CAST(w.width AS INTEGER) AS width
FROM long_r l JOIN cat_index c USING (column_name, category) JOIN widths w USING (column_name)
"""


def heart_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero positions of each assembled feature vector, with names."""
    records = load_records(spark, folder)
    featurizer = Pipeline(stages=feature_stages(CLINICAL)).fit(training_rows(records))
    names = F.array(*[F.lit(n) for n in feature_names(featurizer.stages[0], CLINICAL)])
    vectors = featurizer.transform(records.where(usable(CLINICAL)))
    cells = vectors.select("record_id", F.posexplode(vector_to_array("features")))
    return cells.where(F.col("col") != 0).select(
        "record_id", F.col("pos").cast("int").alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("feature"), F.col("col").alias("value"))


def _feature_vectors_sql() -> str:
    blocks = []
    for c in CLINICAL_CATEGORICAL:
        offset = " + ".join(["0"] + [f"(SELECT count(*) FROM cat_index WHERE column_name = '{p}')"
                                     for p in CLINICAL_CATEGORICAL[:CLINICAL_CATEGORICAL.index(c)]])
        blocks.append(
            f"SELECT r.record_id, CAST({offset} + ci.category_index AS INTEGER) AS position,"
            f" '{c}=' || ci.category AS feature, 1.0 AS value FROM r JOIN cat_index ci"
            f" ON ci.column_name = '{c}' AND ci.category = CAST(r.{c} AS VARCHAR)")
    width = "(SELECT count(*) FROM cat_index)"
    for j, c in enumerate(CLINICAL_NUMERIC):
        blocks.append(f"SELECT record_id, CAST({width} + {j} AS INTEGER) AS position,"
                      f" '{c}' AS feature, {c} AS value FROM r WHERE {c} <> 0")
    return f"""
WITH {category_index_cte('heart_records', 'record_id')},
r AS (SELECT * FROM heart_records WHERE {usable_sql()} AND {seen_sql()})
{" UNION ALL ".join(blocks)}
"""


HEART_FEATURE_VECTORS_SQL = _feature_vectors_sql()


def skip_reason(spec: TabularSpec, seen) -> F.Column:
    """First reason a row is not fitted or scored, null when it is used."""
    any_null = F.greatest(*[F.col(c).isNull() for c in spec.features])
    any_nan = F.coalesce(F.greatest(*[F.isnan(F.col(c)) for c in spec.features]), F.lit(False))
    return (F.when(~valid_label(spec.label), "bad_label")
            .when(any_null, "null_feature")
            .when(any_nan, "nan_feature")
            .when(~is_training(spec.id_col) & ~seen, "unseen_category"))


def heart_skipped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left out of fitting or scoring with the first reason; written to
    a table of their own."""
    records = load_records(spark, folder)
    indexer = category_indexer(CLINICAL).fit(training_rows(records))
    reason = skip_reason(CLINICAL, seen_categories(indexer, CLINICAL))
    skipped = records.select("record_id", split_name("record_id").alias("split"),
                             reason.alias("reason")).where(F.col("reason").isNotNull())
    return write_side_table(skipped, run_folder(spark, "clinical-skipped"))


HEART_SKIPPED_RECORDS_SQL = f"""
WITH {category_index_cte('heart_records', 'record_id')},
c AS (
  SELECT record_id, CASE WHEN {train_sql('record_id')} THEN 'train' ELSE 'test' END AS split,
    CASE WHEN NOT coalesce(target IN (0, 1), false) THEN 'bad_label'
         WHEN {" OR ".join(f"{c} IS NULL" for c in CLINICAL_FEATURES)} THEN 'null_feature'
         WHEN {" OR ".join(f"isnan({c})" for c in CLINICAL_FEATURES)} THEN 'nan_feature'
         WHEN NOT {train_sql('record_id')} AND NOT {seen_sql()} THEN 'unseen_category'
    END AS reason
  FROM heart_records)
SELECT record_id, split, reason FROM c WHERE reason IS NOT NULL
"""


def heart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, per split, fitted and scored."""
    records = load_records(spark, folder)
    indexer = category_indexer(CLINICAL).fit(training_rows(records))
    train = is_training("record_id")
    return profiling.stage_counts(records, {
        "loaded": F.lit(True),
        "train": train,
        "test": ~train,
        "featurized_train": train & usable(CLINICAL),
        "scored_test": ~train & usable(CLINICAL) & seen_categories(indexer, CLINICAL),
    })


HEART_ROW_COUNTS_SQL = f"""
WITH {category_index_cte('heart_records', 'record_id')}
SELECT 'loaded' AS stage, count(*) AS row_count FROM heart_records
UNION ALL SELECT 'train', count(*) FROM heart_records WHERE {train_sql('record_id')}
UNION ALL SELECT 'test', count(*) FROM heart_records WHERE NOT {train_sql('record_id')}
UNION ALL SELECT 'featurized_train', count(*) FROM heart_records
  WHERE {train_sql('record_id')} AND {usable_sql()}
UNION ALL SELECT 'scored_test', count(*) FROM heart_records
  WHERE NOT {train_sql('record_id')} AND {usable_sql()} AND {seen_sql()}
"""


def heart_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row of null counts per column."""
    return profiling.null_profile(load_records(spark, folder))


HEART_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in ("record_id", "site") + CLINICAL_FEATURES + ("target",)) + " FROM heart_records"


def heart_distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each categorical column, null included."""
    return profiling.distinct_values(load_records(spark, folder), list(CLINICAL_CATEGORICAL))


HEART_DISTINCT_CATEGORIES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM heart_records"
    for c in CLINICAL_CATEGORICAL)


def heart_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, zeros, range, mean and spread of each feature and the label."""
    return profiling.column_stats(load_records(spark, folder), list(CLINICAL_FEATURES) + ["target"])


HEART_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS present,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({c})) AS nans,
  count(*) FILTER (WHERE {c} = 0) AS zeros,
  min({c}) FILTER (WHERE NOT isnan({c})) AS min,
  max({c}) FILTER (WHERE NOT isnan({c})) AS max,
  avg({c}) FILTER (WHERE NOT isnan({c})) AS mean,
  stddev_samp({c}) FILTER (WHERE NOT isnan({c})) AS stddev
FROM heart_records""" for c in CLINICAL_FEATURES + ("target",))


def heart_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and median of the continuous columns, one pass."""
    return profiling.numeric_quantiles(
        load_records(spark, folder),
        ["age", "resting_bp_s", "cholesterol", "max_heart_rate", "oldpeak"])


def heart_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label value and whether the classifier may train on it."""
    return profiling.label_check(load_records(spark, folder), "target", [0.0, 1.0])


HEART_LABEL_CHECK_SQL = """
SELECT target, count(*) AS row_count, coalesce(target IN (0, 1), false) AS valid
FROM heart_records GROUP BY target
"""


def heart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest record_id."""
    return profiling.preview(load_records(spark, folder), "record_id", 5)


HEART_PREVIEW_SQL = "SELECT * FROM heart_records ORDER BY record_id LIMIT 5"


def site_name(column: str = "site") -> F.Column:
    """Site with surrounding white space removed, in lower case."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def heart_label_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Observed share of risk labels per sending site."""
    records = load_records(spark, folder)
    labelled = valid_label("target")
    return records.groupBy(site_name().alias("site")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(labelled).alias("labelled"),
        F.try_divide(F.count_if(labelled & (F.col("target") == 1)).cast("double"),
                     F.count_if(labelled).cast("double")).alias("risk_share"))


HEART_LABEL_RATE_BY_SITE_SQL = r"""
SELECT lower(regexp_replace(site, '^\s+|\s+$', '', 'g')) AS site, count(*) AS rows,
  count(*) FILTER (WHERE target IN (0, 1)) AS labelled,
  CASE WHEN count(*) FILTER (WHERE target IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE target = 1))::DOUBLE
            / count(*) FILTER (WHERE target IN (0, 1)) END AS risk_share
FROM heart_records GROUP BY 1
"""


def heart_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """P(1) and prediction of each scored test record beside its label."""
    trained = train_tabular_classifier(load_records(spark, folder), CLINICAL)
    return trained.scores.select("record_id", "target", "probability", "prediction")


def heart_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The four confusion cells of the fitted model on the test split."""
    trained = train_tabular_classifier(load_records(spark, folder), CLINICAL)
    return confusion_cells(trained.scores, "target", "prediction", "double")


def heart_converged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores of the clinical model fitted to convergence."""
    trained = train_tabular_classifier(load_records(spark, folder), CLINICAL,
                                       max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL)
    return trained.scores.select("record_id", "probability", "prediction")


def heart_single_factor_fit(spark: SparkSession, folder: str, min_rows: int = 20) -> DataFrame:
    """Fitted risk per chest-pain category of a model on that column alone.

    Its maximum-likelihood answer is each category's observed risk share, so
    the fit can be checked exactly.
    """
    spec = TabularSpec("record_id", ("chest_pain_type",), (), "target")
    train = training_rows(load_records(spark, folder), CLINICAL)
    model = fit_tabular(train, spec, max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL)
    groups = (train.groupBy("chest_pain_type")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("target") == 1).alias("positives"))
              .where((F.col("rows") >= min_rows) & (F.col("positives") > 0)
                     & (F.col("positives") < F.col("rows"))))
    out = scored(model, groups, ["chest_pain_type", "rows"])
    return out.select(category_text("chest_pain_type").alias("category"), "rows", "probability")


HEART_SINGLE_FACTOR_FIT_SQL = f"""
SELECT CAST(chest_pain_type AS VARCHAR) AS category, count(*) AS rows,
       avg(target) AS probability
FROM heart_records WHERE {train_sql('record_id')} AND {usable_sql()}
GROUP BY chest_pain_type
HAVING count(*) >= 20 AND sum(target) > 0 AND sum(target) < count(*)
"""


def heart_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save over an earlier artifact, load it back and compare test scores."""
    records = load_records(spark, folder)
    path = f"{run_folder(spark, 'clinical-roundtrip')}/model"
    earlier = fit_tabular(training_rows(records), CLINICAL, max_iter=1)
    save_pipeline(earlier, path)
    trained = train_tabular_classifier(records, CLINICAL, artifact=path)
    loaded = load_pipeline(path)
    test = test_rows(records)
    before = trained.scores.select("record_id", F.col("probability").alias("p_before"),
                                   F.col("prediction").alias("y_before"))
    after = scored(loaded, test, ["record_id"]).select(
        "record_id", F.col("probability").alias("p_after"), F.col("prediction").alias("y_after"))
    both = before.join(after, "record_id", "full_outer")
    return both.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.coalesce(F.max(F.abs(F.col("p_before") - F.col("p_after"))),
                   F.lit(0.0)).alias("max_abs_difference"),
        F.count_if(~F.col("y_before").eqNullSafe(F.col("y_after"))).alias("predictions_differing"))


def heart_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each named feature in the clinical model trained on the
    folder's records, plus the intercept (position -1).

    One-hot blocks are collinear with the intercept, so only differences
    within a block are meaningful; the numbers are on their raw scale.
    """
    from streamscore.plans.topics import clinical_artifact
    model = load_pipeline(clinical_artifact(spark, folder))
    names = feature_names(model.stages[0], CLINICAL)
    lr = model.stages[-1]
    rows = [(-1, "intercept", float(lr.intercept))] + [
        (i, name, float(w)) for i, (name, w) in enumerate(zip(names, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def heart_serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: mean and share of zeros among usable training rows and
    among scorable messages, redelivered copies once, to see when served data drifts from training."""
    from streamscore.operators.messages import (
        accepted_clinical, distinct_messages, parsed_clinical)
    from streamscore.plans.topics import heart_topic
    records = load_records(spark, folder)
    train = training_rows(records)
    indexer = category_indexer(CLINICAL).fit(train)
    served = parsed_clinical(distinct_messages(heart_topic(spark, folder))).where(
        accepted_clinical(seen_categories(indexer, CLINICAL)))

    def profile(df, side):
        wide = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(CLINICAL_FEATURES)],
                      *[F.avg((F.col(c) == 0).cast("double")).alias(f"z{i}")
                        for i, c in enumerate(CLINICAL_FEATURES)],
                      F.count(F.lit(1)).alias("n"))
        rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias(f"{side}_mean"),
                                  F.col(f"z{i}").alias(f"{side}_zero_share"),
                                  F.col("n").alias(f"{side}_rows"))
                         for i, c in enumerate(CLINICAL_FEATURES)])
        return wide.select(F.inline(rows))

    both = profile(train, "train").join(profile(served, "served"), "feature")
    return both.withColumn(
        "mean_shift", F.col("served_mean") - F.col("train_mean"))


def heart_model_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Reliability of the clinical model's probabilities on the test split:
    per probability bin [k/bins, (k+1)/bins), the scored records, their mean
    predicted risk and the observed share with target 1."""
    trained = train_tabular_classifier(load_records(spark, folder), CLINICAL)
    scores = trained.scores
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return scores.groupBy(bin_index.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("target")).alias("observed_risk"),
    ).select((F.col("bin") / bins).alias("bin_start"), ((F.col("bin") + 1) / bins).alias("bin_end"),
             "rows", "mean_probability", "observed_risk")
