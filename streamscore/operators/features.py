"""Tabular features: usable-row rules, category numbering, one-hot blocks and
the assembled vector, as stock MLlib stages so a fitted featurizer saves and
loads with ``PipelineModel``."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscore.schema import TabularSpec


def valid_label(label: str) -> Column:
    """True only for labels 0 and 1; null and NaN are false."""
    return F.coalesce(F.col(label).isin(0.0, 1.0), F.lit(False))


def complete_features(columns) -> Column:
    """True when every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.coalesce(cond, F.lit(False))


def usable(spec: TabularSpec) -> Column:
    """Rows a binary classifier can fit or score: label 0/1, all features present."""
    return valid_label(spec.label) & complete_features(spec.features)


def category_text(column: str | Column) -> Column:
    """A category value as the indexer compares it: the double as text ('4.0')."""
    column = F.col(column) if isinstance(column, str) else column
    return column.cast("string")


def index_columns(spec: TabularSpec) -> list[str]:
    return [f"{c}_index" for c in spec.categorical]


def onehot_columns(spec: TabularSpec) -> list[str]:
    return [f"{c}_onehot" for c in spec.categorical]


def category_indexer(spec: TabularSpec) -> StringIndexer:
    """Numbers each categorical column's values by falling frequency, ties by
    text; rows with a null or unseen value are skipped. One indexer covers all
    columns, so fitting is one aggregation over the rows."""
    return StringIndexer(inputCols=list(spec.categorical), outputCols=index_columns(spec),
                         handleInvalid="skip", stringOrderType="frequencyDesc")


def feature_stages(spec: TabularSpec) -> list:
    """Indexer, one-hot encoder and assembler, in pipeline order.

    The encoder keeps an invalid slot and drops the last one, which removes
    that same slot, so each block is k wide for k categories. The assembler
    puts the blocks first, then the numbers unscaled, and skips rows with a
    null or NaN.
    """
    assembler = VectorAssembler(inputCols=onehot_columns(spec) + list(spec.numeric),
                                outputCol="features", handleInvalid="skip")
    if not spec.categorical:
        return [assembler]
    encoder = OneHotEncoder(inputCols=index_columns(spec), outputCols=onehot_columns(spec),
                            dropLast=True, handleInvalid="keep")
    return [category_indexer(spec), encoder, assembler]


def categories_long(df: DataFrame, spec: TabularSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and categorical column: (keep..., column_name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in spec.categorical])
    return df.select(*keep, F.inline(pairs))


def category_index(train_rows: DataFrame, spec: TabularSpec) -> DataFrame:
    """(column_name, category, row_count, category_index) over usable training
    rows: the slot order the encoder uses."""
    counts = (categories_long(train_rows, spec)
              .groupBy("column_name", category_text("value").alias("category"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    order = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc("category"))
    return counts.withColumn("category_index",
                             (F.row_number().over(order) - 1).cast("double"))


def seen_categories(indexer: StringIndexerModel, spec: TabularSpec) -> Column:
    """True when every categorical value was seen when the indexer was fitted."""
    cond = F.lit(True)
    for column, labels in zip(spec.categorical, indexer.labelsArray):
        cond = cond & category_text(column).isin(list(labels))
    return F.coalesce(cond, F.lit(False))


def feature_names(indexer: StringIndexerModel, spec: TabularSpec) -> list[str]:
    """Name of each position of the assembled vector: 'column=category' for a
    slot, the column name for a number."""
    names = []
    for column, labels in zip(spec.categorical, indexer.labelsArray):
        names += [f"{column}={label}" for label in labels]
    return names + list(spec.numeric)
