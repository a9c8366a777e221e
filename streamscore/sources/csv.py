"""Header CSV files read under a declared schema.

Columns bind by position (header names are ignored), an empty cell is null
(a quoted empty cell is an empty string),
an unparseable cell is null (permissive mode), a short line is padded and
extra cells are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscore.schema import CLINICAL_RECORD_SCHEMA, REVIEW_RECORD_SCHEMA


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             multi_line: bool = False, escape: str | None = None) -> DataFrame:
    """Read header CSV files under ``schema``; nothing is inferred.

    ``multi_line`` lets a quoted cell span lines and ``escape='"'`` reads a
    doubled quote as one quote; both are off by default, as in Spark.
    """
    reader = (spark.read.schema(schema)
              .option("header", "true")
              .option("enforceSchema", "true")
              .option("mode", "PERMISSIVE")
              .option("nanValue", "NaN")
              # An unquoted empty cell is null, a quoted "" an empty string:
              # with the default nullValue of "" Spark would null both.
              .option("nullValue", "\u0000")
              .option("multiLine", str(multi_line).lower()))
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(path)


def read_clinical_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Clinical records: record_id, site, eleven features, target."""
    return read_csv(spark, path, CLINICAL_RECORD_SCHEMA, **options)


def read_review_csv(spark: SparkSession, path: str, *, multi_line: bool = True,
                    escape: str | None = '"') -> DataFrame:
    """Labelled reviews: review_id, review, label. Review text may hold quotes
    and newlines, so quoted multi-line cells are on by default."""
    return read_csv(spark, path, REVIEW_RECORD_SCHEMA, multi_line=multi_line,
                    escape=escape)


def read_review_csv_records(spark: SparkSession, path: str, *, multi_line: bool = True
                            ) -> DataFrame:
    """Labelled reviews with what is wrong with damaged records: (review_id,
    review, label, reason, record), one row per record of the files.

    A sound record has neither reason nor record. A damaged one keeps its
    review_id where it can be read and its whole text as ``record``; the reason is
    'missing_cell', 'extra_cell', 'bad_id' or 'bad_label'. Quoted cells may span
    lines, so a file is read by one task: store large inputs in many files, or
    pass ``multi_line=False`` where no review has a line break, which lets Spark
    split files."""
    schema = T.StructType([*REVIEW_RECORD_SCHEMA, T.StructField("record", T.StringType())])
    rows = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "record").option("escape", '"')
            .option("nullValue", "\u0000").option("multiLine", str(multi_line).lower()).csv(path))
    cells = F.from_csv("record", "id string, review string, label string, more string",
                       {"escape": '"', "nullValue": "\u0000"})
    reason = (F.when(F.col("record").isNull(), None)
              .when(cells["more"].isNotNull(), "extra_cell")
              .when(cells["label"].isNull(), "missing_cell")
              .when(F.col("review_id").isNull(), "bad_id").otherwise("bad_label"))
    sound = F.col("record").isNull()
    return rows.select("review_id", F.when(sound, F.col("review")).alias("review"),
                       F.when(sound, F.col("label")).alias("label"), reason.alias("reason"), "record")
