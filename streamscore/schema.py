"""Declared schemas, column roles and fixed phrases.

Nothing is inferred: every reader and parser takes one of these schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Clinical feature columns in table order.
CLINICAL_FEATURES = (
    "age", "sex", "chest_pain_type", "resting_bp_s", "cholesterol",
    "fasting_blood_sugar", "resting_ecg", "max_heart_rate", "exercise_angina",
    "oldpeak", "st_slope",
)
# Columns encoded one-hot, in feature-vector order.
CLINICAL_CATEGORICAL = ("chest_pain_type", "resting_ecg", "st_slope")
# Columns passed through unscaled, in feature-vector order after the one-hot blocks.
CLINICAL_NUMERIC = (
    "age", "sex", "resting_bp_s", "cholesterol", "fasting_blood_sugar",
    "max_heart_rate", "exercise_angina", "oldpeak",
)

# Verdict phrases: (prediction 1, anything else).
RISK_PHRASES = ("Risk of Heart Disease", "No Risk of Heart Disease")
SENTIMENT_PHRASES = ("Positive Sentiment", "Negative Sentiment")

# Topic names of the serving streams.
CLINICAL_INPUT_TOPIC = "heartinput"
CLINICAL_OUTPUT_TOPIC = "heartoutput"
REVIEW_INPUT_TOPIC = "sentimentinput"
REVIEW_OUTPUT_TOPIC = "sentimentoutput"

# Seed and training share of the key-hash split.
SPLIT_SEED = 42
TRAIN_PERCENT = 80

# Largest vocabulary the text featurizer keeps (CountVectorizer's default).
VOCABULARY_LIMIT = 262_144


def message_field_name(column: str) -> str:
    """JSON field name a message uses for a clinical column."""
    return "ST slope" if column == "st_slope" else column.replace("_", " ")


@dataclass(frozen=True)
class TabularSpec:
    """Column roles of a labelled table for the tabular classifier."""

    id_col: str = "record_id"
    categorical: tuple[str, ...] = CLINICAL_CATEGORICAL
    numeric: tuple[str, ...] = CLINICAL_NUMERIC
    label: str = "target"

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def with_id(self, id_col: str) -> "TabularSpec":
        return TabularSpec(id_col, self.categorical, self.numeric, self.label)


@dataclass(frozen=True)
class TextSpec:
    """Column roles of a labelled text table for the text classifier."""

    id_col: str = "review_id"
    text: str = "review"
    label: str = "label"


CLINICAL = TabularSpec()
REVIEWS = TextSpec()

CLINICAL_RECORD_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("site", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in CLINICAL_FEATURES]
    + [T.StructField("target", T.DoubleType())]
)

REVIEW_RECORD_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

# The clinical record as a message carries it: JSON field names, no label.
CLINICAL_MESSAGE_SCHEMA = T.StructType(
    [T.StructField(message_field_name(c), T.DoubleType()) for c in CLINICAL_FEATURES]
)

# Message envelope shared by the Kafka and file transports.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)
MESSAGE_ID = ("topic", "partition", "offset")

# Verdicts as they are published, with the number of the delivery they answer.
VERDICT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("delivery", T.StringType())])
