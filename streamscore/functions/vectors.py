"""Vector helpers for model outputs."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_probability(probability: str = "probability") -> Column:
    """P(class 1) from a binary model's probability vector."""
    return vector_to_array(F.col(probability)).getItem(1)


def component_sum(vector: Column | str) -> Column:
    """Sum of a vector's components, from those it stores: a sparse vector costs
    what it holds, however long it is."""
    return F.aggregate(F.unwrap_udt(vector)["values"], F.lit(0.0), lambda total, x: total + x)
