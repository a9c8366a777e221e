"""Message envelope expressions: decoding, JSON parsing and verdicts."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_utf8(column: str | Column) -> Column:
    """Message bytes as text; null stays null, empty bytes give ''."""
    column = F.col(column) if isinstance(column, str) else column
    return column.cast("string")


# Kinds of JSON values that are numbers, and the strings that stand for doubles.
NUMBER_KINDS = "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
NUMBER_NAMES = ("NaN", "Infinity", "-Infinity")
# A string that is, in full, a JSON number.
QUOTED_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _strict_array(items: Column, end: str, element: T.DataType) -> Column:
    """An array of JSON ``items`` and the item ``end``, parsed by strict rules."""
    return F.from_json(F.concat(F.lit("["), items, F.lit(f",{end}]")), T.ArrayType(element), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _with_numbers(df: DataFrame, parsed: Column, numbers: Callable[[Column], dict[str, Column]]
                  ) -> DataFrame:
    """``df`` with the columns that ``numbers`` makes of a parsed value.

    Text is parsed and fields are taken out of it once per row: a generator holds
    the finished numbers, so filters on them can't be pushed below it and copy
    either step."""
    keep = [F.col(f"`{c}`") for c in df.columns]
    found = F.transform(F.array(parsed), lambda value: F.struct(*[
        column.alias(name) for name, column in numbers(value).items()]))
    return df.select(*keep, F.explode_outer(found).alias("_parsed")).select(*keep, "_parsed.*")


def with_parsed_fields(df: DataFrame, text_col: str, schema: T.StructType,
                       names: dict[str, str]) -> DataFrame:
    """Add one double column per schema field, parsed from ``text_col``.

    Field names match exactly, case included, after JSON unescaping. A number
    gives its double, the strings 'NaN', 'Infinity' and '-Infinity' give those
    values, any other value gives null, and extra fields are ignored. Text that
    is not one strict JSON object, with nothing after it, gives null in every
    field: the text is read as the first of two array elements, so anything
    left over breaks the array or adds to it. The second has a field of a random
    name, which no text can bring itself.

    ``names`` maps JSON field names to output column names.
    """
    end = f"end_{uuid.uuid4().hex}"
    element = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields]
                           + [T.StructField(end, T.IntegerType())])

    def numbers(value: Column) -> dict[str, Column]:
        whole = (F.size(value) == 2) & (F.get(value, F.lit(1))[end] == 1)

        def number(name: str) -> Column:
            field = F.get(value, F.lit(0))[name]
            return F.when(whole & (F.schema_of_variant(field).rlike(NUMBER_KINDS)
                                   | F.try_variant_get(field, "$", "string").isin(*NUMBER_NAMES)),
                          F.try_variant_get(field, "$", "double"))
        return {names.get(f.name, f.name): number(f.name) for f in schema.fields}

    parsed = _strict_array(F.col(text_col), f'{{"{end}":1}}', element)
    return _with_numbers(df, parsed, numbers)


def with_repaired_fields(df: DataFrame, text_col: str, schema: T.StructType,
                         names: dict[str, str]) -> DataFrame:
    """Like ``with_parsed_fields``, but with three repairs: an array of exactly
    one object counts as that object, field names match whatever their ASCII
    letter case, and a string that is a JSON number counts as that number. A
    field that two differently written names match is null."""
    end = f"end_{uuid.uuid4().hex}"
    text = F.col(text_col)
    listed = F.when(text.rlike(r"\A[ \t\r\n]*\["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    # The fields of each object, in a list beside the list with the end mark.
    element = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))
    parsed = _strict_array(listed, f'[{{"{end}":1}}]', element)
    upper, lower = string.ascii_uppercase, string.ascii_lowercase

    def numbers(value: Column) -> dict[str, Column]:
        objects, mark = F.get(value, F.lit(0)), F.get(F.get(value, F.lit(1)), F.lit(0))
        whole = (F.size(value) == 2) & (F.size(objects) == 1) & F.array_contains(F.map_keys(mark), end)
        fields = F.map_entries(F.get(objects, F.lit(0)))

        def number(name: str) -> Column:
            same = F.filter(fields, lambda field: F.translate(field["key"], upper, lower) == name.lower())
            field = F.element_at(same, -1)["value"]
            text = F.try_variant_get(field, "$", "string")
            known = F.schema_of_variant(field).rlike(NUMBER_KINDS) | text.isin(*NUMBER_NAMES) | (
                (F.schema_of_variant(field) == "STRING") & text.rlike(QUOTED_NUMBER))
            one_name = F.size(F.array_distinct(F.transform(same, lambda field: field["key"]))) == 1
            return F.when(whole & one_name & known, text.cast("double"))
        return {names.get(f.name, f.name): number(f.name) for f in schema.fields}

    return _with_numbers(df, parsed, numbers)


def verdict(prediction: str | Column, phrases: tuple[str, str]) -> Column:
    """First phrase for prediction 1, the second for anything else (null and
    other classes included)."""
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(prediction == 1, phrases[0]).otherwise(phrases[1])


def truncate_utc(ts: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch, i.e.
    the UTC minute or hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)
