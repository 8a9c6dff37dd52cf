"""Type inference over text columns, computed as one distributed aggregation.

Raw CSV fields arrive as text. To choose a column type the loader asks, for
every column at once, whether all non-empty values parse as each candidate
type. That is a single ``agg`` with partial (map-side) aggregation, so the
driver only receives a handful of flags per column, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import parse

INT, BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, STRING = (
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.StringType(),
)


# Bit of each candidate type in a value's "fits" mask, in the order rules are tried.
_CANDIDATES = [("int", 1, INT), ("bigint", 2, BIGINT), ("double", 4, DOUBLE), ("timestamp", 8, TIMESTAMP),
               ("boolean", 16, BOOLEAN)]


def _fits_mask(c: str, timestamp_pattern: str | None, with_boolean: bool):
    """Bitmask of the candidate types a non-empty text value converts to.

    One CASE picks the value's shape first, so each value only runs the
    conversions its shape needs (failed casts are costly in ANSI mode).
    """
    value = F.col(f"`{c}`")
    integer_bits = (F.when(value.try_cast("int").isNotNull(), 1).otherwise(0)
                    + F.when(value.try_cast("bigint").isNotNull(), 2).otherwise(0) + 4)
    other = F.lit(0)
    if timestamp_pattern:
        other = other + F.when(parse.timestamp_utc(value, timestamp_pattern).isNotNull(), 8).otherwise(0)
    if with_boolean:
        other = other + F.when(value.rlike(parse.BOOLEAN_TEXT), 16).otherwise(0)
    return (F.when(value.rlike(parse.INTEGER_TEXT), integer_bits)
            .when(value.rlike(parse.NUMBER_TEXT), F.when(value.try_cast("double").isNotNull(), 4).otherwise(0))
            .otherwise(other))


def infer_text_types(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    *,
    timestamp_pattern: str | None = None,
    with_boolean: bool = False,
) -> dict[str, T.DataType]:
    """Pick a type for each text column from all of its non-empty values.

    The first rule that every non-empty value satisfies wins: INT (32-bit
    integers), BIGINT, DOUBLE (any number), TIMESTAMP (when a pattern is
    given), BOOLEAN (when enabled, true/false in any case), else STRING. A
    column without non-empty values is STRING.

    Each value becomes a bitmask of the types it fits and each column needs
    one ``bit_and`` aggregate, so the aggregation stays small (and inside
    generated code) however many columns there are.
    """
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`")
        present = value.isNotNull() & (value != F.lit(""))
        aggs.append(F.bit_and(F.when(present, _fits_mask(c, timestamp_pattern, with_boolean))).alias(f"m{i}"))
    row = df.agg(*aggs).first()
    result: dict[str, T.DataType] = {}
    for i, c in enumerate(columns):
        mask = row[f"m{i}"]
        chosen: T.DataType = STRING
        if mask:
            for _, bit, dtype in _CANDIDATES:
                if mask & bit:
                    chosen = dtype
                    break
        result[c] = chosen
    return result


def convert_text(c: str, dtype: T.DataType, *, timestamp_pattern: str | None = None):
    """Expression turning a text column into ``dtype``; values that don't fit give NULL."""
    value = F.col(c)
    if isinstance(dtype, T.StringType):
        return parse.blank_to_null(value)
    if isinstance(dtype, T.IntegerType):
        return parse.strict_int(value)
    if isinstance(dtype, T.LongType):
        return parse.strict_long(value)
    if isinstance(dtype, T.DoubleType):
        return parse.number_double(value)
    if isinstance(dtype, T.BooleanType):
        return parse.strict_boolean(value)
    if isinstance(dtype, T.TimestampType):
        if not timestamp_pattern:
            return value.try_cast("timestamp")
        return parse.timestamp_utc(value, timestamp_pattern)
    if isinstance(dtype, T.DateType):
        return value.try_cast("date")
    return value.try_cast(dtype)
