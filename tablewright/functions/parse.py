"""Strict text-to-type conversions used when loading raw files.

Every function returns a Column expression that stays inside Spark's code
generation (no Python UDFs). Conversions never raise on bad input: a value
that does not parse becomes NULL, and callers that must report bad values
compare the text with the result (see ``operators.rescue``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions that define which texts count as numbers.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TEXT = r"^(?i)(true|false)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text means a missing value."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strict_int(c: Column | str) -> Column:
    """32-bit integer from integer text; decimals, words and overflow give NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """64-bit integer from integer text; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def truncating_int(c: Column | str) -> Column:
    """32-bit integer from integer or decimal text, truncated toward zero ('3.0' -> 3)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,18)").try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Double from plain decimal text ('1.25'); '1,25', 'n/a' and exponents give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def number_double(c: Column | str) -> Column:
    """Double from any number text, exponents included."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def strict_boolean(c: Column | str) -> Column:
    """Boolean from 'true' or 'false' in any letter case."""
    c = _col(c)
    return F.when(c.rlike(BOOLEAN_TEXT), F.lower(c) == F.lit("true"))


def timestamp_utc(c: Column | str, pattern: str) -> Column:
    """Timestamp parsed with a datetime pattern and read as UTC, whatever the session zone.

    Invalid dates such as the 31st of February give NULL.
    """
    c = _col(c)
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " Z"))


def date_with(c: Column | str, pattern: str) -> Column:
    """Date parsed with a datetime pattern; unparseable text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("date")


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero, as ``round`` in SQL does."""
    return F.round(_col(c), scale)


def truncate_toward_zero(c: Column | str) -> Column:
    """Drop the fraction, keeping the column's numeric type (2.96 -> 2.0, -1.75 -> -1.0)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def capitalize_words(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(_col(c))
