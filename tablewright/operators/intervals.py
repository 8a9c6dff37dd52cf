"""Joins of values with the intervals that hold them, without comparing all with all.

Each interval gets a bucket width, the first power of two above its length, so it touches at most
two buckets of that width. Values are looked up once for each width that occurs. Long and short
intervals can be mixed, and the join is an ordinary one on equal buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Places beyond this share a bucket; the exact comparison follows anyway.
FAR = 1 << 61


def _place(value: Column, kind: T.DataType) -> Column:
    """A whole number that grows with the value."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        place = F.unix_micros(value.cast("timestamp"))
    elif isinstance(kind, T.DateType):
        place = F.unix_date(value).cast("long")
    elif isinstance(kind, T.IntegralType):
        place = value.cast("long")
    elif isinstance(kind, T.NumericType):
        return F.floor(F.least(F.greatest(value.cast("double"), F.lit(float(-FAR))), F.lit(float(FAR)))).cast("long")
    else:
        raise TypeError(f"intervals hold numbers, dates or times, not {kind.simpleString()}")
    return F.least(F.greatest(place, F.lit(-FAR)), F.lit(FAR))


def interval_join(values: DataFrame, intervals: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """All pairs of rows with ``value BETWEEN low AND high``, with the columns of both.

    The three are SQL expressions of the same type, the first over ``values``, the others over
    ``intervals``. A NULL in any of them matches nothing.
    """
    kind = values.select(F.expr(value)).schema[0].dataType
    ends = (_place(F.expr(end), kind) for end in (low, high))
    ranges = intervals.withColumns(dict(zip(("_from", "_to"), ends, strict=True))).where(F.expr(f"{low} <= {high}"))
    ranges = ranges.withColumn("_width", F.length(F.bin(F.col("_to") - F.col("_from"))))
    widths = sorted(row[0] for row in ranges.select("_width").distinct().collect())  # at most 63
    buckets = F.sequence(F.expr("shiftright(_from, _width)"), F.expr("shiftright(_to, _width)"))
    ranges = ranges.withColumn("_bucket", F.explode(buckets)).drop("_from", "_to")
    points = values.withColumn("_at", _place(F.expr(value), kind)).where("_at IS NOT NULL")
    points = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
    points = points.withColumn("_bucket", F.expr("shiftright(_at, _width)")).drop("_at")
    return points.join(ranges, ["_width", "_bucket"]).where(F.expr(f"{value} BETWEEN {low} AND {high}")).drop("_width", "_bucket")
