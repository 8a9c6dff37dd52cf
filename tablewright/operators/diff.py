"""Bag difference between two row sets, as a change report.

Both sides are tagged (-1 for the old side, +1 for the new), unioned and
grouped by the whole row, so equal rows cancel and NULLs compare as equal.
One aggregation with map-side combining; a row that repeats many times is a
single group carrying a count, never a list of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added (``change`` = 'added') and removed ('removed'), each repeated by its count difference."""
    cols = old.columns
    tagged = old.select(*cols, F.lit(-1).alias("__d")).unionByName(new.select(*cols, F.lit(1).alias("__d")))
    net = tagged.groupBy(*cols).agg(F.sum("__d").alias("__net")).where(F.col("__net") != 0)
    return net.select(
        F.when(F.col("__net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *cols,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("__net")).cast("int"))).alias("__one"),
    ).drop("__one")
