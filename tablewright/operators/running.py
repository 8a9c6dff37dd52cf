"""Running totals within groups, however large a group is.

A window function alone brings each group into one task. Here rows are range-partitioned by group
and order, so a large group lies in several parts, one after the other. Totals run within each
part, and what earlier parts of the group hold is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.storage import stored


def running_totals(rows: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str] = (), highest: Sequence[str] = ()) -> DataFrame:
    """``rows`` with columns replaced by their sum or highest value over the group's rows up to this one.

    Rows that are equal in ``order`` count for each other. NULLs add nothing; a total over NULLs
    alone is NULL. ``groups`` must not hold NULLs.
    """
    placed = stored(rows.repartitionByRange(*groups, order).withColumn("_part", F.spark_partition_id()))
    totals = {c: F.sum for c in sums} | {c: F.max for c in highest}
    here = Window.partitionBy("_part", *groups).orderBy(order)
    before = Window.partitionBy(*groups).orderBy("_part")
    parts = placed.groupBy("_part", *groups).agg(*(total(c).alias(c) for c, total in totals.items()))
    parts = parts.select("_part", *groups, (F.row_number().over(before) > 1).alias("_later"), *(
        total(c).over(before.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_before_{c}") for c, total in totals.items()))
    # Only the first group of a part can have begun in an earlier one, so there is at most one row for each part.
    earlier = F.broadcast(parts.where("_later").drop("_later"))
    both = placed.withColumns({c: total(c).over(here) for c, total in totals.items()}).join(earlier, ["_part", *groups], "left")
    added = {c: F.coalesce(F.col(c) + F.col(f"_before_{c}"), c, f"_before_{c}") for c in sums}
    return both.withColumns(added | {c: F.greatest(c, f"_before_{c}") for c in highest}).select(*rows.columns)
