"""Sales by country and month, kept in step with the invoice table while its rows are added and corrected.

Each run finds the groups that have lines which were added or ended since the version that was
applied last, and totals only these again. The totals record the versions that they have applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.merge import WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedInsert
from tablewright.plans.customer_totals import LINE_AMOUNT
from tablewright.storage import stored
from tablewright.tables.versioned import VersionedTable

#: ``sales`` names the group and is never NULL.
SALES_DDL = "sales STRING, Country STRING, month DATE, invoices BIGINT, lines BIGINT, revenue DOUBLE"


def _grouped(lines: DataFrame) -> DataFrame:
    country = F.col("Country") if "Country" in lines.columns else F.lit(None).cast("string")
    lines = lines.withColumns({"Country": country, "month": F.trunc("InvoiceDate", "month")})
    return lines.withColumn("sales", F.to_json(F.struct("Country", "month")))


def update_country_sales(totals: VersionedTable, invoices: VersionedTable) -> int | None:
    """Bring ``totals`` to the current version of ``invoices``, as one version; ``None`` if it is applied.

    ``totals`` is made on first use. NULL is a group of its own in both columns, and a group without
    lines has no row. If the invoices were rewritten or rows erased since, all groups are totalled again.
    """
    totals.create(SALES_DDL)
    applied = totals.loaded_files().agg(F.max(F.col("path").cast("int"))).first()[0]
    version = invoices.version
    if applied == version:
        return None
    changed, latest = _grouped(invoices.row_spans()), invoices.log[version]
    if applied is not None and max(latest["base_version"], latest["oldest_readable"]) <= applied:
        changed = changed.where((F.col("valid_from") > applied) | (F.col("valid_to") > applied)).select("sales")
    else:
        changed = changed.select("sales").union(totals.read().select("sales"))
    changed = stored(changed.distinct())
    sums = _grouped(invoices.read()).join(changed, "sales", "left_semi").groupBy("sales", "Country", "month").agg(
        F.count_distinct("InvoiceNo").alias("invoices"), F.count("*").alias("lines"), F.round(F.sum(F.expr(LINE_AMOUNT)), 2).cast("double").alias("revenue"))
    clauses = [WhenMatchedDelete("s.lines IS NULL"), WhenMatchedUpdate(all=True), WhenNotMatchedInsert(all=True, condition="s.lines IS NOT NULL")]
    return totals.merge(changed.join(sums, "sales", "left"), ["sales"], clauses, loaded_files=[str(version)])


def country_sales(totals: VersionedTable) -> DataFrame:
    return totals.read().drop("sales")
