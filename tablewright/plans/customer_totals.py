"""Totals per customer, kept up to date as invoice files arrive.

Each batch of files adds its own totals to the stored ones; earlier files are not read again.
Sums, minima and maxima can be added like that, but the number of different invoices can't: an
invoice may be spread over several files. So a second table holds the invoices of each customer
that were counted. A batch adds those that it lacks, and their number goes to the totals.

Both tables record the files they have taken in. The invoices are written first. If a run fails
between the two writes, the next one finds the files missing from the totals, and takes the new
invoices from the versions of the invoice table that these files made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.merge import WhenMatchedUpdate, WhenNotMatchedInsert
from tablewright.plans.ingest import pending_files
from tablewright.plans.invoices import copied_rows
from tablewright.sources import files as src
from tablewright.storage import stored
from tablewright.tables.versioned import VersionedTable

#: ``customer`` is ``CustomerID`` as a key that is never NULL. Amounts are exact decimals, so that
#: the order in which batches are added makes no difference.
TOTALS_DDL = ("customer STRING, CustomerID STRING, invoices BIGINT, lines BIGINT, amount DECIMAL(38, 10), "
              "first_invoice TIMESTAMP, last_invoice TIMESTAMP")
COUNTED_DDL = "customer STRING, InvoiceNo STRING"

#: What a line adds to revenue: NULL if its quantity or price is.
LINE_AMOUNT = "Quantity * try_cast(UnitPrice AS DECIMAL(26, 10))"

ADD = [
    WhenMatchedUpdate({
        "invoices": "t.invoices + s.invoices",
        "lines": "t.lines + s.lines",
        "amount": "coalesce(t.amount + s.amount, t.amount, s.amount)",
        "first_invoice": "least(t.first_invoice, s.first_invoice)",
        "last_invoice": "greatest(t.last_invoice, s.last_invoice)",
    }),
    WhenNotMatchedInsert(all=True),
]


def _new_invoices(counted: VersionedTable, lines: DataFrame, files: Sequence[str]) -> DataFrame:
    """The invoices that ``files`` brought first, after adding them to ``counted``."""
    if todo := pending_files(counted, files):
        paths = counted.spark.createDataFrame([(path,) for path in todo], f"{src.PATH} STRING")
        found = lines.join(paths, src.PATH, "left_semi").where("InvoiceNo IS NOT NULL").select("customer", "InvoiceNo").distinct()
        found = stored(found)
        # Only the known invoices that are in this batch too leave the scan of the counted ones.
        known = counted.read().join(found, ["customer", "InvoiceNo"], "left_semi")
        counted.append(found.join(known, ["customer", "InvoiceNo"], "left_anti"), loaded_files=todo)
    paths = counted.spark.createDataFrame([(path,) for path in files], "path STRING")
    versions = counted.loaded_files().join(paths, "path").select("_version").distinct().collect()
    return counted.added_in([row["_version"] for row in versions])


def add_invoice_files(totals: VersionedTable, counted: VersionedTable, files: Sequence[str]) -> int | None:
    """Add the invoice files that ``totals`` lacks, as one version; ``None`` if it has them all.

    ``totals`` and ``counted`` are made on first use. A batch that is replayed, whole or in part,
    changes nothing, and the totals don't depend on how files are split into batches.
    """
    totals.create(TOTALS_DDL)
    counted.create(COUNTED_DDL)
    todo = pending_files(totals, files)
    if not todo:
        return None
    key = F.coalesce(F.concat(F.lit("id "), F.col("CustomerID")), F.lit("none"))
    lines = stored(copied_rows(totals.spark, todo).withColumn("customer", key))
    new = _new_invoices(counted, lines, todo).groupBy("customer").agg(F.count("*").alias("invoices"))
    added = lines.groupBy("customer", "CustomerID").agg(
        F.count("*").alias("lines"), F.sum(F.expr(LINE_AMOUNT)).cast("decimal(38, 10)").alias("amount"),
        F.min("InvoiceDate").alias("first_invoice"), F.max("InvoiceDate").alias("last_invoice"),
    )
    added = added.join(new, "customer", "left").withColumn("invoices", F.coalesce("invoices", F.lit(0)))
    return totals.merge(added, ["customer"], ADD, loaded_files=todo)


def customer_totals(totals: VersionedTable) -> DataFrame:
    """One row per customer: invoices, lines, revenue (rounded half up to 2 places), first and last invoice."""
    return totals.read().select(
        "CustomerID", "invoices", "lines", F.round("amount", 2).cast("double").alias("revenue"), "first_invoice", "last_invoice"
    )
