"""Inventory of a landing directory's deliveries, with data line counts.

Given the delivery listing (one row per delivered file) and the line tables
of the feeds, count each delivery's data lines with one grouped aggregation
per feed (partial aggregation on the map side) and left-join the counts to
the listing, so deliveries without lines keep a count of 0. CSV deliveries
without a header are zero-byte files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_FEEDS = ("invoices", "fire_calls")

# SQL stating the same result over tables named like the inputs.
FILE_INVENTORY_SQL = """
SELECT i.file_id, i.feed, i.path, i.arrived_at,
       COALESCE(c.n, 0) AS data_lines,
       (i.feed IN ('invoices', 'fire_calls') AND i.header IS NULL) AS zero_bytes
FROM inbox_files i
LEFT JOIN (
  SELECT file_id, COUNT(*) AS n FROM (
    SELECT file_id FROM invoice_lines UNION ALL SELECT file_id FROM fire_call_rows
    UNION ALL SELECT file_id FROM people_lines UNION ALL SELECT file_id FROM flight_lines) x
  GROUP BY file_id) c ON c.file_id = i.file_id
"""


def file_inventory(listing: DataFrame, lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per delivery: file_id, feed, path as stored, arrival, data line count, zero-byte flag."""
    counts = None
    for feed, lines in lines_by_feed.items():
        c = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
        counts = c if counts is None else counts.unionByName(c)
    out = listing.select("file_id", "feed", "path", "arrived_at", "header")
    if counts is not None:
        counts = counts.groupBy("file_id").agg(F.sum("data_lines").alias("data_lines"))
        out = out.join(counts, "file_id", "left")
    else:
        out = out.withColumn("data_lines", F.lit(0))
    return out.select(
        "file_id", "feed", "path", "arrived_at",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        (F.col("feed").isin(*CSV_FEEDS) & F.col("header").isNull()).alias("zero_bytes"),
    )


def file_inventory_from(spark, tables_dir: str) -> DataFrame:
    """``file_inventory`` over Parquet tables named inbox_files, invoice_lines, fire_call_rows,
    people_lines and flight_lines in ``tables_dir``."""
    def read(n: str) -> DataFrame:
        return spark.read.parquet(f"{tables_dir}/{n}.parquet")

    return file_inventory(read("inbox_files"), {
        "invoices": read("invoice_lines").select("file_id"),
        "fire_calls": read("fire_call_rows").select("file_id"),
        "people": read("people_lines").select("file_id"),
        "flights": read("flight_lines").select("file_id"),
    })
