"""Invoice CSV feed: table schemas, the load-once casts, rescue loads and a quarantine split.

Invoice files arrive in a landing directory over time. Later files add a
``Country`` column and some reorder columns, so every load binds fields by
header name. The date-time pattern of ``InvoiceDate`` is ``d-M-y H.m``,
read as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import infer, parse
from tablewright.operators import rescue
from tablewright.plans.ingest import CsvLoad, LoadMode, LoadResult, load_csv, pending_files
from tablewright.sources import files as src
from tablewright.storage import stored
from tablewright.tables.versioned import VersionedTable

INVOICE_DATE_PATTERN = "d-M-y H.m"

# Columns of the invoice files, in their original header order.
INVOICE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]

# Typed table for batch loads: codes stay text so leading zeros survive.
BATCH_DDL = ("InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, "
             "InvoiceDate TIMESTAMP, UnitPrice DOUBLE, CustomerID STRING")

# Typed table for streamed loads: invoice and customer numbers as integers.
STREAM_DDL = ("InvoiceNo INT, StockCode STRING, Description STRING, Quantity INT, "
              "InvoiceDate TIMESTAMP, UnitPrice DOUBLE, CustomerID INT")

# Columns whose type is given when rescuing: codes stay text, and a bad number or date among the
# first files can't turn a whole column into text.
RESCUE_HINTS = {"InvoiceNo": T.StringType(), "CustomerID": T.StringType(), "Quantity": T.IntegerType(),
                "UnitPrice": T.DoubleType(), "InvoiceDate": T.TimestampType()}


def copy_load(with_country: bool = False) -> CsvLoad:
    """The batch load's projection: text as written, quantity truncated, strict price and date."""
    projection = {
        "InvoiceNo": lambda: parse.blank_to_null("InvoiceNo"),
        "StockCode": lambda: parse.blank_to_null("StockCode"),
        "Description": lambda: parse.blank_to_null("Description"),
        "Quantity": lambda: parse.truncating_int("Quantity"),
        "InvoiceDate": lambda: parse.timestamp_utc("InvoiceDate", INVOICE_DATE_PATTERN),
        "UnitPrice": lambda: parse.strict_double("UnitPrice"),
        "CustomerID": lambda: parse.blank_to_null("CustomerID"),
    }
    inputs = list(INVOICE_COLUMNS)
    if with_country:
        projection["Country"] = lambda: parse.blank_to_null("Country")
        inputs.append("Country")
    return CsvLoad(mode=LoadMode.PROJECT, projection=projection, inputs=inputs)


def copied_rows(spark: SparkSession, files: Sequence[str], with_country: bool = False) -> DataFrame:
    """The rows that the batch load makes of invoice files, each with its ``_source_path``."""
    load = copy_load(with_country)
    text, _ = src.read_csv_by_header(spark, files, load.inputs)
    return text.select(src.PATH, *(column().alias(name) for name, column in load.projection.items()))


def typed_load() -> CsvLoad:
    """Strict conversion into the table's own columns; other file columns are ignored."""
    return CsvLoad(mode=LoadMode.TYPED, timestamp_pattern=INVOICE_DATE_PATTERN, operation="streaming update")


def inferring_load(operation: str = "copy into") -> CsvLoad:
    """Columns new to the table get types inferred over the load's files."""
    return CsvLoad(mode=LoadMode.INFER, timestamp_pattern=INVOICE_DATE_PATTERN, operation=operation)


def rescuing_load() -> CsvLoad:
    """Given types for the known columns, inferred ones for others; values that don't fit go to ``_rescued_data``."""
    return CsvLoad(mode=LoadMode.RESCUE, timestamp_pattern=INVOICE_DATE_PATTERN, hints=RESCUE_HINTS,
                   operation="streaming update")


def create_batch_table(table: VersionedTable) -> VersionedTable:
    return table.create(BATCH_DDL, if_not_exists=True)


def create_rescue_table(table: VersionedTable) -> VersionedTable:
    """Empty table whose columns come from the first load, with a rescue column."""
    return table.create(T.StructType([T.StructField(rescue.RESCUED, T.StringType())]), if_not_exists=True)


QUARANTINE_DDL = "path STRING, line_no INT, raw STRING, bad_columns STRING"


def load_with_quarantine(clean: VersionedTable, quarantine: VersionedTable, files: Sequence[str],
                         types: T.StructType) -> tuple[LoadResult, int | None]:
    """Load files once, sending rows with unparseable values to a quarantine table.

    Clean rows (nothing rescued) go to ``clean`` with ``types``; the others go
    to ``quarantine`` with their source path, line number, every raw field as
    JSON in header order (empty fields as null), and the sorted names of the
    columns that failed. Each table records the files it loaded, so rerunning
    after a failure between the two commits completes the missing side
    without doubling rows.
    """
    spark = clean.spark
    clean.create(types, if_not_exists=True)
    quarantine.create(QUARANTINE_DDL, if_not_exists=True)
    todo_clean = pending_files(clean, files)
    todo_q = pending_files(quarantine, files)
    todo = list(dict.fromkeys(todo_clean + todo_q))
    if not todo:
        return LoadResult(None, 0, 0), None
    text, headers = src.read_numbered_csv(spark, todo)
    typed, bad_names = [], []
    for f in types.fields:
        if f.name in text.columns:
            raw = F.col(f"`{f.name}`")
            value = infer.convert_text(f.name, f.dataType, timestamp_pattern=INVOICE_DATE_PATTERN)
            bad_names.append(F.when(raw.isNotNull() & (raw != "") & value.isNull(), F.lit(f.name)))
        else:
            value = F.lit(None).cast(f.dataType)
        typed.append(value.alias(f.name))
    bad = F.array_join(F.array_sort(F.array_compact(F.array(*bad_names))), ",") if bad_names else F.lit("")
    raw_json = None
    for line, names in headers.items():
        as_json = F.to_json(F.struct(*[F.col(f"`{n}`").alias(n) for n in names]), {"ignoreNullFields": "false"})
        cond = F.col("_header") == F.lit(line)
        raw_json = F.when(cond, as_json) if raw_json is None else raw_json.when(cond, as_json)
    if raw_json is None:
        raw_json = F.lit(None).cast("string")
    is_bad = F.col("_bad") != F.lit("")
    # Both tables take their rows from here, so the lines are numbered and converted only once.
    staged = stored(text.withColumn("_bad", bad).select(
        src.PATH, src.LINE_NO, "_bad", F.when(is_bad, raw_json).alias("_raw"), *typed))
    def only(df, paths):
        if set(paths) == set(todo):
            return df
        wanted = spark.createDataFrame([(p,) for p in paths], f"{src.PATH} STRING")
        return df.join(wanted, src.PATH, "left_semi")

    q_version = None
    if todo_q:
        q_rows = only(staged.where(is_bad), todo_q).select(
            F.col(src.PATH).alias("path"), F.col(src.LINE_NO).cast("int").alias("line_no"),
            F.col("_raw").alias("raw"), F.col("_bad").alias("bad_columns"))
        q_version = quarantine.append(q_rows, operation="quarantine", loaded_files=todo_q)
    result = LoadResult(None, 0, 0)
    if todo_clean:
        clean_rows = only(staged.where(~is_bad), todo_clean).select(*types.fieldNames())
        v = clean.append(clean_rows, operation="copy into", loaded_files=todo_clean)
        result = LoadResult(v, len(todo_clean), clean.log[v]["rows_added"])
    return result, q_version


def rows_with_rescue(df: DataFrame) -> DataFrame:
    return rescue.rescued_rows(df)
