"""Reading landing files: listing, numbered lines, CSV bound by header name, JSON lines.

All readers work from an explicit list of files (the new files of a load) so
that a load never re-reads files that were loaded before. CSV files go through
Spark's CSV reader once for each distinct header, so files whose headers add,
drop or reorder columns load correctly in the same job. Only readers that must
say which line a row came from number the lines, from one stored scan.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.storage import stored

_GLOB_CHARS = "\\[]{}*?"

PATH = "_source_path"
LINE_NO = "_line_no"
POSITION = "_position"
VALUE = "_line"


def escape_glob(path: str) -> str:
    """Escape characters that Spark's file readers would treat as a glob pattern."""
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def local_as_uri(path: str) -> str:
    """A plain path as other functions here spell it: local files as ``file:/abs/path``."""
    if path.startswith("file:///"):
        return "file:/" + path[len("file:///"):]
    return "file:" + path if path.startswith("/") else path


def canonical_path(path: str) -> str:
    """One spelling per file from a URI-encoded path: decoded, and as :func:`local_as_uri` has it."""
    from urllib.parse import unquote

    return local_as_uri(unquote(path))


def canonical_path_col(c: Column) -> Column:
    """Spark-side twin of :func:`canonical_path` for ``_metadata.file_path``."""
    decoded = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:///", "file:/")


def _option_time(time: datetime) -> str:
    """A time for the reader's listing filters, which compare milliseconds and take it as UTC here."""
    time = time if time.tzinfo is not None else time.replace(tzinfo=timezone.utc)
    return time.astimezone(timezone.utc).replace(tzinfo=None).isoformat(timespec="milliseconds")


def list_files(spark: SparkSession, directory: str, glob: str = "*", modified_by: datetime | None = None,
               modified_after: datetime | None = None) -> list[str]:
    """Canonical paths of all files under ``directory`` (recursively), zero-byte files included.

    ``modified_by`` keeps only files last modified at or before that time, so a
    load at time T takes exactly the files that had arrived by T, and ``modified_after``
    only those modified later than that time. The listing uses Spark's own file
    index and its filters, so it follows the cluster's file system. Hidden files (names starting with ``_``
    or ``.``) are skipped.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob != "*":
        reader = reader.option("pathGlobFilter", glob)
    if modified_by is not None:
        # modifiedBefore is exclusive
        reader = reader.option("modifiedBefore", _option_time(modified_by + timedelta(milliseconds=1)))
    if modified_after is not None:
        reader = reader.option("modifiedAfter", _option_time(modified_after))
    reader = reader.option("timeZone", "UTC")
    try:
        files = reader.load(escape_glob(directory)).inputFiles()
    except Exception as exc:  # a missing landing directory holds no files
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(canonical_path(f) for f in files)


def list_deliveries(spark: SparkSession, directory: str, after: datetime | None = None) -> list[tuple[str, datetime]]:
    """Canonical paths of all files under ``directory`` with the time when each was last written (UTC).

    With ``after``, only files written later than that are listed, so a run that follows another
    one asks for the times of the new files alone.
    """
    context, found = spark.sparkContext, []
    for file in list_files(spark, directory, modified_after=after):
        path = context._jvm.org.apache.hadoop.fs.Path(file)
        written = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).getModificationTime()
        found.append((file, datetime.fromtimestamp(written / 1000, tz=timezone.utc)))
    return found


def _split_table(raw: DataFrame) -> DataFrame:
    """One row per file split: first row id, line offset within the file and the file's first line."""
    splits = raw.groupBy(PATH, "_block").agg(
        F.min("_rid").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(VALUE, "_rid").alias("_first_line"),
    )
    by_file = Window.partitionBy(PATH).orderBy("_block")
    return splits.select(
        PATH,
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.first(F.when(F.col("_block") == 0, F.col("_first_line")), ignorenulls=True)
        .over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_header"),
    )


def _numbered(spark: SparkSession, files: Sequence[str], parsed: Column | None = None) -> DataFrame:
    """Lines with their file's first line as ``_header``, numbered from 1 in each file.

    A line's number is its position in its split plus the line count of the
    file's earlier splits. The counts and the lines come from the same stored
    scan, so they agree however Spark would split the files another time.
    ``parsed``, an expression over the line (column ``value``), is evaluated
    in that scan as ``_parsed``.
    """
    extra = [parsed.alias("_parsed")] if parsed is not None else []
    raw = stored(spark.read.text([escape_glob(f) for f in files]).select(
        F.col("value").alias(VALUE),
        canonical_path_col(F.col("_metadata.file_path")).alias(PATH),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        *extra,
    ))
    return raw.join(_split_table(raw), [PATH, "_block"]).select(
        PATH,
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias(LINE_NO),
        VALUE,
        "_header",
        *(["_parsed"] if parsed is not None else []),
    )


def read_numbered_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines of ``files`` as (``_source_path``, ``_line_no``, ``_line``), numbered from 1 per file."""
    if not files:
        schema = "_source_path STRING, _line_no BIGINT, _line STRING"
        return spark.createDataFrame([], schema)
    return _numbered(spark, files).drop("_header")


def parse_header(line: str) -> list[str]:
    """Column names of a CSV header line (RFC 4180 quoting)."""
    return next(csv.reader(io.StringIO(line)))


def _headers(spark: SparkSession, files: Sequence[str]) -> dict[str, str]:
    """The first line with text of each file that has one, in the order of ``files``."""
    first = (spark.read.text([escape_glob(f) for f in files])
             .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
             .select(canonical_path_col(F.col("_metadata.file_path")).alias(PATH), "value",
                     F.monotonically_increasing_id().alias("_rid"))
             .groupBy(PATH).agg(F.min_by("value", "_rid").alias("_header")))
    found = {r[PATH]: r["_header"] for r in first.collect()}
    return {f: found[f] for f in files if f in found}


def _distinct_names(headers: Iterable[Sequence[str]]) -> list[str]:
    """Every column name in order of appearance, in its first spelling; case makes no difference."""
    names: dict[str, str] = {}
    for header in headers:
        for name in header:
            names.setdefault(name.lower(), name)
    return list(names.values())


def _position(name: str, header: Sequence[str]) -> int | None:
    return next((i for i, n in enumerate(header) if n.lower() == name.lower()), None)


def read_csv_by_header(
    spark: SparkSession,
    files: Sequence[str],
    columns: Iterable[str] | None = None,
    multiline: bool = False,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Rows of CSV files with a header, every field as text, bound by header name.

    Returns the rows and the distinct headers (header line to names), by the first file
    that has them. Each row has ``_source_path`` and one text column per requested name
    (default: every name in any header, in order of first appearance). Names match
    whatever their case. A file whose header lacks a name gives NULL there. Empty fields
    are NULL; text is kept as written. With ``multiline``, quoted fields may hold line breaks;
    each file is then read by one task.
    """
    headers = _headers(spark, files) if files else {}
    parsed = {h: parse_header(h) for h in headers.values()}
    columns = list(columns) if columns is not None else _distinct_names(parsed.values())
    rows = spark.createDataFrame([], ", ".join([f"{PATH} STRING", *(f"`{c}` STRING" for c in columns)]))
    for i, (line, names) in enumerate(parsed.items()):
        schema = ", ".join(f"_c{k} STRING" for k in range(len(names)))
        own = [escape_glob(f) for f, h in headers.items() if h == line]
        part = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", multiline).csv(own)
        at = [_position(c, names) for c in columns]
        part = part.select(
            canonical_path_col(F.col("_metadata.file_path")).alias(PATH),
            *[(F.lit(None).cast("string") if k is None else F.col(f"_c{k}")).alias(c)
              for c, k in zip(columns, at, strict=True)])
        rows = part if i == 0 else rows.union(part)
    return rows, parsed


def read_numbered_csv(spark: SparkSession, files: Sequence[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """As :func:`read_csv_by_header`, with each row's ``_line_no`` (from 1) and ``_header`` line."""
    if not files:
        return spark.createDataFrame([], f"{PATH} STRING, {LINE_NO} BIGINT, _header STRING"), {}
    parsed_headers = {h: parse_header(h) for h in _headers(spark, files).values()}
    columns = _distinct_names(parsed_headers.values())
    width = max((len(v) for v in parsed_headers.values()), default=1)
    field_schema = ", ".join(f"_c{i} STRING" for i in range(width))
    fields = F.from_csv(F.col("value"), field_schema, {"escape": '"', "mode": "PERMISSIVE"})
    data = _numbered(spark, files, parsed=fields).where(F.col(LINE_NO) > 1).select(
        PATH, (F.col(LINE_NO) - 1).alias(LINE_NO), "_header",
        F.array(*[F.col("_parsed").getField(f"_c{i}") for i in range(width)]).alias("_v"))
    out = [PATH, LINE_NO, "_header"]
    for name in columns:
        # header line -> 1-based position of this column; a header without it gives NULL
        places = {h: _position(name, names) for h, names in parsed_headers.items()}
        entries = [F.lit(x) for h, k in places.items() if k is not None for x in (h, k + 1)]
        out.append(F.element_at(F.col("_v"), F.element_at(F.create_map(*entries), F.col("_header"))).alias(name))
    return data.select(*out), parsed_headers


def read_json_lines(
    spark: SparkSession,
    files: Sequence[str],
    fields: Sequence[str],
    numbered: bool = True,
) -> DataFrame:
    """JSON-lines files as text fields, keeping every line, with a malformed-line marker.

    Each named key is returned as text exactly as written (numbers as their
    text, JSON null and missing keys as NULL). ``_malformed`` is true for a
    line that is not one JSON object; such lines keep their text in ``_line``.

    Lines are numbered from 1 as ``_line_no``, for which all of them are stored first.
    Without ``numbered``, ``_position`` only puts the lines of a file in order.
    """
    # Text after the object would be ignored: as an array, such a line has more than one element or none.
    # With a row number in it, Spark parses a line once, in the scan, and not again for each use in a filter.
    line = F.when(F.monotonically_increasing_id() >= 0, F.concat(F.lit("["), F.col("value"), F.lit("]")))
    parsed = F.from_json(line, f"array<struct<{', '.join(f'`{f}`: string' for f in fields)}>>")
    place = LINE_NO if numbered else POSITION
    if not files:
        kind = "BIGINT" if numbered else "STRUCT<block: BIGINT, line: BIGINT>"
        texts = ", ".join(f"`{f}` STRING" for f in fields)
        return spark.createDataFrame([], f"{PATH} STRING, {place} {kind}, {VALUE} STRING, {texts}, _malformed BOOLEAN")
    if numbered:
        lines = _numbered(spark, files, parsed=parsed)
    else:
        position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
        lines = spark.read.text([escape_glob(f) for f in files]).select(
            canonical_path_col(F.col("_metadata.file_path")).alias(PATH), position.alias(POSITION),
            F.col("value").alias(VALUE), parsed.alias("_parsed"))
    lines = lines.withColumn("_parsed", F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0))))
    return lines.select(
        PATH,
        place,
        VALUE,
        *[F.col("_parsed").getField(f).alias(f) for f in fields],
        F.col("_parsed").isNull().alias("_malformed"),
    )
