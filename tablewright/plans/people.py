"""People JSON-lines feed: parsing, malformed-line quarantine and per-file upserts.

A people file is one JSON object per line with ``id``, ``fname``, ``lname``,
``dob`` and, in later files, ``phone``. The first file is a full snapshot;
each later file carries changes to known ids and new people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import parse
from tablewright.plans.ingest import pending_batches
from tablewright.sources import files as src
from tablewright.storage import few_rows
from tablewright.tables.versioned import VersionedTable

FIELDS = ["id", "fname", "lname", "dob", "phone"]

# Column order of a people table built from the parse (inferred JSON order).
TABLE_COLUMNS = ["dob", "fname", "id", "lname"]


def read_people(spark: SparkSession, files: Sequence[str], numbered: bool = False) -> DataFrame:
    """Every line of the files: source path, position, raw line, typed fields and a malformed flag.

    ``id`` becomes BIGINT from a JSON number or digit text (NULL otherwise);
    the other fields are text as written, NULL when null or missing. With ``numbered``,
    the position is a line number.
    """
    lines = src.read_json_lines(spark, files, FIELDS, numbered)
    return lines.select(
        src.PATH, src.LINE_NO if numbered else src.POSITION, src.VALUE,
        parse.strict_long("id").alias("id"),
        F.col("fname"), F.col("lname"), F.col("dob"), F.col("phone"),
        "_malformed",
    )


def parse_people(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Valid lines of the files (malformed ones skipped), keeping source position columns."""
    return read_people(spark, files).where(~F.col("_malformed")).drop("_malformed", src.VALUE)


def malformed_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines that are not one JSON object: path, line number and the line as stored."""
    return (read_people(spark, files, numbered=True).where(F.col("_malformed"))
            .select(F.col(src.PATH).alias("path"), F.col(src.LINE_NO).cast("int").alias("line_no"),
                    F.col(src.VALUE).alias("line")))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Keep, for each non-NULL ``key``, the row that is last by ``order``; NULL-key rows all stay.

    With ``within``, each combination of those columns' values, none of them NULL, keeps its own.

    The rows are read once. ``max_by`` combines partially on the map side, so a key holding a
    large share of the rows does not end up as one big group in one task. Each NULL key is a
    group of its own.
    """
    cols = [c for c in df.columns if c != key and c not in within]
    own = df.withColumn("_alone", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    best = own.groupBy(*within, key, "_alone").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_best"))
    return best.select(*within, key, *[F.col("_best").getField(c).alias(c) for c in cols])


def ordered_source(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Parsed people of several files with the file's position (arrival order) as ``_file_order``."""
    order = few_rows(spark, [(p, i) for i, p in enumerate(files)], f"{src.PATH} STRING, _file_order INT")
    return parse_people(spark, files).join(order, src.PATH)


def upsert_source(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """One change row per id (the latest file, then the highest line wins), NULL ids all kept."""
    people = ordered_source(spark, files).select("id", "fname", "lname", "dob", "_file_order", src.POSITION)
    return latest_per_key(people, "id", ["_file_order", src.POSITION]).select(*TABLE_COLUMNS)


def apply_feed(table: VersionedTable, batches: Sequence[Sequence[str]]) -> list[int]:
    """Build the table from the first batch, then upsert each later batch on ``id`` as one version.

    The upserts are made together, so their number hardly matters; a person who has the new values
    already keeps the row. Each version records its files, and files that the table has applied
    before are skipped, so a rerun on the same files makes no version.
    """
    spark = table.spark
    versions = []
    if not table.exists():
        table.create(df=parse_people(spark, batches[0]).select(*TABLE_COLUMNS), loaded_files=batches[0])
        versions.append(0)
        batches = batches[1:]
    if turns := pending_batches(table, batches):
        order = few_rows(spark, [(path, i) for i, files in enumerate(turns) for path in files], f"{src.PATH} STRING, _turn INT")
        changes = ordered_source(spark, [path for files in turns for path in files]).join(order, src.PATH)
        changes = latest_per_key(changes.select("_turn", *TABLE_COLUMNS, "_file_order", src.POSITION), "id",
                                 ["_file_order", src.POSITION], within=["_turn"])
        versions += table.upsert_in_turn(changes.select("_turn", *TABLE_COLUMNS), "_turn", "id", turns)
    return versions
