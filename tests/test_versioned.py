import glob
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright import TableError, VersionedTable, VersionExpiredError
from tablewright.operators.merge import WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedInsert

# invented people rows
FILE1 = [(1, "ada", "quill", "1970-01-15"), (2, "bo", "marsh", "1981-02-20"), (3, "C Dara", "nunn", "1992-03-25"),
         (4, "Eli", "Frost", "1963-04-30"), (5, None, "voss", "1988-05-05")]
SCHEMA = "id BIGINT, fname STRING, lname STRING, dob STRING"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def people(spark, root, clock=None):
    t = VersionedTable(spark, root, clock=clock)
    t.create(df=spark.createDataFrame(FILE1, SCHEMA))
    return t


def test_change_scenario_history_and_restore(spark, workdir):
    t = people(spark, os.path.join(workdir, "people"))
    t.delete("fname = 'C Dara'")
    t.delete(F.col("fname") == "bo")
    t.update({"fname": F.initcap("fname"), "lname": F.initcap("lname")}, "dob = '1970-01-15'")
    src = spark.createDataFrame(FILE1, SCHEMA).withColumn(
        "dob", F.when(F.col("id") == 1, "1970-01-16").otherwise(F.col("dob"))).withColumn(
        "fname", F.when(F.col("id") == 5, "fen").otherwise(F.col("fname")))
    t.merge(src, "s.id = t.id", [WhenMatchedDelete("t.fname = 'Eli' AND t.lname = 'Frost'"),
                                 WhenMatchedUpdate({"t.dob": "s.dob"}, "t.id = 1"),
                                 WhenMatchedUpdate(all=True), WhenNotMatchedInsert(all=True)])
    v4 = bag(t.read())
    assert [r[0] for r in v4] == [1, 2, 3, 5]
    assert v4[0] == (1, "Ada", "Quill", "1970-01-16") and v4[3][1] == "fen"
    t.delete()
    assert t.read().count() == 0 and t.columns() == ["id", "fname", "lname", "dob"]
    t.restore(timestamp=t.timestamp_of(4))
    assert bag(t.read()) == v4 and t.read(5).count() == 0
    assert bag(t.read(1)) == sorted(r for r in FILE1 if r[1] != "C Dara")
    ops = [r.operation for r in t.history().orderBy("version").collect()]
    assert ops == ["create", "delete", "delete", "update", "merge", "delete", "restore"]
    again = VersionedTable(spark, t.root)
    assert again.version == 6 and bag(again.read()) == v4 and again.count() == 4


def test_merge_refuses_two_sources_for_one_target(spark, workdir):
    t = people(spark, os.path.join(workdir, "p"))
    src = spark.createDataFrame([(1, "x", "y", "z"), (1, "u", "v", "w")], SCHEMA)
    with pytest.raises(TableError):
        t.merge(src, "s.id = t.id", [WhenMatchedUpdate(all=True)])
    assert t.version == 0 and bag(t.read()) == sorted(FILE1)


def test_null_keys_never_match_and_all_unmatched_rows_insert(spark, workdir):
    t = people(spark, os.path.join(workdir, "p"))
    src = spark.createDataFrame([(None, "n1", "a", None), (None, "n1", "a", None), (9, "new", "b", None)], SCHEMA)
    t.merge(src, "s.id = t.id", [WhenNotMatchedInsert(all=True)])
    assert t.read().count() == 8


def test_failed_commit_is_invisible(spark, workdir):
    t = people(spark, os.path.join(workdir, "p"))
    original = t._commit

    def crash(operation, **kw):
        raise RuntimeError("simulated crash")

    t._commit = crash
    with pytest.raises(RuntimeError):
        t.append(spark.createDataFrame([(7, "g", "h", None)], SCHEMA))
    t._commit = original
    fresh = VersionedTable(spark, t.root)
    assert fresh.version == 0 and fresh.read().count() == 5


def test_drop_then_add_same_name_starts_null_and_purge_rewrites_files(spark, workdir):
    t = people(spark, os.path.join(workdir, "p"))
    t.drop_columns(["lname"])
    assert "lname" not in t.read().columns and "lname" in t.read(0).columns
    t.add_columns([("lname", "string")])
    assert t.read().where(F.col("lname").isNotNull()).count() == 0
    t.drop_columns(["lname"])
    t.purge()
    current = t.log[-1]
    files = glob.glob(os.path.join(t.rows_path, f"_version={current['version']}", "*", "*.parquet"))
    assert files and all("lname" not in pq.read_schema(f).names for f in files)


def test_vacuum_retention_and_guard(spark, workdir):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    ticks = iter([start + timedelta(hours=h) for h in (0, 24, 48, 200, 200, 200)])
    t = people(spark, os.path.join(workdir, "p"), clock=lambda: next(ticks))
    t.delete("id = 1")
    t.delete("id = 2")
    now = start + timedelta(hours=60)
    assert [tuple(r) for r in t.vacuum_plan(24, now).orderBy("version").collect()] == [
        (0, False), (1, True), (2, True)]
    with pytest.raises(TableError):
        t.vacuum(24, now)
    t.vacuum(24, now, check=False)
    with pytest.raises(VersionExpiredError):
        t.read(0)
    assert t.read(1).count() == 4 and t.read().count() == 3


def test_compact_and_zorder_keep_rows(spark, workdir):
    t = VersionedTable(spark, os.path.join(workdir, "z"))
    df = spark.range(0, 4000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7 % 101).alias("b"),
                                     F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id")).alias("c"))
    t.create(df=df.repartition(20))
    before = bag(t.read())
    assert t.compact(target_bytes=1 << 30) is not None
    assert t.data_files().count() == 1 and bag(t.read()) == before
    assert t.compact(target_bytes=1 << 30) is None
    t.cluster_by(["a", "b"], files=8)
    assert bag(t.read()) == before
    paths = [r.path for r in t.data_files().collect()]
    ranges = (spark.read.parquet(*paths).select(F.col("_metadata.file_path").alias("f"), "a", "b").groupBy("f")
              .agg(F.min("a").alias("lo_a"), F.max("a").alias("hi_a"), F.min("b").alias("lo_b"),
                   F.max("b").alias("hi_b")).collect())
    assert len(ranges) == 8
    for col, top in (("a", 96), ("b", 100)):
        covering = [sum(1 for r in ranges if r[f"lo_{col}"] <= v <= r[f"hi_{col}"]) for v in range(top + 1)]
        assert sum(covering) / len(covering) < 6


def test_key_merge_matches_condition_merge(spark, workdir):
    # made-up rows: a hot key repeated in the target, NULL keys on both sides
    rows = [(1, "a", "x", None)] * 50 + [(2, "b", "y", None), (None, "n", "z", None), (3, "c", "w", None)]
    source = spark.createDataFrame([(1, "A", None, "d1"), (None, "N", None, None), (4, "D", None, None),
                                    (3, "C", "W", "d3")], SCHEMA)
    clauses = [WhenMatchedDelete("t.fname = 'c'"), WhenMatchedUpdate({"fname": "s.fname"}),
               WhenNotMatchedInsert(all=True)]
    results = []
    for name, on in (("by_keys", ["id"]), ("by_condition", "s.id = t.id")):
        t = VersionedTable(spark, os.path.join(workdir, name))
        t.create(df=spark.createDataFrame(rows, SCHEMA))
        t.merge(source, on, clauses)
        results.append(bag(t.read()))
    assert results[0] == results[1]
    got = results[0]
    assert sum(1 for r in got if r[0] == 1 and r[1] == "A") == 50
    assert not any(r[0] == 3 for r in got)
    assert sum(1 for r in got if r[0] is None) == 2 and any(r[0] == 4 for r in got)


def test_sql_view_and_database_names(spark, workdir):
    from tablewright.tables import catalog

    t = people(spark, os.path.join(workdir, "p"))
    t.delete("id = 1")
    t.view("people_now")
    t.view("people_first", version=0)
    counts = spark.sql("SELECT (SELECT count(*) FROM people_now), (SELECT count(*) FROM people_first)").first()
    assert tuple(counts) == (4, 5)
    db = catalog.create_database(spark, "main.sales", location=os.path.join(workdir, "db"))
    assert db == "main__sales" and spark.catalog.databaseExists(db)
    catalog.drop_database(spark, "main.sales")
    assert not spark.catalog.databaseExists(db)
