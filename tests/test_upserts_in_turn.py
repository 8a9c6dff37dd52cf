"""A sequence of upserts made in one job equals merges made one after another. All people are made up."""

import glob
import json
import os
import random
from collections import Counter

import pytest

from tablewright import VersionedTable
from tablewright.operators.merge import WhenMatchedUpdate, WhenNotMatchedInsert
from tablewright.plans import people

CLAUSES = [WhenMatchedUpdate(all=True, condition="NOT (s.name <=> t.name)"), WhenNotMatchedInsert(all=True)]


def test_equals_single_merges(spark, workdir):
    pick = random.Random(5)
    start = [(pick.choice([None, *range(8)]), pick.choice(["a", "b", None])) for _ in range(20)]
    turns = [{i: pick.choice(["a", "b", None]) for i in pick.sample(range(14), 6)} for _ in range(5)]
    turns[2] = {}
    rows = [(k, i, name) for k, turn in enumerate(turns) for i, name in turn.items()] + [(1, None, "x"), (1, None, "x")]
    single, together = (VersionedTable(spark, f"{workdir}/{n}").create(df=spark.createDataFrame(start, "id INT, name STRING")) for n in "ab")
    for k in range(5):
        single.merge(spark.createDataFrame([r[1:] for r in rows if r[0] == k], "id INT, name STRING"), ["id"], CLAUSES)
    source = spark.createDataFrame(rows, "k INT, id INT, name STRING")
    assert together.upsert_in_turn(source, "k", "id", [[f"file {k}"] for k in range(5)]) == [1, 2, 3, 4, 5]
    for version in range(6):
        assert Counter(together.read(version).collect()) == Counter(single.read(version).collect())
        assert together.version_at(together.timestamp_of(version)) == version
    assert [(e["rows_added"], e["rows_removed"]) for e in together.log] == [(e["rows_added"], e["rows_removed"]) for e in single.log]
    assert Counter(together.row_spans().collect()) == Counter(single.row_spans().collect())
    assert together.not_loaded(["file 2", "file 5"]) == ["file 5"]


def test_repeated_keys_are_refused(spark, workdir):
    t = VersionedTable(spark, f"{workdir}/t").create(df=spark.createDataFrame([(1, "a")], "id INT, name STRING"))
    with pytest.raises(Exception, match="several rows with one key"):
        t.upsert_in_turn(spark.createDataFrame([(0, 1, "b"), (0, 1, "c")], "k INT, id INT, name STRING"), "k", "id", [["f"]])
    assert VersionedTable(spark, t.root).version == 0


def test_a_feed_of_many_files_is_one_commit(spark, workdir):
    files = []
    for k in range(12):
        files.append([f"file:{workdir}/{k}.json"])
        with open(f"{workdir}/{k}.json", "w") as out:
            out.write(json.dumps({"id": k % 5, "fname": f"n{k}", "lname": "x", "dob": None}) + "\n")
    t = VersionedTable(spark, os.path.join(workdir, "t"))
    assert people.apply_feed(t, files) == list(range(12))
    assert len(glob.glob(f"{t.root}/part-*")) == 2
    assert sorted(r.fname for r in t.read().collect()) == ["n10", "n11", "n7", "n8", "n9"]


def test_latest_rows_come_from_one_scan(spark, workdir):
    rows = [(1, "a", 1), (1, "b", 2), (None, "c", 1), (None, "c", 1), (None, None, None)]
    spark.createDataFrame(rows, "id INT, name STRING, at INT").write.parquet(f"{workdir}/rows")
    latest = people.latest_per_key(spark.read.parquet(f"{workdir}/rows"), "id", ["at"])
    assert Counter(map(tuple, latest.collect())) == Counter([(1, "b", 2), *rows[2:]])
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_diff_over_upserts_made_together(spark, workdir):
    t = VersionedTable(spark, f"{workdir}/t").create(df=spark.createDataFrame([(1, "a"), (2, "a")], "id INT, name STRING"))
    source = spark.createDataFrame([(0, 1, "b"), (1, 1, "a"), (1, 3, "c"), (2, 2, "d")], "k INT, id INT, name STRING")
    t.upsert_in_turn(source, "k", "id", [["f"], ["g"], ["h"]])
    assert sorted(map(tuple, t.diff(0, 3).collect())) == [("added", 2, "d"), ("added", 3, "c"), ("removed", 2, "a")]
    assert sorted(map(tuple, t.diff(1, 2).collect())) == [("added", 1, "a"), ("added", 3, "c"), ("removed", 1, "b")]
