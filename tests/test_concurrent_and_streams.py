import os
import time

import pytest

from tablewright import VersionedTable
from tablewright.operators.conform import SchemaMismatchError
from tablewright.operators.merge import WhenNotMatchedInsert
from tablewright.plans import  people
from tablewright.sources import files as src
from tablewright.tables.versioned import TableError


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_two_handles_append_in_turn(spark, workdir):
    one, two = (VersionedTable(spark, f"{workdir}/t") for _ in "ab")
    one.create("k INT")
    assert two.count() == 0
    one.append(spark.range(1).selectExpr("cast(id as int) k"))
    two.append(spark.range(2).selectExpr("cast(id as int) k"))
    one.append(spark.range(1).selectExpr("9 k"))
    assert _rows(one) == _rows(two) == [(0,), (0,), (1,), (9,)]
    assert VersionedTable(spark, f"{workdir}/t").version == 3


def test_overtaken_write_commits_nothing(spark, workdir):
    table, other = (VersionedTable(spark, f"{workdir}/t") for _ in "ab")
    table.create("k INT")
    table._next_version()
    other.append(spark.range(1).selectExpr("1 k"))
    with pytest.raises(TableError, match="changed while"):
        table._commit("write")
    assert _rows(table) == [(1,)]


def test_misspelled_columns_are_refused(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t").create(df=spark.createDataFrame([(1, "a")], "id INT, v STRING"))
    with pytest.raises(SchemaMismatchError):
        table.update({"vv": "'b'"}, "id = 1")
    with pytest.raises(SchemaMismatchError):
        table.merge(spark.createDataFrame([(2,)], "id INT"), ["id"], [WhenNotMatchedInsert(values={"id": "s.id", "vv": "'x'"})])
    assert table.version == 0


def test_diff_sees_a_column_dropped_and_added_again(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t").create(df=spark.createDataFrame([(1, "a")], "id INT, v STRING"))
    table.drop_columns(["v"])
    table.add_columns([("v", "STRING")])
    assert table.diff(0, table.version).count() == 2


def test_feed_files_are_applied_once(spark, workdir):
    # made-up people lines, one without an id
    feed = [["{\"id\":1,\"fname\":\"a\"}"], ["{\"id\":null,\"fname\":\"b\"}", "{\"id\":1,\"fname\":\"c\"}"]]
    files = []
    for i, lines in enumerate(feed):
        path = f"{workdir}/{i}.json"
        with open(path, "w") as f:
            f.write("\n".join(lines))
        files.append([src.canonical_path(path)])
    table = VersionedTable(spark, f"{workdir}/t")
    assert people.apply_feed(table, files) == [0, 1]
    before = sorted(map(str, table.read().collect()))
    assert len(before) == 2
    assert people.apply_feed(table, files) == []
    assert sorted(map(str, table.read().collect())) == before
