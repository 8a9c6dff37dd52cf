"""What each further version costs: the audit log isn't read again, and short lists of files are in it."""

import os
from datetime import datetime, timezone

from tablewright import VersionedTable
from tablewright.storage import few_rows


def test_own_commits_extend_the_log(spark, workdir):
    t = VersionedTable(spark, f"{workdir}/t").create("k INT")
    first = t.log[0]
    t.append(spark.createDataFrame([(1,)], "k INT"), loaded_files=["a"])
    assert t.log[0] is first and t.log == VersionedTable(spark, t.root).log
    VersionedTable(spark, t.root).append(spark.createDataFrame([(2,)], "k INT"), loaded_files=["b"])
    assert t.version == 2 and t.count() == 2
    assert sorted(map(tuple, t.loaded_files().collect())) == [("a", 1), ("b", 2)]
    assert not os.path.exists(t.files_path)


def test_long_lists_of_files_are_stored(spark, workdir):
    t = VersionedTable(spark, f"{workdir}/t").create("k INT")
    assert t.loaded_files().collect() == [] and t.not_loaded(["x", "x"]) == ["x"]
    many = [f"file {i}" for i in range(150)]
    t.append(spark.createDataFrame([(1,)], "k INT"), loaded_files=many)
    t.append(spark.createDataFrame([(2,)], "k INT"), loaded_files=["one"])
    assert t.loaded_files().count() == 151
    assert t.not_loaded(["new", "one", "file 149", "also new", "new"]) == ["new", "also new"]


def test_few_rows_are_a_local_table(spark):
    at = datetime(2024, 1, 2, 3, tzinfo=timezone.utc)
    df = few_rows(spark, [("a", at, None), (None, None, None)], "s STRING, t TIMESTAMP, n BIGINT")
    assert df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"
    assert df.where("t = TIMESTAMP '2024-01-02 03:00:00Z'").select("s").collect() == [("a",)] and df.count() == 2
