"""Interval joins, merges on ranges and clustering on text. All rows are made up."""

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablewright import VersionedTable
from tablewright.operators.intervals import interval_join
from tablewright.operators.merge import WhenMatchedUpdate, WhenNotMatchedInsert, Within
from tablewright.operators.zorder import cluster

pick = random.Random(5)


def test_interval_join_equals_nested_loops(spark):
    for kind, scale in (("bigint", 1), ("double", 0.37)):
        points = [(k, pick.choice([None, pick.randint(-500, 500) * scale])) for k in range(300)]
        ranges = [(k, a * scale, (a + pick.choice([-1, 0, 1, 7, 400, 2**62])) * scale) for k, a in ((k, pick.randint(-600, 500)) for k in range(80))]
        ranges += [(900, None, 5 * scale), (901, -(2.0**62) if scale < 1 else -(2**63), 2**60 * scale)]
        p = spark.createDataFrame(points, f"p int, x {kind}")
        r = spark.createDataFrame([(k, a if a is None else type(scale)(a), type(scale)(b)) for k, a, b in ranges], f"r int, a {kind}, b {kind}")
        joined = interval_join(p, r, "x", "a", "b")
        want = {(i, j) for i, x in points for j, a, b in ranges if x is not None and a is not None and a <= x <= b}
        got = [(row.p, row.r) for row in joined.collect()]
        assert len(got) == len(want) > 300 and set(got) == want
        assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_merge_on_a_range(spark, workdir):
    start = datetime(2020, 1, 1)
    rows = [(k, start + timedelta(hours=pick.randint(0, 900)) if k % 9 else None) for k in range(200)]
    periods = [(start + timedelta(days=d), start + timedelta(days=d + 5) - timedelta(microseconds=1), f"p{d}") for d in range(0, 60, 5)]
    t = VersionedTable(spark, os.path.join(workdir, "t")).create(df=spark.createDataFrame(rows, "k int, at timestamp").withColumn("period", F.lit(None).cast("string")))
    source = spark.createDataFrame(periods, "low timestamp, high timestamp, name string")
    t.merge(source, Within("t.at", "s.low", "s.high"), [WhenMatchedUpdate({"period": "s.name"}), WhenNotMatchedInsert({"period": "s.name"})])
    want = {(k, next((n for a, b, n in periods if at and a <= at <= b), None)) for k, at in rows}
    used = {n for _, n in want}
    got = [(r.k, r.period) for r in t.read().collect()]
    assert set(got) == want | {(None, n) for *_, n in periods if n not in used} and len(got) == 200 + len(periods) - len(used - {None})


def test_text_with_a_common_prefix_is_clustered(spark):
    ids = [f"CUST-{pick.randint(0, 99999):05}" if k % 3 else "CUST-00042" for k in range(6000)]
    rows = spark.createDataFrame([(c if k % 10 else None, pick.randint(0, 10**6)) for k, c in enumerate(ids)], "id string, x int")
    clustered = cluster(rows, ["id", "x"], 16)
    files = clustered.groupBy(F.spark_partition_id()).agg(F.min("id"), F.max("id"), F.min("x"), F.max("x"), F.count("*")).collect()
    sample = rows.where("id is not null").limit(400).collect()
    for at, column in ((1, "id"), (3, "x")):
        covering = sum(f[at] is not None and f[at] <= r[column] <= f[at + 1] for r in sample for f in files) / len(sample)
        assert covering < 0.62 * len(files)
    assert max(f[5] for f in files) < 1500 and sorted(clustered.collect(), key=str) == sorted(rows.collect(), key=str)
