"""Reports against plain versions over small tables with ties, NULLs and repeated rows. All rows are made up."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest

from tablewright.operators.pairs import frequent_pairs
from tablewright.operators.running import running_totals

pick = random.Random(3)


@pytest.mark.parametrize("block", [3, 256])
def test_frequent_pairs(spark, block):
    rows = [(f"i{k}", pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for k in range(60) for _ in range(pick.randint(0, 30))]
    rows += [(f"i{k}", f"rare {k}") for k in range(60)] + [(None, "A"), ("lonely", None), *rows[:40]]
    baskets = defaultdict(set)
    for group, item in rows:
        if group and item:
            baskets[group].add(item)
    n, single, both = len(baskets), Counter(), Counter()
    for items in baskets.values():
        single.update(items)
        both.update(combinations(sorted(items), 2))
    want = {p: (c, c * n / (single[p[0]] * single[p[1]])) for p, c in both.items() if 100 * c >= 20 * n}
    got = frequent_pairs(spark.createDataFrame(rows, "group string, item string"), 20, block).collect()
    assert {(r["first"], r["second"]): (r["groups"], pytest.approx(r["lift"])) for r in got} == want and len(got) == len(want) > 50


def test_a_very_large_group_is_shared_by_many_keys(spark):
    items = spark.range(3000).selectExpr("'one' group", "cast(id as string) item")
    pairs = frequent_pairs(items, 50)
    assert pairs.count() == 3000 * 2999 // 2
    assert pairs.where("lift <> 1 or groups <> 1 or first >= second").count() == 0


def test_running_totals_across_parts(spark):
    rows = [("big" if k % 10 else f"g{k}", pick.randint(0, 300), pick.choice([None, 1, 2, -5])) for k in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the small rows keep several parts
    try:
        got = running_totals(spark.createDataFrame(rows, "g string, at int, n int").selectExpr("g", "at", "n", "n top"), ["g"], "at", ["n"], ["top"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_group = defaultdict(list)
    for g, at, n in rows:
        by_group[g].append((at, n))
    want = Counter()
    for g, at, _ in rows:
        known = [n for other, n in by_group[g] if other <= at and n is not None]
        want[g, at, sum(known) if known else None, max(known, default=None)] += 1
    assert Counter(map(tuple, got)) == want
