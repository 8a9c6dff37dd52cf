from collections import Counter

from tablewright.operators.diff import bag_diff


def test_bag_diff_matches_counting(spark):
    old = [(1, "a"), (1, "a"), (2, None), (3, "c")]
    new = [(1, "a"), (2, None), (2, None), (4, "d")]
    schema = "id INT, v STRING"
    got = Counter(tuple(r) for r in bag_diff(spark.createDataFrame(old, schema),
                                             spark.createDataFrame(new, schema)).collect())
    o, n = Counter(old), Counter(new)
    want = Counter()
    for row in set(o) | set(n):
        d = n[row] - o[row]
        if d > 0:
            want[("added", *row)] += d
        elif d < 0:
            want[("removed", *row)] += -d
    assert got == want
