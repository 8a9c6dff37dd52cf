"""Row spans and erasure over a feed of people files. All people are made up."""

import json
import os
import random
from collections import Counter

import pytest

from tablewright import VersionedTable
from tablewright.plans import people
from tablewright.tables.versioned import VersionExpiredError


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """A snapshot with repeated people, then three files of changes, some of which change nothing."""
    folder, pick, files = tmp_path_factory.mktemp("people"), random.Random(2), []
    for k, size in enumerate([40, 12, 12, 12]):
        rows = [{"id": pick.choice([None, *range(25)]), "fname": pick.choice(["Ann", "ann", None]), "lname": "X", "dob": "1990-01-01"} for _ in range(size)]
        path = folder / f"{k}.json"
        path.write_text("".join(json.dumps(r) + "\n" for r in [*rows, rows[0]]))
        files.append([f"file:{path}"])
    return files


def bag(df):
    return Counter(tuple(r) for r in df.select("dob", "fname", "id", "lname").collect())


def test_spans_restate_every_version(spark, workdir, feed):
    t = VersionedTable(spark, os.path.join(workdir, "t"))
    assert people.apply_feed(t, feed) == [0, 1, 2, 3] and people.apply_feed(t, feed) == []
    spans = t.row_spans().collect()
    for version in range(4):
        valid = Counter(tuple(r)[:4] for r in spans if r.valid_from <= version and (r.valid_to is None or r.valid_to > version))
        assert valid == bag(t.read(version))
    for r in spans:  # what ends differs from every row of the same person that begins
        assert not any(tuple(r)[:4] == tuple(o)[:4] and r.valid_to == o.valid_from for o in spans)
        assert r.id is not None or r.valid_to is None


def test_erased_people_are_nowhere(spark, workdir, feed):
    t = VersionedTable(spark, os.path.join(workdir, "t"))
    people.apply_feed(t, feed)
    t.append(spark.createDataFrame([(None, "Zoe", 99, "Y")], t.schema()))
    before, kept_files = bag(t.read()), set(t.data_files().toPandas()["path"])
    erased = {3, 4, 5, 6}
    keys = spark.createDataFrame([(i,) for i in [*erased, None, 12345]], "id long")
    assert t.erase(keys, "id") == []
    want = Counter({row: n for row, n in before.items() if row[2] not in erased})
    assert bag(t.read()) == want and t.count() == sum(want.values()) and want != before
    assert spark.read.parquet(t.rows_path).where("id in (3, 4, 5, 6)").count() == 0
    assert kept_files & set(t.data_files().toPandas()["path"])  # what held none of them wasn't rewritten
    for version in range(5):
        with pytest.raises(VersionExpiredError):
            t.read(version)
    assert t.history().count() == 6 and t.log[-1]["operation"] == "erase"
    assert t.erase(keys, "id") is None and t.version == 5
    t.delete("id = 99")
    assert bag(t.read()) == Counter({row: n for row, n in want.items() if row[2] != 99})


def test_files_of_earlier_runs_are_left_to_their_owner(spark, workdir):
    root = os.path.join(workdir, "t")
    VersionedTable(spark, root).create(df=spark.createDataFrame([(1,), (2,)], "id long"))
    later = VersionedTable(spark, root)
    left = later.erase(spark.createDataFrame([(1,)], "id long"), "id")
    assert len(left) == 1 and os.path.isdir(left[0]) and [r.id for r in later.read().collect()] == [2]
