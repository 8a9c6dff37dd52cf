import os
import uuid

import pytest

from tablewright import TableError, VersionedTable
from tablewright.operators.merge import WhenMatchedUpdate, WhenNotMatchedInsert
from tablewright.tables import catalog

SCHEMA = "id BIGINT, v STRING"


def name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_register_checks_declared_columns_and_shares_data(spark, workdir):
    path = os.path.join(workdir, "p")
    VersionedTable(spark, path).create(SCHEMA, spark.createDataFrame([(1, "a")], SCHEMA))
    n = name("reg")
    with pytest.raises(TableError):
        catalog.register(spark, n, path, "id INT, v STRING")
    assert not catalog.exists(spark, n)
    t = catalog.register(spark, n, path, SCHEMA)
    catalog.table(spark, n).append(spark.createDataFrame([(2, "b")], SCHEMA))
    assert VersionedTable(spark, path).count() == 2 and t.refresh().count() == 2
    catalog.drop(spark, n)
    assert not catalog.exists(spark, n) and VersionedTable(spark, path).count() == 2


def test_managed_table_is_independent_and_drop_removes_data(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    n = name("managed")
    m = catalog.create_managed(spark, n, source)
    with pytest.raises(TableError):
        catalog.create_managed(spark, n, source)
    assert m.count() == 2 and os.path.isdir(m.root.replace("file:", ""))
    catalog.drop(spark, n)
    assert not os.path.exists(m.root.replace("file:", ""))


def test_create_at_location_refuses_existing_data(spark, workdir):
    location = os.path.join(workdir, "loc")
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    catalog.create_at(spark, name("at"), location, df)
    with pytest.raises(TableError):
        catalog.create_at(spark, name("again"), location, df)
    assert VersionedTable(spark, location).count() == 1


def test_sql_by_name_gives_current_rows(spark, workdir):
    n, path = name("live"), os.path.join(workdir, "it's a path")

    def rows():
        return sorted((tuple(r) for r in spark.sql(f"SELECT * FROM {n}").collect()), key=str)

    t = catalog.create_at(spark, n, path, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    assert rows() == [(1, "a"), (2, "b")]
    t.append(spark.createDataFrame([(3, "c"), (3, "c")], SCHEMA))
    t.delete("id = 1")
    assert rows() == [(2, "b"), (3, "c"), (3, "c")]
    other = VersionedTable(spark, path)  # a handle that doesn't know the name
    other.merge(spark.createDataFrame([(2, "x"), (4, "d")], SCHEMA), ["id"], [WhenMatchedUpdate(all=True), WhenNotMatchedInsert(all=True)])
    assert rows() == [(2, "x"), (3, "c"), (3, "c"), (4, "d")]
    t.add_columns([("w", "int")], first=True)
    t.drop_columns(["v"])
    t.append(spark.createDataFrame([(7, 5)], "w int, id bigint"))
    assert rows() == [(7, 5), (None, 2), (None, 3), (None, 3), (None, 4)]
    assert spark.sql(f"SELECT max(w) FROM {n} WHERE id > 4").first()[0] == 7
    t.delete()
    assert rows() == []
    catalog.drop(spark, n)
    assert not spark.catalog.tableExists(n) and t.version == 7


def test_a_table_without_columns_gets_its_view_later(spark):
    n = name("empty")
    t = catalog.create_managed(spark, n)
    assert catalog.exists(spark, n)
    t.append(spark.createDataFrame([(1, "a")], SCHEMA), merge_schema=True)
    assert spark.sql(f"SELECT v FROM {n}").collect() == [("a",)]
    with pytest.raises(TableError):
        catalog.create_managed(spark, n)
    catalog.drop(spark, n)
