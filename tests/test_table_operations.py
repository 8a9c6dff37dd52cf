"""Each table operation by its rows, columns, counts and refusals. All people and invoices are made up."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tablewright import TableError, VersionedTable
from tablewright.operators.conform import SchemaMismatchError
from tablewright.operators.merge import WhenNotMatchedInsert
from tablewright.plans import ingest, invoices, people
from tablewright.sources import files as src
from tablewright.tables.versioned import AUTO_MERGE_CONF

DDL = "id INT, firstName STRING, lastName STRING"


@pytest.fixture
def table(spark, workdir):
    t = VersionedTable(spark, os.path.join(workdir, "t")).create(DDL)
    t.insert(spark.createDataFrame([(1, "Ann", "Ash"), (2, "Bo", "Birch")], "a int, b string, c string"))
    return t


def rows(t, version=None):
    return sorted((tuple(r) for r in t.read(version).collect()), key=str)


def kinds(t):
    return [(r.position, r.column_name, r.data_type) for r in t.describe().orderBy("position").collect()]


def refuses(t, action, message):
    version, before = t.version, rows(t)
    with pytest.raises((SchemaMismatchError, TableError), match=message):
        action()
    assert t.version == version and rows(t) == before


def test_inserts_bind_by_position(spark, table):
    swapped = spark.createDataFrame([(3, "Cliff", "Carl")], "id int, lastName string, firstName string")
    table.insert(swapped)
    assert rows(table)[2] == (3, "Cliff", "Carl")
    table.insert(swapped, overwrite=True)
    assert rows(table) == [(3, "Cliff", "Carl")] and len(rows(table, 2)) == 3 and table.count() == 1


@pytest.mark.parametrize("overwrite", [False, True])
def test_inserts_refuse_extra_columns(spark, table, overwrite):
    wide = spark.createDataFrame([(3, "C", "D", "1990-01-01")], f"{DDL}, dob string")
    refuses(table, lambda: table.insert(wide, overwrite=overwrite), "column")


def test_session_setting_lets_inserts_add_trailing_columns(spark, table):
    wide = spark.createDataFrame([(3, "C", "D", "1990-01-01")], f"{DDL}, dob string")
    spark.conf.set(AUTO_MERGE_CONF, "true")
    try:
        table.insert(wide)
        misplaced = wide.select("id", "firstName", "lastName", F.lit("555").alias("phone"), "dob")
        refuses(table, lambda: table.insert(misplaced), "dob")
    finally:
        spark.conf.unset(AUTO_MERGE_CONF)
    assert rows(table) == [(1, "Ann", "Ash", None), (2, "Bo", "Birch", None), (3, "C", "D", "1990-01-01")]


def test_appends_add_columns_in_the_middle_at_the_end(spark, table):
    source = spark.createDataFrame([("555", "Eve", 5)], "phone string, firstName string, id int")
    refuses(table, lambda: table.append(source), "phone")
    table.append(source, merge_schema=True)
    assert table.columns() == ["id", "firstName", "lastName", "phone"] and rows(table)[2] == (5, "Eve", None, "555")


def test_merge_inserts_by_name(spark, table):
    insert = [WhenNotMatchedInsert(all=True)]
    renamed = spark.createDataFrame([(9, "X", "Y")], "id int, fname string, lastName string")
    refuses(table, lambda: table.merge(renamed, ["id"], insert), "firstName")
    source = spark.createDataFrame([("1990-01-01", "Ann", 1, "Z"), ("1991-01-01", "Kim", 9, "Kay")], "dob string, firstName string, id int, lastName string")
    table.merge(source, ["id"], insert)
    assert rows(table)[2] == (9, "Kim", "Kay") and table.count() == 3
    table.merge(source.withColumn("id", F.col("id") + 10), ["id"], insert, evolve=True)
    assert table.columns()[-1] == "dob" and rows(table)[1] == (11, "Ann", "Z", "1990-01-01")


def test_overwrite_replaces_rows_and_schema(spark, table):
    table.overwrite(table.read().where("id = 1").select("lastName", (F.col("id") * 1.5).alias("x")), files=1)
    assert rows(table) == [("Ash", 1.5)] and table.data_files().count() == 1 and len(rows(table, 1)) == 2
    table.overwrite(spark.createDataFrame([], DDL), operation="replace table")
    assert rows(table) == [] and kinds(table) == [(1, "id", "int"), (2, "firstName", "string"), (3, "lastName", "string")]
    refuses(table, lambda: table.create(DDL, if_not_exists=False), "exists")


def test_columns_properties_and_detail(spark, table):
    table.add_columns([("phone", "string")])
    table.add_columns([("birthDate", "date")], after="firstName")
    table.insert(spark.createDataFrame([(3, "C", None, "D", "555")], "a int, b string, c date, d string, e string"))
    assert kinds(table)[2] == (3, "birthDate", "date") and rows(table)[2] == (3, "C", None, "D", "555")
    table.set_properties({"owner": "a", "tier": 1})
    table.set_properties({"tier": 2})
    assert table.properties() == {"owner": "a", "tier": "2"} and table.properties(4) == {}
    detail = table.detail().first()
    assert (detail["current_version"], detail["num_rows"], detail["columns"]) == (6, 3, 5) and detail["size_bytes"] > 0
    empty = VersionedTable(spark, f"{table.root}_empty").create(None)
    assert kinds(empty) == [] and empty.detail().first()["num_files"] == 0


def test_reading_by_time(spark, workdir):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    times = iter(start + timedelta(hours=k) for k in range(5))
    t = VersionedTable(spark, os.path.join(workdir, "t"), clock=lambda: next(times)).create(df=spark.range(1))
    t.append(spark.range(5, 6))
    assert t.read_at(start + timedelta(minutes=59)).count() == 1 and t.read_at(start + timedelta(hours=1)).count() == 2
    with pytest.raises(TableError, match="no version"):
        t.read_at(start - timedelta(seconds=1))


def test_updates_and_restores_mix(spark, table):
    table.update({"firstName": F.upper("firstName"), "lastName": "firstName"})
    assert rows(table) == [(1, "ANN", "Ann"), (2, "BO", "Bo")]
    assert table.log[-1]["base_version"] == table.version
    table.delete("id = 1")
    table.update({"lastName": "'x'"}, "id = 2")
    table.append(spark.createDataFrame([(7, "G", "H")], DDL))
    for version, want in ((2, [(1, "ANN", "Ann"), (2, "BO", "Bo")]), (5, [(2, "BO", "x"), (7, "G", "H")]), (3, [(2, "BO", "Bo")]), (1, [(1, "Ann", "Ash"), (2, "Bo", "Birch")])):
        table.restore(version)
        assert rows(table) == want and table.count() == len(want)


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"


def test_invoice_loads(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w") as f:
        f.write(f"Country,{HEADER}\nPeru,0071,K,x,3.7,3-4-2020 7.05,1.5,0042\n")
    when = datetime(2020, 4, 3, 7, 5)
    country = VersionedTable(spark, f"{workdir}/a").create(f"{invoices.BATCH_DDL}, Country STRING")
    ingest.load_directory(country, landing, invoices.copy_load(with_country=True))
    assert rows(country) == [("0071", "K", "x", 3, when, 1.5, "0042", "Peru")]
    typed = VersionedTable(spark, f"{workdir}/b").create(invoices.STREAM_DDL)
    ingest.load_directory(typed, landing, invoices.typed_load())
    assert rows(typed) == [(71, "K", "x", None, when, 1.5, 42)]
    inferred = VersionedTable(spark, f"{workdir}/c").create(None)
    ingest.load_directory(inferred, landing, invoices.inferring_load())
    assert dict((name, kind) for _, name, kind in kinds(inferred)) == {
        "Country": "string", "InvoiceNo": "int", "StockCode": "string", "Description": "string", "Quantity": "double",
        "InvoiceDate": "timestamp", "UnitPrice": "double", "CustomerID": "int"}


def test_malformed_people_lines(spark, workdir):
    path = os.path.join(workdir, "p.json")
    with open(path, "w") as f:
        f.write('{"id": 1}\n{"id": 2, "fna\n[1]\n{"id": "3"} x\n\n{"id": 4}\n')
    found = people.malformed_lines(spark, [src.canonical_path(path)]).collect()
    assert sorted((r.line_no, r.line) for r in found if r.line) == [(2, '{"id": 2, "fna'), (3, "[1]"), (4, '{"id": "3"} x')]
    assert sorted(r.id for r in people.parse_people(spark, [src.canonical_path(path)]).collect()) == [1, 4]
