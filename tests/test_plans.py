import datetime
import json
import os

from tablewright import VersionedTable
from tablewright.plans import  invoices
from tablewright.plans.inventory import file_inventory
from tablewright.sources import files as src


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_inventory_counts_lines_and_zero_byte_files(spark):
    listing = spark.createDataFrame(
        [(1, "invoices", "/in/a b.csv", datetime.datetime(2021, 1, 1), "h"),
         (2, "invoices", "/in/empty.csv", datetime.datetime(2021, 1, 2), None),
         (3, "people", "/in/p.json", datetime.datetime(2021, 1, 3), None)],
        "file_id BIGINT, feed STRING, path STRING, arrived_at TIMESTAMP, header STRING")
    lines = {"invoices": spark.createDataFrame([(1,), (1,)], "file_id BIGINT"),
             "people": spark.createDataFrame([(3,)], "file_id BIGINT")}
    got = {r.file_id: (r.path, r.data_lines, r.zero_bytes) for r in file_inventory(listing, lines).collect()}
    assert got == {1: ("/in/a b.csv", 2, False), 2: ("/in/empty.csv", 0, True), 3: ("/in/p.json", 1, False)}


def test_quarantine_split_keeps_every_line_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # made-up invoice lines, two of them with unparseable values
    put(os.path.join(landing, "c.csv"),
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "7004,K10,Mug,1,2-2-2022 8.00,2.5,44,\n7005,K13,Vase,ten,3-2-2022 9.45,7.0,45,Kenya\n"
        "7006,K14,Clock,1,31-2-2022 9.0,n/a,46,Japan\n")
    files = src.list_files(spark, landing)
    types = spark.createDataFrame([], "InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, "
                                      "InvoiceDate TIMESTAMP, UnitPrice DOUBLE, CustomerID STRING, Country STRING").schema
    clean = VersionedTable(spark, os.path.join(workdir, "clean"))
    quarantine = VersionedTable(spark, os.path.join(workdir, "quarantine"))
    invoices.load_with_quarantine(clean, quarantine, files, types)
    invoices.load_with_quarantine(clean, quarantine, files, types)
    q = {r.line_no: r for r in quarantine.read().collect()}
    assert clean.count() == 1 and sorted(q) == [2, 3]
    assert q[2].bad_columns == "Quantity" and q[3].bad_columns == "InvoiceDate,UnitPrice"
    assert json.loads(q[2].raw)["Quantity"] == "ten" and list(json.loads(q[3].raw))[0] == "InvoiceNo"
    assert clean.read().first().Country is None


def test_quarantine_split_converts_lines_once(spark, workdir, monkeypatch, capsys):
    landing, append = os.path.join(workdir, "landing"), VersionedTable.append
    # made-up invoice lines, one of them with an unparseable quantity
    put(os.path.join(landing, "c.csv"), "InvoiceNo,Quantity\n7004,1\n7005,ten\n")

    def explained(table, rows, **settings):
        rows.explain()
        return append(table, rows, **settings)

    monkeypatch.setattr(VersionedTable, "append", explained)
    clean, quarantine = (VersionedTable(spark, os.path.join(workdir, name)) for name in ("clean", "quarantine"))
    types = spark.createDataFrame([], "InvoiceNo STRING, Quantity INT").schema
    invoices.load_with_quarantine(clean, quarantine, src.list_files(spark, landing), types)
    plans = capsys.readouterr().out
    assert clean.count() == quarantine.count() == 1
    # Lines are numbered by a join, which neither of the two writes repeats.
    assert plans.count("Physical Plan") == 2 and "Join" not in plans
