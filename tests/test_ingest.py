import json
import os

from tablewright import VersionedTable
from tablewright.plans import ingest, invoices

# made-up invoice batches: A (7 columns), B (adds Country), C (bad values)
BATCH_A = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
           '7001,K10,"Mug, blue",6,3-4-2020 7.05,2.5,00042\n7002,K11,Tea towel,-1,15-11-2020 16.30,1.25,\n')
BATCH_B = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
           "7003,K12,Lamp,2,9-1-2021 10.15,19.0,43,Norway\n")
BATCH_C = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
           "C7004,K10,Returned mug,1,2-2-2022 8.00,2.5,44,Chile\n7005,K13,Vase,ten,3-2-2022 9.45,7.0,45,Kenya\n"
           "7006,K14,Clock,1,31-2-2022 9.0,n/a,46,Japan\n")


def put(directory, name, text):
    os.makedirs(directory, exist_ok=True)
    with open(os.path.join(directory, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_copy_loads_each_path_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    put(landing, "a.csv", BATCH_A)
    t = invoices.create_batch_table(VersionedTable(spark, os.path.join(workdir, "t")))
    assert ingest.load_directory(t, landing, invoices.copy_load()).rows == 2
    assert ingest.load_directory(t, landing, invoices.copy_load()).rows == 0
    put(landing, "b c.csv", BATCH_B)
    put(landing, "empty.csv", "")
    r = ingest.load_directory(t, landing, invoices.copy_load())
    assert (r.files, r.rows) == (2, 1)
    rows = {r.InvoiceNo: r for r in t.read().collect()}
    assert rows["7001"].CustomerID == "00042" and rows["7002"].CustomerID is None
    assert rows["7003"].Quantity == 2 and "Country" not in t.columns()


def test_fixed_schema_rescues_unknown_columns(spark, workdir):
    landing = os.path.join(workdir, "landing")
    put(landing, "b.csv", BATCH_B)
    schema = ("InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, InvoiceDate TIMESTAMP, "
              "UnitPrice DOUBLE, CustomerID STRING, _rescued_data STRING")
    t = VersionedTable(spark, os.path.join(workdir, "t")).create(schema)
    settings = ingest.CsvLoad(mode=ingest.LoadMode.RESCUE, timestamp_pattern=invoices.INVOICE_DATE_PATTERN,
                              add_new_columns=False)
    ingest.load_directory(t, landing, settings)
    row = t.read().first()
    assert "Country" not in t.columns() and json.loads(row._rescued_data) == {"Country": "Norway"}


def test_quoted_line_breaks(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w", newline="") as f:
        f.write('InvoiceNo,Description,Quantity\n1,"two\nlines, ""quoted""",2\n\n2,"a\r\n\r\nb",3\n3,plain,4\n')
    with open(os.path.join(landing, "b.csv"), "w", newline="") as f:
        f.write('Quantity,InvoiceNo,Description\n5,4,"\n"\n')
    t = invoices.create_batch_table(VersionedTable(spark, os.path.join(workdir, "t")))
    load = invoices.typed_load()
    load.multiline = True
    assert ingest.load_directory(t, landing, load).rows == 4
    got = {r.InvoiceNo: (r.Description, r.Quantity) for r in t.read().collect()}
    assert got == {"1": ('two\nlines, "quoted"', 2), "2": ("a\r\n\r\nb", 3), "3": ("plain", 4), "4": ("\n", 5)}
