"""Files delivered again under their old path. All invoices are made up."""

import os
from datetime import datetime, timezone
from tablewright.sources.files import list_deliveries

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"


def deliver(folder, name, minute, *lines, header=HEADER):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in ([header, *lines] if header else lines)))
    time = datetime(2021, 5, 1, 4, minute, 56, tzinfo=timezone.utc).timestamp()
    os.utime(path, (time, time))


def test_deliveries_after_a_time(spark, workdir):
    for name, second in (("a b%20.csv", 100), ("c.csv", 200), ("empty.csv", 300)):
        with open(f"{workdir}/{name}", "w") as f:
            f.write("" if name == "empty.csv" else "x")
        os.utime(f"{workdir}/{name}", (second, second))
    found = list_deliveries(spark, workdir)
    assert [(path.rsplit("/", 1)[1], time.timestamp()) for path, time in found] == [("a b%20.csv", 100), ("c.csv", 200), ("empty.csv", 300)]
    assert list_deliveries(spark, workdir, after=found[0][1]) == found[1:]
