"""Loads of many batches in one job equal loads made one after another. The invoices are made up."""

import glob
from collections import Counter

import pytest

from tablewright import VersionedTable
from tablewright.plans import ingest, invoices

HEAD = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"


def test_equals_single_loads(spark, workdir):
    line = "1,a,x,3,1-2-2019 8.30,1.5,7\n"
    texts = [f"{HEAD}\n{line}{line}", f"{HEAD}\n", "", f"Country,{HEAD}\nChad,{line}", f"{HEAD}\n2,b,,x,,,\n"]
    for i, text in enumerate(texts):
        with open(f"{workdir}/{i}.csv", "w") as out:
            out.write(text)
    files = [f"file:{workdir}/{i}.csv" for i in range(5)]
    batches = [[files[0]], [files[1]], [files[2], files[0]], [files[0]], files[3:]]
    single, together = (invoices.create_batch_table(VersionedTable(spark, f"{workdir}/{n}")) for n in "ab")
    for batch in batches:
        ingest.load_csv(single, batch, invoices.copy_load())
    assert ingest.load_csv_in_turn(together, batches, invoices.copy_load()) == [1, 2, 3, 4]
    assert ingest.load_csv_in_turn(together, batches, invoices.copy_load()) == []
    assert len(glob.glob(f"{together.root}/part-*")) == 2  # one commit for the table, one for all loads
    for version in range(5):
        assert Counter(together.read(version).collect()) == Counter(single.read(version).collect())
    same = ("version", "operation", "rows_added", "rows_removed", "schema_json", "parameters", "loaded_paths")
    assert [[e[k] for k in same] for e in together.log] == [[e[k] for k in same] for e in single.log]
    with pytest.raises(ValueError, match="depend on the schema"):
        ingest.load_csv_in_turn(together, batches, invoices.inferring_load())
