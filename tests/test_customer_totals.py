"""Customer totals against a plain version, for several splits into batches. All invoices are made up."""

import os
import random
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablewright import VersionedTable
from tablewright.plans.customer_totals import add_invoice_files, customer_totals
from tablewright.sources import files as src

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Five files that share invoices and customers, with gaps, repeated lines and one bad value each."""
    folder, pick, lines = tmp_path_factory.mktemp("landing"), random.Random(6), []
    for k in range(5):
        own = []
        for _ in range(40):
            day = f"{pick.randint(1, 28)}-{pick.randint(1, 12)}-2020 9.05" if pick.random() < 0.9 else ""
            own.append([pick.choice(["1", "2", "C3", ""]) + str(k % 2), "K", "x", str(pick.randint(-3, 9)), day,
                        pick.choice(["1.005", "0.1", "2.35", "n/a"]), pick.choice(["42", "0042", "", "7"])])
        own.append(own[0])
        (folder / f"f{k}.csv").write_text("\n".join([HEADER, *map(",".join, own)]) + "\n")
        lines += own
    return str(folder), lines


def plain(lines):
    groups = defaultdict(list)
    for line in lines:
        groups[line[6] or None].append(line)
    out = {}
    for customer, rows in groups.items():
        amounts = [int(r[3]) * Decimal(r[5]) for r in rows if r[5] != "n/a"]
        days = [datetime.strptime(r[4], "%d-%m-%Y %H.%M") for r in rows if r[4]]
        revenue = float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)) if amounts else None
        out[customer] = (len({r[0] for r in rows if r[0]}), len(rows), revenue, min(days, default=None), max(days, default=None))
    return out


def result(totals):
    return {row[0]: tuple(row)[1:] for row in customer_totals(totals).collect()}


def tables(spark, workdir):
    return [VersionedTable(spark, os.path.join(workdir, name)) for name in ("totals", "counted")]


def test_any_split_gives_the_same_totals(spark, workdir, landing):
    files = src.list_files(spark, landing[0])
    whole, halves = tables(spark, f"{workdir}/a"), tables(spark, f"{workdir}/b")
    add_invoice_files(*whole, files)
    add_invoice_files(*halves, files[3:])
    add_invoice_files(*halves, files[:4])  # one file comes again
    assert add_invoice_files(*halves, files) is None
    assert result(whole[0]) == result(halves[0]) == plain(landing[1])


def test_failure_between_the_two_writes(spark, workdir, landing, monkeypatch):
    files = src.list_files(spark, landing[0])
    totals, counted = tables(spark, workdir)
    add_invoice_files(totals, counted, files[:2])

    def fail(*_, **__):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(totals, "merge", fail)
    with pytest.raises(RuntimeError, match="made-up"):
        add_invoice_files(totals, counted, files[2:4])
    monkeypatch.undo()
    add_invoice_files(totals, counted, files)
    assert result(totals) == plain(landing[1])
