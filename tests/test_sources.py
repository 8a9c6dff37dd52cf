import os

from pyspark.sql import functions as F

from tablewright.sources import files as src


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_binds_by_header_name(spark, workdir):
    root = os.path.join(workdir, "in dir [2021]")
    _write(os.path.join(root, "a b.csv"), 'InvoiceNo,Description,Quantity\n7001,"Mug, blue",6\n7002,"say ""hi""",\n')
    _write(os.path.join(root, "c.csv"), "Quantity,Country,InvoiceNo\n2,Norway,7003\n")
    _write(os.path.join(root, "header_only.csv"), "InvoiceNo,Description,Quantity\n")
    _write(os.path.join(root, "empty.csv"), "")
    files = src.list_files(spark, root)
    assert len(files) == 4 and any(f.endswith("/in dir [2021]/a b.csv") for f in files)
    df, headers = src.read_csv_by_header(spark, files)
    assert len(headers) == 2
    assert df.columns == [src.PATH, "InvoiceNo", "Description", "Quantity", "Country"]
    fields = ["InvoiceNo", "Description", "Quantity", "Country"]
    numbered, _ = src.read_numbered_csv(spark, files)
    rows = sorted(numbered.select(*fields, src.LINE_NO).collect())
    assert sorted(df.select(*fields).collect()) == [r[:-1] for r in rows]
    assert [tuple(r) for r in rows] == [
        ("7001", "Mug, blue", "6", None, 1),
        ("7002", 'say "hi"', None, None, 2),
        ("7003", None, "2", "Norway", 1),
    ]


def test_line_numbers_across_many_splits(spark, workdir):
    path = os.path.join(workdir, "big.csv")
    _write(path, "n\n" + "".join(f"{i}\n" for i in range(1, 20001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df, _ = src.read_numbered_csv(spark, [src.canonical_path(path)])
        # Another split layout after the load is built must lose no line.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
        bad = df.where(F.col("n").cast("long") != F.col(src.LINE_NO)).count()
        assert df.count() == 20000 and bad == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_json_lines_mark_malformed(spark, workdir):
    # made-up people lines, including a cut-short line and a non-object line
    path = os.path.join(workdir, "people.json")
    _write(path, '{"id":1,"fname":"a"}\n{"id": "2", "fname": null}\n{"id":3,"fna\n[1,2]\n{"id":1,"fname":"a"}\n{"id":4}{"id":5}\n')
    rows = src.read_json_lines(spark, [src.canonical_path(path)], ["id", "fname"]).orderBy(src.LINE_NO).collect()
    assert [r["_malformed"] for r in rows] == [False, False, True, True, False, True]
    assert [r["id"] for r in rows] == ["1", "2", None, None, "1", None]


def test_json_lines_are_parsed_once(spark, workdir):
    path = os.path.join(workdir, "people.json")
    _write(path, '{"id":1,"fname":"a"}\n')
    rows = src.read_json_lines(spark, [src.canonical_path(path)], ["id", "fname"], numbered=False).where("NOT _malformed")
    plan = rows.select("id", "fname")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_listing_by_modification_time(spark, workdir):
    from datetime import datetime, timezone

    root = os.path.join(workdir, "arrivals")
    stamps = {"old.csv": datetime(2020, 6, 1, tzinfo=timezone.utc),
              "edge.csv": datetime(2020, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
              "new.csv": datetime(2021, 1, 1, 0, 0, 1, tzinfo=timezone.utc)}
    for name, ts in stamps.items():
        _write(os.path.join(root, name), "h\n1\n")
        os.utime(os.path.join(root, name), (ts.timestamp(), ts.timestamp()))
    cutoff = datetime(2020, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    names = sorted(p.rsplit("/", 1)[-1] for p in src.list_files(spark, root, modified_by=cutoff))
    assert names == ["edge.csv", "old.csv"]
    assert len(src.list_files(spark, root)) == 3


def test_headers_in_any_case_keep_the_first_files_order(spark, workdir):
    _write(os.path.join(workdir, "1.csv"), "b,a,c\n1,2,3\n")
    _write(os.path.join(workdir, "2.csv"), "C,A,B,d\n6,5,4,7\n")
    df, _ = src.read_csv_by_header(spark, src.list_files(spark, workdir))
    assert df.columns == [src.PATH, "b", "a", "c", "d"]
    assert sorted(tuple(r)[1:] for r in df.collect()) == [("1", "2", "3", None), ("4", "5", "6", "7")]
