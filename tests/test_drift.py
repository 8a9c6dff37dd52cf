"""Column changes over landing files. All files are made up."""

from datetime import datetime

from tablewright.plans.drift import schema_drift


def test_columns_places_and_types(spark):
    day = [datetime(2021, 1, d) for d in range(1, 10)]
    deliveries = [
        (1, "csv", day[0], "A,B"), (2, "csv", day[1], 'B,"x, ""y""",A'), (3, "csv", day[2], "A,B"), (4, "csv", day[3], None),
        (5, "csv", day[4], ","), (6, "csv", day[5], "a,,A,A"), (7, "json", day[6], None), (8, "json", day[7], None), (9, "json", day[8], None),
    ]
    lines = [
        (7, '{"id": 1, "n": null}'), (7, '{"id": 1, "n": null}'), (7, '{"id": "1", "tags": ["a"], "": 1}'), (7, '{"cut": 1'), (7, "[1]"), (7, "text"),
        (7, '{"two": 1} {"objects": 2}'), (8, '{"id": 2.5, "ok": true, "o": {"deep": 1}}'), (8, None), (9, ""),
    ]
    got = schema_drift(spark.createDataFrame(deliveries, "file_id INT, feed STRING, arrived_at TIMESTAMP, header STRING"),
                       spark.createDataFrame(lines, "file_id INT, line STRING"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        ("csv", "A"): (4, 0, day[0], day[5], 3, None), ("csv", "B"): (3, 1, day[0], day[2], 2, None),
        ("csv", 'x, "y"'): (1, 3, day[1], day[1], 1, None), ("csv", "a"): (1, 3, day[5], day[5], 1, None),
        ("json", "id"): (2, 0, day[6], day[7], None, "number,string"), ("json", "n"): (1, 1, day[6], day[6], None, None),
        ("json", "tags"): (1, 1, day[6], day[6], None, "array"), ("json", "ok"): (1, 1, day[7], day[7], None, "boolean"),
        ("json", "o"): (1, 1, day[7], day[7], None, "object"),
    }
