from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import infer, parse


def test_strict_parsers(spark):
    rows = [("3.0",), ("ten",), ("00042",), ("-9",), ("1,25",), ("n/a",), ("2147483648",), (None,)]
    df = spark.createDataFrame(rows, "v STRING")
    out = df.select(
        parse.strict_int("v").alias("i"),
        parse.truncating_int("v").alias("t"),
        parse.strict_double("v").alias("d"),
    ).collect()
    assert [r.i for r in out] == [None, None, 42, -9, None, None, None, None]
    assert [r.t for r in out] == [3, None, 42, -9, None, None, None, None]
    assert [r.d for r in out] == [3.0, None, 42.0, -9.0, None, None, 2147483648.0, None]


def test_timestamp_is_utc_and_invalid_dates_are_null(spark):
    df = spark.createDataFrame([("3-4-2021 7.05",), ("31-2-2022 9.0",), ("2022-07-02 10:15",)], "v STRING")
    out = df.select(F.unix_timestamp(parse.timestamp_utc("v", "d-M-y H.m")).alias("s")).collect()
    assert out[0].s == 1617433500
    assert out[1].s is None and out[2].s is None


def test_truncate_and_capitalize(spark):
    df = spark.createDataFrame([(2.96, " ada  bo "), (-1.75, None), (None, "éLAN o'neil")], "d DOUBLE, s STRING")
    out = df.select(parse.truncate_toward_zero("d").alias("d"), parse.capitalize_words("s").alias("s")).collect()
    assert [r.d for r in out] == [2.0, -1.0, None]
    assert [r.s for r in out] == [" Ada  Bo ", None, "Élan O'neil"]


def test_inference_rules(spark):
    rows = [("1", "1", "1.5", "3-4-2021 7.05", "TRUE", "", "x"),
            ("2", "9999999999", "2", "4-4-2021 8.00", "false", None, "1"),
            (None, "", "", None, None, None, None)]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING, e STRING, f STRING, g STRING")
    types = infer.infer_text_types(df, timestamp_pattern="d-M-y H.m", with_boolean=True)
    assert types == {"a": T.IntegerType(), "b": T.LongType(), "c": T.DoubleType(), "d": T.TimestampType(),
                     "e": T.BooleanType(), "f": T.StringType(), "g": T.StringType()}
