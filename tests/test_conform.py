import pytest
from pyspark.sql import types as T

from tablewright.operators import conform

TABLE = T.StructType.fromJson({"type": "struct", "fields": [
    {"name": "id", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "firstName", "type": "string", "nullable": True, "metadata": {}},
    {"name": "lastName", "type": "string", "nullable": True, "metadata": {}}]})


def test_position_insert_rejects_extra_and_accepts_trailing_when_evolving(spark):
    src = spark.createDataFrame([(1, "a", "b", "x")], "id BIGINT, fname STRING, lname STRING, dob STRING")
    with pytest.raises(conform.SchemaMismatchError):
        conform.by_position(src, TABLE)
    out = conform.by_position(src, TABLE, evolve=True)
    assert [f.name for f in out.new_fields] == ["dob"]
    assert out.df.columns == ["id", "firstName", "lastName", "dob"]


def test_position_insert_refuses_misplaced_new_column(spark):
    src = spark.createDataFrame([(1, "a", "b", "p", "d")],
                                "id INT, f STRING, l STRING, phoneNumber STRING, lastName STRING")
    with pytest.raises(conform.SchemaMismatchError):
        conform.by_position(src, TABLE, evolve=True)


def test_name_binding_rules(spark):
    renamed = spark.createDataFrame([(1, "a", "b")], "ID INT, FIRSTNAME STRING, LASTNAME STRING")
    assert conform.by_name(renamed, TABLE).df.columns == ["id", "firstName", "lastName"]
    wrong = spark.createDataFrame([(1, "a", "b")], "id INT, fname STRING, lname STRING")
    with pytest.raises(conform.SchemaMismatchError):
        conform.by_name(wrong, TABLE)
    with pytest.raises(conform.SchemaMismatchError):
        conform.by_name(wrong, TABLE, require_all=True)
    partial = spark.createDataFrame([(1, "a")], "id INT, firstName STRING")
    assert conform.by_name(partial, TABLE).df.collect()[0].lastName is None


def test_types_text_refused_numbers_checked(spark):
    text = spark.createDataFrame([("1", "a", "b")], "id STRING, firstName STRING, lastName STRING")
    with pytest.raises(conform.SchemaMismatchError):
        conform.by_name(text, TABLE)
    big = spark.createDataFrame([(2 ** 40, "a", None)], "id BIGINT, firstName STRING, lastName VOID")
    out = conform.by_name(big, TABLE).df
    with pytest.raises(Exception, match="out of range"):
        out.collect()
    ok = spark.createDataFrame([(7, "a", None)], "id BIGINT, firstName STRING, lastName VOID")
    assert conform.by_name(ok, TABLE).df.collect()[0].id == 7
