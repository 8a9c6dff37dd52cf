"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, in the running session or at its launch.

    Without the setting, a session on one machine gets a new temporary folder. On a cluster this
    raises an error: executors would not see each other's files in a local folder.
    """
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return tempfile.mkdtemp()


def shared_folder(spark: SparkSession) -> str:
    """A new path in the checkpoint folder. The folder is not created here."""
    return f"{checkpoint_folder(spark)}/{uuid.uuid4()}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    Later actions read the files, so they neither repeat the work nor depend on the
    executors that did it, and Spark plans them by the files' size.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of a few rows that goes to Spark as an Arrow table.

    Spark plans it as a local table of known size. Plain Python rows would be an RDD, which takes
    several times as long to start and is never seen as small.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=schema.fieldNames()), schema)
