"""Z-order clustering: put rows that are close on several columns in the same files.

Each clustering column is mapped to a bucket number by its own approximate
quantiles, so skewed values spread evenly and NULL gets its own bucket 0. One
``percentile_approx`` aggregation gives those of all columns with numbers, dates
or times. Those of text come from ``SAMPLE`` of its values, compared as text, so
ids with a long common prefix are told apart. The bucket bits of all
columns are interleaved into one Z-value; ``repartitionByRange`` then cuts
the Z-curve into the requested number of files and each file is sorted by it.
A hot value in one column still spreads across files through the other
columns' bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows from which the limits between buckets of text are taken.
SAMPLE = 20_000


def sortable_key(c: Column, dtype: T.DataType) -> Column:
    """A value as a number in the same order, or text as it is."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    return c.cast("string")


def _text_limits(df: DataFrame, keys: Sequence[str], buckets: int) -> dict[str, list[str]]:
    """Limits between buckets with about as many values each, from a sample by the rows' hashes."""
    if not keys:
        return {}
    # Limits are cut to a length that keeps them small; cut or not, they keep the order.
    shown = df.select(*(F.substring(key, 1, 200).alias(key) for key in keys), F.xxhash64(*df.columns).alias("__hash"))
    sample = shown.orderBy("__hash").limit(SAMPLE).drop("__hash").toArrow()
    limits = {}
    for key in keys:
        values = sorted((v for v in sample[key].to_pylist() if v is not None), key=str.encode)
        limits[key] = [values[len(values) * i // buckets] for i in range(1, buckets)] if values else []
    return limits


def cluster(df: DataFrame, columns: Sequence[str], files: int, *, bits: int = 6,
            accuracy: int = 10000) -> DataFrame:
    """Return ``df`` range-partitioned into ``files`` partitions along a Z-curve of ``columns``."""
    n = (1 << bits) - 1  # buckets 1..n for values, 0 for NULL
    keyed = df.select("*", *[
        sortable_key(F.col(f"`{c}`"), df.schema[c].dataType).alias(f"__zk{i}") for i, c in enumerate(columns)
    ])
    probs = [i / n for i in range(1, n)]
    keys = [f"__zk{i}" for i in range(len(columns))]
    text = [key for key in keys if isinstance(keyed.schema[key].dataType, T.StringType)]
    limits = _text_limits(keyed, text, n)
    if numbers := [key for key in keys if key not in text]:
        limits |= keyed.agg(*[F.percentile_approx(key, probs, accuracy).alias(key) for key in numbers]).first().asDict()
    z = F.lit(0).cast("long")
    for i in range(len(columns)):
        bounds = list(dict.fromkeys(limits[keys[i]] or []))
        key = F.col(keys[i])
        if bounds:
            arr = F.array(*map(F.lit, bounds))
            rank = F.size(F.filter(arr, lambda x: x < key)) + 1
        else:
            rank = F.lit(1)
        bucket = F.when(key.isNull(), F.lit(0)).otherwise(rank).cast("long")
        for bit in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i))
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    with_z = keyed.withColumn("__z", z).withColumn("__tie", tie)
    return (with_z.repartitionByRange(files, "__z", "__tie")
            .sortWithinPartitions("__z", "__tie")
            .drop("__z", "__tie", *keys))

