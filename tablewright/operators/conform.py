"""Schema enforcement and evolution for writes into an existing table.

Four write shapes bind columns differently:

* positional insert (``INSERT INTO`` / ``INSERT OVERWRITE``): the i-th source
  column fills the i-th table column, names ignored;
* DataFrame append: by name, ignoring case; missing table columns become NULL;
* merge insert-all / update-all: every table column must exist in the source
  by name; source-only columns are ignored.

With evolution on, extra source columns are added at the end of the table
(a positional insert only accepts them as trailing columns). Types must
match, except that untyped NULL is accepted and numbers convert between
numeric types with an overflow check that fails the write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A write whose columns or types do not fit the table; nothing was changed."""


@dataclass
class Conformed:
    """A source shaped like the table, plus the columns the write adds."""

    df: DataFrame
    new_fields: list[T.StructField]


def _numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def checked_cast(c: Column, src: T.DataType, dst: T.DataType, name: str) -> Column:
    """Convert ``c`` for storage in a ``dst`` column, or refuse the type."""
    if src == dst:
        return c
    if isinstance(src, T.NullType):
        return F.lit(None).cast(dst)
    if _numeric(src) and _numeric(dst):
        converted = c.try_cast(dst)
        overflow = F.raise_error(F.lit(f"value out of range for column {name} of type {dst.simpleString()}"))
        return F.when(c.isNotNull() & converted.isNull(), overflow.cast(dst)).otherwise(converted)
    raise SchemaMismatchError(
        f"column {name}: cannot write {src.simpleString()} into {dst.simpleString()}"
    )


def _lookup(fields: list[T.StructField], name: str) -> T.StructField | None:
    low = name.lower()
    for f in fields:
        if f.name.lower() == low:
            return f
    return None


def by_position(df: DataFrame, table: T.StructType, *, evolve: bool = False) -> Conformed:
    """Bind source columns to table columns by position."""
    src = df.schema.fields
    tgt = table.fields
    if len(src) < len(tgt):
        raise SchemaMismatchError(
            f"insert has {len(src)} columns but the table has {len(tgt)}"
        )
    extra = src[len(tgt):]
    if extra and not evolve:
        raise SchemaMismatchError(
            f"insert has {len(src)} columns but the table has {len(tgt)}: "
            f"extra {[f.name for f in extra]}"
        )
    for f in extra:
        if _lookup(tgt, f.name) is not None:
            raise SchemaMismatchError(
                f"new column {f.name} comes after the table's columns but the table already has it; "
                "the source columns are out of order"
            )
    cols = [
        checked_cast(F.col(f"`{s.name}`"), s.dataType, t.dataType, t.name).alias(t.name)
        for s, t in zip(src, tgt)
    ]
    new_fields = [T.StructField(f.name, _storable(f.dataType), True) for f in extra]
    cols += [F.col(f"`{f.name}`").alias(f.name) for f in extra]
    return Conformed(df.select(*cols), new_fields)


def _storable(t: T.DataType) -> T.DataType:
    return T.StringType() if isinstance(t, T.NullType) else t


def by_name(df: DataFrame, table: T.StructType, *, evolve: bool = False, require_all: bool = False) -> Conformed:
    """Bind source columns to table columns by name, ignoring case.

    ``require_all`` (merge insert-all) refuses a source that lacks a table
    column; otherwise a missing column is NULL. Source-only columns are
    refused unless ``evolve`` adds them, or ignored when ``require_all``.
    """
    src = df.schema.fields
    tgt = table.fields
    cols = []
    for t in tgt:
        s = _lookup(src, t.name)
        if s is None:
            if require_all:
                raise SchemaMismatchError(f"source has no column named {t.name}")
            cols.append(F.lit(None).cast(t.dataType).alias(t.name))
        else:
            cols.append(checked_cast(F.col(f"`{s.name}`"), s.dataType, t.dataType, t.name).alias(t.name))
    extra = [s for s in src if _lookup(tgt, s.name) is None]
    new_fields: list[T.StructField] = []
    if extra:
        if evolve:
            new_fields = [T.StructField(s.name, _storable(s.dataType), True) for s in extra]
            cols += [F.col(f"`{s.name}`").cast(_storable(s.dataType)).alias(s.name) for s in extra]
        elif not require_all:
            raise SchemaMismatchError(f"source has columns the table lacks: {[s.name for s in extra]}")
    return Conformed(df.select(*cols), new_fields)
