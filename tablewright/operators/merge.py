"""Merge planning: ordered clauses over one join, producing change records.

The source is joined to the target once (on key columns: an inner join plus
an anti-join for unmatched source rows; on a general condition: ``left`` when
there are insert clauses, else ``inner``), with a marker on the target side so
that NULL keys and unmatched rows are told apart. Each joined row gets the number
of the first clause whose condition is true (a NULL condition is false) and
becomes at most one record: an updated row that ends its target row, a
tombstone for a delete, or a new row for an insert. Target rows that no
source row matches are not touched, so the output is the size of the change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import conform
from tablewright.operators.intervals import interval_join

_MARK = "__target_present"


@dataclass
class WhenMatchedDelete:
    condition: Column | str | None = None


@dataclass
class WhenMatchedUpdate:
    set: Mapping[str, Column | str] | None = None
    condition: Column | str | None = None
    all: bool = False


@dataclass
class WhenNotMatchedInsert:
    values: Mapping[str, Column | str] | None = None
    condition: Column | str | None = None
    all: bool = False


@dataclass
class Within:
    """A merge condition ``value BETWEEN low AND high``, where ``value`` is on one side and the limits on the other."""

    value: str
    low: str
    high: str


def _expr(e: Column | str | None) -> Column | None:
    if e is None:
        return None
    return F.expr(e) if isinstance(e, str) else e


@dataclass
class MergePlan:
    joined: DataFrame
    action: Column
    values: list[dict[str, Column | None]]
    kinds: list[str]
    target_schema: T.StructType
    new_fields: list[T.StructField] = field(default_factory=list)
    target_alias: str = "t"

    def records(self, schema: T.StructType, physical: Callable[[T.StructField], str]) -> DataFrame:
        """Change records for the widened table schema."""
        a = F.col("__action")
        out = []
        for f in schema.fields:
            expr = None
            for i, kind in enumerate(self.kinds):
                if kind == "delete":
                    continue
                v = self.values[i].get(f.name.lower())
                v = F.lit(None) if v is None else v
                v = v.cast(f.dataType)
                expr = F.when(a == i, v) if expr is None else expr.when(a == i, v)
            out.append((expr if expr is not None else F.lit(None)).cast(f.dataType).alias(physical(f)))
        matched_kinds = [i for i, k in enumerate(self.kinds) if k != "insert"]
        ends = a.isin(matched_kinds) if matched_kinds else F.lit(False)
        deletes = [i for i, k in enumerate(self.kinds) if k == "delete"]
        is_delete = a.isin(deletes) if deletes else F.lit(False)
        t = self.target_alias
        return (self.joined.withColumn("__action", self.action)
                .where(F.col("__action") >= 0)
                .select(
                    *out,
                    F.when(~is_delete, F.monotonically_increasing_id()).alias("_row_id"),
                    F.when(ends, F.col(f"{t}._version")).alias("_ends_version"),
                    F.when(ends, F.col(f"{t}._row_id")).alias("_ends_row_id"),
                ))


def plan(target: DataFrame, target_schema: T.StructType, source: DataFrame, on: Column | str | Within | Sequence[str],
         clauses: Sequence, *, evolve: bool = False, source_alias: str = "s", target_alias: str = "t") -> MergePlan:
    """Resolve clauses against the target and source and build the joined plan.

    ``on`` is a join condition over the aliases (``"s.id = t.id"``), a ``Within``
    for ranges, or a list of key column names present on both sides; keys give the
    plan that copes with a huge or skewed target (see ``_join_on_keys``). A condition
    without an equality compares all rows with all: state ranges as ``Within``.
    """
    s, t = source_alias, target_alias
    src_fields = source.schema.fields

    def src_lookup(name: str) -> T.StructField | None:
        for f in src_fields:
            if f.name.lower() == name.lower():
                return f
        return None

    new_fields: list[T.StructField] = []
    if evolve and any(getattr(c, "all", False) for c in clauses):
        known = {f.name.lower() for f in target_schema.fields}
        new_fields = [T.StructField(f.name, f.dataType, True) for f in src_fields if f.name.lower() not in known]
    full = T.StructType(list(target_schema.fields) + new_fields)

    columns = {f.name.lower() for f in full.fields}
    for c in clauses:
        named = {k.split(".")[-1].lower() for k in (getattr(c, "set", None) or getattr(c, "values", None) or {})}
        if unknown := named - columns:
            raise conform.SchemaMismatchError(f"the target has no column named {', '.join(sorted(unknown))}")

    values: list[dict[str, Column | None]] = []
    kinds: list[str] = []
    for c in clauses:
        if isinstance(c, WhenMatchedDelete):
            kinds.append("delete")
            values.append({})
            continue
        if isinstance(c, WhenMatchedUpdate):
            kinds.append("update")
            v: dict[str, Column | None] = {f.name.lower(): F.col(f"{t}.`{f.name}`") for f in target_schema.fields}
            for f in new_fields:
                v[f.name.lower()] = None
            if c.all:
                for f in full.fields:
                    sf = src_lookup(f.name)
                    if sf is None:
                        raise conform.SchemaMismatchError(f"source has no column named {f.name}")
                    v[f.name.lower()] = conform.checked_cast(F.col(f"{s}.`{sf.name}`"), sf.dataType, f.dataType, f.name)
            for k, e in (c.set or {}).items():
                v[k.split(".")[-1].lower()] = _expr(e)
            values.append(v)
            continue
        if isinstance(c, WhenNotMatchedInsert):
            kinds.append("insert")
            v = {f.name.lower(): None for f in full.fields}
            if c.all:
                for f in full.fields:
                    sf = src_lookup(f.name)
                    if sf is None:
                        raise conform.SchemaMismatchError(f"source has no column named {f.name}")
                    v[f.name.lower()] = conform.checked_cast(F.col(f"{s}.`{sf.name}`"), sf.dataType, f.dataType, f.name)
            for k, e in (c.values or {}).items():
                v[k.split(".")[-1].lower()] = _expr(e)
            values.append(v)
            continue
        raise TypeError(f"unknown merge clause {c!r}")

    has_insert = "insert" in kinds
    # Each side travels as one struct column named by its alias, so clause
    # expressions such as "s.dob" or "t.id = 1" resolve to struct fields.
    src = source.select(F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias(s))
    tgt = target.select(F.struct(*[F.col(f"`{c}`") for c in target.columns], F.lit(True).alias(_MARK)).alias(t))
    if isinstance(on, (list, tuple)):
        joined = _join_on_keys(source, target, src, tgt, list(on), has_insert, s, t)
    elif isinstance(on, Within):
        joined = _join_on_range(src, tgt, on, has_insert, s, t)
    else:
        joined = src.join(tgt, _expr(on), "left" if has_insert else "inner")
    matched = F.col(f"{t}.{_MARK}").isNotNull()
    action = None
    for i, c in enumerate(clauses):
        cond = _expr(c.condition)
        cond = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
        gate = (matched if kinds[i] != "insert" else ~matched) & cond
        action = F.when(gate, i) if action is None else action.when(gate, i)
    action = F.coalesce(action, F.lit(-1)) if action is not None else F.lit(-1)
    return MergePlan(joined, action, values, kinds, full, new_fields, t)


def upserts_in_turn(target: DataFrame, schema: T.StructType, source: DataFrame, key: str,
                    physical: Callable[[T.StructField], str]) -> DataFrame:
    """Change records of many upserts on ``key``, each with its ``_version``, from one join with the target.

    Source rows say in ``_version`` which version they make. The rows that meet one target row, or
    that have one new key, replace each other in the order of their versions. So the row before
    shows whether a row changes anything and which record it ends.
    """
    columns = [c for c in source.columns if c != "_version"]
    src = source.select(F.struct(*source.columns).alias("s"))
    tgt = target.select(F.struct("*", F.lit(True).alias(_MARK)).alias("t"))
    met = _join_on_keys(source, target, src, tgt, [key], True, "s", "t").select(
        "s", "t", F.col(f"s.`{key}`").alias("__key"), F.col("t._version").alias("__in"), F.col("t._row_id").alias("__row"),
        # NULL keys never match, so each such row is alone.
        F.when(F.col(f"s.`{key}`").isNull(), F.monotonically_increasing_id()).alias("__alone"),
        F.col("s._version").alias("_version"))
    turns = Window.partitionBy("__key", "__in", "__row", "__alone").orderBy("_version")
    new, old = (F.struct(*(F.col(f"{side}.`{c}`").alias(c) for c in columns)) for side in "st")
    before = F.coalesce(F.lag(new).over(turns), F.when(F.col("__in").isNotNull(), old))
    repeated = F.coalesce(F.lag("_version").over(turns) == F.col("_version"), F.lit(False))
    changes = met.withColumns({"__same": new.eqNullSafe(before), "__repeated": repeated}).where(
        F.when(F.col("__repeated"), F.raise_error(F.lit("an upsert has several rows with one key")).cast("boolean"))
        .otherwise(~F.col("__same")))
    changes = changes.withColumn("_row_id", F.monotonically_increasing_id())
    ended = changes.withColumn("__ended", F.lag(F.struct("_version", "_row_id")).over(turns))
    given = {c.lower() for c in columns}
    return ended.select(
        *(F.col(f"{'s' if f.name.lower() in given else 't'}.`{f.name}`").alias(physical(f)) for f in schema.fields),
        "_row_id",
        F.coalesce("__ended._version", "__in").alias("_ends_version"),
        F.coalesce("__ended._row_id", "__row").alias("_ends_row_id"),
        "_version",
    )


def _join_on_keys(source: DataFrame, target: DataFrame, src: DataFrame, tgt: DataFrame, keys: list[str],
                  has_insert: bool, s: str, t: str) -> DataFrame:
    """Matched pairs by an inner equi-join, plus unmatched source rows by an anti-join on distinct target keys.

    An inner join lets Spark broadcast a small source and lets adaptive
    execution split a target key that holds many rows; an outer join could do
    neither. Unmatched source rows only need the target keys that the source has
    too: a small source is broadcast to find them, so the target isn't shuffled, and
    a partially aggregated ``distinct`` makes a hot key one row. NULL keys never match.
    """
    cond = None
    for k in keys:
        c = F.col(f"{s}.`{k}`") == F.col(f"{t}.`{k}`")
        cond = c if cond is None else cond & c
    pairs = src.join(tgt, cond, "inner")
    if not has_insert:
        return pairs
    present = None
    for k in keys:
        c = F.col(f"`{k}`").isNotNull()
        present = c if present is None else present & c
    tkeys = target.where(present).select(*[F.col(f"`{k}`").alias(f"__tk{i}") for i, k in enumerate(keys)])
    wanted = source.select(*[F.col(f"`{k}`").alias(f"__wk{i}") for i, k in enumerate(keys)])
    asked = reduce(and_, (F.col(f"__tk{i}") == F.col(f"__wk{i}") for i in range(len(keys))))
    tkeys = tkeys.join(wanted, asked, "left_semi").distinct()
    skeyed = src.select(s, *[F.col(f"{s}.`{k}`").alias(f"__sk{i}") for i, k in enumerate(keys)])
    anti = reduce(and_, (F.col(f"__sk{i}") == F.col(f"__tk{i}") for i in range(len(keys))))
    unmatched = skeyed.join(tkeys, anti, "left_anti").select(
        s, F.lit(None).cast(tgt.schema[t].dataType).alias(t))
    return pairs.unionByName(unmatched)


def _join_on_range(src: DataFrame, tgt: DataFrame, on: Within, has_insert: bool, s: str, t: str) -> DataFrame:
    """Pairs of a value and a range that holds it, plus source rows that are in no pair.

    Equal source rows match alike, so those in no pair are found by their values.
    """
    values, ranges = (tgt, src) if on.value.startswith(f"{t}.") else (src, tgt)
    pairs = interval_join(values, ranges, on.value, on.low, on.high).select(s, t)
    if not has_insert:
        return pairs
    matched = pairs.select(F.col(s).alias("__matched")).distinct()
    unmatched = src.join(matched, F.col(s).eqNullSafe(F.col("__matched")), "left_anti")
    return pairs.unionByName(unmatched.select(s, F.lit(None).cast(tgt.schema[t].dataType).alias(t)))
