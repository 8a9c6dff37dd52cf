"""Load-once ingestion of landing files into a versioned table.

One job serves batch loads (run on demand) and streaming loads (run per
micro-batch): given the files it may load, it

1. drops files whose path the table already loaded (a path loads once,
   whatever its later modification time);
2. reads the rest as text, binding CSV fields to their own file's header;
3. turns text into the table's types in one of four ways (see ``LoadMode``);
4. appends the rows and the list of loaded paths in one table version, so a
   failure before the commit loads nothing and a rerun loads everything.

Zero-byte and header-only files are recorded as loaded and add no rows.
"""

from __future__ import annotations

import enum
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import infer
from tablewright.operators import rescue as rescue_op
from tablewright.sources import files as src
from tablewright.storage import few_rows
from tablewright.tables.versioned import VersionedTable

RESCUED = rescue_op.RESCUED


class LoadMode(enum.Enum):
    """How text becomes typed columns.

    ``PROJECT``: a caller-given projection of casts over the text columns (the
    table keeps its schema; file columns outside the projection are ignored).
    ``TYPED``: each table column converts strictly from the same-named text
    column; values that don't fit are NULL and other file columns are ignored.
    ``INFER``: like TYPED for known columns; columns new to the table are
    added last with types inferred over this load's files.
    ``RESCUE``: like INFER with type hints, and a value that doesn't fit is
    kept as text in ``_rescued_data`` instead of being lost. With
    ``add_new_columns`` off the table's schema is fixed and values of columns
    it lacks are rescued as well.
    """

    PROJECT = "project"
    TYPED = "typed"
    INFER = "infer"
    RESCUE = "rescue"


@dataclass
class LoadResult:
    version: int | None
    files: int
    rows: int
    rescued: int = 0
    columns: int = 0
    skipped_replay: bool = False
    paths: list[str] = field(default_factory=list)


@dataclass
class CsvLoad:
    """Settings of a CSV load job. ``multiline`` allows line breaks in quoted fields, but large files aren't split then."""

    mode: LoadMode = LoadMode.TYPED
    projection: Mapping[str, Callable[[], Column]] | None = None
    inputs: Sequence[str] = ()
    timestamp_pattern: str | None = None
    hints: Mapping[str, T.DataType] | None = None
    operation: str = "copy into"
    add_new_columns: bool = True
    multiline: bool = False


def pending_files(table: VersionedTable, files: Sequence[str]) -> list[str]:
    """Files whose path the table has not loaded yet, in the given order."""
    return table.not_loaded(files)


def pending_batches(table: VersionedTable, batches: Sequence[Sequence[str]]) -> list[list[str]]:
    """The batches' files that the table has not loaded yet, each in its first batch; none are left empty."""
    new, pending = set(pending_files(table, [path for files in batches for path in files])), []
    for files in batches:
        if todo := [path for path in dict.fromkeys(files) if path in new]:
            pending.append(todo)
            new.difference_update(todo)
    return pending


def _typed_columns(text: DataFrame, schema: T.StructType, pattern: str | None) -> list[Column]:
    cols = []
    for f in schema.fields:
        if f.name == RESCUED:
            continue
        if f.name in text.columns:
            cols.append(infer.convert_text(f.name, f.dataType, timestamp_pattern=pattern).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cols


def _text_rows(table: VersionedTable, files: Sequence[str], settings: CsvLoad) -> DataFrame:
    """The files' rows as text; header names take the table's spelling, so that later steps compare them exactly."""
    text, _ = src.read_csv_by_header(table.spark, files, multiline=settings.multiline)
    known = {name.lower(): name for name in table.columns()}
    return text.select(*[F.col(f"`{c}`").alias(known.get(c.lower(), c)) for c in text.columns])


def _fixed_columns(text: DataFrame, schema: T.StructType, settings: CsvLoad) -> tuple[DataFrame, list[Column]]:
    """The text with all inputs, and the table's columns made of it, in the modes that leave the schema as it is."""
    if settings.mode is LoadMode.TYPED:
        return text, _typed_columns(text, schema, settings.timestamp_pattern)
    missing = [n for n in settings.inputs if n not in text.columns]
    text = text.select("*", *[F.lit(None).cast("string").alias(n) for n in missing])
    return text, [fn().alias(name) for name, fn in (settings.projection or {}).items()]


def load_csv_in_turn(table: VersionedTable, batches: Sequence[Sequence[str]], settings: CsvLoad, *,
                     stream_id: str | None = None, batch_ids: Sequence[int] | None = None) -> list[int]:
    """Load each batch of CSV files as its own version, as ``load_csv`` in a loop would, but in one job.

    For the modes in which a load leaves the table's schema as it is. Files loaded before are
    skipped, and a batch without new files makes no version. ``batch_ids`` are those of a stream's micro-batches.
    """
    if settings.mode not in (LoadMode.PROJECT, LoadMode.TYPED):
        raise ValueError(f"loads in mode {settings.mode.value} depend on the schema that the one before leaves")
    turns = pending_batches(table, batches)
    if not turns:
        return []
    stream = None
    if batch_ids is not None:
        # A file that two batches name is loaded with the first.
        first = {path: i for files, i in reversed(list(zip(batches, batch_ids, strict=True))) for path in files}
        stream = [(stream_id, first[files[0]]) for files in turns]
    order = few_rows(table.spark, [(path, i) for i, files in enumerate(turns) for path in files], f"{src.PATH} STRING, _turn INT")
    text, columns = _fixed_columns(_text_rows(table, [path for files in turns for path in files], settings), table.schema(), settings)
    rows = text.join(F.broadcast(order), src.PATH).select("_turn", *columns)
    return table.append_in_turn(rows, "_turn", turns, operation=settings.operation,
                                parameters=[{"files": len(files)} for files in turns], stream=stream)


def load_csv(table: VersionedTable, files: Sequence[str], settings: CsvLoad, *,
             stream_id: str | None = None, batch_id: int | None = None) -> LoadResult:
    """Load the not-yet-loaded CSV files among ``files`` into ``table`` as one version."""
    if stream_id is not None and batch_id is not None and table.exists() and table.committed_batch(stream_id, batch_id):
        return LoadResult(None, 0, 0, skipped_replay=True, columns=len(table.columns()))
    todo = pending_files(table, files)
    if not todo:
        return LoadResult(None, 0, 0, columns=len(table.columns()) if table.exists() else 0)
    schema, text = table.schema(), _text_rows(table, todo, settings)
    known = {f.name.lower() for f in schema.fields}
    header_names = [c for c in text.columns if c != src.PATH]
    order = None
    merge_schema = False

    if settings.mode in (LoadMode.PROJECT, LoadMode.TYPED):
        text, columns = _fixed_columns(text, schema, settings)
        typed = text.select(*columns)
    else:
        new_names = [n for n in header_names if n.lower() not in known]
        unknown: list[str] = []
        if settings.mode is LoadMode.RESCUE and not settings.add_new_columns:
            unknown, new_names = new_names, []
        hints = {k.lower(): v for k, v in (settings.hints or {}).items()}
        to_infer = [n for n in new_names if n.lower() not in hints]
        inferred = infer.infer_text_types(text, to_infer, timestamp_pattern=settings.timestamp_pattern)
        new_fields = [T.StructField(n, hints.get(n.lower(), inferred.get(n, T.StringType())), True)
                      for n in new_names]
        data_fields = [f for f in schema.fields if f.name != RESCUED] + new_fields
        target = T.StructType(data_fields)
        if settings.mode is LoadMode.INFER:
            typed = text.select(*_typed_columns(text, target, settings.timestamp_pattern))
        else:
            typed = rescue_op.with_rescue(text, target, timestamp_pattern=settings.timestamp_pattern,
                                          unknown=unknown)
            order = [f.name for f in data_fields] + [RESCUED]
        merge_schema = True

    obs = Observation(f"load_{uuid.uuid4().hex}")
    has_rescue = RESCUED in typed.columns
    rescued_metric = F.count(F.when(F.col(RESCUED).isNotNull(), 1) if has_rescue else F.lit(None))
    typed = typed.observe(obs, rescued_metric.alias("rescued"))
    version = table.append(typed, merge_schema=merge_schema, operation=settings.operation,
                           stream_id=stream_id, batch_id=batch_id, loaded_files=todo, order=order,
                           parameters={"files": len(todo)})
    metrics = obs.get
    entry = table.log[version]
    return LoadResult(version, len(todo), entry["rows_added"], int(metrics.get("rescued", 0) or 0),
                      len(table.columns()), paths=list(todo))


def load_directory(table: VersionedTable, directory: str, settings: CsvLoad, *, glob: str = "*") -> LoadResult:
    """List ``directory`` and load the files not loaded before (a batch ``COPY INTO``)."""
    return load_csv(table, src.list_files(table.spark, directory, glob), settings)
