"""Versioned tables stored as ordinary Parquet.

A table at ``root`` is two datasets:

* ``root/_rows/_version=V/_attempt=A/`` - the records written by version V.
  A record is either a row (``_row_id`` set) or a tombstone (``_row_id``
  NULL). ``_ends_version``/``_ends_row_id`` name an earlier row that the
  record replaces (update, merge) or removes (delete). Appends write only
  rows, deletes only tombstones, so the bytes written follow the size of the
  change, not of the table.
* ``root/part-*.parquet`` - the audit log, one row per committed version:
  operation, time, schema, properties, row counts and the attempt id whose
  records belong to the version. Spark's catalog can name this directory.

The audit row is written last: it is the commit. A job that fails before it
leaves records under an attempt id nobody references, so readers never see
partial data and a rerun simply writes a new attempt. Nothing is deleted.

A version's rows are the records of the versions from its base (the last full
rewrite) up to it, minus the rows that later records end. That anti-join is
skipped when no removals happened since the base and broadcast when the
audit's exact removal count is small; otherwise it is a shuffle join.

Column names in files are physical names. A column dropped and added again
gets a new physical name, so old values never reappear.

One writer per table at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import conform
from tablewright.operators import merge as merge_op
from tablewright.operators.merge import Within
from tablewright.sources.files import canonical_path, escape_glob
from tablewright.storage import few_rows, stored

ROW_ID, ENDS_VERSION, ENDS_ROW_ID, VERSION, ATTEMPT = "_row_id", "_ends_version", "_ends_row_id", "_version", "_attempt"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("base_version", T.LongType()),
        T.StructField("oldest_readable", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("loaded_paths", T.ArrayType(T.StringType())),
    ]
)

# A load of up to this many files names them in its audit row. Longer lists are
# stored beside the table, as the audit is held in memory.
AUDITED_PATHS = 100

# Removal sets up to this many rows are broadcast to the anti-join that hides
# ended rows; the audit holds their exact count, so the size is known before
# planning. Larger sets use a shuffle join.
BROADCAST_REMOVALS_MAX_ROWS = 2_000_000

AUTO_MERGE_CONF = "spark.tablewright.schema.autoMerge.enabled"
RETENTION_CHECK_CONF = "spark.tablewright.retentionDurationCheck.enabled"
DEFAULT_RETENTION_HOURS = 168


class TableError(RuntimeError):
    """An operation the table refuses; the table is unchanged."""


class VersionExpiredError(TableError):
    """The requested version's data was released by a vacuum."""


def _physical(field: T.StructField) -> str:
    return field.metadata.get("physical", field.name)


def _us(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1_000_000)


class VersionedTable:
    """A table with versions, time travel, row-level changes and maintenance jobs."""

    #: By root and name: what to call after each commit of any handle in this process.
    watchers: ClassVar[dict[str, dict[str, Callable[[VersionedTable], None]]]] = {}

    def __init__(self, spark: SparkSession, root: str, *, name: str | None = None,
                 clock: Callable[[], datetime] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self._log: list[dict] | None = None
        self._read_files = (0, "")
        self._writing: int | None = None
        #: Attempts whose records this handle wrote.
        self.written: set[str] = set()

    # ------------------------------------------------------------------ log
    @property
    def rows_path(self) -> str:
        return f"{self.root}/_rows"

    @property
    def files_path(self) -> str:
        return f"{self.root}/_files"

    def refresh(self) -> VersionedTable:
        self._log = None
        return self

    def _log_files(self) -> tuple[int, str]:
        """The number of audit files, one for each commit, and the name of the first: it tells a new table."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(self.root)}/part-*")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return (len(found), found[0].getPath().getName()) if found else (0, "")

    @property
    def log(self) -> list[dict]:
        """The audit rows by version, read again whenever another handle has committed."""
        files = self._log_files()
        if self._log is None or files != self._read_files:
            rows = self.spark.read.schema(AUDIT_SCHEMA).parquet(escape_glob(self.root)).collect() if files[0] else []
            log = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
            for i, r in enumerate(log):
                if r["version"] != i:
                    raise TableError(f"table {self.name}: audit log is not contiguous at version {i}")
            self._log, self._read_files = log, files
        return self._log

    def exists(self) -> bool:
        return bool(self.log)

    def _entry(self, version: int | None = None) -> dict:
        log = self.log
        if not log:
            raise TableError(f"table {self.name} does not exist")
        if version is None:
            return log[-1]
        if version < 0 or version >= len(log):
            raise TableError(f"table {self.name} has no version {version}")
        return log[version]

    @property
    def version(self) -> int:
        return self._entry()["version"]

    def schema(self, version: int | None = None) -> T.StructType:
        """Logical schema (with physical-name metadata) at a version."""
        return T.StructType.fromJson(json.loads(self._entry(version)["schema_json"]))

    def columns(self, version: int | None = None) -> list[str]:
        return [f.name for f in self.schema(version).fields]

    def properties(self, version: int | None = None) -> dict[str, str]:
        return json.loads(self._entry(version)["properties"] or "{}")

    def _now_us(self) -> int:
        now = _us(self.clock())
        if self.log:
            now = max(now, self.log[-1]["ts_us"])
        return now

    def _commit(self, operation: str, *, schema: T.StructType | None = None, base_version: int | None = None,
                attempt: str | None = None, rows_added: int = 0, rows_removed: int = 0,
                properties: Mapping[str, str] | None = None, oldest_readable: int | None = None,
                stream_id: str | None = None, batch_id: int | None = None,
                parameters: Mapping | None = None, loaded_paths: Sequence[str] | None = None) -> int:
        log = self.log
        prev = log[-1] if log else None
        if schema is None:
            schema = self.schema()
        return self._log_versions([{
            "version": len(log),
            "ts_us": self._now_us(),
            "operation": operation,
            "base_version": base_version if base_version is not None else (
                prev["base_version"] if prev else version),
            "oldest_readable": oldest_readable if oldest_readable is not None else (
                prev["oldest_readable"] if prev else 0),
            "schema_json": schema.json(),
            "properties": json.dumps(dict(properties if properties is not None else (
                self.properties() if prev else {})), sort_keys=True),
            "rows_added": int(rows_added),
            "rows_removed": int(rows_removed),
            "attempt": attempt,
            "stream_id": stream_id,
            "batch_id": batch_id,
            "parameters": json.dumps(dict(parameters or {}), sort_keys=True, default=str),
            "loaded_paths": loaded_paths,
        }])

    def _log_versions(self, rows: Sequence[dict]) -> int:
        """Commit the audit rows of one or more new versions, all in one file; return the last version."""
        log, known = self.log, self._read_files[0]
        planned, self._writing = self._writing, None
        if planned is not None and planned != len(log):
            raise TableError(f"table {self.name} changed while version {planned} was written; nothing was committed")
        (few_rows(self.spark, [tuple(row[name] for name in AUDIT_SCHEMA.fieldNames()) for row in rows], AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.root))
        self._read_files = self._log_files()
        # A single new file is this commit's own.
        self._log = [*log, *rows] if self._read_files[0] == known + 1 else None
        for changed in self.watchers.get(canonical_path(self.root), {}).values():
            changed(self)
        return rows[-1]["version"]

    def _write_versions(self, records: DataFrame, operation: str, parameters: Sequence[Mapping],
                        loaded_files: Sequence[Sequence[str]],
                        stream: Sequence[tuple[str, int]] | None = None) -> list[int]:
        """Write the records of several new versions in one job and commit them together.

        Column ``_version`` says which version a record belongs to. Each version has its own directory
        and audit row, with its own parameters and source files, as if it had been written alone.
        """
        first, last, run, obs = self._next_version(), self._entry(), uuid.uuid4().hex[:12], Observation()
        records = records.withColumn(ATTEMPT, F.concat(F.lit(f"{run}-"), F.col(VERSION).cast("string")))
        # Keeps a version's records together, but for those of large versions, which several tasks write.
        (records.observe(obs, F.count(F.lit(1)).alias("n")).hint("rebalance", VERSION)
         .write.mode("append").partitionBy(VERSION, ATTEMPT).parquet(self.rows_path))
        counts = {}
        if obs.get["n"]:
            ids = f"{ROW_ID} BIGINT, {ENDS_ROW_ID} BIGINT, {VERSION} BIGINT, {ATTEMPT} STRING"
            written = (self.spark.read.schema(ids).option("basePath", escape_glob(self.rows_path))
                       .parquet(f"{escape_glob(self.rows_path)}/{VERSION}=*/{ATTEMPT}={run}-*"))
            counts = {r[VERSION]: r for r in written.groupBy(VERSION, ATTEMPT).agg(
                F.count(ROW_ID).alias("added"), F.count(ENDS_ROW_ID).alias("removed")).collect()}
        rows, now = [], max(self._now_us(), last["ts_us"] + 1)
        for i, (params, files) in enumerate(zip(parameters, loaded_files, strict=True)):
            made = counts.get(first + i)
            stream_id, batch_id = stream[i] if stream else (None, None)
            rows.append(last | {
                # Each version has a time of its own, by which it can be found.
                "version": first + i, "ts_us": now + i, "operation": operation, "stream_id": stream_id, "batch_id": batch_id,
                "attempt": made[ATTEMPT] if made else None, "rows_added": made["added"] if made else 0,
                "rows_removed": made["removed"] if made else 0,
                "parameters": json.dumps({**params, "loaded_files": len(files)}, sort_keys=True),
                # A version without records has no attempt to store a long list under.
                "loaded_paths": self._record_files(files, first + i, made[ATTEMPT]) if made else list(files)})
        self.written.update(row["attempt"] for row in rows if row["attempt"])
        self._log_versions(rows)
        return [row["version"] for row in rows]

    def _next_version(self) -> int:
        """The version that a write is about to make; its commit fails if another one came first."""
        self._writing = len(self.log)
        return self._writing

    # --------------------------------------------------------------- reading
    def _attempt_dir(self, version: int, attempt: str) -> str:
        return f"{self.rows_path}/{VERSION}={version}/{ATTEMPT}={attempt}"

    def _record_schema(self, schema: T.StructType) -> T.StructType:
        fields = [T.StructField(_physical(f), f.dataType, True) for f in schema.fields]
        fields += [
            T.StructField(ROW_ID, T.LongType()),
            T.StructField(ENDS_VERSION, T.LongType()),
            T.StructField(ENDS_ROW_ID, T.LongType()),
        ]
        return T.StructType(fields)

    def _check_readable(self, version: int) -> dict:
        entry = self._entry(version)
        oldest = self.log[-1]["oldest_readable"]
        if version < oldest:
            raise VersionExpiredError(
                f"table {self.name}: version {version} is older than the oldest retained version {oldest}"
            )
        return entry

    def _segment(self, version: int) -> list[dict]:
        """The versions whose records a version reads: from its base on, but for those rewritten since."""
        entry = self._entry(version)
        entries = self.log[entry["base_version"]: version + 1]
        rewritten = {a for e in entries for a in json.loads(e["parameters"] or "{}").get("rewritten", [])}
        return [e for e in entries if e["attempt"] and e["attempt"] not in rewritten]

    def _records(self, version: int, schema: T.StructType) -> DataFrame | None:
        segment = self._segment(version)
        if not segment:
            return None
        read_schema = T.StructType(
            self._record_schema(schema).fields
            + [T.StructField(VERSION, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )
        paths = [escape_glob(self._attempt_dir(e["version"], e["attempt"])) for e in segment]
        return (self.spark.read.schema(read_schema)
                .option("basePath", escape_glob(self.rows_path))
                .parquet(*paths))

    def stored_records(self) -> list[tuple[str, dict[str, str], int]]:
        """Where the current version's records are: directory, column names with those in its files, version."""
        current = {f.name: _physical(f) for f in self.schema().fields}
        found = []
        for e in self._segment(self.version):
            inside = {_physical(f) for f in self.schema(e["version"]).fields}
            own = {name: physical for name, physical in current.items() if physical in inside}
            found.append((self._attempt_dir(e["version"], e["attempt"]), own, e["version"]))
        return found

    def column_types(self) -> list[tuple[str, str]]:
        """Current column names with their SQL types."""
        return [(f.name, f.dataType.simpleString()) for f in self.schema().fields]

    def _internal(self, version: int | None = None) -> DataFrame:
        """Live rows at a version: logical columns plus ``_version`` and ``_row_id``."""
        version = self.version if version is None else version
        self._check_readable(version)
        schema = self.schema(version)
        recs = self._records(version, schema)
        if recs is None:
            empty = T.StructType(
                [T.StructField(f.name, f.dataType, True) for f in schema.fields]
                + [T.StructField(VERSION, T.LongType()), T.StructField(ROW_ID, T.LongType())]
            )
            return self.spark.createDataFrame([], empty)
        live = recs.where(F.col(ROW_ID).isNotNull())
        base = self._entry(version)["base_version"]
        removed = sum(e["rows_removed"] for e in self._segment(version) if e["version"] != base)
        if removed:
            ends = recs.where(F.col(ENDS_ROW_ID).isNotNull()).select(
                F.col(ENDS_VERSION).alias(VERSION), F.col(ENDS_ROW_ID).alias(ROW_ID)
            )
            if removed <= BROADCAST_REMOVALS_MAX_ROWS:
                ends = F.broadcast(ends)
            live = live.join(ends, [VERSION, ROW_ID], "left_anti")
        return live.select(
            *[F.col(f"`{_physical(f)}`").alias(f.name) for f in schema.fields],
            F.col(VERSION),
            F.col(ROW_ID),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of the table at a version (default: current)."""
        return self._internal(version).drop(VERSION, ROW_ID)

    def identified(self) -> DataFrame:
        """The current rows with ``_version`` and ``_row_id``, which a merge can take as keys to change single rows."""
        return self._internal()

    def added_in(self, versions: Sequence[int]) -> DataFrame:
        """The current rows that any of ``versions`` brought."""
        return self._internal().where(F.col(VERSION).isin([int(v) for v in versions])).drop(VERSION, ROW_ID)

    def row_spans(self) -> DataFrame:
        """Every row since the last full rewrite with the versions between which it was in the table.

        ``valid_from`` is the version that brought the row, ``valid_to`` the first one without it,
        NULL while it is current. Repeated rows each have their own.
        """
        schema, version = self.schema(), self.version
        self._check_readable(self._entry()["base_version"])
        records = self._records(version, schema)
        if records is None:
            return self.read().withColumns({"valid_from": F.lit(None).cast("bigint"), "valid_to": F.lit(None).cast("bigint")})
        ends = records.where(F.col(ENDS_ROW_ID).isNotNull()).select(
            F.col(ENDS_VERSION).alias(VERSION), F.col(ENDS_ROW_ID).alias(ROW_ID), F.col(VERSION).alias("valid_to"))
        return records.where(F.col(ROW_ID).isNotNull()).join(ends, [VERSION, ROW_ID], "left").select(
            *[F.col(f"`{_physical(f)}`").alias(f.name) for f in schema.fields], F.col(VERSION).alias("valid_from"), "valid_to")

    def version_at(self, timestamp: datetime) -> int:
        """The latest version made at or before ``timestamp``."""
        t = _us(timestamp)
        chosen = None
        for e in self.log:
            if e["ts_us"] <= t:
                chosen = e["version"]
        if chosen is None:
            raise TableError(f"table {self.name}: no version at or before {timestamp.isoformat()}")
        return chosen

    def view(self, view_name: str, version: int | None = None) -> DataFrame:
        """Register a version's rows as a temporary view, so SQL can query the table by name."""
        df = self.read(version)
        df.createOrReplaceTempView(view_name)
        return df

    def read_at(self, timestamp: datetime) -> DataFrame:
        return self.read(self.version_at(timestamp))

    def timestamp_of(self, version: int) -> datetime:
        return datetime.fromtimestamp(self._entry(version)["ts_us"] / 1_000_000, tz=timezone.utc)

    def _stored_columns(self, version: int) -> list[tuple[str, str]]:
        """Names with where their values are: a column added anew after a drop is another one."""
        return [(f.name, _physical(f)) for f in self.schema(version).fields]

    def diff(self, old: int, new: int) -> DataFrame:
        """Rows added and removed between two versions, as bags (see ``operators.diff``).

        When both versions share a base, only rows written after ``old`` and rows
        ended after it can differ, so just those candidates are compared (partition
        pruning on the record log plus a semi-join with the ended rows); otherwise
        both versions are compared whole.
        """
        from tablewright.operators.diff import bag_diff

        if old > new:
            raise TableError("diff needs old <= new")
        cols = self.columns(new)
        if self._entry(old)["base_version"] != self._entry(new)["base_version"] or self._stored_columns(old) != self._stored_columns(new):
            return bag_diff(self.read(old), self.read(new))
        segment = [e for e in self._segment(new) if e["version"] > old]
        recs = self._records(new, self.schema(new)) if segment else None
        before = self._internal(old)
        after = self._internal(new).where(F.col(VERSION) > old)
        if recs is None:
            removed = before.limit(0)
        else:
            ended = (recs.where((F.col(VERSION) > old) & F.col(ENDS_ROW_ID).isNotNull())
                     .select(F.col(ENDS_VERSION).alias(VERSION), F.col(ENDS_ROW_ID).alias(ROW_ID)))
            removed = before.join(ended, [VERSION, ROW_ID], "left_semi")
        return bag_diff(removed.select(*cols), after.select(*cols))

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        return (self.spark.createDataFrame(self.log, AUDIT_SCHEMA)
                .select("version", F.timestamp_micros("ts_us").alias("timestamp"), "operation",
                        "rows_added", "rows_removed", "base_version", "oldest_readable",
                        "properties", "stream_id", "batch_id", "parameters")
                .orderBy(F.desc("version")))

    # --------------------------------------------------------------- writing
    def _records_from(self, df: DataFrame, schema: T.StructType) -> DataFrame:
        """New rows (logical columns, already conformed) as records."""
        return df.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(_physical(f)) for f in schema.fields],
            F.monotonically_increasing_id().alias(ROW_ID),
            F.lit(None).cast("bigint").alias(ENDS_VERSION),
            F.lit(None).cast("bigint").alias(ENDS_ROW_ID),
        )

    def _write(self, records: DataFrame, version: int, attempt: str, files: int | None = None) -> tuple[int, int]:
        obs = Observation(f"w_{attempt}")
        records = records.observe(
            obs,
            F.count(F.when(F.col(ROW_ID).isNotNull(), 1)).alias("added"),
            F.count(F.when(F.col(ENDS_ROW_ID).isNotNull(), 1)).alias("removed"),
        )
        if files is not None:
            records = records.repartition(files)
        records.write.mode("errorifexists").parquet(self._attempt_dir(version, attempt))
        self.written.add(attempt)
        m = obs.get
        return int(m.get("added", 0) or 0), int(m.get("removed", 0) or 0)

    def _auto_merge(self, evolve: bool | None) -> bool:
        if evolve is not None:
            return evolve
        return self.spark.conf.get(AUTO_MERGE_CONF, "false").lower() == "true"

    def _fresh_physical(self, name: str) -> str:
        used = set()
        for e in self.log:
            for f in T.StructType.fromJson(json.loads(e["schema_json"])).fields:
                used.add(_physical(f).lower())
        if name.lower() not in used:
            return name
        return f"{name}__v{len(self.log)}"

    def _widen(self, schema: T.StructType, new_fields: Sequence[T.StructField]) -> T.StructType:
        fields = list(schema.fields)
        for f in new_fields:
            phys = self._fresh_physical(f.name)
            meta = {"physical": phys} if phys != f.name else {}
            fields.append(T.StructField(f.name, f.dataType, True, meta))
        return T.StructType(fields)

    @staticmethod
    def _plain(schema: T.StructType) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

    def create(self, schema: T.StructType | str | None = None, df: DataFrame | None = None, *,
               if_not_exists: bool = True, operation: str = "create", properties: Mapping[str, str] | None = None,
               files: int | None = None, loaded_files: Sequence[str] | None = None) -> VersionedTable:
        """Create the table as version 0, empty or holding ``df``'s rows.

        ``loaded_files`` records the source paths of ``df``, as ``append`` does.

        A schema of ``None`` with no DataFrame makes a table with no columns;
        its first load supplies them.
        """
        if self.exists():
            if if_not_exists:
                return self
            raise TableError(f"table {self.name} already exists")
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        if schema is None:
            schema = df.schema if df is not None else T.StructType([])
        schema = self._plain(schema)
        attempt, added = None, 0
        if df is not None:
            conformed = conform.by_name(df, schema).df
            version, attempt = self._next_version(), uuid.uuid4().hex[:12]
            added, _ = self._write(self._records_from(conformed, schema), version, attempt, files)
        params, paths = {}, None
        if df is not None and loaded_files is not None:
            paths = self._record_files(loaded_files, version, attempt)
            params["loaded_files"] = len(loaded_files)
        self._commit(operation, schema=schema, base_version=0, attempt=attempt, rows_added=added,
                     properties=properties or {}, parameters=params, loaded_paths=paths)
        return self

    def overwrite(self, df: DataFrame, *, operation: str = "write", schema: T.StructType | None = None,
                  files: int | None = None, parameters: Mapping | None = None) -> int:
        """Replace all rows and the schema with ``df`` as one new version (a new base)."""
        schema = self._plain(schema or df.schema)
        if not self.exists():
            self.create(schema, df, operation=operation, files=files)
            return 0
        removed = self.count()
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, _ = self._write(self._records_from(df.select(*schema.fieldNames()), schema), version, attempt, files)
        return self._commit(operation, schema=schema, base_version=version, attempt=attempt,
                            rows_added=added, rows_removed=removed, parameters=parameters)

    def count(self, version: int | None = None) -> int:
        """Row count of a version, from the audit's exact counts (no data is read)."""
        version = self.version if version is None else version
        self._check_readable(version)
        base = self._entry(version)["base_version"]
        total = 0
        for e in self.log[base: version + 1]:
            total += e["rows_added"] - (0 if e["version"] == base else e["rows_removed"])
        return total

    def _append_conformed(self, conformed: conform.Conformed, operation: str, *, stream_id: str | None = None,
                          batch_id: int | None = None, parameters: Mapping | None = None,
                          loaded_files: Sequence[str] | None = None, order: Sequence[str] | None = None) -> int:
        schema = self._widen(self.schema(), conformed.new_fields)
        if order is not None:
            by_name = {f.name: f for f in schema.fields}
            schema = T.StructType([by_name[n] for n in order])
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, _ = self._write(self._records_from(conformed.df, schema), version, attempt)
        params, paths = dict(parameters or {}), None
        if loaded_files is not None:
            paths = self._record_files(loaded_files, version, attempt)
            params["loaded_files"] = len(loaded_files)
        return self._commit(operation, schema=schema, attempt=attempt, rows_added=added,
                            stream_id=stream_id, batch_id=batch_id, parameters=params, loaded_paths=paths)

    def _record_files(self, paths: Sequence[str], version: int, attempt: str) -> list[str] | None:
        """The paths that the audit row is to name; ``None`` if they are many and were stored."""
        if len(paths) <= AUDITED_PATHS:
            return list(paths)
        (few_rows(self.spark, [(p,) for p in paths], "path STRING").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.files_path}/{VERSION}={version}/{ATTEMPT}={attempt}"))

    def _stored_files(self) -> DataFrame | None:
        entries = [e for e in self.log if e["attempt"] and e["loaded_paths"] is None and '"loaded_files"' in (e["parameters"] or "")]
        if not entries:
            return None
        paths = [escape_glob(f"{self.files_path}/{VERSION}={e['version']}/{ATTEMPT}={e['attempt']}")
                 for e in entries]
        return (self.spark.read.schema("path STRING, _version BIGINT, _attempt STRING")
                .option("basePath", escape_glob(self.files_path)).parquet(*paths).drop(ATTEMPT))

    def loaded_files(self) -> DataFrame:
        """Every source file path a committed load recorded, with the version that loaded it."""
        audited = [(path, e["version"]) for e in self.log for path in e["loaded_paths"] or ()]
        found, kept = few_rows(self.spark, audited, "path STRING, _version BIGINT"), self._stored_files()
        return found if kept is None else found.union(kept)

    def not_loaded(self, paths: Sequence[str]) -> list[str]:
        """Those of ``paths`` that no committed load recorded, each once and in the given order."""
        audited = {path for e in self.log for path in e["loaded_paths"] or ()}
        new = [path for path in dict.fromkeys(paths) if path not in audited]
        kept = self._stored_files()
        if not new or kept is None:
            return new
        listed = few_rows(self.spark, list(enumerate(new)), "i INT, path STRING")
        return [r["path"] for r in listed.join(kept, "path", "left_anti").orderBy("i").collect()]

    def committed_batch(self, stream_id: str, batch_id: int) -> bool:
        """Whether a stream's micro-batch was already committed (a replay must be skipped)."""
        return any(e["stream_id"] == stream_id and e["batch_id"] == batch_id for e in self.log)

    def append(self, df: DataFrame, *, merge_schema: bool = False, operation: str = "write",
               stream_id: str | None = None, batch_id: int | None = None, parameters: Mapping | None = None,
               loaded_files: Sequence[str] | None = None, order: Sequence[str] | None = None) -> int:
        """DataFrame append: columns bound by name; ``merge_schema`` adds new columns at the end.

        ``loaded_files`` records source paths in the same version, so a load and
        its file bookkeeping commit together. ``order`` fixes the column order
        of the resulting schema.
        """
        evolve = merge_schema or self._auto_merge(None)
        return self._append_conformed(conform.by_name(df, self.schema(), evolve=evolve), operation,
                                      stream_id=stream_id, batch_id=batch_id, parameters=parameters,
                                      loaded_files=loaded_files, order=order)

    def append_in_turn(self, df: DataFrame, turn: str, loaded_files: Sequence[Sequence[str]], *, operation: str = "write",
                       parameters: Sequence[Mapping] | None = None, stream: Sequence[tuple[str, int]] | None = None) -> list[int]:
        """Append a sequence of row sets, each as its own version, in one job.

        Column ``turn`` numbers them from 0; there is one for each item of ``loaded_files``, its source
        paths. The other columns are bound by name and add none to the table. ``stream`` has each set's
        stream and micro-batch, if they come from one.
        """
        schema = self.schema()
        whole = T.StructType([*schema.fields, T.StructField(turn, T.IntegerType())])
        rows = conform.by_name(df, whole).df
        number = (F.col(turn) + len(self.log)).cast("bigint")
        records = self._records_from(rows, whole).withColumn(VERSION, number).drop(turn)
        return self._write_versions(records, operation, parameters or [{}] * len(loaded_files), loaded_files, stream)

    def insert(self, df: DataFrame, *, overwrite: bool = False, evolve: bool | None = None) -> int:
        """SQL-style insert: columns bound by position; trailing new columns only when evolving."""
        conformed = conform.by_position(df, self.schema(), evolve=self._auto_merge(evolve))
        if not overwrite:
            return self._append_conformed(conformed, "write")
        schema = self._widen(self.schema(), conformed.new_fields)
        removed = self.count()
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, _ = self._write(self._records_from(conformed.df, schema), version, attempt)
        return self._commit("write", schema=schema, base_version=version, attempt=attempt,
                            rows_added=added, rows_removed=removed, parameters={"mode": "overwrite"})

    # ----------------------------------------------------------- row changes
    def _condition(self, condition: Column | str | None) -> Column:
        if condition is None:
            return F.lit(True)
        return F.expr(condition) if isinstance(condition, str) else condition

    def delete(self, condition: Column | str | None = None) -> int:
        """Remove rows where ``condition`` is true; rows where it is false or NULL stay."""
        if condition is None:
            removed = self.count()
            version = self._next_version()
            return self._commit("delete", base_version=version, rows_removed=removed,
                                parameters={"predicate": "true"})
        cond = F.coalesce(self._condition(condition), F.lit(False))
        schema = self.schema()
        ended = self._internal().where(cond)
        tomb = ended.select(
            *[F.lit(None).cast(f.dataType).alias(_physical(f)) for f in schema.fields],
            F.lit(None).cast("bigint").alias(ROW_ID),
            F.col(VERSION).alias(ENDS_VERSION),
            F.col(ROW_ID).alias(ENDS_ROW_ID),
        )
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        _, removed = self._write(tomb, version, attempt)
        return self._commit("delete", attempt=attempt, rows_removed=removed,
                            parameters={"predicate": str(condition)})

    def update(self, set: Mapping[str, Column | str], condition: Column | str | None = None) -> int:
        """Assign expressions to columns of the rows where ``condition`` holds.

        Every expression sees the row's old values; columns keep their types. Without a
        condition all rows are written as a new base, so that later reads need no removals.
        """
        schema = self.schema()
        cond = F.coalesce(self._condition(condition), F.lit(False))
        lookup = {k.split(".")[-1].lower(): v for k, v in set.items()}
        if unknown := lookup.keys() - {f.name.lower() for f in schema.fields}:
            raise conform.SchemaMismatchError(f"table {self.name} has no column named {', '.join(sorted(unknown))}")
        matched = self._internal().where(cond)
        values = []
        for f in schema.fields:
            v = lookup.get(f.name.lower())
            expr = F.col(f"`{f.name}`") if v is None else (F.expr(v) if isinstance(v, str) else v)
            values.append(expr.cast(f.dataType).alias(_physical(f)))
        parameters = {"predicate": str(condition), "set": {k: str(v) for k, v in set.items()}}
        if condition is None:
            renamed = [value.alias(f.name) for value, f in zip(values, schema.fields, strict=True)]
            return self._rewrite(self.read().select(*renamed), "update", parameters)
        recs = matched.select(
            *values,
            F.monotonically_increasing_id().alias(ROW_ID),
            F.col(VERSION).alias(ENDS_VERSION),
            F.col(ROW_ID).alias(ENDS_ROW_ID),
        )
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, removed = self._write(recs, version, attempt)
        return self._commit("update", attempt=attempt, rows_added=added, rows_removed=removed, parameters=parameters)

    def merge(self, source: DataFrame, on: Column | str | Within | Sequence[str], clauses: Sequence, *,
              evolve: bool | None = None, source_alias: str = "s", target_alias: str = "t",
              loaded_files: Sequence[str] | None = None) -> int:
        """Apply ordered merge clauses (see ``operators.merge``) as one version.

        ``loaded_files`` records source paths in the same version, as ``append`` does.

        ``on`` is a condition over the aliases, a ``Within`` for ranges or a list of key
        column names; keys give the plan that scales to huge and skewed targets. The source is
        stored first, as several joins read it and its size decides how.
        """
        source, schema = stored(source), self.schema()
        plan = merge_op.plan(
            self._internal(), schema, source, on, clauses,
            evolve=self._auto_merge(evolve), source_alias=source_alias, target_alias=target_alias,
        )
        schema = self._widen(schema, plan.new_fields)
        records = plan.records(schema, _physical)
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, removed = self._write(records, version, attempt)
        ends = T.StructType([T.StructField(ENDS_VERSION, T.LongType()), T.StructField(ENDS_ROW_ID, T.LongType())])
        if removed > 1 and (self.spark.read.schema(ends).parquet(escape_glob(self._attempt_dir(version, attempt)))
                            .where(F.col(ENDS_ROW_ID).isNotNull())
                            .groupBy(ENDS_VERSION, ENDS_ROW_ID).count().where(F.col("count") > 1).limit(1).collect()):
            raise TableError(
                f"table {self.name}: merge matched one target row with several source rows; nothing was changed"
            )
        params, paths = {"on": str(on), "clauses": [str(c) for c in clauses]}, None
        if loaded_files is not None:
            paths = self._record_files(loaded_files, version, attempt)
            params["loaded_files"] = len(loaded_files)
        return self._commit("merge", schema=schema, attempt=attempt, rows_added=added, rows_removed=removed,
                            parameters=params, loaded_paths=paths)

    def upsert_in_turn(self, source: DataFrame, turn: str, key: str, loaded_files: Sequence[Sequence[str]]) -> list[int]:
        """Merge a sequence of changes on ``key``, each as its own version, in one job.

        Column ``turn`` numbers the changes from 0; there is one for each item of ``loaded_files``, its
        source paths. A change has at most one row for each key. Its rows replace the matching ones
        that differ from them, and the others, NULL keys included, are inserted. The versions are
        those that a ``merge`` of each change would make, but the table is read only once.
        """
        first, schema = len(self.log), self.schema()
        types = {f.name.lower(): f for f in schema.fields}
        names = [c for c in source.columns if c != turn]
        if unknown := [c for c in names if c.lower() not in types]:
            raise conform.SchemaMismatchError(f"table {self.name} has no column named {', '.join(unknown)}")
        source = stored(source.select((F.col(turn) + first).cast("bigint").alias(VERSION), *(
            conform.checked_cast(F.col(f"`{c}`"), source.schema[c].dataType, types[c.lower()].dataType, c).alias(types[c.lower()].name)
            for c in names)))
        records = merge_op.upserts_in_turn(self._internal(), schema, source, key, _physical)
        return self._write_versions(records, "merge", [{"on": str([key]), "upsert": True}] * len(loaded_files), loaded_files)

    # ------------------------------------------------------ history commands
    def restore(self, version: int | None = None, *, timestamp: datetime | None = None) -> int:
        """Make an earlier version current again, as a new version."""
        if version is None:
            if timestamp is None:
                raise TableError("restore needs a version or a timestamp")
            version = self.version_at(timestamp)
        self._check_readable(version)
        old_schema = self.schema(version)
        cur = self._entry()
        if self._entry(version)["base_version"] == cur["base_version"] and self._segment(cur["version"]):
            # Only rows that later versions brought or ended differ.
            ended = self._records(cur["version"], self.schema()).where((F.col(VERSION) > version) & F.col(ENDS_ROW_ID).isNotNull())
            ended = ended.select(F.col(ENDS_VERSION).alias(VERSION), F.col(ENDS_ROW_ID).alias(ROW_ID))
            back = self._internal(version).join(ended, [VERSION, ROW_ID], "left_semi")
            gone = self._internal().where(F.col(VERSION) > version)
            recs = back.select(
                *[F.col(f"`{f.name}`").alias(_physical(f)) for f in old_schema.fields],
                F.monotonically_increasing_id().alias(ROW_ID),
                F.lit(None).cast("bigint").alias(ENDS_VERSION),
                F.lit(None).cast("bigint").alias(ENDS_ROW_ID),
            ).unionByName(gone.select(
                *[F.lit(None).cast(f.dataType).alias(_physical(f)) for f in old_schema.fields],
                F.lit(None).cast("bigint").alias(ROW_ID),
                F.col(VERSION).alias(ENDS_VERSION),
                F.col(ROW_ID).alias(ENDS_ROW_ID),
            ))
            new_version, attempt = self._next_version(), uuid.uuid4().hex[:12]
            added, removed = self._write(recs, new_version, attempt)
            return self._commit("restore", schema=old_schema, attempt=attempt, rows_added=added,
                                rows_removed=removed, properties=self.properties(version),
                                parameters={"version": version})
        removed = self.count()
        new_version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, _ = self._write(self._records_from(self.read(version), old_schema), new_version, attempt)
        return self._commit("restore", schema=old_schema, base_version=new_version, attempt=attempt,
                            rows_added=added, rows_removed=removed, properties=self.properties(version),
                            parameters={"version": version})

    # ------------------------------------------------------- schema commands
    def add_columns(self, columns: Sequence[tuple[str, T.DataType | str]], *, after: str | None = None,
                    first: bool = False) -> int:
        """Add columns (NULL for existing rows) at the end, first, or after a column."""
        schema = self.schema()
        existing = {f.name.lower() for f in schema.fields}
        new = []
        for name, dtype in columns:
            if name.lower() in existing:
                raise TableError(f"table {self.name} already has a column {name}")
            dtype = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
            new.append(T.StructField(name, dtype, True))
        widened = self._widen(schema, new)
        added = widened.fields[len(schema.fields):]
        fields = list(schema.fields)
        if first:
            fields = added + fields
        elif after is not None:
            idx = [f.name.lower() for f in fields].index(after.lower())
            fields = fields[: idx + 1] + added + fields[idx + 1:]
        else:
            fields = fields + added
        return self._commit("add columns", schema=T.StructType(fields),
                            parameters={"columns": [f.name for f in new], "after": after})

    def drop_columns(self, names: Sequence[str]) -> int:
        """Remove columns from the schema now; files keep their values until a purge rewrites them."""
        schema = self.schema()
        low = {n.lower() for n in names}
        missing = low - {f.name.lower() for f in schema.fields}
        if missing:
            raise TableError(f"table {self.name} has no column(s) {sorted(missing)}")
        kept = T.StructType([f for f in schema.fields if f.name.lower() not in low])
        return self._commit("drop columns", schema=kept, parameters={"columns": list(names)})

    def set_properties(self, props: Mapping[str, str]) -> int:
        merged = {**self.properties(), **{k: str(v) for k, v in props.items()}}
        return self._commit("set properties", properties=merged, parameters={"properties": dict(props)})

    # ------------------------------------------------------------- describe
    def describe(self) -> DataFrame:
        """Current columns with position (from 1), name and type."""
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(self.schema().fields)]
        return self.spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")

    def data_files(self, version: int | None = None) -> DataFrame:
        """The data files a version reads, with their sizes."""
        version = self.version if version is None else version
        recs = self._records(version, self.schema(version))
        if recs is None:
            return self.spark.createDataFrame([], "path STRING, size BIGINT")
        return recs.select(F.col("_metadata.file_path").alias("path"),
                           F.col("_metadata.file_size").alias("size")).distinct()

    def detail(self) -> DataFrame:
        """One row: name, current version, rows, data files, bytes and column count."""
        files = self.data_files().agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b")).first()
        row = (self.name, self.version, self.count(), int(files["n"] or 0), int(files["b"] or 0),
               len(self.schema().fields))
        return self.spark.createDataFrame(
            [row], "name STRING, current_version BIGINT, num_rows BIGINT, num_files BIGINT, "
                   "size_bytes BIGINT, columns INT")

    # ----------------------------------------------------------- maintenance
    def _rewrite(self, df: DataFrame, operation: str, parameters: Mapping) -> int:
        schema = self._plain(self.schema())
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        added, _ = self._write(self._records_from(df, schema), version, attempt)
        return self._commit(operation, schema=schema, base_version=version, attempt=attempt,
                            rows_added=added, rows_removed=added, parameters=parameters)

    def purge(self) -> int:
        """Rewrite the current rows so that files hold only the current columns."""
        return self._rewrite(self.read(), "purge", {})

    def compact(self, target_bytes: int = 128 << 20) -> int | None:
        """Rewrite many small files into about ``total / target_bytes`` even files; a no-op when already so."""
        files = self.data_files().agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b")).first()
        total, n_files = int(files["b"] or 0), int(files["n"] or 0)
        want = max(1, math.ceil(total / target_bytes))
        cur = self._entry()
        single_segment = len(self._segment(cur["version"])) <= 1
        if single_segment and n_files <= want + 1:
            return None
        return self._rewrite(self.read().repartition(want), "optimize",
                             {"target_bytes": target_bytes, "files": want})

    def cluster_by(self, columns: Sequence[str], files: int, bits: int = 6) -> int:
        """Z-order the rows on ``columns`` into ``files`` files (see ``operators.zorder``)."""
        from tablewright.operators import zorder

        return self._rewrite(zorder.cluster(self.read(), columns, files, bits=bits), "optimize",
                             {"zorder_by": list(columns), "files": files})

    def erase(self, keys: DataFrame, column: str) -> list[str] | None:
        """Remove every trace of the rows whose ``column`` is among ``keys`` (one column).

        The records that hold such rows are found in all versions. Only those are written anew,
        without them, as one version; the others stay as they are. Versions that read any of the
        old records raise from now on. Old records that this handle wrote are deleted. The
        directories of the others are returned: they hold erased rows until their owner deletes
        them. ``None`` means that no record holds such a row. NULL keys erase nothing.
        """
        schema, key = self.schema(), F.col(keys.columns[0])
        stored_as = next(_physical(f) for f in schema.fields if f.name.lower() == column.lower())
        wanted = stored(keys.where(key.isNotNull()).select(key.alias("_erased")).distinct())
        if not any(e["attempt"] for e in self.log):
            return None
        fields = [*self._record_schema(schema).fields, T.StructField(VERSION, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        everything = self.spark.read.schema(T.StructType(fields)).parquet(escape_glob(self.rows_path))
        found = everything.join(wanted, F.col(f"`{stored_as}`") == F.col("_erased"), "left_semi")
        held = {(r[VERSION], r[ATTEMPT]) for r in found.select(VERSION, ATTEMPT).distinct().collect()}
        if not held:
            return None
        attempts = {attempt for _, attempt in held}
        readers = [e["version"] for e in self.log if attempts & {s["attempt"] for s in self._segment(e["version"])}]
        current, oldest = self.version, max([self.log[-1]["oldest_readable"], *(v + 1 for v in readers)])
        old = [e for e in self._segment(current) if e["attempt"] in attempts]
        version, attempt = self._next_version(), uuid.uuid4().hex[:12]
        rows = self._internal().where(F.col(VERSION).isin([e["version"] for e in old]))
        kept = rows.join(wanted, F.col(f"`{column}`") == F.col("_erased"), "left_anti")
        # The old records may also end rows of records that stay.
        ends = everything.where(F.col(ATTEMPT).isin([e["attempt"] for e in old]) & F.col(ENDS_ROW_ID).isNotNull())
        ends = ends.select(F.lit(None).cast("bigint").alias(ROW_ID), ENDS_VERSION, ENDS_ROW_ID)
        replaced = rows.count()
        added, _ = self._write(self._records_from(kept, schema).unionByName(ends, allowMissingColumns=True), version, attempt)
        self._commit("erase", attempt=attempt, rows_added=added, rows_removed=replaced, oldest_readable=oldest,
                     parameters={"column": column, "rewritten": [e["attempt"] for e in old]})
        context, left = self.spark.sparkContext, []
        for directory, own in sorted((self._attempt_dir(v, a), a in self.written) for v, a in held):
            path = context._jvm.org.apache.hadoop.fs.Path(directory)
            if not own or not path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True):
                left.append(directory)
        return left

    def vacuum_plan(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
                    now: datetime | None = None) -> DataFrame:
        """Which versions a vacuum with this retention keeps readable (nothing is changed)."""
        rows = [(v, ok) for v, ok in self._survivors(retention_hours, now)]
        return self.spark.createDataFrame(rows, "version BIGINT, survives BOOLEAN")

    def _survivors(self, retention_hours: float, now: datetime | None) -> list[tuple[int, bool]]:
        cutoff = _us(now or self.clock()) - int(retention_hours * 3600 * 1_000_000)
        log, out = self.log, []
        oldest = log[-1]["oldest_readable"]
        for i, e in enumerate(log):
            current = i == len(log) - 1
            ok = current or (log[i + 1]["ts_us"] > cutoff)
            out.append((e["version"], bool(ok and e["version"] >= oldest)))
        return out

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS, now: datetime | None = None,
               *, check: bool | None = None) -> list[str]:
        """Release data that no retained version needs.

        Versions outside the retention become unreadable (reads raise) and the
        vacuum is recorded in the history. Returns the record directories no
        retained version reads; the library does not delete stored files
        itself, so these are left for the storage's own lifecycle rules.
        """
        if check is None:
            check = self.spark.conf.get(RETENTION_CHECK_CONF, "true").lower() == "true"
        if check and retention_hours < DEFAULT_RETENTION_HOURS:
            raise TableError(
                f"vacuum retention {retention_hours} hours is shorter than the safe "
                f"{DEFAULT_RETENTION_HOURS} hours; turn off {RETENTION_CHECK_CONF} to allow it"
            )
        surviving = [v for v, ok in self._survivors(retention_hours, now) if ok]
        oldest = min(surviving)
        keep_from = self.log[oldest]["base_version"]
        needed = {e["attempt"] for e in self.log[keep_from:] if e["attempt"]}
        released = sorted(
            self._attempt_dir(e["version"], e["attempt"]) for e in self.log[:keep_from]
            if e["attempt"] and e["attempt"] not in needed
        )
        self._commit("vacuum", oldest_readable=oldest,
                     parameters={"retention_hours": retention_hours, "released": len(released)})
        return released
