"""Names for versioned tables in Spark's session catalog.

A name is a view of the table's current rows, so ``SELECT * FROM name`` works in any SQL
statement. The view names the files to read. Each commit in this process renews it; ``refresh``
does so after another process has changed the table, as ``REFRESH TABLE`` does for Spark's own.

Beside it, ``name__log`` is a catalog table over the table's audit directory: an external one for
a table at a chosen location (dropping the name keeps the data), or a managed one whose location
the catalog chooses (dropping the name removes the data, as Spark does for managed tables). Its
location leads back to the versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.sources.files import canonical_path, escape_glob
from tablewright.tables.versioned import AUDIT_SCHEMA, TableError, VersionedTable


def _log(name: str) -> str:
    """The name of the audit table that goes with a name."""
    return f"{name[:-1]}__log`" if name.endswith("`") else f"{name}__log"


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_log(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise TableError(f"table {name} has no location")


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_log(name))


def current_rows_sql(t: VersionedTable) -> str:
    """A SELECT of the table's current rows from its files, for a table with columns."""
    rows, ended = [], []
    for location, own, version in t.stored_records():
        source = f"parquet.`{escape_glob(location).replace('`', '``')}`"
        columns = [(f"`{own[name]}`" if name in own else f"CAST(NULL AS {kind})") + f" AS `{name}`" for name, kind in t.column_types()]
        rows.append(f"SELECT {', '.join(columns)}, {version}L AS _version, _row_id FROM {source} WHERE _row_id IS NOT NULL")
        ended.append(f"SELECT _ends_version, _ends_row_id FROM {source} WHERE _ends_row_id IS NOT NULL")
    names = ", ".join(f"`{name}`" for name, _ in t.column_types())
    if not rows:
        return f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS `{name}`' for name, kind in t.column_types())} WHERE false"
    return (f"SELECT {names} FROM ({' UNION ALL '.join(rows)}) r LEFT ANTI JOIN ({' UNION ALL '.join(ended)}) e "
            "ON r._version = e._ends_version AND r._row_id = e._ends_row_id")


def _publish(spark: SparkSession, name: str, t: VersionedTable) -> VersionedTable:
    """Point the name's view at the current rows, now and after each commit in this process."""

    def renew(changed: VersionedTable) -> None:
        if not spark.catalog.tableExists(_log(name)):
            return
        if changed.columns():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {current_rows_sql(changed)}")
        else:  # SQL has no view without columns
            spark.sql(f"DROP VIEW IF EXISTS {name}")

    VersionedTable.watchers.setdefault(canonical_path(t.root), {})[name] = renew
    if t.exists():
        renew(t)
    return t


def refresh(spark: SparkSession, name: str) -> None:
    """Make SQL see what other processes have committed to the named table."""
    _publish(spark, name, table(spark, name))


def _check_free(spark: SparkSession, name: str) -> None:
    if exists(spark, name) or spark.catalog.tableExists(name):
        raise TableError(f"table {name} already exists")


def table(spark: SparkSession, name: str, **kwargs) -> VersionedTable:
    """The versioned table a name refers to."""
    if not exists(spark, name):
        raise TableError(f"table {name} does not exist")
    return VersionedTable(spark, _location(spark, name), name=name, **kwargs)


def register(spark: SparkSession, name: str, location: str, declared: T.StructType | str | None = None) -> VersionedTable:
    """Name the table stored at ``location`` without copying it.

    With a declared schema, every column name and type must equal the stored
    schema's, or nothing is registered.
    """
    t = VersionedTable(spark, location, name=name)
    if not t.exists():
        raise TableError(f"no table is stored at {location}")
    if declared is not None:
        if isinstance(declared, str):
            declared = T.StructType.fromDDL(declared)
        stored = [(f.name, f.dataType) for f in t.schema().fields]
        wanted = [(f.name, f.dataType) for f in declared.fields]
        if stored != wanted:
            raise TableError(f"declared columns {wanted} differ from the stored columns {stored}")
    _check_free(spark, name)
    spark.catalog.createTable(_log(name), path=location, source="parquet", schema=AUDIT_SCHEMA)
    return _publish(spark, name, t)


def create_managed(spark: SparkSession, name: str, df: DataFrame | None = None,
                   schema: T.StructType | str | None = None) -> VersionedTable:
    """A managed table: the catalog picks the location and dropping the name removes the data."""
    _check_free(spark, name)
    spark.catalog.createTable(_log(name), source="parquet", schema=AUDIT_SCHEMA)
    t = VersionedTable(spark, _location(spark, name), name=name)
    t.create(schema, df, if_not_exists=False, operation="create table as select" if df is not None else "create")
    spark.catalog.refreshTable(_log(name))
    return _publish(spark, name, t)


def create_at(spark: SparkSession, name: str, location: str, df: DataFrame) -> VersionedTable:
    """Create a named table at a chosen location from a query; the location must hold no table."""
    t = VersionedTable(spark, location, name=name)
    if t.exists():
        raise TableError(f"a table is already stored at {location}")
    _check_free(spark, name)
    t.create(df=df, if_not_exists=False, operation="create table as select")
    spark.catalog.createTable(_log(name), path=location, source="parquet", schema=AUDIT_SCHEMA)
    return _publish(spark, name, t)


def drop(spark: SparkSession, name: str) -> None:
    """Remove a name. An external or registered table keeps its data; a managed one loses it."""
    if exists(spark, name):
        VersionedTable.watchers.get(canonical_path(_location(spark, name)), {}).pop(name, None)
        spark.sql(f"DROP VIEW IF EXISTS {name}")
        spark.sql(f"DROP TABLE {_log(name)}")


def database_name(name: str) -> str:
    """Spark's session catalog has one namespace level, so ``catalog.schema`` folds to ``catalog__schema``."""
    return "__".join(part.strip("`") for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database unless it exists (optionally at a location); returns its folded name."""
    db = database_name(name)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")
    return db


def use_database(spark: SparkSession, name: str) -> None:
    spark.catalog.setCurrentDatabase(database_name(name))


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop an empty database; Spark refuses one that still holds tables."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database_name(name)}`")
