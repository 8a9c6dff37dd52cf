"""Load raw files into versioned Parquet tables and keep them correct as data changes.

Subpackages:

* ``sources``   - listing landing files and reading CSV/JSON lines with line numbers;
* ``functions`` - strict text parsers, type inference and small column helpers;
* ``operators`` - DataFrame-in, DataFrame-out building blocks: schema conformance,
  merge planning, rescue of bad values, Z-order, version diffs;
* ``tables``    - the versioned table format and the catalog of table names;
* ``plans``     - end-to-end jobs: load-once file ingestion, dataset cleaning plans;
* ``streaming`` - checkpointed file streams that feed the same load jobs.
"""

from tablewright.tables.versioned import TableError, VersionedTable, VersionExpiredError

__all__ = ["TableError", "VersionExpiredError", "VersionedTable"]
