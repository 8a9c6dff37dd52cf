"""Rescue of values that do not fit their column's type.

Each text value is converted strictly. When the text is present (not empty)
but the conversion fails, the typed column is NULL and the original text goes
into ``_rescued_data``: a JSON object of column name to text, in column
order, for every rescued value of the row. A row with nothing rescued has
NULL there. All of it is column expressions, evaluated in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import infer

RESCUED = "_rescued_data"


def with_rescue(text: DataFrame, schema: T.StructType, *, timestamp_pattern: str | None = None,
                unknown: Sequence[str] = ()) -> DataFrame:
    """Typed columns of ``schema`` from same-named text columns, plus ``_rescued_data``.

    ``unknown`` names text columns the schema does not have: their non-empty
    values are rescued too (after the schema's columns), so a fixed schema
    loses nothing.
    """
    typed, entries = [], []
    for f in schema.fields:
        if f.name not in text.columns:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{f.name}`")
        value = infer.convert_text(f.name, f.dataType, timestamp_pattern=timestamp_pattern)
        typed.append(value.alias(f.name))
        bad = raw.isNotNull() & (raw != F.lit("")) & value.isNull()
        entries += [F.lit(f.name), F.when(bad, raw)]
    for name in unknown:
        raw = F.col(f"`{name}`")
        entries += [F.lit(name), F.when(raw.isNotNull() & (raw != F.lit("")), raw)]
    if entries:
        kept = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
        rescued = F.when(F.size(kept) > 0, F.to_json(kept))
    else:
        rescued = F.lit(None).cast("string")
    return text.select(*typed, rescued.alias(RESCUED))


def rescued_rows(df: DataFrame) -> DataFrame:
    """Rows that carry rescued values."""
    return df.where(F.col(RESCUED).isNotNull())
