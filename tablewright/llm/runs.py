"""Rows of a partition in small batches, or group by group if it is sorted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs much memory a row.

    Memory that Arrow holds in reserve goes back to the system between batches.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def sorted_by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys lie next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def key_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The consecutive rows with equal integer keys as one table each.

    Thousands of small groups cost one pass over each batch instead of one call each. At most
    one group and one batch are held.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        table = pa.Table.from_batches([batch])
        if held and (values[:, 0] != last).any():
            yield pa.concat_tables(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            held.append(table.slice(start, cut - start))
            yield pa.concat_tables(held) if len(held) > 1 else held[0]
            held, start = [], cut
        held.append(table.slice(start))
        last = values[:, -1]
    if held:
        yield pa.concat_tables(held)
