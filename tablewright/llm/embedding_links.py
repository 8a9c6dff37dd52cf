"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each other. All
vectors are sorted by their cells in a grid of that width over the leading principal
dimensions, and the sorted sequence is cut into intervals. Intervals whose bounding boxes are
further apart can't hold a link, so their pair is skipped; the others are joined recursively:
halves that are provably distant are skipped again, and what remains is compared exactly.

Equal vectors count once. Each pair of intervals returns one row for each linked vector, with
the number of its links and the smallest vector of its group, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components, smallest_members
from tablewright.llm.runs import key_runs
from tablewright.storage import stored

#: Vectors on which the principal dimensions are fitted; any choice of them gives right links.
SAMPLE = 20_000
#: Leading dimensions of the grid.
GRID = 8
#: Rows of the sequence in an interval, and rows compared at once.
INTERVAL, LEAF = 8192, 512


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, padded with zeros to ``size``."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_dimensions(rows: np.ndarray) -> np.ndarray:
    """The directions of greatest spread, as columns."""
    centred = rows - rows.mean(axis=0)
    _, vectors = np.linalg.eigh(centred.T @ centred)
    return vectors[:, ::-1][:, :GRID]


class IntervalJoin:
    """Joins two intervals of the sequence: ``links`` of each row and ``groups`` of linked rows."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, copies: np.ndarray, places: np.ndarray, cosine: float):
        self.rows, self.lengths, self.copies, self.places = rows, lengths, copies, places
        self.cosine, self.reach = cosine, sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
        self.links = np.zeros(len(rows), np.int64)
        self.tied: list[tuple[np.ndarray, np.ndarray]] = []

    def join(self, a: slice, b: slice) -> None:
        """Recursively join the rows of two ranges that are equal or don't overlap."""
        if a.start >= a.stop or b.start >= b.stop:
            return
        p, q = self.places[a], self.places[b]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if (gap * gap).sum() > self.reach**2:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            self._compare(a, b)
            return
        (a1, a2), (b1, b2) = (self._halves(x) for x in (a, b))
        self.join(a1, b1)
        self.join(a1, b2)
        self.join(a2, b2)
        if a != b:
            self.join(a2, b1)

    @staticmethod
    def _halves(x: slice) -> tuple[slice, slice]:
        middle = (x.start + x.stop + 1) // 2
        return slice(x.start, middle), slice(middle, x.stop)

    def _compare(self, a: slice, b: slice) -> None:
        linked = self.rows[a] @ self.rows[b].T >= self.cosine
        linked &= self.lengths[a][:, None] == self.lengths[b]
        if a == b:
            np.fill_diagonal(linked, False)
        self.links[a] += linked @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ linked
        i, j = np.nonzero(linked)
        if len(i):
            self.tied.append(smallest_members(i + a.start, j + b.start))

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row, and the smallest row of its group."""
        nothing = np.zeros(0, np.int64)
        return smallest_members(*(np.concatenate([nothing, *ends]) for ends in zip(*self.tied, strict=True)) if self.tied else (nothing, nothing))


def embedding_links(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link ``vectors(vec_id, embedding)`` with a cosine of at least ``cosine``, in double precision.

    Returns a row for each input row: ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest ``vec_id`` that links reach, itself included) and ``kept``
    (whether that is its own). Vectors that are null, empty or zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Rows without ``vec_id``
    count as others' partners; a group of only such rows has no component. Other columns are
    ignored.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    valid = F.expr(f"coalesce(exists(embedding, x -> x <> 0) and {finite}, false)")
    keyed = vectors.select(
        F.col("vec_id").cast("long"), F.when(valid, F.xxhash64("embedding")).alias("key"), "embedding"
    )
    keyed = stored(keyed)
    members = keyed.select("vec_id", "key")
    distinct = keyed.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct)
    size = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # Keys are hashes, so the smallest ones are a random sample.
    sample = distinct.select("key", "embedding").orderBy("key").limit(SAMPLE).toArrow()
    axes = principal_dimensions(unit_rows(sample["embedding"], size))
    width = sqrt(max(1e-6, 2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = np.floor(unit_rows(batch["embedding"], size) @ axes / width).astype(np.int32)
                yield batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int32())))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = pa.array(np.arange(at, at + len(batch)))
            parts = pa.array(np.full(len(batch), part, np.int64))
            yield batch.drop_columns(["cells"]).append_column("part", parts).append_column("at", rows)
            at += len(batch)

    kind = distinct.schema["embedding"].dataType.simpleString()
    columns = f"key long, copies long, embedding {kind}"
    placed = distinct.mapInArrow(place, f"{columns}, cells array<int>")
    placed = placed.repartitionByRange("cells", "key").sortWithinPartitions("cells", "key")
    placed = stored(placed.mapInArrow(number, f"{columns}, part long, at long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    interval = F.floor((F.col("before") + F.col("at")) / INTERVAL)
    sequence = placed.join(parts, "part").select("key", "copies", "embedding", interval.alias("interval"))

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            places, intervals = unit_rows(batch["embedding"], size) @ axes, batch["interval"].to_numpy()
            for one in np.unique(intervals):
                own = places[intervals == one]
                yield pa.RecordBatch.from_pylist([{"interval": int(one), "low": own.min(0).tolist(), "high": own.max(0).tolist()}])

    ends = [F.min(F.col("low")[d]).alias(f"low{d}") for d in range(axes.shape[1])]
    ends += [F.max(F.col("high")[d]).alias(f"high{d}") for d in range(axes.shape[1])]
    box = sequence.select("interval", "embedding").mapInArrow(boxes, "interval long, low array<double>, high array<double>")
    box = stored(box.groupBy("interval").agg(*ends))
    # Boxes within reach of each other touch a common cell of the first dimension.
    first, last = (F.floor(F.col(c) / width) for c in ("low0", "high0"))
    left = box.withColumn("cell", F.explode(F.sequence(first, last)))
    right = box.withColumn("cell", F.explode(F.sequence(first - 1, last + 1)))
    gaps = [F.greatest(F.lit(0.0), F.col(f"a.low{d}") - F.col(f"b.high{d}"), F.col(f"b.low{d}") - F.col(f"a.high{d}")) for d in range(axes.shape[1])]
    near = sum(g * g for g in gaps) <= (width + 1e-9) ** 2
    pairs = left.alias("a").join(right.alias("b"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.interval") != F.col("b.interval")) & near)
    pairs = pairs.select(F.least("a.interval", "b.interval").alias("first"), F.greatest("a.interval", "b.interval").alias("second")).distinct()
    pairs = pairs.union(box.select("interval", "interval"))
    partners = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("interval"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "first", "second"):
            rows = unit_rows(run["embedding"], size)
            lengths = np.diff(run["embedding"].combine_chunks().offsets.to_numpy())
            joined = IntervalJoin(rows, lengths, run["copies"].to_numpy(), rows @ axes, cosine)
            whole = slice(0, len(run))
            if run["first"][0] == run["second"][0]:
                joined.join(whole, whole)
            else:
                middle = int((run["interval"].to_numpy() == run["first"][0].as_py()).sum())
                joined.join(slice(0, middle), slice(middle, len(run)))
            keys, (linked, roots) = run["key"].to_numpy(), joined.groups()
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(joined.links[linked]), pa.array(keys[roots])], ["a", "links", "b"])

    near_rows = sequence.join(partners, "interval").repartition("first", "second").sortWithinPartitions("first", "second", "interval", "key")
    links = stored(near_rows.mapInArrow(join, "a long, links long, b long"))
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    groups = connected_components(links).withColumnRenamed("node", "key")
    about = distinct.select("key", "copies").join(counts, "key", "left").join(groups, "key", "left")
    about = about.select("key", F.coalesce("component", "key").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lowest = members.join(about, "key").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    about = about.join(lowest, "component").drop("component")
    return members.join(about, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
