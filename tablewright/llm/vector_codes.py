"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so codes, errors and codebooks are exact and don't depend on
how rows are dealt over tasks. The codebooks are fitted on all vectors: each round, tasks assign
their vectors and return one sum for each entry, whatever the number of vectors.

The nearest entry is found by Orchard's search. Every entry has a list of the others, sorted by
their distance from it. A search goes down the list of the best entry so far, jumps to the list
of a better one as soon as it meets one, and marks what it has compared. It stops where the list
goes beyond twice the current distance: by the triangle inequality nothing further away can be
nearer to the vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.runs import small_batches
from tablewright.storage import stored

#: Vectors searched for at once.
BATCH = 8192
#: Entries compared outright to choose where a search starts.
STARTS = 16
#: Greatest size of a scaled component, so that squared distances are exact.
LARGEST = 1 << 28


class Codebook:
    """The integer ``entries`` of one part, and for each entry the others by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = entries[:, None] - entries
        gaps = (apart * apart).sum(-1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        end = np.full((len(entries), 1), np.iinfo(np.int64).max)
        self.gaps = np.concatenate([np.take_along_axis(gaps, self.order, 1), end], axis=1)
        self.order = np.concatenate([self.order, np.zeros_like(end)], axis=1)

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        apart = points - self.entries[entries]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point its nearest entry, the lower one of equally near ones, and their squared distance."""
        n, size = len(points), len(self.entries)
        compared = np.zeros((n, size), bool)
        best, distance = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        for start in range(0, size, -(-size // STARTS)):
            d = self._distances(points, np.full(n, start))
            compared[:, start] = True
            nearer = d < distance
            best[nearer], distance[nearer] = start, d[nearer]
        place, active = np.zeros(n, np.int64), np.arange(n)
        while len(active):
            entry, at = best[active], place[active]
            within = self.gaps[entry, at] // 4 <= distance[active]
            active, candidate = active[within], self.order[entry, at][within]
            place[active] += 1
            new = ~compared[active, candidate]
            rows, candidate = active[new], candidate[new]
            compared[rows, candidate] = True
            d = self._distances(points[rows], candidate)
            better = (d < distance[rows]) | ((d == distance[rows]) & (candidate < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = candidate[better], d[better], 0
        return best, distance


def scaled_parts(vectors: pa.Array, size: int, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each vector, padded with zeros to ``size``: part, row, position."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(np.floor(rows * scale).astype(np.int64).reshape(len(rows), parts, -1).swapaxes(0, 1))


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> list[Codebook]:
    """The codebook of each part, fitted on all of ``vectors(vec_id, embedding)``, which hold finite numbers.

    Each codebook starts as that part of the vectors with the ``entries`` smallest ids. In each of
    ``rounds`` rounds every vector goes to its nearest entries, and each entry becomes the mean of
    its vectors, rounded down. Entries without vectors stay. No vectors give no codebooks.
    """
    about = vectors.agg(F.max(F.size("embedding")), F.max(F.expr("array_max(transform(embedding, x -> abs(double(x))))"))).first()
    if about[0] is None:
        return []
    if (about[1] or 0) * scale >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST / scale:g} for exact distances; the greatest is {about[1]:g}")
    size = parts * max(1, -(-about[0] // parts))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    books = [Codebook(part) for part in scaled_parts(first["embedding"].combine_chunks(), size, parts, scale)]
    wide = size // parts
    names = ["part", "entry", "n", *(f"sum{k}" for k in range(wide))]

    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def assign(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, wide), np.int64)
            for batch in small_batches(batches, BATCH):
                for part, (book, points) in enumerate(zip(shared.value, scaled_parts(batch["embedding"], size, parts, scale), strict=True)):
                    entry = book.nearest(points)[0]
                    counts[part] += np.bincount(entry, minlength=entries)
                    np.add.at(sums[part], entry, points)
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

        sums = vectors.select("embedding").mapInArrow(assign, ", ".join(f"{name} long" for name in names))
        totals = sums.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:])).toArrow()
        part, entry, n, *total = (totals[name].to_numpy() for name in names)
        moved = np.stack([book.entries for book in books])
        moved[part, entry] = np.stack(total, axis=1) // n[:, None]
        books = [Codebook(entries) for entries in moved]
    return books


def vector_codes(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, list[np.ndarray]]:
    """Encode ``vectors(vec_id, embedding, ...)``; also returns each part's codebook, an entry a row.

    The result has the input's columns without ``embedding``, then ``code`` (binary, a byte for
    each part: the number of its entry) and ``error`` (squared distance between the scaled vector
    and its entries). Input columns of these two names are left out.

    Vectors that are null or hold null or non-finite components are left out. Shorter vectors than
    the longest, empty ones too, count as if zeros followed, as do lengths that ``parts`` doesn't
    divide. Repeated rows are all encoded; rows without ``vec_id`` come last when the codebooks
    start. With fewer vectors than ``entries`` the codebooks are as short, and without vectors the
    result is empty. Components of ``LARGEST / scale`` or more raise a ``ValueError``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 1 to 256 entries")
    finite = F.expr("coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')), false)")
    kept = stored(vectors.drop("code", "error").where(finite))
    books = fit_codebooks(kept.select("vec_id", "embedding"), parts, entries, rounds, scale)
    others = kept.drop("embedding")
    names = others.columns
    schema = T.StructType([*others.schema, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not books:
        return kept.sparkSession.createDataFrame([], schema), []
    size = parts * books[0].entries.shape[1]
    shared = kept.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH):
            points = scaled_parts(batch["embedding"], size, parts, scale)
            found = [book.nearest(own) for book, own in zip(shared.value, points, strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            columns = [batch[name] for name in names]
            columns += [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "code", "error"])

    return kept.mapInArrow(encode, schema), [book.entries for book in books]
