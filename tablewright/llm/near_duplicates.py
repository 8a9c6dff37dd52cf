"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Each task reduces whole texts to sketches: minima of
many hash functions, of which bands of a few make bucket keys and the low bits are kept as a
packed signature. Documents that share a bucket are candidates, and the share of equal
signature values, corrected for values that agree by chance, estimates their similarity.
Groups that these estimates join are small enough to compare on their full sets, which decides.

Equal sets count once from the first step on. Members of a large bucket or group are dealt into
blocks, so no task holds a whole large group; what a few comparisons tie together isn't compared
again. Tasks return links that join a group, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components, smallest_members
from tablewright.llm.runs import key_runs, small_batches, sorted_by_group
from tablewright.storage import stored
from tablewright.llm.words import SPACED, WordHasher, mixed, shingles

#: Bands and minima in each: two sets of similarity 0.8 share no band with a chance of 3e-6.
BANDS, ROWS = 32, 5
#: Low bits kept of each minimum.
BITS = 4
#: A pair stays a candidate up to this many standard errors below the wanted similarity.
ERRORS = 5
#: Members of a bucket or group that are compared in one step.
BLOCK = 512

SKETCH = "doc_id long, text_key long, set_id long, n_shingles long, bands array<long>, signature binary"


class MinHasher:
    """Minima of ``BANDS * ROWS`` hash functions over a set of 64-bit hashes."""

    def __init__(self) -> None:
        count = BANDS * ROWS
        rng = np.random.default_rng(7)
        self.factor = (rng.integers(0, 1 << 32, count, np.uint32) | np.uint32(1))[:, None]
        self.shift = rng.integers(0, 1 << 32, count, np.uint32)[:, None]
        self.band = np.arange(1, BANDS + 1, dtype=np.uint64)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        low, values = None, (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 1024):
            part = (self.factor * values[at : at + 1024] + self.shift).min(axis=1)
            low = part if low is None else np.minimum(low, part)
        return low

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """One bucket key for each band."""
        keys = self.band.copy()
        for column in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys.view(np.int64)

    def signature(self, minima: np.ndarray) -> bytes:
        """The low bits, bit by bit: all lowest ones, then all second ones and so on."""
        values = mixed(minima.astype(np.uint64))
        planes = [np.packbits((values >> np.uint64(b) & np.uint64(1)).astype(np.uint8)) for b in range(BITS)]
        return b"".join(plane.tobytes() for plane in planes)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every signature in ``a`` to every one in ``b`` (rows of bytes).

    Different minima agree in their low bits with a chance of 2^-BITS, which is taken out.
    """
    count, chance = BANDS * ROWS, 2.0**-BITS
    a, b = (x.reshape(len(x), BITS, -1).view(np.uint32) for x in (a, b))
    differs = np.zeros((len(a), len(b), a.shape[2]), np.uint32)
    for plane in range(BITS):
        differs |= a[:, None, plane] ^ b[None, :, plane]
    equal = 1 - np.bitwise_count(differs).sum(axis=2, dtype=np.int64) / count
    return (equal - chance) / (1 - chance)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """A sketch of every row of ``docs(doc_id, text)``; sets without shingles have no bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = WordHasher(SPACED), MinHasher()
        for batch in small_batches(batches):
            ids, sizes, bands, signatures = [], [], [], []
            for found in words(batch["text"]):
                values = shingles(found.hashes, width)
                ids.append(xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63))
                sizes.append(len(values))
                minima = hasher.minima(values)
                bands.append([] if minima is None else hasher.bands(minima))
                signatures.append(b"" if minima is None else hasher.signature(minima))
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], ["doc_id", "text_key", "set_id", "n_shingles", "bands", "signature"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text").mapInArrow(sketch, SKETCH)


def _compared(df: DataFrame, group: str, compare) -> DataFrame:
    """``compare(rows)``, on rows equal in ``group``, ``left_block`` and ``right_block``, gives linked pairs.

    Returns a link ``(a, b)`` from each linked ``set_id`` to the smallest that its rows tie it to.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for rows in key_runs(batches, group, "left_block", "right_block"):
            if len(rows) < 2:
                continue
            ids = rows["set_id"].to_numpy()
            ends, smallest = smallest_members(*(ids[x] for x in compare(rows)))
            found.append(np.stack([ends, smallest])[:, ends != smallest])
            size += found[-1].shape[1]
            if size > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["a", "b"])
                found, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["a", "b"])

    return sorted_by_group(df, group, "left_block", "right_block").mapInArrow(link, "a long, b long").distinct()


def group_links(members: DataFrame, group: str, compare) -> DataFrame:
    """Links ``(a, b)`` that join all matching ``members(group, set_id, ...)`` of a group.

    A group of more than ``BLOCK`` members is dealt into blocks. Each block is compared with itself
    and with the group's first member. In a group of near copies that ties nearly all of them
    together, so they are done. Only the rest is then compared with every block.
    """
    sizes = stored(members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("set_id").alias("first")))
    known = members.join(sizes, group)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks"))
    names = [*members.columns, "left_block", "right_block"]
    nowhere = F.lit(-1).cast("long")
    dealt = known.withColumns({"left_block": own, "right_block": nowhere})
    first = known.where("blocks > 1 and set_id = first").withColumn("left_block", blocks).withColumn("right_block", nowhere)
    links = stored(_compared(dealt.select(names).union(first.select(names)), group, compare))

    tied = links.select(F.col("a").alias("set_id"), F.col("b").alias("first"))
    rest = stored(known.where("blocks > 1 and set_id <> first").join(tied, ["set_id", "first"], "left_anti"))
    if rest.isEmpty():
        return links
    left = stored(rest.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).alias("rest_blocks")))
    rest_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1))
    everyone = known.join(left, group).withColumn("left_block", own).withColumn("right_block", rest_blocks)
    again = rest.join(left, group).withColumn("right_block", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("rest_blocks")))
    again = again.withColumn("left_block", blocks)
    return links.union(_compared(everyone.select(names).union(again.select(names)), group, compare))


def _in_steps(rows: pa.Table, matches) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of matching pairs; steps bound the memory for groups with repeated members."""
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(rows), BLOCK):
        for j in range(i, len(rows), BLOCK):
            a, b = np.nonzero(matches(slice(i, i + BLOCK), slice(j, j + BLOCK)))
            found.append(np.stack([a + i, b + j])[:, a + i < b + j])
    a, b = np.concatenate(found, axis=1)
    return a, b


def candidate_links(sketched: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between ``set_id`` values that join all pairs whose estimate suffices."""
    least = similarity - ERRORS * sqrt(similarity * (1 - similarity) / (BANDS * ROWS)) / (1 - 2.0**-BITS)
    keys = sketched.select("set_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b")
    members = keys.join(shared.select("bucket"), "bucket", "left_semi").distinct()
    signatures = sketched.select("set_id", "signature").dropDuplicates(["set_id"])

    def alike(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(rows), -1)
        return _in_steps(rows, lambda x, y: estimated_similarity(packed[x], packed[y]) >= least)

    return group_links(stored(members.join(signatures, "set_id")), "bucket", alike)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of slices of the membership matrix."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, member = (np.cumsum(shared) - 1)[column[keep := shared[column]]], member[keep]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    total = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[member[a:b], column[a:b] - at] = 1
        total += matrix @ matrix.T
    return total


def confirmed_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between ``set_id`` values of one ``component`` whose full sets are similar enough.

    ``sets`` has ``component``, ``set_id`` and ``hashes`` (binary).
    """
    percent = round(100 * similarity)

    def alike(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        sizes = np.array([len(h) for h in hashes])
        both = _overlaps(hashes)
        a, b = np.nonzero(np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1))
        return a, b

    return group_links(sets, "component", alike)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The shingle set of each text as bytes; other columns are kept."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHasher(SPACED)
        for batch in small_batches(batches):
            found = [shingles(w.hashes, width).tobytes() for w in words(batch["text"])]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())], [*kept.schema.names, "hashes"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.mapInArrow(hashes, f"{fields}, hashes binary")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose shingle sets have a Jaccard similarity of ``similarity``.

    Words are lower-cased (A-Z) runs without ASCII white space. A text of fewer than ``width``
    words is one shingle; one without words has none and is linked with nothing.

    Returns a row for each input row: ``doc_id, text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, itself included) and ``kept``
    (whether that is its own). A row without ``doc_id`` stands alone: its ``component_id`` is
    null and it is kept. Very long texts are reduced to sketches like others, one at a time. Other
    columns are ignored.
    """
    sketched = stored(sketches(docs, width))
    known = sketched.where("n_shingles > 0 and doc_id is not null")
    groups = connected_components(candidate_links(known, similarity))

    source = known.groupBy("set_id").agg(F.min_by(F.struct("doc_id", "text_key"), "doc_id").alias("row"))
    members = groups.withColumnRenamed("node", "set_id").join(source, "set_id")
    members = members.select("component", "set_id", "row.*")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text")
    # A repeated row gives its set twice, which changes no link.
    sets = full_sets(texts.join(members, ["doc_id", "text_key"]).drop("doc_id", "text_key"), width)
    links = confirmed_links(stored(sets), similarity)

    found = connected_components(links).withColumnRenamed("node", "set_id")
    placed = known.select("doc_id", "set_id").join(found, "set_id", "left")
    group = F.coalesce("component", "set_id")
    lowest = placed.groupBy(group.alias("component")).agg(F.min("doc_id").alias("component_id"))
    by_set = found.join(lowest, "component").select("set_id", "component_id")
    alone = lowest.join(found.select("component").distinct(), "component", "left_anti").withColumnRenamed("component", "set_id")
    joined = sketched.join(by_set.unionByName(alone), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group that ``near_duplicates`` finds: the one with the smallest id.

    Rows that repeat with id and text count as one. Rows without ``doc_id`` are all kept unless
    their texts are equal. All columns of ``docs`` stay.
    """
    grouped = near_duplicates(docs, width, similarity)
    dropped = grouped.where("not kept").select("doc_id", "text_key").distinct()
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    kept = keyed.join(dropped, ["doc_id", "text_key"], "left_anti").dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*")
