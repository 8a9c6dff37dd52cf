"""Packing of documents into training windows with lexically related neighbours.

Each task cuts its stream of documents into shards and builds a BM25 inverted index of token
ids for each. A seed document opens a window; the index ranks the shard's unused documents
against it, and the best ones that fit are added until the window has no room for a whole one.
The best remaining document is then cut at the window's end, and its rest opens the next
window as the new seed. Only a shard's last window can have padding.

The work needs no shuffle, and its memory is bounded by the shard and the longest document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablewright.llm.encoding import text_encoder
from tablewright.llm.runs import small_batches

#: Tokens and documents after which a shard is packed. More give closer neighbours, but need more
#: memory, and each window ranks all documents of its shard.
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 21, 1 << 14
#: BM25's saturation of repeated terms and its share of length normalisation.
K1, B = 1.2, 0.75
#: Terms in more than this share of a shard's documents have a weight for every document, which is faster to add up
#: than a list of those that have the term.
COMMON_SHARE = 0.05

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SCHEMA = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


class Bm25Index:
    """Inverted index of a shard's documents, given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        self.n = len(docs)
        lengths = np.array([len(d) for d in docs])
        pairs = np.concatenate(docs).astype(np.int64) * self.n + np.repeat(np.arange(self.n), lengths)
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        tf = np.diff(first, append=len(pairs)).astype(np.float64)
        term, doc = np.divmod(pairs[first], self.n)
        df = np.bincount(term)
        idf = np.log1p((self.n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[doc])
        common = df > COMMON_SHARE * self.n
        row, dense = np.cumsum(common) - 1, common[term]
        self.common = np.zeros((common.sum(), self.n), np.float32)
        self.common[row[term[dense]], doc[dense]] = weight[dense]
        self.common_terms = self._by_doc(row[term[dense]], doc[dense])
        term, self.doc, self.weight = term[~dense], doc[~dense], weight[~dense]
        self.ends = np.cumsum(np.bincount(term, minlength=len(df)))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.terms = self._by_doc(term, self.doc)

    def _by_doc(self, term: np.ndarray, doc: np.ndarray) -> list[np.ndarray]:
        return np.split(term[np.argsort(doc, kind="stable")], np.cumsum(np.bincount(doc, minlength=self.n))[:-1])

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the shard for the seed's distinct terms."""
        terms = self.terms[seed]
        starts, counts = self.starts[terms], self.ends[terms] - self.starts[terms]
        before = np.cumsum(counts) - counts
        at = np.repeat(starts - before, counts) + np.arange(counts.sum())
        rare = np.bincount(self.doc[at], weights=self.weight[at], minlength=self.n)
        return rare + self.common[self.common_terms[seed]].sum(axis=0)


def pack_shard(docs: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover every id exactly once.

    Documents must not be empty.
    """
    index, lengths = Bm25Index(docs), np.array([len(d) for d in docs])
    unused, next_seed = np.ones(len(docs), bool), 0
    sequence, room = 0, window

    def place(doc: int, start: int) -> Iterator[tuple[int, int, int, int, int]]:
        nonlocal sequence, room
        while start < lengths[doc]:
            length = int(min(room, lengths[doc] - start))
            yield doc, start, length, sequence, window - room
            start, room = start + length, room - length
            if not room:
                sequence, room = sequence + 1, window

    seed = None
    while next_seed < len(docs):
        if seed is None:
            seed = next_seed
            unused[seed] = False
            yield from place(seed, 0)
        # What doesn't fit now won't fit later in this window, so one walk down the ranking fills it.
        ranked = np.flatnonzero(unused)
        ranked = ranked[np.argsort(-index.scores(seed)[ranked], kind="stable")]
        seed, at = None, 0
        while room < window:
            fits = lengths[ranked[at:]] <= room
            if not fits.any():
                break
            at += int(fits.argmax()) + 1
            unused[ranked[at - 1]] = False
            yield from place(int(ranked[at - 1]), 0)
        if room < window:
            left = ranked[unused[ranked]]
            if not len(left):
                return
            seed = int(left[0])
            unused[seed] = False
            yield from place(seed, 0)
        while next_seed < len(docs) and not unused[next_seed]:
            next_seed += 1


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into windows of ``window`` tokens.

    Returns a row for each piece of a document: ``doc_id, start`` (its place in the document),
    ``length, doc_tokens`` (of the whole document), ``sequence_id, offset`` (its place in the
    sequence) and ``ids`` (binary, little-endian unsigned 32-bit). Every document is followed
    by ``end_id``, so a null or empty text is one token. Rows that repeat are packed each for
    itself, other columns are ignored, and no rows give no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(vocabulary).encode_all, struct.pack("<I", end_id)
        first_sequence = TaskContext.get().partitionId() << 40
        doc_ids, shard, tokens = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            rows, last = [], 0
            for doc, start, length, sequence, offset in pack_shard(shard, window):
                ids = shard[doc][start : start + length].tobytes()
                rows.append((doc_ids[doc], start, length, len(shard[doc]), first_sequence + sequence, offset, ids))
                last = sequence
            first_sequence += last + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), SCHEMA.types, strict=True)], schema=SCHEMA)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                doc_ids.append(doc_id)
                shard.append(np.frombuffer(ids + end, "<u4"))
                tokens += len(shard[-1])
                if tokens >= SHARD_TOKENS or len(shard) >= SHARD_DOCUMENTS:
                    yield from packed()
                    doc_ids, shard, tokens = [], [], 0
        if shard:
            yield from packed()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
