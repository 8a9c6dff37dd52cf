"""Removal of benchmark passages from training text by a suffix automaton.

The words of all benchmark items make one generalised suffix automaton. Each document's words
stream through it, which gives the longest passage that ends at each word and occurs in some
item; words that no item has end a passage at once. A passage counts from ``window`` words on,
or if it is the whole of a shorter item.

An automaton covers about ``PART_BYTES`` of benchmark text. A larger benchmark is dealt into
parts. Tasks build the automata and leave them in the shared folder, and the documents pass
through one after the other, without a shuffle. A task holds one automaton at a time, and
``HELD_BYTES`` of documents, so that it doesn't load all automata anew for each small batch.
"""

from __future__ import annotations

import gc
import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.runs import small_batches
from tablewright.storage import shared_folder
from tablewright.llm.words import ALPHANUMERIC, WordHasher, Words

PART_BYTES = 2 << 20
HELD_BYTES = 32 << 20

FOUND = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, item_ids: array<bigint>>"


class SuffixAutomaton:
    """All runs of words of the given items, each a pair of an id and word hashes."""

    def __init__(self, items: Iterable[tuple[int | None, np.ndarray]], window: int):
        items = [(i, words) for i, words in items if len(words)]
        self.window = window
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list = [set()]
        self.whole: list = [set()]
        numbered = [(i, np.searchsorted(self.vocabulary, words).tolist()) for i, words in items]
        for _, words in numbered:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in numbered:
            state = 0
            for word in words:
                at = state = self.next[state][word]
                while at and item not in self.items[at]:
                    self.items[at].add(item)
                    at = self.link[at]
            if len(words) < window:
                self.whole[state].add(item)
        shared: dict[frozenset, frozenset] = {}
        self.items, self.whole = ([shared.setdefault(own := frozenset(ids), own) for ids in sets] for sets in (self.items, self.whole))
        self.seen: dict[tuple[int, bool, bool], tuple[int, frozenset]] = {}

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        self.whole.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the run that ``state`` and ``word`` make, split off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _passage(self, state: int, exact: bool, long: bool) -> tuple[int, frozenset]:
        """Words covered up to here, and the items that have a counted passage ending here."""
        covered, items = 0, set()
        if not exact and not long:
            state = self.link[state]
        while state > 0:
            if self.whole[state] and (exact or self.length[state] < self.window):
                covered = max(covered, self.length[state])
                items |= self.whole[state]
            if long and self.length[self.link[state]] < self.window <= self.length[state]:
                covered = self.window
                items |= self.items[state]
            state, exact = self.link[state], True
        return covered, frozenset(items)

    def passages(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Disjoint ranges of a text's words that counted passages cover, and their items."""
        ranges: list[tuple[int, int]] = []
        found: set[int | None] = set()
        if not len(self.vocabulary) or not len(hashes):
            return ranges, found
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[numbers] == hashes, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            state = length = 0
            for at, word in enumerate(numbers[start:end].tolist(), start + 1):
                while word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state, length = self.next[state][word], length + 1
                if length < self.shortest:
                    continue
                key = (state, length == self.length[state], length >= self.window)
                if key not in self.seen:
                    self.seen[key] = self._passage(*key)
                covered, items = self.seen[key]
                if covered:
                    found |= items
                    begin = at - covered
                    while ranges and ranges[-1][1] >= begin:
                        begin = min(begin, ranges.pop()[0])
                    ranges.append((begin, at))
        return ranges, found


def _automata(items: DataFrame, window: int) -> list[str]:
    """Files with an automaton for each part of ``items(item_id, text)``."""
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    folder = shared_folder(items.sparkSession)

    def build(rows: pa.Table) -> pa.Table:
        words = WordHasher(ALPHANUMERIC)(pa.concat_arrays(rows["text"].chunks))
        automaton = SuffixAutomaton(zip(rows["item_id"].to_pylist(), (w.hashes for w in words), strict=True), window)
        file = f"{folder}/{uuid.uuid4()}.automaton"
        filesystem, path = FileSystem.from_uri(file)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path, compression=None) as stream:
            pickle.dump(automaton, stream, pickle.HIGHEST_PROTOCOL)
        return pa.table({"file": [file]})

    rows = items.selectExpr("cast(item_id as long) item_id", "text")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [row["file"] for row in rows.groupBy(part).applyInArrow(build, "file string").collect()]


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


class Passages:
    """Finds the ranges and items that all parts of the benchmark have in common with texts."""

    def __init__(self, items: DataFrame, window: int):
        self.files = _automata(items, window)
        self.loaded: tuple[str, SuffixAutomaton] | None = None

    def _automaton(self, file: str) -> SuffixAutomaton:
        if self.loaded is None or self.loaded[0] != file:
            self.loaded = None
            filesystem, path = FileSystem.from_uri(file)
            gc.disable()  # which would look through the millions of new objects again and again
            try:
                with filesystem.open_input_stream(path, compression=None) as stream:
                    self.loaded = file, pickle.load(stream)
            finally:
                gc.enable()
        return self.loaded[1]

    def _find(self, texts: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], list[int]]]:
        found: list[tuple[list, set]] = [([], set()) for _ in texts]
        for file in self.files:
            automaton = self._automaton(file)
            for (ranges, ids), hashes in zip(found, texts, strict=True):
                more, items = automaton.passages(hashes)
                ranges += more
                ids |= items
        return [(_merged(ranges), sorted(ids - {None})) for ranges, ids in found]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, list, list]]]]:
        """Small batches with each text's number of words, ranges and items."""
        hasher, most = WordHasher(ALPHANUMERIC), HELD_BYTES if len(self.files) > 1 else 0
        held: list[pa.RecordBatch] = []
        texts: list[np.ndarray] = []
        size = 0

        def found() -> Iterator[tuple[pa.RecordBatch, list[tuple[int, list, list]]]]:
            rows = ((len(hashes), *own) for hashes, own in zip(texts, self._find(texts), strict=True))
            for batch in held:
                yield batch, [next(rows) for _ in range(len(batch))]

        for batch in small_batches(batches):
            held.append(batch)
            texts += [words.hashes for words in hasher(batch["text"])]
            size += batch.nbytes
            if size >= most:
                yield from found()
                held, texts, size = [], [], 0
        yield from found()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add a struct column ``passages`` to ``docs``, which has ``text`` and any other columns.

    A column that already has this name is replaced.

    ``n_words`` counts the text's words: runs of ASCII letters and digits and of anything beyond
    ASCII, with A-Z lower-cased. ``starts`` and ``ends`` are the ranges of words that occur in
    ``items(item_id, text)`` as ``window`` words in a row or as the whole of a shorter item.
    ``item_ids`` are these items, without null ids. A null text has no words, and no items give
    no ranges. Rows that repeat are handled each for itself.
    """
    passages, docs = Passages(items, window), docs.drop("passages")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    whole = pa.list_(pa.int64())
    kind = pa.struct([("n_words", pa.int64()), ("starts", whole), ("ends", whole), ("item_ids", whole)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in passages(batches):
            rows = [{"n_words": n, "starts": [a for a, _ in ranges], "ends": [b for _, b in ranges], "item_ids": ids} for n, ranges, ids in found]
            yield batch.append_column("passages", pa.array(rows, kind))

    return docs.mapInArrow(scan, f"{fields}, passages {FOUND}")


def without_ranges(text: str, words: Words, ranges: list[tuple[int, int]]) -> str:
    """The text without the words in ``ranges`` and what stands between them."""
    data = text.encode()
    cuts = [0, *(int(x) for a, b in ranges for x in (words.starts[a], words.ends[b - 1])), len(data)]
    return b"".join(data[a:b] for a, b in list(pairwise(cuts))[::2]).decode()


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """Cut the passages that ``find_passages`` finds out of ``text``.

    Documents of which more than ``most_covered`` of the words lie in such passages are dropped.
    Clean documents and null texts stay as they are, and so do all other columns.
    """
    passages = Passages(items, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch, found in passages(batches):
            kept, changed = np.ones(len(batch), bool), {}
            for i, (n, ranges, _) in enumerate(found):
                kept[i] = sum(b - a for a, b in ranges) <= most_covered * n
                if ranges and kept[i]:
                    words = next(hasher(batch["text"].slice(i, 1)))
                    changed[i] = without_ranges(batch["text"][i].as_py(), words, ranges)
            if changed:
                texts = [changed.get(i, text) for i, text in enumerate(batch["text"].to_pylist())]
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(cut, docs.schema)
