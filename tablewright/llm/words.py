"""Hashes of the words of many texts at once, straight from Arrow's text buffers.

A word is a run of given bytes of the UTF-8 text. Its hash is a polynomial over its bytes
modulo 2^64: one cumulative sum over a stretch of texts gives all hashes, so the cost is a few
array operations a byte and no memory is needed for a vocabulary. Capital letters A-Z count as
lower-case ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, if no text is longer.
STRETCH = 1 << 17
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of one text: hashes, and the bytes ``starts`` to ``ends`` that each covers.

    ``stems`` has a row of hashes for each stem length asked for: of that many first bytes of
    each word, or of the whole of a shorter one.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray


class WordHasher:
    """Finds words made of the bytes in ``letters`` (of the lower-cased text).

    ``alike`` maps bytes to those that they are to be hashed as.
    """

    def __init__(self, letters: bytes, stems: tuple[int, ...] = (), alike: dict[int, int] | None = None):
        self.stems = stems
        folded = np.frombuffer(bytes(range(256)).lower().translate(bytes((alike or {}).get(b, b) for b in range(256))), np.uint8)
        self.inside = np.isin(folded, np.frombuffer(letters, np.uint8))
        self.values = mixed(folded.astype(np.uint64) + np.uint64(1))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, MULTIPLIER, np.uint64), np.full(n, INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.powers, self.inverses = (np.cumprod(s, dtype=np.uint64) for s in steps)

    def _stretch(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Words]:
        """Words of the texts that lie one after the other in ``data`` between ``offsets``."""
        n = len(data)
        self._powers(n + 1)
        inside = self.inside[data]
        begins, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        begins[:n], ends[1:] = inside, inside
        begins[1:n] &= ~inside[:-1]
        ends[1:n] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        edges = edges[inside[edges] & inside[edges - 1]]
        begins[edges] = ends[edges] = True
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        hashes = mixed((sums[stops] - sums[starts]) * self.inverses[starts])
        stems = np.empty((len(self.stems), len(starts)), np.uint64)
        for row, size in zip(stems, self.stems, strict=True):
            row[:] = mixed((sums[np.minimum(stops, starts + size)] - sums[starts]) * self.inverses[starts])
        cuts = np.searchsorted(starts, offsets)
        for start, a, b in zip(offsets, cuts, cuts[1:], strict=False):
            yield Words(hashes[a:b], starts[a:b] - start, stops[a:b] - start, stems[:, a:b])

    def __call__(self, texts: pa.Array) -> Iterator[Words]:
        """The words of each text in turn; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STRETCH, "right")) - 1)
            yield from self._stretch(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


#: Runs of anything but ASCII white space.
SPACED = bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` consecutive words, sorted; fewer words make one shingle."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(MULTIPLIER) + hashes[k : k + n]
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
