"""Token ids of whole texts, from the `tokenizers` library, by way of a cache of words.

Both kinds of byte-level vocabulary used here split a text before they merge bytes, and no
merge crosses a split. A text is therefore the concatenation of its words' ids, and each
word needs encoding only once per worker.

``encode_all`` cuts many texts at once: array operations find where words start and give each a
hash, so only the batch's distinct words are looked up one by one.
"""

from __future__ import annotations

import re
import struct
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm.words import INVERSE, MULTIPLIER, mixed

#: White space as the vocabularies' split patterns see it.
SPACE = r"\t\n\x0b\x0c\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters whose class, case and composition are the same in every Unicode version.
LETTER = "[A-Za-zÀ-ÖØ-öø-įĲ-ɏ]"
#: Most words a worker remembers before it starts afresh: bounds memory, not results.
REMEMBERED = 1_000_000
#: Bytes that are hashed at once, if no piece is longer.
STRETCH = 1 << 18


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


#: What a byte of a text can be part of. Letters beyond ASCII are those of ``LETTER``, in two bytes.
_SPACE, _LETTER, _MARK, _LINE, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = _LETTER
    kinds[[ord("."), ord(",")]] = _MARK
    kinds[ord(" ")], kinds[ord("\n")] = _SPACE, _LINE
    return kinds


def _follows() -> np.ndarray:
    """Which kind may follow which in pieces that can be cut into words, marks and line breaks."""
    allowed = np.zeros((5, 5), bool)
    allowed[[_SPACE, _LINE], _LETTER] = True
    allowed[_LETTER, [_LETTER, _MARK, _LINE, _SPACE]] = True
    allowed[_MARK, [_MARK, _LINE, _SPACE]] = True
    return allowed.ravel()


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each piece; the pieces lie one after the other."""
    found, at = np.empty(len(starts), np.uint64), 0
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    powers, inverses = _powers(min(len(data), max(STRETCH, int((ends - starts).max(initial=0)))) + 1)
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STRETCH, "right")))
        own = data[starts[at] : ends[to - 1]]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(values[own] * powers[: len(own)], out=sums[1:])
        first, last = starts[at:to] - starts[at], ends[at:to] - starts[at]
        found[at:to] = (sums[last] - sums[first]) * inverses[first]
        at = to
    return found


@cache
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, MULTIPLIER, np.uint64), np.full(size, INVERSE, np.uint64)
    for s in steps:
        s[0] = 1
    return tuple(np.cumprod(s, dtype=np.uint64) for s in steps)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the multiplier and of its inverse; those for usual sizes are kept."""
    return _powers_of(STRETCH + 1) if size <= STRETCH + 1 else _powers_of.__wrapped__(size)


class _Pieces(dict):
    """Little-endian unsigned 32-bit ids of a piece of text as bytes, found on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """``encode(text)`` gives the same ids as the library's own encoding of the whole text.

    ``special`` strings of the vocabulary stay special, as in the library's default.
    An empty text has no ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = self.tokenizer.normalizer is None
        self.pieces = _Pieces(self._piece)
        space = " ?" if self.keeps_space else ""
        self.word = re.compile(rf"{space}{LETTER}+|[.,]+")
        self.plain = re.compile(rf"{space}{LETTER}+[.,]*(?:\n{LETTER}+[.,]*)*")
        self.parts = re.compile(rf"{space}{LETTER}+|[.,]+|\n")
        self.runs = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
        self.crowded = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")
        self.chunks = re.compile(rf"[^{SPACE}]+")
        self.rare_space = re.compile(r"[\t\x0b-\x0d\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000Σ]")
        self.kinds, self.follows = _byte_kinds(), _follows()

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """One word by merging its bytes, plain words one by one, anything else by the library."""
        if self.word.fullmatch(piece):
            shown = piece if self.keeps_space else piece.lower()
            shown = shown.encode().decode("latin-1").translate(self.letters)
            return _packed([t.id for t in self.merge(shown)])
        if self.plain.fullmatch(piece):
            return b"".join([self.pieces[part] for part in self.parts.findall(piece)])
        return self._whole(piece)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self._whole(text)
        if not self.keeps_space:
            # Python also splits at four control characters, and writes a last sigma its own way.
            usual = not any(c in text for c in "\x1c\x1d\x1e\x1fΣ")
            pieces = text.lower().split() if usual else self.chunks.findall(text)
        elif self.crowded.search(text):
            pieces = self.runs.findall(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first] * bool(first) + [" " + word for word in rest]
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _is_usual(self, text: str) -> bool:
        """Whether a text can be cut at its spaces (and line breaks) without looking further."""
        if any(s in text for s in self.special):
            return False
        return not (self.crowded if self.keeps_space else self.rare_space).search(text)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """``encode`` of each text; null counts as empty."""
        usual = [bool(text) and self._is_usual(text) for text in texts]
        parts = [(text if self.keeps_space else text.lower()).encode() for text, one in zip(texts, usual, strict=True) if one]
        ids = iter(self._usual(parts))
        return [next(ids) if one else self.encode(text or "") for text, one in zip(texts, usual, strict=True)]

    def _usual(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts that aren't empty, given as UTF-8."""
        if not texts:
            return []
        joined, sizes = b"".join(texts), np.array([len(text) for text in texts])
        data, begins = np.frombuffer(joined, np.uint8), np.cumsum(sizes) - sizes
        kinds = self.kinds[data]
        if not self.keeps_space:
            kinds[kinds == _LINE] = _SPACE
        gap = kinds == _SPACE
        cuts = gap.copy()
        if not self.keeps_space:
            cuts[1:] |= gap[:-1]
        cuts[begins] = True
        # Pieces with anything but words, marks and line breaks in their usual order stay whole.
        good = kinds != _OTHER
        good[1:] &= self.follows[kinds[:-1] * np.uint8(5) + kinds[1:]]
        if not self.keeps_space:
            good |= gap
        good[begins] = (kinds[begins] == _LETTER) | (gap[begins] if not self.keeps_space else False)
        before, after = data[:-1], data[1:]
        good[1:] &= ~((before == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (before == 0xC4) & ((after == 0xB0) | (after == 0xB1)) | (before == 0xC9) & (after > 0x8F))
        wholes = np.flatnonzero(cuts)
        plain = np.logical_and.reduceat(good, wholes)
        inner = np.zeros(len(data), bool)
        inner[1:] = (kinds[1:] != kinds[:-1]) & ~gap[:-1]
        cuts |= inner & np.repeat(plain, np.diff(wholes, append=len(data)))
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        if not self.keeps_space:
            shown = ~gap[starts]
            starts, ends = starts[shown], ends[shown]

        _, first, which = np.unique(_hashes(data, starts, ends), return_index=True, return_inverse=True)
        found = [self.pieces[joined[a:b].decode()] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        ids = np.frombuffer(b"".join(found), "<u4")
        counts = np.array([len(piece) // 4 for piece in found], np.int64)
        places, lengths = (np.cumsum(counts) - counts)[which], counts[which]
        stops = np.cumsum(lengths)
        at = np.repeat(places - stops + lengths, lengths) + np.arange(lengths.sum())
        limits = np.append(0, stops)[np.searchsorted(starts, [*begins, len(data)])]
        ids = ids[at]
        return [ids[a:b].tobytes() for a, b in zip(limits, limits[1:], strict=False)]


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary file."""
    return TextEncoder(path)
