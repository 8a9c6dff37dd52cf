"""Text quality from a small convolutional network over bytes, in numpy.

Every byte of the text becomes a learned vector. Learned filters look at overlapping chunks of
``CHUNK`` bytes, one every ``STEP`` bytes, so they cover the whole text. Their outputs are
max-pooled over stretches of the text, and the greatest and the mean of these maxima go through
one hidden layer into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that training uses at most, passes over them, and batches at least.
MOST_LABELLED, PASSES, LEAST_BATCHES = 6_000, 6, 800
CHUNK, STEP, POOL = 16, 4, 64
VECTOR, FILTERS, HIDDEN = 6, 32, 16
#: Bytes of text handled at once, if no text is longer.
STRETCH = 1 << 18
BATCH = 32


def _bytes(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of each text, with zeros up to a whole number of pooled stretches.

    At least ``CHUNK - STEP`` of these zeros end a text, so that the last chunks, which reach
    beyond it, hold nothing of it and can be left out.
    """
    out = []
    for text in texts.cast(pa.large_binary()):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        size = STEP * POOL * -(-(len(data) + CHUNK - STEP) // (STEP * POOL))
        out.append(np.concatenate([data, np.zeros(size - len(data), np.uint8)]))
    return out


class QualityModel:
    """``model(texts)`` gives the probability of label 1 for each text; null counts as empty."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "vectors": draw(256, VECTOR) * 8, "filters": draw(CHUNK * VECTOR, FILTERS), "shift": np.zeros(FILTERS, np.float32),
            "inner": draw(2 * FILTERS, HIDDEN), "inner_shift": np.zeros(HIDDEN, np.float32),
            "outer": draw(HIDDEN, 1), "outer_shift": np.zeros(1, np.float32),
        }
        self.rng = rng

    def _pooled(self, data: list[np.ndarray], train: bool = False):
        """Maxima of each filter over each stretch; in training also where they are."""
        w = self.weights
        text = np.concatenate([*data, np.zeros(CHUNK - STEP, np.uint8)])
        vectors = w["vectors"][text]
        n = (len(text) - CHUNK + STEP) // STEP
        chunks = np.lib.stride_tricks.as_strided(vectors, (n, CHUNK * VECTOR), (STEP * vectors.strides[0], vectors.strides[1]), writeable=False)
        out = np.ascontiguousarray(chunks) @ w["filters"]
        ends = np.cumsum([len(d) // STEP for d in data])
        for back in range(1, CHUNK // STEP):
            out[ends - back] = -np.inf  # these chunks reach into the next text
        out = out.reshape(-1, POOL, FILTERS)
        if not train:
            return np.maximum(out.max(axis=1) + w["shift"], 0), None, None, None
        at = out.argmax(axis=1)
        top = np.take_along_axis(out, at[:, None], 1)[:, 0] + w["shift"]
        return np.maximum(top, 0), at + POOL * np.arange(len(at))[:, None], chunks, text

    def _margin(self, top: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        w = self.weights
        joined = np.concatenate([np.maximum.reduceat(top, starts), np.add.reduceat(top, starts) / sizes[:, None]], axis=1)
        hidden = np.maximum(joined @ w["inner"] + w["inner_shift"], 0)
        return joined, hidden, (hidden @ w["outer"] + w["outer_shift"])[:, 0]

    def __call__(self, texts: pa.Array) -> list[float]:
        data, margins, at = _bytes(texts), [], 0
        while at < len(data):
            to, size = at + 1, len(data[at])
            while to < len(data) and size + len(data[to]) <= STRETCH:
                size, to = size + len(data[to]), to + 1
            sizes = np.array([len(d) // (STEP * POOL) for d in data[at:to]])
            top = self._pooled(data[at:to])[0]
            margins.append(self._margin(top, np.cumsum(sizes) - sizes, sizes)[2])
            at = to
        return (1 / (1 + np.exp(-np.concatenate([np.zeros(0), *margins])))).tolist()

    def _gradients(self, data: list[np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes = np.array([len(d) // (STEP * POOL) for d in data])
        starts = np.cumsum(sizes) - sizes
        top, at, chunks, text = self._pooled(data, train=True)
        joined, hidden, margin = self._margin(top, starts, sizes)
        d = ((1 / (1 + np.exp(-margin)) - y) / len(y)).astype(np.float32)[:, None]
        g = {"outer": hidden.T @ d, "outer_shift": d.sum(0)}
        d = (d @ w["outer"].T) * (hidden > 0)
        g |= {"inner": joined.T @ d, "inner_shift": d.sum(0)}
        d = d @ w["inner"].T
        owner = np.repeat(np.arange(len(data)), sizes)
        greatest = top == joined[owner, :FILTERS]
        d_top = (d[owner, :FILTERS] * greatest + d[owner, FILTERS:] / sizes[owner, None]) * (top > 0)
        g["shift"] = d_top.sum(0)
        g["filters"] = np.stack([chunks[at[:, f]].T @ d_top[:, f] for f in range(FILTERS)], axis=1)
        seen = text[(STEP * at)[:, :, None] + np.arange(CHUNK)]
        d_seen = d_top[:, :, None, None] * w["filters"].T.reshape(FILTERS, CHUNK, VECTOR)
        g["vectors"] = np.stack([np.bincount(seen.ravel(), d_seen[..., v].ravel(), 256) for v in range(VECTOR)], axis=1)
        return g

    def fit(self, texts: pa.Array, y: np.ndarray) -> QualityModel:
        """Adam on batches of whole texts; the step size falls to zero. No texts change nothing."""
        data = _bytes(texts)
        passes = max(PASSES, -(-LEAST_BATCHES * BATCH // len(data))) if data else 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "ab")
        step, steps = 0, passes * -(-len(data) // BATCH)
        for _ in range(passes):
            order = self.rng.permutation(len(data))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                step += 1
                for k, g in self._gradients([data[i] for i in rows], y[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    slope = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (0.004 * (1 - step / (steps + 1)) * slope).astype(np.float32)
        return self


def quality_model(labelled: DataFrame) -> QualityModel:
    """Train on the rows of ``labelled(text, y)``, which the driver holds all."""
    table = labelled.orderBy(F.xxhash64("text"), "text").toArrow()
    return QualityModel().fit(table["text"].combine_chunks().cast(pa.string()), table["y"].to_numpy().astype(np.float32))
