"""The language of texts from a bidirectional gated recurrent network over bytes, in numpy.

Texts are cut into stretches of ``LENGTH`` bytes. One layer of gated units reads each stretch from
left to right and another from right to left, so that every byte is labelled with its neighbours
on both sides in view. A text's probabilities come from the mean of its bytes' log-probabilities.
Training goes back through all steps of a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.runs import small_batches

#: Bytes in a stretch, units that read in each direction, and stretches read at once.
LENGTH, UNITS, TOGETHER = 128, 16, 1024
#: Documents of a language that training uses, about, stretches of each, and training batches.
DOCUMENTS, STRETCHES, BATCH, STEPS = 500, 6, 128, 400
#: What makes a text readable, and the language of texts without it.
LETTER, UNKNOWN = r"\p{L}", "und"
#: Stands for no byte. Its update gate is shut, so it leaves the state as it was.
NOTHING, SHUT = 256, 60.0


def stretches(data: np.ndarray) -> np.ndarray:
    """The bytes of one text as rows of ``LENGTH``, the last one filled up with ``NOTHING``."""
    rows = np.full((-(-len(data) // LENGTH), LENGTH), NOTHING, np.int16)
    rows.reshape(-1)[: len(data)] = data
    return rows


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All stretches in blocks of about ``TOGETHER``, with the place of the text that each belongs to."""
    owners, held, size = [], [], 0
    for place, text in enumerate(texts.cast(pa.large_binary())):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        for at in range(0, len(data), TOGETHER * LENGTH):
            held.append(stretches(data[at : at + TOGETHER * LENGTH]))
            owners.append(np.full(len(held[-1]), place))
            size += len(held[-1])
            if size >= TOGETHER:
                yield np.concatenate(owners), np.concatenate(held)
                owners, held, size = [], [], 0
    if held:
        yield np.concatenate(owners), np.concatenate(held)


class Layer:
    """Gated recurrent units that read in one direction; all arrays have a column for each stretch."""

    def __init__(self, rng: np.random.Generator, backward: bool):
        self.backward = backward
        self.weights = {
            "bytes": (rng.standard_normal((3 * UNITS, 257)) * 0.3).astype(np.float32),
            "state": (rng.standard_normal((3 * UNITS, UNITS)) / np.sqrt(UNITS)).astype(np.float32),
        }
        self.weights["bytes"][:, NOTHING] = np.repeat([SHUT, 0, 0], UNITS)

    def read(self, steps: np.ndarray, kept: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """The state after each of ``steps`` (a row of bytes each), with the step's number."""
        table, inner = self.weights["bytes"], self.weights["state"]
        state = np.zeros((UNITS, steps.shape[1]), np.float32)
        order = range(len(steps))
        for t in reversed(order) if self.backward else order:
            given = np.take(table, steps[t], axis=1, mode="clip")
            own = inner @ state
            gates = np.tanh((given[: 2 * UNITS] + own[: 2 * UNITS]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            update, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(given[2 * UNITS :] + reset * own[2 * UNITS :])
            if kept is not None:
                kept.append((t, state, gates, own[2 * UNITS :], new))
            state = new + update * (state - new)
            yield t, state

    def gradients(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given those of the states of each step."""
        inner = self.weights["state"]
        d_inner, d_given = np.zeros_like(inner), np.zeros((len(steps), 3 * UNITS, steps.shape[1]), np.float32)
        d = np.zeros_like(slopes[0])
        for t, state, gates, own, new in reversed(kept):
            update, reset = gates[:UNITS], gates[UNITS:]
            d = d + slopes[t]
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([d * (state - new), d_new * own]) * gates * (1 - gates)
            d_given[t] = np.concatenate([d_gates, d_new])
            d_own = np.concatenate([d_gates, d_new * reset])
            d_inner += d_own @ state.T
            d = d * update + inner.T @ d_own
        rows = d_given.transpose(1, 0, 2).reshape(3 * UNITS, -1)
        d_bytes = np.stack([np.bincount(steps.ravel(), row, 257) for row in rows]).astype(np.float32)
        d_bytes[:, NOTHING] = 0
        return {"bytes": d_bytes, "state": d_inner}


class LanguageModel:
    """``model(texts)`` gives each text's language and its probability; null and empty texts have none."""

    def __init__(self, languages: list[str], seed: int = 3):
        self.languages, self.rng = languages, np.random.default_rng(seed)
        self.layers = [Layer(self.rng, backward) for backward in (False, True)]
        self.output = {"states": np.zeros((len(languages), 2 * UNITS), np.float32), "shift": np.zeros((len(languages), 1), np.float32)}

    def _labels(self, steps: np.ndarray, states: np.ndarray | None = None, kept: tuple = (None, None)) -> np.ndarray:
        """Log-probabilities of the languages at each byte: step, language, stretch."""
        scores = np.empty((len(steps), len(self.languages), steps.shape[1]), np.float32)
        scores[:] = self.output["shift"]
        for k, layer in enumerate(self.layers):
            own = slice(k * UNITS, (k + 1) * UNITS)
            for t, state in layer.read(steps, kept[k]):
                scores[t] += self.output["states"][:, own] @ state
                if states is not None:
                    states[t, own] = state
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def __call__(self, texts: pa.Array) -> list[tuple[str | None, float]]:
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        if not self.languages:
            return [(None, 0.0)] * len(texts)
        for owners, rows in blocks(texts):
            steps = np.ascontiguousarray(rows.T)
            inside = steps != NOTHING
            np.add.at(sums, owners, (self._labels(steps) * inside[:, None]).sum(axis=0).T)
            np.add.at(sizes, owners, inside.sum(axis=0))
        chances = np.exp(sums / np.maximum(1, sizes)[:, None])
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        return [(self.languages[k], float(p[k])) if size else (None, 0.0) for p, k, size in zip(chances, best, sizes, strict=True)]

    def fit(self, texts: pa.Array, labels: np.ndarray) -> LanguageModel:
        """Adam on batches of stretches, each language with equal weight; ``labels`` index ``languages``."""
        owners, rows = (np.concatenate(parts) for parts in zip(*blocks(texts), strict=True))
        labels = labels[owners]
        weights = 1 / np.maximum(1, np.bincount(labels, minlength=len(self.languages)))
        weights = (weights * len(rows) / len(self.languages)).astype(np.float32)
        groups = [*(layer.weights for layer in self.layers), self.output]
        first, second = ([{k: np.zeros_like(v) for k, v in group.items()} for group in groups] for _ in "ab")
        for step in range(1, STEPS + 1):
            chosen = self.rng.integers(0, len(rows), BATCH)
            steps, y = np.ascontiguousarray(rows[chosen].T), labels[chosen]
            states, kept = np.zeros((LENGTH, 2 * UNITS, BATCH), np.float32), ([], [])
            d = np.exp(self._labels(steps, states, kept))
            d[:, y, np.arange(BATCH)] -= 1
            inside = steps != NOTHING
            d *= (inside * weights[y] / inside.sum())[:, None].astype(np.float32)
            slopes = self.output["states"].T @ d
            grads = [layer.gradients(steps, own, slopes[:, k * UNITS : (k + 1) * UNITS]) for k, (layer, own) in enumerate(zip(self.layers, kept, strict=True))]
            grads.append({"states": np.einsum("tcb,tsb->cs", d, states, optimize=True), "shift": d.sum(axis=(0, 2))[:, None]})
            for group, grad, a, b in zip(groups, grads, first, second, strict=True):
                for k, g in grad.items():
                    a[k] += 0.1 * (g - a[k])
                    b[k] += 0.01 * (g * g - b[k])
                    slope = a[k] / (1 - 0.9**step) / (np.sqrt(b[k] / (1 - 0.99**step)) + 1e-8)
                    group[k] -= (0.02 * (1 - step / (STEPS + 1)) * slope).astype(np.float32)
        return self


def language_model(docs: DataFrame) -> LanguageModel:
    """Train on ``docs(text, lang)``; rows with a null ``lang`` or without a letter teach nothing.

    About ``DOCUMENTS`` texts of each language are taken by a hash of the text, and from each of
    them ``STRETCHES`` pieces at places that depend on the hash. Only these pieces leave the
    tasks. Without any such row, the model knows no language.
    """
    docs = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    counts = docs.groupBy("lang").count()  # one row for each language
    chosen = docs.withColumn("hash", F.xxhash64("text")).join(F.broadcast(counts), "lang")
    chosen = chosen.where(F.pmod("hash", F.lit(1 << 20)) * F.col("count") < DOCUMENTS << 20)
    room = F.greatest(F.length("text") - LENGTH, F.lit(0)) + 1
    places = F.array(*(F.pmod(F.xxhash64("hash", F.lit(k)), room).cast("int") + 1 for k in range(STRETCHES)))
    pieces = F.transform(F.array_distinct(places), lambda place: F.substr("text", place, F.lit(LENGTH)))
    table = chosen.select("lang", F.explode(pieces).alias("text")).orderBy(F.xxhash64("text"), "lang").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    model = LanguageModel(languages)
    if not languages:
        return model
    labels = np.searchsorted(np.array(languages), np.array(table["lang"].to_pylist()))
    return model.fit(table["text"].combine_chunks().cast(pa.large_string()), labels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text of ``docs(text, ...)``, read as a whole.

    The result has the input's columns without ``text``, then ``lang_pred`` and ``score`` (the
    language's probability). Input columns of these two names are left out. Texts that are null
    or have no letter, and all texts if the model knows no language, get ``UNKNOWN`` and 0. Long
    texts are read a block at a time; repeated rows are all returned.
    """
    docs = docs.drop("lang_pred", "score").withColumn("text", F.when(F.col("text").rlike(LETTER), F.col("text")))
    others = docs.drop("text")
    names, shared = others.columns, docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = shared.value(batch["text"])
            columns = [pa.array([lang or UNKNOWN for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), *columns], [*names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(identify, T.StructType([*others.schema, *added]))
