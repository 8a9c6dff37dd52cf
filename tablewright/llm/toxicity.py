"""Toxicity scores from boosted trees over dense features of whole texts.

The features are densities of a lexicon, how close its words stand to second-person words,
and rates of capitals, punctuation and disguised spelling. The lexicon is a short list of
insults plus words and word beginnings that labelled toxic texts have far more often than
others. Each half of the labelled texts is measured with the lexicon of the other half, so the
trees learn from densities as new texts have them. An isotonic curve, fitted on texts that the
trees did not see, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.runs import small_batches
from tablewright.llm.trees import BoostedTrees, IsotonicCurve
from tablewright.llm.words import ALPHANUMERIC, WordHasher, Words
from tablewright.storage import stored

#: Labelled documents that training uses at most.
MOST_LABELLED = 12_000

INSULTS = """
    asshole bastard bitch clown coward cretin crap degenerate disgusting dumb fool freak fuck fucking
    garbage hate idiot imbecile kill loser maggot moron parasite pathetic pig rat scum shit shut slut
    stupid trash ugly vermin worthless
""".split()
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tu te toi ton ta tes vous votre vos
    usted ustedes tus ti contigo vosotros
""".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {ord(a): ord(b) for a, b in zip("013457@$!", "oieastasi", strict=True)}
STEMS = (4, 5, 6, 8)
N_FEATURES = 11
#: Words around a lexicon word in which a second-person word counts as near.
NEAR = 5


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([w.hashes for w in WordHasher(ALPHANUMERIC)(pa.array(words))]))


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted list."""
    if not len(listed):
        return np.zeros(values.shape, bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _word_counts(labelled: DataFrame) -> DataFrame:
    """``kind, word, n0, ones0, n1, ones1``: texts with each word, and those labelled 1, in either half.

    Kind 0 has hashes of whole words, the others of first letters, by the lengths in ``STEMS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC, STEMS)
        for batch in small_batches(batches):
            y, half = batch["y"].to_numpy(), batch["half"].to_numpy()
            texts = [[np.unique(values) for values in (w.hashes, *w.stems)] for w in hasher(batch["text"])]
            for kind, own in enumerate(zip(*texts, strict=True)):
                row = np.repeat(np.arange(len(own)), [len(values) for values in own])
                words, at = np.unique(np.concatenate(own), return_inverse=True)
                counts = [np.bincount(at, (half[row] == h) * weight[row], len(words)) for h in (0, 1) for weight in (np.ones(len(y)), y)]
                columns = [np.full(len(words), kind), words.view(np.int64), *(c.astype(np.int64) for c in counts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["kind", "word", "n0", "ones0", "n1", "ones1"]
    counted = labelled.mapInArrow(count, ", ".join(f"{name} long" for name in names))
    return counted.groupBy("kind", "word").agg(*(F.sum(name).alias(name) for name in names[2:]))


def telling_words(counts: DataFrame, n: str, ones: str, share: float) -> list[np.ndarray]:
    """For each kind, hashes that texts labelled 1 have so much more often that chance can't explain it.

    ``n`` and ``ones`` are the columns of ``_word_counts`` to go by, ``share`` the part of all texts
    that is labelled 1. The test is the log-likelihood ratio, with a bound that grows with the
    number of words tested.
    """
    tested = counts.withColumns({"n": F.expr(n), "ones": F.expr(ones)}).where("n > 0")
    lexicon = [np.zeros(0, np.uint64) for _ in range(len(STEMS) + 1)]
    if not 0 < share < 1:
        return lexicon
    sizes = {row["kind"]: row["count"] for row in tested.groupBy("kind").count().collect()}
    own, rest = F.col("ones") / F.col("n"), F.col("n") - F.col("ones")
    others = F.when(rest > 0, rest * F.log((1 - own) / (1 - share))).otherwise(0)
    limits = F.get(F.lit([1.75 * float(np.log(sizes.get(kind, 1))) for kind in range(len(lexicon))]), F.col("kind").cast("int"))
    found = tested.where((own > max(0.5, 2 * share)) & (2 * (F.col("ones") * F.log(own / share) + others) > limits))
    table = found.select("kind", "word").toArrow()
    kinds, words = (table[name].to_numpy() for name in ("kind", "word"))
    return [np.sort(words[kinds == kind].view(np.uint64)) for kind in range(len(lexicon))]


class ToxicityModel:
    """``model(texts)`` gives a probability for each text; null texts count as empty."""

    def __init__(self) -> None:
        self.insults, self.you = _hashes(INSULTS), _hashes(SECOND_PERSON)
        self.lexicon: list[np.ndarray] = []
        self.curve: IsotonicCurve | None = None

    def fit(self, x: np.ndarray, y: np.ndarray) -> ToxicityModel:
        """Fit trees and curve on features; no rows change nothing."""
        if not len(y):
            return self
        # Every row gets a margin from trees that did not see it; those fit the curve.
        fold, margins = np.arange(len(y)) // 2 % 4, np.zeros(len(y))
        for k in range(4):
            margins[fold == k] = BoostedTrees().fit(x[fold != k], y[fold != k]).margins(x[fold == k])
        self.trees = BoostedTrees().fit(x, y)
        self.curve = IsotonicCurve(margins, y)
        return self

    def _row(self, words: Words, disguised: Words, counts: np.ndarray) -> list[float]:
        n, size = max(1, len(words.hashes)), max(1, int(counts.sum()))
        known = _among(words.hashes, self.insults)
        learned = _among(words.hashes, self.lexicon[0])
        stems = np.zeros(len(words.hashes), bool)
        for row, listed in zip(words.stems, self.lexicon[1:], strict=True):
            stems |= _among(row, listed)
        hits = known | learned | stems
        at, you = np.flatnonzero(hits), np.flatnonzero(_among(words.hashes, self.you))
        near = np.searchsorted(you, at + NEAR, "right") > np.searchsorted(you, at - NEAR)
        hidden = _among(disguised.hashes, self.insults) | _among(disguised.hashes, self.lexicon[0])
        upper, lower = counts[65:91].sum(), counts[97:123].sum()
        marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
        return [
            known.sum() / n, learned.sum() / n, stems.sum() / n, hits.sum() / n, min(8, hits.sum()),
            near.sum() / n, max(0, int(hidden.sum()) - int((known | learned).sum())) / n,
            upper / max(1, upper + lower), marks / size, counts[33] / size, len(words.hashes),
        ]

    def features(self, texts: pa.Array) -> np.ndarray:
        plain = WordHasher(ALPHANUMERIC, STEMS)(texts)
        disguised = WordHasher(ALPHANUMERIC + bytes(DISGUISES), alike=DISGUISES)(texts)
        data = pc.fill_null(texts, "").cast(pa.large_binary())
        counts = (np.bincount(np.frombuffer(t.as_buffer(), np.uint8), minlength=256) if t.as_buffer().size else np.zeros(256, int) for t in data)
        return np.array([self._row(*row) for row in zip(plain, disguised, counts, strict=True)]).reshape(len(texts), N_FEATURES)

    def __call__(self, texts: pa.Array) -> list[float]:
        if self.curve is None or not len(texts):
            return [0.0] * len(texts)
        return self.curve(self.trees.margins(self.features(texts))).tolist()


def toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Train on ``labelled(text, y)``. Without labelled texts every score is 0.

    Words are counted and features computed in tasks: the driver gets the lexicon's hashes and
    ``N_FEATURES`` numbers for each text.
    """
    labelled = stored(labelled.select("text", "y", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)).alias("half")))
    halves = {row["half"]: row for row in labelled.groupBy("half").agg(F.count("*").alias("n"), F.sum("y").alias("ones")).collect()}
    n, ones = (np.array([halves[h][name] if h in halves else 0 for h in (0, 1)], float) for name in ("n", "ones"))
    counts, model = stored(_word_counts(labelled)), ToxicityModel()
    lexicons = [telling_words(counts, f"n{h}", f"ones{h}", ones[h] / max(1, n[h])) for h in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            half, x = batch["half"].to_numpy(), np.zeros((len(batch), N_FEATURES))
            for h in (0, 1):
                # Each half is measured with the lexicon of the other one.
                model.lexicon = lexicons[1 - h]
                x[half == h] = model.features(batch["text"].filter(pa.array(half == h)))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch["y"], batch["place"]], ["x", "y", "place"])

    placed = labelled.withColumn("place", F.xxhash64("text"))
    table = placed.mapInArrow(measure, "x array<double>, y double, place long").orderBy("place").toArrow()
    model.lexicon = telling_words(counts, "n0 + n1", "ones0 + ones1", ones.sum() / max(1, n.sum()))
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
    return model.fit(x, table["y"].to_numpy())
