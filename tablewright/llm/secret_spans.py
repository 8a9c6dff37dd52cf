"""Secrets in text, found with DataFrame functions only.

Three patterns find assignments of credentials, access key ids and long hexadecimal strings.
Two character Markov models find what has no such form: one of random strings, one of ordinary
identifiers. The log-likelihood ratio of a long word's character pairs says which of the two
made it. Both models are counted from labelled samples and fit into one small array.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
KINDS = [*PATTERNS, "random"]
LEAST_VALUE = 6
WORD = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Mean log-likelihood ratio of a word's character pairs from which it counts as random.
LEAST_RATIO = 1.0
#: Labelled samples of each kind, and the documents that ordinary words are taken from.
SAMPLES, SAMPLED_DOCUMENTS = 20_000, 2_000
#: Stands around matches while a text is split; a text's own ones are turned into another
#: control character first, which no pattern matches either.
MARK, OTHER_MARK = "\x01", "\x02"


def matches(text: Column, pattern: str) -> Column:
    """All matches, as an array of structs ``start, stop`` (in code points) and ``found``."""
    marked = F.regexp_replace(F.translate(text, MARK, OTHER_MARK), pattern, f"{MARK}$0{MARK}")
    nothing = F.array().cast("array<struct<start: int, stop: int, found: string>>")

    def step(state: Column, part: Column) -> Column:
        stop = state["at"] + F.length(part)
        match = F.struct(state["at"].alias("start"), stop.alias("stop"), part.alias("found"))
        spans = F.when(state["inside"], F.concat(state["spans"], F.array(match))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), nothing.alias("spans"))
    return F.aggregate(F.split(marked, MARK, -1), start, step, lambda state: state["spans"])


def _of_kind(found: Column, kind: int) -> Column:
    """Matches as spans, whose fields sort by start and then by kind."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["stop"].alias("stop")))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _place(char: Column) -> Column:
    return F.instr(F.lit(ALPHABET), char)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``word, secret``: random strings in common encodings, and ordinary words of ``docs``.

    Ordinary ones are words, numbers and joined identifiers from a fixed random choice of
    documents, without what the patterns find.
    """
    spark: SparkSession = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    text64 = F.base64(F.unhex(digest))
    code = F.translate(F.upper(F.substring(text64, 1, 32)), "+/=", "XYZ")
    random = spark.range(SAMPLES // 4).select(F.explode(F.array(digest, text64, F.translate(text64, "+/", "-_"), code)).alias("word"))

    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)
    text = F.col("text")
    for pattern in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    words = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(F.split(text, "[^A-Za-z0-9]+")).alias("word"))
    words = words.where("length(word) >= 4").distinct().orderBy(F.xxhash64("word")).limit(SAMPLES)
    joined = F.array(F.col("word"), F.concat_ws("_", "word", "word"), F.concat_ws("-", F.lower("word"), F.initcap("word")), F.concat(F.initcap("word"), F.initcap("word")))
    numbers = spark.range(SAMPLES // 10).select(F.substring(F.conv(F.substring(digest, 1, 15), 16, 10), 1, 16).alias("word"))
    ordinary = words.select(F.explode(joined).alias("word")).union(numbers)
    return random.withColumn("secret", F.lit(1)).union(ordinary.withColumn("secret", F.lit(0)))


def pair_ratios(samples: DataFrame) -> np.ndarray:
    """Log ratio of each character's chance after another one, random against ordinary.

    The place of a pair is ``first * size + second``, with places in ``ALPHABET`` from 1 and 0
    for any other character. Unseen pairs count as half a time seen.
    """
    characters = F.split("word", "")
    following = F.slice(characters, 2, F.length("word"))
    pair = F.explode(F.zip_with(characters, following, lambda a, b: F.struct(_place(a).alias("a"), _place(b).alias("b"))))
    pairs = samples.where("length(word) > 1").select("secret", pair.alias("pair")).where("pair.b is not null")
    size = len(ALPHABET) + 1
    counts = np.full((2, size, size), 0.5)
    for row in pairs.groupBy("secret", "pair.a", "pair.b").count().collect():
        counts[row["secret"], row["a"], row["b"]] += row["count"]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def secret_spans(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """``docs`` with a column ``spans``: an array of structs ``start, kind, stop``, by start.

    ``start`` and ``stop`` count code points of ``text``; ``kind`` is a place in ``KINDS``. The
    patterns' spans are all listed; a span of kind ``random`` overlaps none of them. A null or
    empty text has none. Repeated rows are all returned, and an input column ``spans`` is replaced. ``samples(word, secret)`` defaults to ``labelled_samples(docs)``.
    """
    ratios = F.lit(pair_ratios(samples if samples is not None else labelled_samples(docs)))
    text = F.coalesce("text", F.lit(""))
    found = {kind: matches(text, pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    spans = [_of_kind(found[kind], k) for k, kind in enumerate(PATTERNS)]

    def ratio(word: Column) -> Column:
        """One walk over the characters: the place of the last one and the sum so far."""

        def add(state: Column, char: Column) -> Column:
            pair = F.get(ratios, state["last"] * (len(ALPHABET) + 1) + _place(char))
            return F.struct(_place(char).alias("last"), (state["total"] + F.when(state["last"] >= 0, pair).otherwise(0.0)).alias("total"))

        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(F.split(word, ""), start, add, lambda state: state["total"]) / (F.length(word) - 1)

    column, words = "spans", "words_"
    while words in docs.columns:
        words += "_"
    known = docs.withColumn(column, F.concat(*spans)).withColumn(words, matches(text, WORD))

    def unknown(m: Column) -> Column:
        overlaps = F.exists(F.col(column), lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"]))
        return ~overlaps & (ratio(m["found"]) >= LEAST_RATIO)

    more = _of_kind(F.filter(words, unknown), len(PATTERNS))
    return known.withColumn(column, F.array_sort(F.concat(column, more))).drop(words)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every span that ``secret_spans`` finds in ``text``.

    Overlapping spans share one mask. All rows, repeated ones too, and all other columns stay as
    they are.
    """
    inner = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(text)
    found = secret_spans(inner).select("row", clean.alias("clean"))
    return found.select(*(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
