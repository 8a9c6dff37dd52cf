"""Language identification by held-out accuracy and its gradients by differences. All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import language
from tablewright.llm.language import LanguageModel, blocks, identify_languages, language_model, stretches

rng = np.random.default_rng(8)
SYLLABLES = {"xa": ["ta", "lo", "mi", "é"], "xb": ["gru", "sch", "en", "ta"], "xc": ["ov", "ta", "ыя", "lo"]}


def text(lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_gradients_equal_differences(monkeypatch):
    monkeypatch.setattr(language, "UNITS", 3)
    monkeypatch.setattr(language, "LENGTH", 7)
    model = LanguageModel(["a", "b"])
    for group in [*(layer.weights for layer in model.layers), model.output]:
        for name, values in group.items():
            group[name] = values.astype(np.float64)
            if group is model.output:
                group[name] += rng.standard_normal(values.shape)
    steps = np.stack([stretches(np.frombuffer(t, np.uint8))[0] for t in (b"abcabca", b"ab", b"cba")]).T
    steps, target = np.ascontiguousarray(steps), rng.standard_normal((7, 6, 3))

    def value():
        return sum((state * target[t, 3 * k : 3 * k + 3]).sum() for k, layer in enumerate(model.layers) for t, state in layer.read(steps))

    for k, layer in enumerate(model.layers):
        kept = []
        list(layer.read(steps, kept))
        grads = layer.gradients(steps, kept, target[:, 3 * k : 3 * k + 3])
        for name, places in {"bytes": [(0, 97), (4, 98), (8, 99)], "state": [(0, 0), (5, 2), (7, 1)]}.items():
            for place in places:
                before = layer.weights[name][place]
                layer.weights[name][place] = before + 1e-3
                up = value()
                layer.weights[name][place] = before - 1e-3
                slope = (up - value()) / 2e-3
                layer.weights[name][place] = before
                assert grads[name][place] == pytest.approx(slope, rel=0.02, abs=0.01)


def test_blocks_hold_every_byte(monkeypatch):
    monkeypatch.setattr(language, "TOGETHER", 3)
    texts = [b"", None, b"x" * 1000, b"yz", b"w" * 128]
    read = {}
    for owners, rows in blocks(pa.array(texts, pa.binary())):
        for owner, row in zip(owners.tolist(), rows, strict=True):
            read[owner] = read.get(owner, b"") + bytes(row[row != language.NOTHING].astype(np.uint8))
    assert read == {2: texts[2], 3: texts[3], 4: texts[4]}


def test_languages_of_held_out_texts(spark):
    rows = [(k, lang, text(lang, int(rng.integers(1, 200)))) for k in range(120) for lang in SYLLABLES]
    docs = spark.createDataFrame([*rows, (900, None, text("xa", 5)), (901, "xd", "12"), (902, "xd", None)], "doc_id long, lang string, text string")
    model = language_model(docs.where("doc_id % 4 <> 2"))
    assert model.languages == sorted(SYLLABLES)
    held = identify_languages(docs.where("doc_id % 4 = 2").withColumn("score", docs["doc_id"]), model)
    assert held.columns == ["doc_id", "lang", "lang_pred", "score"]
    found = [r for r in held.collect() if r["lang"] in SYLLABLES]
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found) and all(0 < r["score"] <= 1 for r in found)
    alone, together = model(pa.array([rows[0][2]])), model(pa.array([r[2] for r in rows]))
    assert alone[0][0] == together[0][0] and alone[0][1] == pytest.approx(together[0][1], abs=1e-5)
    odd = identify_languages(spark.createDataFrame([(None,), ("",), ("12 - 3",), ("ta" * 500_000,)], "text string"), model).collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[3]["lang_pred"] in SYLLABLES
    nothing = language_model(docs.where("lang = 'xd'"))
    assert {tuple(r) for r in identify_languages(docs.select("text"), nothing).collect()} == {("und", 0.0)}
