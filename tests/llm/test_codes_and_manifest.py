"""Vector codes and dataset manifests against plain versions. All rows are made up."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tablewright.llm.documents import document_proofs, embedding_codes
from tablewright.llm.manifest import dataset_manifest, folded
from tablewright.llm.vector_codes import Codebook, vector_codes

rng = np.random.default_rng(4)


def plain_codes(rows: dict[int, list[float]], entries: int, rounds: int):
    """Codes and errors by comparing every part with every entry."""
    scaled = np.floor(1024 * np.array([rows[i] for i in sorted(rows)])).astype(int)
    codes, errors, books = [], 0, []
    for points in np.split(scaled, 4, axis=1):
        book = points[:entries].copy()
        for left in range(rounds, -1, -1):
            distances = ((points[:, None] - book) ** 2).sum(-1)
            nearest = distances.argmin(1)
            for entry in set(nearest.tolist()) if left else ():
                book[entry] = points[nearest == entry].sum(0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + distances.min(1)
        books.append(book)
    return {i: (bytes(int(c[k]) for c in codes), int(errors[k])) for k, i in enumerate(sorted(rows))}, books


def test_search_finds_the_lowest_of_the_nearest_entries():
    book = rng.integers(-3, 4, (200, 3))  # many equal entries and equal distances
    points = rng.integers(-5, 6, (3000, 3))
    entry, distance = Codebook(book).nearest(points)
    every = ((points[:, None] - book) ** 2).sum(-1)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_search_compares_few_entries():
    book, compared = Codebook(np.arange(256)[:, None] * 1000), []
    distances = book._distances

    def counted(points, entries):
        compared.append(len(points))
        return distances(points, entries)

    book._distances = counted
    book.nearest(np.arange(100)[:, None] * 2000 + 7)
    assert sum(compared) < 100 * 40


def test_codes_equal_plain_ones(spark):
    rows = {int(i): rng.standard_normal(8).round(2).tolist() for i in rng.permutation(500)}
    rows[3] = rows[400] = rows[7]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, code string, other string")
    codes, books = vector_codes(table.repartition(5), entries=20, rounds=3)
    want, want_books = plain_codes(rows, 20, 3)
    assert codes.columns == ["vec_id", "other", "code", "error"]
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books, strict=True))


def test_codes_of_few_short_and_large_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    codes, books = vector_codes(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books == []
    few = [(1, [1.0, 2.0, 3.0, 4.0, 5.0]), (2, []), (None, [1.0]), (1, [1.0, 2.0, 3.0, 4.0, 5.0])]
    codes, books = vector_codes(spark.createDataFrame(few, schema))
    assert codes.count() == 4 and codes.agg({"error": "sum"}).first()[0] == 0 and books[0].shape == (4, 2)
    with pytest.raises(ValueError, match="smaller"):
        vector_codes(spark.createDataFrame([(1, [1e30])], schema))


def test_errors_by_label(spark, workdir):
    rows = [(i, rng.standard_normal(8).round(2).tolist(), None if i % 3 else i % 2) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    want, _ = plain_codes({i: v for i, v, _ in rows}, 256, 4)
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += want[i][1]
    got = embedding_codes(spark, workdir).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in got} == {
        i: (want[i][0].hex(), want[i][1], by_label[label]) for i, _, label in rows
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def plain_siblings(levels: list[list[str]], at: int) -> str:
    out = ""
    for nodes in levels[:-1]:
        run = at // 8 * 8
        out += "".join(nodes[run:at] + nodes[at + 1 : run + 8])
        at //= 8
    return out


def test_proofs_equal_those_of_whole_trees(spark, workdir):
    sizes = {"en": 4700, "fr": 513, "de": 127, None: 9, "es": 1, "ß": 8, "": 64}
    ids = random.Random(1).sample(range(100_000), sum(sizes.values()))
    docs = [(ids.pop(), random.choice(["Ab", "ab", "", None, "É é"]), lang, None if k % 5 else "s", k) for lang, n in sizes.items() for k in range(n)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(7).write.parquet(f"{workdir}/documents.parquet")
    leaves = defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(docs):
        fields = (doc_id, source, lang, n_chars, text)
        leaves[lang].append((doc_id, digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in leaves[lang]]) for lang in order}
    top = plain_tree([trees[lang][-1][0] for lang in order])
    want = {
        doc_id: (leaf, trees[lang][-1][0], top[-1][0], digest(plain_siblings(trees[lang], at) + plain_siblings(top, n)))
        for n, lang in enumerate(order)
        for at, (doc_id, leaf) in enumerate(leaves[lang])
    }
    got = document_proofs(spark, workdir).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want
    changed = {doc_id for doc_id, text, *_ in docs if text == "Ab" and zlib.crc32(str(doc_id).encode()) % 3 == 0}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed and changed


def test_manifest_of_odd_rows(spark):
    schema = "leaf string, kind string, at long, root string"
    assert dataset_manifest(spark.createDataFrame([], schema), "kind", "at").count() == 0
    one = dataset_manifest(spark.createDataFrame([("a", None, None, "x")], schema), "kind", "at").first()
    assert (one["root"], one["subroot"], one["witness"]) == ("a", "a", [])
    same = dataset_manifest(spark.createDataFrame([("a", "k", None, "x")] * 20, schema), "kind", "at")
    assert same.columns == ["leaf", "kind", "at", "subroot", "root", "witness"]
    assert same.where(folded("leaf", "witness") == same["root"]).count() == 20
