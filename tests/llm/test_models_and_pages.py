"""Classifiers by held-out accuracy, page text and crawl records by known answers. All texts are made up."""

import gzip
import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard

from tablewright.llm.labelled import labelled_texts, scored, without_high_scores
from tablewright.llm.page_blocks import page_blocks, visible_text
from tablewright.llm.page_content import ContentModel, Forest, content_model, extract_main_text, main_texts
from tablewright.llm.quality import CHUNK, POOL, STEP, QualityModel
from tablewright.llm.toxicity import toxicity_model
from tablewright.llm.warc import derive_records, digest, read_warc_files, split_record, warc_record, write_warc_files

rng = np.random.default_rng(2)
WORDS = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]


def text(n=60):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def test_quality_on_held_out_texts():
    y = np.arange(400) % 2
    texts = pa.array([text() if good else text(30) + " | ".join(rng.choice(WORDS, 30)) for good in y])
    model = QualityModel().fit(texts[:300], y[:300].astype(np.float32))
    assert ((np.array(model(texts[300:])) > 0.5) == y[300:]).mean() > 0.95
    odd = model(pa.array([None, "", "x" * 1_000_000], pa.string()))
    assert len(odd) == 3 and all(0 <= p <= 1 for p in odd)


def test_scores_depend_on_the_text_alone():
    texts = ["", "short", "x" * 243, "y" * 244, "z" * 256, *(text(int(rng.integers(1, 400))) for _ in range(60))]
    model = QualityModel()
    model.weights["outer"] *= 20
    alone = [model(pa.array([t]))[0] for t in texts]
    order = rng.permutation(len(texts))
    together = model(pa.array([texts[i] for i in order]))
    assert np.abs(np.array(together) - np.array(alone)[order]).max() < 1e-5 and np.std(alone) > 0.01


def plain_probability(model, value):
    """The network's forward pass, one chunk at a time."""
    w, data = model.weights, list(value.encode())
    size = STEP * POOL * -(-(len(data) + CHUNK - STEP) // (STEP * POOL))
    data += [0] * (size - len(data))
    tops = []
    for start in range(0, size, STEP * POOL):
        chunks = [data[k : k + CHUNK] for k in range(start, start + STEP * POOL, STEP) if k + CHUNK <= size]
        tops.append(np.maximum(np.max([w["vectors"][c].ravel() @ w["filters"] for c in chunks], axis=0) + w["shift"], 0))
    hidden = np.maximum(np.concatenate([np.max(tops, axis=0), np.mean(tops, axis=0)]) @ w["inner"] + w["inner_shift"], 0)
    return 1 / (1 + np.exp(-(hidden @ w["outer"] + w["outer_shift"])[0]))


def test_quality_equals_a_plain_forward_pass():
    model, texts = QualityModel(), ["", "ä b", text(10), text(300)]
    assert np.allclose(model(pa.array(texts)), [plain_probability(model, t) for t in texts], atol=1e-5)


def test_toxicity_on_held_out_texts(spark):
    y = np.arange(600) % 4 == 0
    texts = [f"{text(30)} {'you idiot' if k % 8 else 'zorgl' + 'aeiou'[k % 5]} {text(30)}" if bad else text() for k, bad in enumerate(y)]
    model = toxicity_model(spark.createDataFrame(list(zip(texts[:450], y[:450].astype(float).tolist(), strict=True)), "text string, y double"))
    assert ((np.array(model(pa.array(texts[450:]))) >= 0.3) == y[450:]).mean() > 0.95
    assert model(pa.array([None, ""], pa.string()))[0] < 0.3
    assert toxicity_model(spark.createDataFrame([], "text string, y double"))(pa.array(["a"])) == [0.0]


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    assert [r.asDict() for r in labelled_texts(docs, labels, "toxic", 10).collect()] == [{"text": "a", "y": 1.0}]
    model = QualityModel()
    assert sorted((r["doc_id"] or 0) for r in scored(docs, model).where("score between 0 and 1").collect()) == [0, 1, 1, 2]
    assert without_high_scores(docs, model, 1.1).count() == 4 and without_high_scores(docs, model, 0.0).count() == 0


def test_main_text_of_common_layouts(spark):
    story, extra = [text(40), "Short one.", text(25)], text(20)
    body = "".join(f"<p>{p}</p>" for p in story)
    pages = [
        f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>{body}<section class=comments><p>{extra}</p></section></article><footer>{extra}</footer>",
        f"<div class='menu'><a href=/>Home</a></div><div class=content><h1>A &amp; B</h1>{body}<div class=ad>{extra}</div></div><div id=sidebar><p>{extra}</p></div>",
        f"<div class=cookie-notice>{extra}</div><main><h1>A &amp; B</h1><script>var p = '<p>'</script>{body.replace('</p>', '')}</main>",
    ]
    wanted = " ".join(["A & B", *story])
    assert main_texts(content_model(), pages) == [wanted] * 3
    rows = [(1, "u", pages[0], "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p a='<unclosed " * 50, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [r["text"] for r in got][:3] == [wanted, "", ""] and len(got) == 4


def test_short_articles_keep_their_text():
    pages, wanted = [], []
    for words in (3, 12, 40, 150):
        for tag in ("article", "main", "div class=content", "div id=article-body"):
            for heading in ("", "<h1>A title</h1>"):
                for before, after in (("", ""), ("<nav><a href=/>Home</a> <a href=/x>More</a></nav>", f"<footer><p>{text(8)}</p></footer>")):
                    for frame in ("{}", "<html><head><title>T</title></head><body>{}</body></html>"):
                        own = text(words)
                        pages.append(frame.format(f"{before}<{tag}>{heading}<p>{own}</p></{tag.split()[0]}>{after}"))
                        wanted.append(f"A title {own}" if heading else own)
    got = main_texts(content_model(), pages)
    assert [page for page, a, b in zip(pages, got, wanted, strict=True) if a != b] == []


def test_marginals_equal_sums_over_all_labellings():
    forest = Forest([page_blocks("<div class=menu><p>one two</p></div><article><p>three. four<ul><li>five</ul></article>")[0]])
    model = ContentModel()
    model.weights, model.pairs = rng.standard_normal(len(model.weights)), rng.standard_normal(model.pairs.shape)
    n, total, sums = len(forest.x), 0.0, np.zeros(len(forest.x))
    for labels in np.ndindex(*[2] * n):
        score = sum(forest.x[i] @ model.weights for i in range(n) if labels[i])
        score += sum(model.pairs[forest.kind[i], labels[forest.parent[i]], labels[i]] for i in range(n) if forest.depth[i])
        total, sums = total + np.exp(score), sums + np.exp(score) * np.array(labels)
    assert np.allclose(model.beliefs(forest)[0][:, 1], sums / total)


def test_marks_after_long_attributes_count():
    long = f"""<div data-state='{{"html": "<i class=menu>{"x" * 2000}"}}' class="comments" hidden>"""
    short = '<div class="comments" hidden>'
    with_long, with_short = (Forest([page_blocks(html)[0]]).x for html in (long, short))
    assert (with_long == with_short).all()


def test_only_skipped_elements_lose_their_text():
    page = "<p>a<svg-icon n=x></svg-icon>b<p>c<svg d='>'/>d<math/>e<svg d=x><text>no</text></svg>f<video-player>g</video-player><video>no</video>h"
    assert visible_text(page).split() == ["a", "b", "cdef", "g", "h"]


def response(body, headers="Content-Type: text/html; charset=latin-1", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = [("WARC-Type", kind), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"), ("WARC-Payload-Digest", "sha1:X")]
    return warc_record([*fields, ("Content-Type", "application/http; msgtype=response")], block)


def test_records_derived_from_responses(spark, workdir):
    page = "<title>T</title><p>é one<p>two".encode("latin-1")
    zipped = gzip.compress(page)
    chunked = b"%x\r\n" % len(zipped) + zipped + b"\r\n0\r\n\r\n"
    headers = "Content-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    records = [response(page), response(chunked, headers), response(page, kind="request"), None, b"junk", response(page)[:-60]]
    rows = derive_records(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    good = [r for r in rows if r["problem"] is None]
    assert len(rows) == 7 and [r["warc_type"] for r in good] == ["metadata", "conversion"] * 2
    assert [r["content"] for r in good if r["warc_type"] == "conversion"] == ["T\né one\ntwo"] * 2
    for row in good:
        fields, block = split_record(bytes(row["record"]))
        assert fields["warc-refers-to"] == "<urn:uuid:1>" and fields["warc-block-digest"] == digest(block)
    assert "source-payload-digest: sha1:X" in good[0]["content"]
    files = write_warc_files(derive_records(spark.createDataFrame([(response(page),)], "record binary")), f"{workdir}/out").collect()
    with gzip.open(files[0]["file"]) as f:
        assert f.read().count(b"WARC/1.1\r\n") == files[0]["n_records"] == 2


def test_content_codings(spark):
    page, damaged = b"<p>one", bytearray(gzip.compress(b"<p>one" * 50))
    damaged[10:14] = b"\xff" * 4  # damaged on purpose
    bodies = [
        ("deflate", zlib.compress(page)), ("deflate", zlib.compress(page)[2:-4]), ("zstd", zstandard.compress(page)),
        ("br", pa.compress(page, "brotli", asbytes=True)), ("deflate, gzip", gzip.compress(zlib.compress(page))),
    ]
    bad = [("gzip", bytes(damaged)), ("br", b"junk"), ("unheard-of", page)]
    records = [(response(body, f"Content-Type: text/html\r\nContent-Encoding: {coding}"),) for coding, body in bodies + bad]
    rows = derive_records(spark.createDataFrame(records, "record binary")).collect()
    assert [r["content"] for r in rows if r["warc_type"] == "conversion"] == ["one"] * len(bodies)
    assert [r["warc_type"] for r in rows if r["problem"]] == ["metadata"] * len(bad)


def test_damaged_chunk_sizes_are_reported(spark):
    headers = "Content-Type: text/html\r\nTransfer-Encoding: chunked"
    rows = derive_records(spark.createDataFrame([(response(b"%b\r\n<p>one\r\n0\r\n\r\n" % size, headers),) for size in (b"6", b"-5", b"x")], "record binary"))
    assert [(r["warc_type"], r["problem"] is None) for r in rows.collect()] == [("metadata", True), ("conversion", True), ("metadata", False), ("metadata", False)]


def test_warc_files_are_read_as_they_were_written(spark, workdir):
    long = b"<p>" + b"\r\n\r\nWARC/1.1\r\n" * 200_000
    records = [response(b"<p>one"), response(long), response(b""), response(b"<p>two")]
    folder = f"{workdir}/in [1] a%20b"
    write_warc_files(spark.createDataFrame([(r,) for r in records], "record binary").repartition(3), f"{workdir}/out")
    escaped = folder.replace("[", "\\[").replace("]", "\\]")
    os.makedirs(f"{folder}/deep")
    damaged = b"WARC/1.1\r\nno length\r\n\r\nlost\r\n\r\n"  # damaged on purpose
    with open(f"{folder}/deep/plain.warc", "wb") as f:
        f.write(b"\r\n" + records[0] + damaged + records[3])
    with open(f"{folder}/cut.warc.gz", "wb") as f:
        f.write(gzip.compress(records[0]) + gzip.compress(records[3])[:-20])
    for name in ("empty.warc", "other.txt"):
        open(f"{folder}/{name}", "wb").close()

    def read(path):
        return sorted((r["file"].rsplit("/", 1)[-1], bytes(r["record"]).rstrip()) for r in read_warc_files(spark, path).collect())

    assert sorted(record for _, record in read(f"{workdir}/out")) == sorted(r.rstrip() for r in records)
    assert read(escaped) == sorted([("plain.warc", r.rstrip()) for r in (records[0], damaged, records[3])] + [("cut.warc.gz", records[0].rstrip()), ("cut.warc.gz", b"")])
    problems = [r["problem"] for r in derive_records(read_warc_files(spark, escaped)).collect()]
    assert len(problems) == 8 and sum(p is not None for p in problems) == 2
