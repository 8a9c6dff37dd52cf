"""Derived WARC records: metadata and plain text for every response of a crawl.

Each HTTP response record yields a ``metadata`` record, with the response's HTTP headers, digests and
title, and a ``conversion`` record with the page's text. Both name the response in
``WARC-Refers-To``, keep its target and date, and have digests of their own. Their record ids are
computed from the response's, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.page_blocks import visible_text
from tablewright.storage import stored

RECORDS = """record_id string, warc_type string, refers_to string, target_uri string, date string,
    source_payload_digest string, block_digest string, content string, record binary, problem string"""
NAMES = [line.split()[0] for line in RECORDS.split(",")]
TYPES = [pa.binary() if name == "record" else pa.string() for name in NAMES]
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
HEXADECIMAL = re.compile(rb"[0-9A-Fa-f]+")
LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)\s*$", re.I | re.M)
#: How Spark begins the paths of local files.
LOCAL = re.compile(r"^file:/+")
#: Records are handed on after this many bytes.
READ_BYTES = 16 << 20


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def header_fields(head: bytes) -> list[tuple[str, str]]:
    """``Name: value`` lines in their order; a line that begins with white space goes on."""
    fields: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def warc_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, by lower-case name, and its block. Raises ``ValueError`` if it is damaged."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, head = head.partition(b"\r\n")
    fields = {name.lower(): value for name, value in header_fields(head)}
    length = fields.get("content-length", "")
    if not found or not version.startswith(b"WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record")
    if int(length) > len(rest):
        raise ValueError("the record is cut short")
    return fields, rest[: int(length)]


def unchunked(body: bytes) -> bytes:
    """The content of a body in HTTP's chunked coding, as far as it goes. Raises ``ValueError`` if a size is damaged."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        digits = body[at:end].split(b";")[0].strip()
        if not HEXADECIMAL.fullmatch(digits):
            raise ValueError("the size of a chunk is damaged")
        size = int(digits, 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def decoded(body: bytes, codings: str) -> bytes:
    """A body without its content codings. Raises ``ValueError`` if one is unknown or the data are damaged."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        try:
            if coding in ("gzip", "x-gzip"):
                body = gzip.decompress(body)
            elif coding == "deflate":
                try:
                    body = zlib.decompress(body)
                except zlib.error:  # many servers leave out the zlib header
                    body = zlib.decompress(body, -zlib.MAX_WBITS)
            elif coding == "zstd":
                with zstandard.ZstdDecompressor().stream_reader(body, read_across_frames=True) as stream:
                    body = stream.read()
            elif coding == "br":
                body = pa.CompressedInputStream(pa.BufferReader(body), "brotli").read()
            elif coding not in ("", "identity"):
                raise ValueError("unknown coding")
        except (ValueError, OSError, EOFError, zlib.error, zstandard.ZstdError) as error:
            raise ValueError(f"the body can't be decoded from {coding}: {error}") from error
    return body


def derived_records(record: bytes) -> list[tuple]:
    """Rows of ``RECORDS`` for one record. Records other than HTTP responses have none."""
    fields, block = split_record(record)
    if fields.get("warc-type") != "response" or not fields.get("content-type", "application/http").startswith("application/http"):
        return []
    source, uri, date = fields["warc-record-id"], fields.get("warc-target-uri", ""), fields.get("warc-date", "")
    head, _, payload = block.partition(b"\r\n\r\n")
    status, _, head = head.partition(b"\r\n")
    http = header_fields(head)
    by_name = {name.lower(): value for name, value in http}
    problem = None
    try:
        body = unchunked(payload) if by_name.get("transfer-encoding", "").lower() == "chunked" else payload
        body = decoded(body, by_name.get("content-encoding", ""))
    except ValueError as error:
        body, problem = b"", str(error)
    kind = by_name.get("content-type", "text/html")
    charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("ascii", "replace"))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    payload_digest = fields.get("warc-payload-digest") or digest(payload)
    title = TITLE.search(text)
    about = [
        ("source-status", status.decode("utf-8", "replace")), ("source-payload-digest", payload_digest),
        ("source-block-digest", fields.get("warc-block-digest") or digest(block)), ("title", " ".join(title[1].split()) if title else ""),
        *((f"http-header-{name.lower()}", value) for name, value in http),
    ]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in about)
    plain = visible_text(text) if "html" in kind else text if kind.startswith("text/") else ""
    rows = []
    for warc_type, media, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", plain)):
        if problem and warc_type == "conversion":
            continue
        block = content.encode("utf-8", "replace")
        record_id, block_digest = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + source)}>", digest(block)
        own = [
            ("WARC-Type", warc_type), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source), ("WARC-Target-URI", uri),
            ("WARC-Date", date), ("WARC-Block-Digest", block_digest), ("Content-Type", media),
        ]
        rows.append((record_id, warc_type, source, uri, date, payload_digest, block_digest, content, warc_record(own, block), problem))
    return rows


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in ``records(record)``, one WARC record a row.

    Returns the columns of ``RECORDS``; ``record`` is the whole new record. Rows that hold no
    response give nothing. A null or damaged record gives one row with only ``problem`` set. A
    response whose body can't be decoded has its metadata record, with ``problem`` set, and no other.
    Rows that repeat give the same records again, and other columns are ignored.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows: list[tuple] = []
                for record in batch["record"].slice(at, 500).to_pylist():
                    try:
                        rows += derived_records(record or b"")
                    except (ValueError, KeyError, OSError, EOFError) as error:
                        rows.append((*[None] * (len(NAMES) - 1), f"{type(error).__name__}: {error}"))
                columns = zip(*rows, strict=True) if rows else [[]] * len(NAMES)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)], NAMES)

    return records.select("record").mapInArrow(derive, RECORDS)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a WARC file, each as its header and block.

    What stands between a damaged header and the next record comes as a record of its own.
    """
    record, damaged = bytearray(), False
    while line := stream.readline():
        if damaged and line.startswith(b"WARC/"):
            yield bytes(record)
            record, damaged = bytearray(), False
        if record or line.strip():
            record += line
        if record and not damaged and not line.strip():
            length = LENGTH.search(record) if record.startswith(b"WARC/") else None
            if length:
                yield bytes(record) + stream.read(int(length[1]))
                record = bytearray()
            damaged = not length
    if record:
        yield bytes(record)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``record`` (binary) and ``file`` of every WARC record in a folder's ``.warc`` and ``.warc.gz`` files.

    Each file is read as a stream by one task. Damaged records are kept for ``derive_records`` to
    report. Where a file's compression is damaged its reading ends, with a last record that is empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["path"].to_pylist():
                filesystem, path = FileSystem.from_uri(LOCAL.sub("/", file))
                with filesystem.open_input_file(path) as raw:
                    stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                    records, size = [], 0
                    found = split_records(stream)
                    while True:
                        try:
                            record = next(found, None)
                        except (OSError, EOFError, zlib.error):
                            record = b""
                        if record is not None:
                            records.append(record)
                            size += len(record)
                        if records and (record is None or size >= READ_BYTES):
                            yield pa.record_batch({"record": pa.array(records, pa.binary()), "file": [file] * len(records)})
                            records, size = [], 0
                        if record is None:
                            break

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").option("recursiveFileLookup", "true").load(folder)
    return files.select("path").mapInArrow(read, "record binary, file string")


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records(record)`` as ``.warc.gz`` files, one a task and one gzip member a record.

    Returns ``file, n_records``. Files get new names, so one that a lost task left is not listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, count, stream = f"{folder}/{uuid.uuid4()}.warc.gz", 0, None
        for batch in batches:
            for record in batch["record"].drop_null():
                if stream is None:
                    filesystem, path = FileSystem.from_uri(file)
                    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    stream = filesystem.open_output_stream(path, compression=None)
                stream.write(gzip.compress(record.as_py(), mtime=0))
                count += 1
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pylist([{"file": file, "n_records": count}])

    return stored(records.select("record").mapInArrow(write, "file string, n_records long"))
