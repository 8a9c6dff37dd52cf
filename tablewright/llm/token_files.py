"""Token-id files in which every document can be read alone.

A file is a run of independent zstandard frames, one for each document, and a trailing seek
table: a skippable frame that lists each frame's compressed size, its decompressed size and
the low 32 bits of the xxHash-64 of its content (the public "seekable" layout, so ordinary
zstandard tools read the files too). A frame holds ids as little-endian unsigned 32-bit
integers. Readers fetch the table from the end of the file and then only the frames asked for.

Beside the files, ``index`` holds a Parquet table with one row per document, which is all that a
reader needs to find it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.encoding import text_encoder
from tablewright.llm.runs import small_batches
from tablewright.storage import shared_folder, stored

SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
#: Bit 7 of the table's descriptor byte: entries carry checksums.
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: A file is closed once it holds this many bytes.
FILE_BYTES = 256 << 20

INDEX = "doc_id long, file string, frame long, n_tokens long, part long, part_start long"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file; ``close`` adds the seek table."""

    def __init__(self, folder: str):
        self.file = f"{folder}/{uuid.uuid4()}.tokens.zst"
        filesystem, path = FileSystem.from_uri(self.file)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.stream = filesystem.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.entries: list[tuple[int, int, int]] = []
        self.n_bytes = 0

    def add(self, content: bytes) -> int:
        frame = self.compressor.compress(content)
        self.stream.write(frame)
        self.entries.append((len(frame), len(content), _checksum(content)))
        self.n_bytes += len(frame)
        return len(self.entries) - 1

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE_FRAME, len(table) + len(footer)))
        self.stream.write(table + footer)
        self.stream.close()


class FrameReader:
    """Random access to one file. A damaged table or frame raises ``ValueError``."""

    def __init__(self, file: str):
        filesystem, path = FileSystem.from_uri(file)
        self.file = file
        self.stream = filesystem.open_input_file(path)
        end = self.stream.size()
        if end < 17:
            raise ValueError(f"{file}: no seek table")
        n, descriptor, magic = struct.unpack("<IBI", self.stream.read_at(9, end - 9))
        start = end - 9 - n * ENTRY.itemsize
        if magic != SEEKABLE or descriptor != WITH_CHECKSUMS or start < 8:
            raise ValueError(f"{file}: no seek table")
        self.entries = np.frombuffer(self.stream.read_at(n * ENTRY.itemsize, start), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> bytes:
        entry = self.entries[frame]
        data = self.stream.read_at(int(entry["compressed"]), int(self.starts[frame]))
        content = self.decompressor.decompress(data, max_output_size=int(entry["size"]))
        if _checksum(content) != entry["checksum"]:
            raise ValueError(f"{self.file}: frame {frame} is damaged")
        return content


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files under ``folder`` in ascending ``doc_id`` order.

    Returns the index: ``doc_id, file, frame, n_tokens, start``, where ``start`` counts the ids
    of all documents before it. A null text has only the end id. Null ``doc_id`` values come
    first, and rows with equal ids keep one fixed order. Other columns are ignored. No rows
    give no files. ``folder`` defaults to a new one in the session's shared folder. The index
    is also kept there as ``index``; a folder that has one already raises an error.

    Each task streams its range of documents into files of its own under new names, so a
    task that runs again leaves an unlisted file and never a damaged one.
    """
    folder = folder or shared_folder(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(vocabulary).encode_all, struct.pack("<I", end_id)
        part, start, writer = TaskContext.get().partitionId(), 0, None
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                writer = writer or FrameWriter(folder)
                ids += end
                rows.append((doc_id, writer.file, writer.add(ids), len(ids) // 4, part, start))
                start += len(ids) // 4
                if writer.n_bytes >= FILE_BYTES:
                    writer.close()
                    writer = None
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
            names = ["doc_id", "file", "frame", "n_tokens", "part", "part_start"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        if writer:
            writer.close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.length("text"))
        .sortWithinPartitions("doc_id", F.length("text"))
    )
    index = stored(ordered.mapInArrow(write, INDEX))
    # One row per task: the running total over tasks gives each task's first position.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    placed = index.join(parts, "part").select(
        "doc_id", "file", "frame", "n_tokens", (F.col("before") + F.col("part_start")).alias("start")
    )
    placed.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(placed.schema).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit) to the index rows of wanted documents.

    Only those documents' frames are fetched and decompressed. Rows are handled in the index's
    own order, so neighbours share an open file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, ids = batch.slice(at, 1000), []
                for file, frame in zip(rows["file"].to_pylist(), rows["frame"].to_pylist(), strict=True):
                    if reader is None or reader.file != file:
                        reader = FrameReader(file)
                    ids.append(reader.read(frame))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids binary")
