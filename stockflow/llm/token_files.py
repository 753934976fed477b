"""Token ids of a corpus in seekable files, one document after another.

A file is a row of independent zstandard frames, then two skippable frames: the
documents' index, and a seek table in the public seekable format (compressed and
plain size and the low half of an XXH64 checksum for each frame). A reader opens
the file's end, finds the frames that hold the wanted documents and decompresses
only those; ordinary zstandard tools can decompress the whole file.

Each Spark task writes one file, under a name of its own attempt. A manifest table
lists the files of the attempts that Spark committed, so a repeated or speculative
task never adds documents twice; files outside the manifest are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.tokens import encoder

#: Plain bytes after which a frame is closed; a longer document has a frame of its own.
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEK_TABLE, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: One document in the index: its id and whether it has one, frame, first id within the frame, number of ids.
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("first", "<u4"), ("count", "<u4")])
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"


class _Writer:
    """Appends documents to one file."""

    def __init__(self, out, level: int):
        self.out, self.packer = out, zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.index: list[tuple[int, int, int, int, int]] = []
        self.waiting: list[bytes] = []
        self.ids = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if self.ids and (self.ids + len(ids)) * 4 > FRAME_BYTES:
            self.close_frame()
        self.index.append((doc_id or 0, doc_id is not None, len(self.frames), self.ids, len(ids)))
        self.waiting.append(ids.astype("<u4").tobytes())
        self.ids += len(ids)
        self.total += len(ids)

    def _frame(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close_frame(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
            self.waiting, self.ids = [], 0

    def finish(self) -> None:
        self.close_frame()
        index = self.packer.compress(np.array(self.index, INDEX).tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.frames.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0x80, SEEK_FOOTER)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, level: int = 3) -> DataFrame:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write files below ``path``.

    Documents stand in ascending ``doc_id`` order, null ids first, equal ids by
    text; a null text is empty. ``path`` must be in a store that pyarrow opens from
    every executor. Returns the manifest, with a row for each file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{path}/data")
        store.create_dir(folder, recursive=True)
        name, writer, first = f"{uuid.uuid4().hex}.zst", None, None
        for batch in batches:
            ids_of = batch.column(0).to_pylist()
            for row, ids, offsets in encoder(tokenizer, end_id).encode(batch.column(1)):
                if writer is None:
                    out, first = store.open_output_stream(f"{folder}/{name}", compression=None), ids_of[0]
                    writer = _Writer(out, level)
                for k in range(len(offsets) - 1):
                    writer.add(ids_of[row + k], ids[offsets[k]:offsets[k + 1]])
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([first], pa.int64()), pa.array([len(writer.index)], pa.int64()),
                 pa.array([writer.total], pa.int64())], ["file", "first_id", "n_docs", "n_tokens"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_file(store: fs.FileSystem, path: str, wanted: set[int] | None = None) -> Iterator[tuple[np.void, int, bytes]]:
    """Index entry, place in the file and id bytes of each document, or of the ``wanted`` ids.

    Only frames that hold such documents are read; one whose checksum differs raises an error.
    """
    with store.open_input_file(path) as f:
        size = f.size()
        n_frames, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(f.read_at(12 * n_frames, size - 9 - 12 * n_frames), "<u4").reshape(-1, 3)
        starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        unpack = zstandard.ZstdDecompressor().decompress
        index = np.frombuffer(unpack(f.read_at(int(table[-1, 0]) - 8, int(starts[-2]) + 8)), INDEX)
        chosen = np.arange(len(index))
        if wanted is not None:
            chosen = chosen[np.isin(index["doc_id"], list(wanted)) & (index["has_id"] == 1)]
        before = np.concatenate([[0], np.cumsum(index["count"], dtype=np.int64)])
        current, plain = -1, b""
        for k in chosen.tolist():
            entry = index[k]
            if entry["frame"] != current:
                current = int(entry["frame"])
                plain = unpack(f.read_at(int(table[current, 0]), int(starts[current])))
                if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table[current, 2]:
                    raise ValueError(f"frame {current} of {path} is damaged")
            at = 4 * int(entry["first"])
            yield entry, int(before[k]), plain[at:at + 4 * int(entry["count"])]


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files below ``path``, all or those in ``doc_ids``.

    ``start`` counts the ids of all documents before, ``ids`` holds the document's
    ids as little-endian unsigned 32-bit integers. The manifest has a row for each
    file, so numbering the files is one small sort.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in (tuple(row.values()) for batch in batches for row in batch.to_pylist()):
            store, folder = fs.FileSystem.from_uri(f"{path}/data")
            rows, size = [], 0
            for entry, before, ids in read_file(store, f"{folder}/{name}", wanted):
                rows.append((int(entry["doc_id"]) if entry["has_id"] else None, start + before, len(ids) // 4, ids))
                size += len(ids)
                if size > 8 * FRAME_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return files.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, before, count, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(before, pa.int64()),
         pa.array(count, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "n_tokens", "ids"])
