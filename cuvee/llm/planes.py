"""A file format for token ids: blocks of ids split into byte planes.

A block of ids is transposed, so that all lowest bytes lie together, then all
second bytes, and so on; each plane is compressed with zstandard on its own. A
file ends with two Arrow tables, an index of its chunks and one of its documents,
so a reader can fetch any document alone.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.encoding import encoder
from cuvee.llm.tables import stored
from cuvee.session import scratch_path

MAGIC = b"PLANES01"
BLOCK = 1 << 16
PLANES = 4
FILES = "path string, first long, n_docs long, n_ids long"
RECORDS = "doc_id long, start long, ids binary"
# Names of file systems in Spark that Arrow calls otherwise.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    """A path as Spark writes it, as a URI that Arrow knows."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    scheme, colon, rest = path.partition("://")
    return SCHEMES.get(scheme, scheme) + colon + rest


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that holds a path, and the path in it."""
    return pa.fs.FileSystem.from_uri(arrow_uri(path))


def packed_table(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


class Writer:
    """Writes documents one after another into one file."""

    def __init__(self, out):
        self.out, self.at, self.waiting, self.pending = out, 0, [], 0
        self.chunks: list[tuple] = []
        self.docs: list[tuple] = []
        self.count = 0
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.write(MAGIC)

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, doc: int | None, ids: bytes) -> None:
        self.docs.append((doc, self.count, len(ids) // 4))
        self.count += len(ids) // 4
        self.waiting.append(ids)
        self.pending += len(ids)
        if self.pending >= 4 * BLOCK:
            data = b"".join(self.waiting)
            whole = len(data) // (4 * BLOCK) * 4 * BLOCK
            for i in range(0, whole, 4 * BLOCK):
                self.chunk(data[i:i + 4 * BLOCK])
            self.waiting, self.pending = [data[whole:]], len(data) - whole

    def chunk(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, dtype=np.uint8).reshape(-1, PLANES).T
        begin, sizes = self.at, []
        for plane in planes:
            data = self.compress(plane.tobytes())
            sizes.append(len(data))
            self.write(data)
        self.chunks.append((begin, len(ids) // 4, sizes))

    def close(self) -> None:
        if self.pending:
            self.chunk(b"".join(self.waiting))
        begin, ids, sizes = zip(*self.chunks) if self.chunks else ((), (), ())
        doc, start, length = zip(*self.docs) if self.docs else ((), (), ())
        indexes = [packed_table(pa.table({"begin": pa.array(begin, pa.int64()), "ids": pa.array(ids, pa.int64()),
                                          "sizes": pa.array(sizes, pa.list_(pa.int64()))})),
                   packed_table(pa.table({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                                          "length": pa.array(length, pa.int64())}))]
        for index in indexes:
            self.write(index)
        self.write(struct.pack("<QQ", *map(len, indexes)) + MAGIC)


def read_file(source) -> Iterator[tuple[int | None, int, bytes]]:
    """The documents of one open file: id, place of its first id in the file, ids."""
    size = source.size()
    source.seek(size - 24)
    tail = source.read(24)
    if tail[16:] != MAGIC:
        raise ValueError("not a complete token file")
    lengths = struct.unpack("<QQ", tail[:16])
    source.seek(size - 24 - sum(lengths))
    chunks, docs = (pa.ipc.open_stream(source.read(n)).read_all() for n in lengths)
    expand = zstandard.ZstdDecompressor().decompress

    def blocks() -> Iterator[bytes]:
        for begin, ids, sizes in zip(*(chunks[c].to_pylist() for c in ("begin", "ids", "sizes"))):
            source.seek(begin)
            planes = [np.frombuffer(expand(source.read(n), max_output_size=ids), dtype=np.uint8) for n in sizes]
            yield np.stack(planes, axis=1).tobytes()

    following, block, at = blocks(), b"", 0
    for doc, start, length in zip(*(docs[c].to_pylist() for c in ("doc_id", "start", "length"))):
        parts, missing = [], 4 * length
        while missing:
            if at == len(block):
                block, at = next(following), 0
            parts.append(block[at:at + missing])
            missing -= len(parts[-1])
            at += len(parts[-1])
        yield doc, start, b"".join(parts)


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode all documents and write their ids in ascending order of ``doc_id``.

    Each task writes one range of ids to a file of its own name, so a repeated
    task leaves an unused file and never a damaged one. Returns the table of the
    files in use: path, first document, n_docs, n_ids and start, the ids in all
    files before. A null text has only the end id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        task = TaskContext.get()
        path = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}"
        system, name = file_system(path)
        writer = None
        with encoder(tokenizer, spaced=False) as words:
            for doc, ids in ((doc, ids) for batch in batches for doc, ids in zip(batch[0].to_pylist(), words.encode(batch[1]))):
                if writer is None:
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = Writer(system.open_output_stream(name))
                writer.add(doc, ids + end)
        if writer:
            writer.close()
            writer.out.close()
            first = writer.docs[0][0]
            yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "n_docs": len(writer.docs),
                                               "n_ids": writer.count}], schema=pa.schema([
                ("path", pa.string()), ("first", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = stored(docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(write, FILES), "token-files")
    # One row per file: the running total needs a single small task.
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it) and ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    rows, size = [], 0
                    for doc, start, ids in read_file(source):
                        rows.append((doc, before + start, ids))
                        size += len(ids)
                        if size > 4 << 20:
                            yield records(rows)
                            rows, size = [], 0
                    yield records(rows)

    return files.select("path", "start").repartition(files.count() or 1, "path").mapInArrow(read, RECORDS)


def records(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "ids"])


def round_trip(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to ``folder`` and read them back."""
    return read_ids(write_ids(docs, tokenizer, folder or scratch_path(docs.sparkSession, "token-ids"), end_id))
