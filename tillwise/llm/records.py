"""Token ids in files of length-delimited records, with an index of offsets.

A record is framed as: payload length (unsigned 64-bit), masked checksum of these
eight bytes, payload, masked checksum of the payload; checksums are unsigned
32-bit and all numbers little-endian. The payload has a byte of flags, the
document's id (signed 64-bit) and the token ids, 16 bits wide where the vocabulary
allows. The index, a Parquet table beside the files, gives each record's file,
offset and length, so that a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text import keyed_text, slices
from tillwise.llm.tokens import encoder

HEAD, HEAD_BYTES = "<QI", 12
KEY, KEY_BYTES = "<Bq", 9
WIDE, NO_ID = 1, 2
INDEX = "shard long, file string, record long, doc_id long, offset long, bytes long, n_tokens long"
READ = "shard long, record long, doc_id long, start long, ids binary"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = len(payload).to_bytes(8, "little")
    return b"".join((size, masked(size).to_bytes(4, "little"), payload, masked(payload).to_bytes(4, "little")))


def next_payload(stream) -> bytes | None:
    """The next record's payload, checked; None at the end of the file."""
    head = stream.read(HEAD_BYTES)
    if not head:
        return None
    if len(head) < HEAD_BYTES or masked(head[:8]) != struct.unpack(HEAD, head)[1]:
        raise ValueError("damaged record length")
    payload = stream.read(struct.unpack(HEAD, head)[0])
    if masked(payload).to_bytes(4, "little") != stream.read(4):
        raise ValueError("damaged record")
    return payload


def write_records(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write record files and their index to a new folder, in ascending id order.

    ``path`` has to be a folder that all executors share, in a file system that
    pyarrow can open. A task writes a file with a name of its own each time it is
    tried; the index names only those of tasks that ended well. A null or empty
    text has the end id alone, null ids come first, and rows that share an id stay
    together in no fixed order.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(vocabulary).encode, TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(path)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.records"
        out, at, record = None, 0, 0
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(encode(text) + end, dtype="<u4")
                wide = WIDE if ids.max() > 0xFFFF else 0
                key = struct.pack(KEY, wide | (NO_ID if doc_id is None else 0), doc_id or 0)
                framed = frame(key + ids.astype("<u4" if wide else "<u2").tobytes())
                if out is None:
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}")
                out.write(framed)
                rows.append((shard, name, record, doc_id, at, len(framed), len(ids)))
                at, record = at + len(framed), record + 1
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                  names=[f.split()[0] for f in INDEX.split(", ")])
        if out is not None:
            out.close()

    ordered = keyed_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder, read file by file; start counts the ids before a record in its shard."""
    files = spark.read.schema(INDEX).parquet(f"{path}/index").select("shard", "file").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for shard, name in zip(*(batch.column(c).to_pylist() for c in ("shard", "file"))):
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{name}", buffer_size=1 << 20) as stream:
                    record = start = 0
                    while (payload := next_payload(stream)) is not None:
                        flags, doc_id = struct.unpack_from(KEY, payload)
                        ids = np.frombuffer(payload, "<u4" if flags & WIDE else "<u2", offset=KEY_BYTES).astype("<u4")
                        rows.append((shard, record, None if flags & NO_ID else doc_id, start, ids.tobytes()))
                        record, start, held = record + 1, start + len(ids), held + ids.nbytes
                        if held > 8 << 20:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    # With a number of its own, each file keeps a task, however small the list of them is.
    return files.repartition(max(1, files.count())).mapInArrow(run, READ)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.int64()] * 4, pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                           names=["shard", "record", "doc_id", "start", "ids"])


def starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each shard (shard, before), from the index; one row per file."""
    sums = spark.read.schema(INDEX).parquet(f"{path}/index").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
