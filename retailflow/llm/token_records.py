"""Token ids as length-delimited binary records, with a separate index of their positions.

A record is framed as follows (little-endian), the framing that common record readers expect:

    length of the data     uint64
    masked CRC-32C of the length's bytes   uint32
    data
    masked CRC-32C of the data   uint32

The data are one byte (1 if the document has an id), the document id as int64, one byte with the
width of a token id (2 or 4), and the token ids as unsigned integers of that width.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.crc32c import masked_crc32c
from retailflow.llm.token_ids import encoder_of, share_tokenizer

#: A record file is closed once it has so many bytes.
FILE_BYTES = 64 << 20
#: Documents that are framed or read together, and the bytes after which fewer are.
BATCH_ROWS, BATCH_BYTES = 512, 8 << 20

_HEAD = "<BqB"
_INDEX = "doc_id long, part int, file string, position long, record_bytes long, part_start long, n_tokens long"


class BrokenRecord(ValueError):
    """A record whose length or checksum doesn't match its bytes."""


def _frames(payloads: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    marks = zip(masked_crc32c(lengths).tolist(), masked_crc32c(payloads).tolist())
    return [b"".join((n, struct.pack("<I", a), p, struct.pack("<I", b)))
            for n, p, (a, b) in zip(lengths, payloads, marks)]


def _payloads(frames: list[bytes]) -> list[bytes]:
    payloads = [f[12:-4] for f in frames]
    for f, p in zip(frames, payloads):
        if len(f) < 26 or struct.unpack_from("<Q", f)[0] != len(p):
            raise BrokenRecord("a record's length doesn't match the index")
    if not np.array_equal(masked_crc32c([f[:8] for f in frames]), _uint32([f[8:12] for f in frames])) \
            or not np.array_equal(masked_crc32c(payloads), _uint32([f[-4:] for f in frames])):
        raise BrokenRecord("a record's checksum doesn't match its bytes")
    return payloads


def _uint32(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), "<u4")


def _slices(sizes: list[int]) -> Iterator[slice]:
    """Runs of rows that are handled together."""
    start = held = 0
    for k, size in enumerate(sizes):
        held += size
        if k + 1 - start >= BATCH_ROWS or held >= BATCH_BYTES:
            yield slice(start, k + 1)
            start, held = k + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write each document's token ids and ``end_id`` to record files in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns don't matter. A null text is empty, so its
    record holds only ``end_id``; rows that repeat are written as often as they occur; a row
    without doc_id comes first. Without rows there are no record files and the index is empty.

    Files lie below ``folder``/records and the index in ``folder``/index, which is returned:
    doc_id, file, position (of the record's first byte), record_bytes, start (ids of all documents
    before this one) and n_tokens. Only indexed files count: a task that is repeated after a
    failure writes new files, and those of the failed attempt are not in the index.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_file)
    records = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        store, base = fs.FileSystem.from_uri(records)
        store.create_dir(base, recursive=True)
        part, out, name, position, start = TaskContext.get().partitionId(), None, "", 0, 0
        try:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                for rows in _slices(pc.binary_length(texts).fill_null(0).to_pylist()):
                    found = [np.frombuffer(encoder.encode(t) + end, "<u4")
                             for t in texts[rows.start:rows.stop].to_pylist()]
                    frames = _frames([struct.pack(_HEAD, d is not None, d or 0, width) + x.astype(f"<u{width}").tobytes()
                                      for d, x in zip(ids[rows], found)])
                    lines = []
                    for d, x, frame in zip(ids[rows], found, frames):
                        if out is None or position >= FILE_BYTES:
                            if out is not None:
                                out.close()
                            name, position = f"part-{part:06d}-{uuid.uuid4().hex}.records", 0
                            out = store.open_output_stream(f"{base}/{name}")
                        out.write(frame)
                        lines.append((d, part, name, position, len(frame), start, len(x)))
                        position, start = position + len(frame), start + len(x)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.string() if k == 2 else pa.int32() if k == 1 else pa.int64())
                         for k, c in enumerate(zip(*lines))],
                        ["doc_id", "part", "file", "position", "record_bytes", "part_start", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(_INDEX).parquet(f"{folder}/parts")
    # One row for each task that wrote.
    before = parts.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    parts.join(before, "part") \
        .select("doc_id", F.concat(F.lit(f"{records}/"), "file").alias("file"), "position", "record_bytes",
                (F.col("before") + F.col("part_start")).alias("start"), "n_tokens") \
        .write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index that ``write_token_records`` wrote to ``folder``."""
    return spark.read.schema("doc_id long, file string, position long, record_bytes long, start long, "
                             "n_tokens long").parquet(f"{folder}/index")


def read_token_records(index: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the records that the rows of ``index`` point to, in any order or selection.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as unsigned 32-bit integers), and
    with ``with_ids`` the ids themselves. A record that doesn't match its length or its checksums
    raises BrokenRecord.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.list_(pa.int64()))] * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for part in _slices([r[2] for r in rows]):
                frames = []
                for file, position, size, _ in rows[part]:
                    if file != name:
                        if source is not None:
                            source.close()
                        store, path = fs.FileSystem.from_uri(file)
                        name, source = file, store.open_input_file(path)
                    source.seek(position)
                    frames.append(source.read(size))
                out = []
                for row, data in zip(rows[part], _payloads(frames)):
                    known, doc_id, width = struct.unpack_from(_HEAD, data)
                    ids = np.frombuffer(data, f"<u{width}", offset=struct.calcsize(_HEAD)).astype("<u4")
                    out.append((doc_id if known else None, row[3], len(ids), zlib.crc32(ids))
                               + (ids.astype(np.int64),) * with_ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*out), fields)],
                                                 [n for n, _ in fields])
        if source is not None:
            source.close()

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return index.select("file", "position", "record_bytes", "start").mapInArrow(read, schema)
