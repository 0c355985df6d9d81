"""Pack token ids into sequences of a fixed length by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored
from retailflow.llm.token_ids import encoder_of, forget_words, share_tokenizer

#: Pieces that one task packs together; more would hardly lower the padding.
PIECES_PER_TASK = 100_000
#: Rows that a task hands on together.
BATCH_ROWS = 256

_PIECE = "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Windows with room left, found by remaining capacity.

    The leaves of a segment tree stand for the capacities 0 to ``size``; a node tells whether any
    window below it is open. The tightest window for a piece is the first open leaf from the
    piece's length on.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any_open = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, capacity: int) -> None:
        if capacity <= 0:
            return
        self.windows[capacity].append(window)
        node = self.leaves + capacity
        while node and not self.any_open[node]:
            self.any_open[node] = 1
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity that holds ``length``, and that
        capacity."""
        node, tree = self.leaves + length, self.any_open
        if not tree[node]:
            while node > 1 and (node % 2 or not tree[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            tree[node] = 0
            while node > 1 and not (tree[node] or tree[node ^ 1]):
                node //= 2
                tree[node] = 0
        return window, capacity


class BestFit:
    """Places pieces, given in decreasing order of length, into windows of ``size``."""

    def __init__(self, size: int):
        self.size, self.open, self.made = size, OpenWindows(size), 0

    def place(self, length: int) -> tuple[int, int]:
        """The piece's window and its offset there."""
        found = self.open.take_tightest(length)
        if found is None:
            found, self.made = (self.made, self.size), self.made + 1
        window, capacity = found
        self.open.add(window, capacity - length)
        return window, self.size - capacity


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0,
                  with_ids: bool = True) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it into full windows of ``size`` ids and a
    shorter rest: piece (a number of its own), doc_id, start, length, ids_crc32, doc_tokens and, on
    demand, the ids as little-endian unsigned 32-bit integers."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(shared), np.array([end_id], "<u4").tobytes()
        names = ["piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
        types, piece_id = [pa.int64()] * 6 + [pa.binary()], count(TaskContext.get().partitionId() << 40)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                rows, out = whole.slice(first, BATCH_ROWS), []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    for at in range(0, len(ids), 4 * size):
                        piece = ids[at:at + 4 * size]
                        out.append((next(piece_id), doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                    piece if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, f"{_PIECE}, ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``size`` ids.

    A document's ids, with ``end_id`` after them, are cut into full windows and a rest. The rests
    are placed by best-fit decreasing: the longest first, each in the open sequence with the least
    room that holds it. Each task packs about 100,000 rests, dealt out evenly whatever their
    source or length, so no task grows with the data and only its last sequences stay open.

    Returns one row for each piece: doc_id, start (ids of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (of the piece in its sequence; pieces leave no
    gap) and, with ``with_ids``, ids (little-endian unsigned 32-bit integers). A null text is
    empty and gives one piece with ``end_id`` alone; repeated rows are packed as often as they
    occur; a null doc_id stays null; an empty table gives no rows. Only doc_id and text are read.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, size, end_id, with_ids), "pieces")
    full = pieces.where(F.col("length") == size) \
        .select("*", (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = pieces.where(F.col("length") < size)
    tasks = max(1, -(-rests.count() // PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        packed, task = BestFit(size), TaskContext.get().partitionId()
        for batch in batches:
            places = [packed.place(n) for n in batch.column("length").to_pylist()]
            ids = [2 * ((task << 33) + window) + 1 for window, _ in places]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.int64()), pa.array([at for _, at in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    # The rows arrive in order, so a task holds its open windows only, never its pieces. Token ids stay
    # behind: only lengths are sorted and packed.
    placed = rests.drop("ids").repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "start") \
        .mapInArrow(pack, f"{_PIECE}, sequence_id long, offset long")
    if not with_ids:
        return full.drop("ids").unionByName(placed).drop("piece")
    places = stored(placed.select("piece", "sequence_id", "offset"), "places")
    return full.unionByName(rests.join(places, "piece")).drop("piece") \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
