"""Near-duplicates by SimHash: pigeonhole blocks, exact bit distances and linked groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.components import connected_groups
from retailflow.llm.storage import keep_one_each, stored
from retailflow.llm.words import word_blocks

#: Blocks beside the distance into which the free bits are split. With distance 3 there are 6
#: blocks, and close fingerprints agree in some 3 of them (32 bits at first).
SPARE_BLOCKS = 3
#: Bits that may stay free at last: so few fingerprints agree in all others that they are compared.
LAST_BITS = 10
#: Different fingerprints with equal blocks that are compared at once; if there are more, their free
#: bits are split again.
BLOCK_ROWS = 1 << LAST_BITS

_HASH_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 without words.

    A-Z count as lower case. A bit is 1 if over half of the shingles' XXH64 values have it; a text
    with fewer words than a shingle is one shingle.
    """
    counts, total, held = np.zeros((8, 256), np.int64), 0, []
    blocks = word_blocks((text or b"").lower())
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        words = held + block
        if following is None and total == 0 and 0 < len(words) < shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[k] += np.bincount(column, minlength=256)
        total, held, block = total + len(hashes), words[-(shingle - 1):] if shingle > 1 else [], following
    return int(np.packbits((2 * (counts @ _BITS) > total).reshape(-1), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (the 64 bits as a signed number) of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       text.cast("binary").alias("text")) \
        .mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _splits(free: int, distance: int) -> list[int]:
    """Split the free bits into blocks; what stays free for each choice of blocks that agree.

    Fingerprints that differ in at most ``distance`` of the free bits agree in at least
    ``SPARE_BLOCKS`` of distance + SPARE_BLOCKS blocks.
    """
    places = np.array([k for k in range(64) if free >> k & 1])
    blocks = [sum(1 << k for k in block.tolist()) for block in np.array_split(places, distance + SPARE_BLOCKS)]
    return [sum(rest) for rest in combinations(blocks, distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _connect(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Verified links that connect what lies within ``distance`` bits, one for each fingerprint at
    most."""
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            frontier.extend(found := rest[near])
            rest = rest[~near]
            yield from ((int(one), int(x)) for x in found)


def _link_blocks(rows: DataFrame, distance: int) -> DataFrame:
    """Links within each block; a block has at most ``BLOCK_ROWS`` rows."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([c.to_numpy() for c in batch.columns], axis=1)
                held = np.concatenate([held, new])
            ends = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            groups = np.split(held[:, 2], ends)
            if batch is not None:
                held, groups = held[ends[-1] if len(ends) else 0:], groups[:-1]
            found = [link for g in groups for link in _connect(g, distance)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))],
                                             ["a", "b"])

    return rows.repartition("free", "block").sortWithinPartitions("free", "block") \
        .select("free", "block", "fingerprint").mapInArrow(links, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def find_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links a, b between different values of ``prints``.fingerprint, enough to connect all that
    differ in at most ``distance`` bits.

    The 64 bits are split into blocks so that close fingerprints agree in some choice of them, and
    fingerprints are joined on each choice. Where more than ``BLOCK_ROWS`` agree, the bits outside
    the choice are split again by the same rule, until at most ``LAST_BITS`` are free. So a large
    group of similar texts is compared in many small pieces, and no close pair is missed. Within a
    piece distances are verified, and only links that connect something new are returned.
    """
    spark = prints.sparkSession
    rows, masks, links = prints.select("fingerprint", F.lit(-1).cast("long").alias("free")).distinct(), {-1}, None
    while masks:
        choices = [(m, _signed(x)) for m in masks for x in _splits(m & (1 << 64) - 1, distance)]
        rows = rows.join(F.broadcast(spark.createDataFrame(choices, "free long, rest long")), "free") \
            .select(F.col("rest").alias("free"), F.col("fingerprint").bitwiseAND(F.bitwise_not("rest")).alias("block"),
                    "fingerprint").distinct()
        shared = rows.groupBy("free", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = stored(rows.join(shared, ["free", "block"]), "fingerprint-blocks")
        found = _link_blocks(rows.where(F.col("n") <= BLOCK_ROWS), distance)
        links = found if links is None else links.unionByName(found)
        rows = rows.where(F.col("n") > BLOCK_ROWS)
        masks = {r["free"] for r in rows.select("free").distinct().collect()}
    return links.distinct()


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, text_hash, fingerprint and root (of the group of linked fingerprints)."""
    prints = stored(add_fingerprints(docs, shingle), "fingerprints")
    # The smaller side of each join is stored first, so that Spark can divide a group that many texts share.
    groups = stored(connected_groups(find_links(prints, distance)).withColumnRenamed("node", "fingerprint"), "fingerprint-groups")
    return prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """For each document its fingerprint and its group of near-duplicates.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and links connect
    groups. Returns for each row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id of the group. Texts without words, null ones included, have fingerprint 0
    and are linked like others. Rows without doc_id belong to groups but don't name them, so a
    group without any doc_id has a null component_id.
    """
    rows = stored(_grouped(docs, shingle, distance), "near-copies")
    names = stored(rows.groupBy("root").agg(F.min("doc_id").alias("component_id")), "group-names")
    return rows.join(names, "root") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest doc_id."""
    rows = stored(_grouped(docs, shingle, distance), "near-copies")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
                                     .alias("first")).select("root", "first.doc_id", "first.text_hash")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("root", "doc_id", "text_hash")]
    kept = rows.alias("r").join(first.alias("f"), same, "left_semi")
    return keep_one_each(docs, {"doc_id": F.col("doc_id").cast("long"),
                                "text_hash": F.xxhash64(F.col("text").cast("string"))}, kept)
