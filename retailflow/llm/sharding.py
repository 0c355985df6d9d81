"""Shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

#: A sort key has two parts of 56 bits; each round probes 2**8 boundaries within a range.
PART_BITS, PROBE_BITS = 56, 8
#: Rows and bytes that one task numbers, on average.
TASK_ROWS, TASK_BYTES = 1_000_000, 64 << 20

Splitter = tuple[int, int]


def sort_key(text: Column, doc_id: Column) -> list[Column]:
    """Equal texts lie side by side; among them a hash of the id decides, so that a text with
    very many copies can be split. Ids with equal rows can't."""
    return [F.shiftrightunsigned(F.xxhash64(F.coalesce(text.cast("string"), F.lit(""))), 8).alias("key1"),
            F.shiftrightunsigned(F.xxhash64(doc_id.cast("long")), 8).alias("key2")]


def _leading(bits: int) -> list[Column]:
    """The key's first ``bits`` bits as two numbers."""
    return [F.shiftright("key1", PART_BITS - min(bits, PART_BITS)),
            F.shiftright("key2", PART_BITS - max(bits - PART_BITS, 0))]


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[Splitter]:
    """The keys at which shards 1, 2, ... begin, so that each shard has nearly the same bytes.

    Each splitter starts with the range of all keys. A round counts the exact bytes below 256
    probes within the ranges that are still open, all partitions at once, and narrows each to
    the probes around its target, until a probe lies within ``tolerance`` of a shard's bytes or the
    range has one key. A round sends at most 256 sums for each splitter to the driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    found: dict[int, Splitter] = {}
    # For each open splitter: the leading bits of its range, and the bytes before the range.
    ranges = {k: ((0, 0), 0) for k in range(len(targets))} if total else {}
    bits = 0
    while ranges:
        known = keys.sparkSession.createDataFrame([(*p,) for p in {p for p, _ in ranges.values()}], "a long, b long")
        first, second = _leading(bits)
        bits += PROBE_BITS
        last = _leading(bits)[bits > PART_BITS].bitwiseAND(F.lit((1 << PROBE_BITS) - 1))
        counted = keys.join(F.broadcast(known), (first == F.col("a")) & (second == F.col("b"))) \
            .groupBy("a", "b", last.alias("probe")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        bins: dict[Splitter, list[tuple[int, int, int]]] = {}
        for r in counted.collect():
            bins.setdefault((r["a"], r["b"]), []).append((r["probe"], r["bytes"], r["n"]))
        still = {}
        for k, (prefix, below) in ranges.items():
            for probe, size, rows in sorted(bins[prefix]):
                if below + size >= targets[k]:
                    break
                below += size
            before, after = targets[k] - below, below + size - targets[k]
            if bits > PART_BITS:
                at = (prefix[0], prefix[1] << PROBE_BITS | probe)
            else:
                at = (prefix[0] << PROBE_BITS | probe, prefix[1])
            if min(before, after) <= tolerance * total / shards or rows == 1 or bits == 2 * PART_BITS:
                free = 2 * PART_BITS - bits
                whole = (at[0] << PART_BITS) + (at[1] << free) if bits > PART_BITS else at[0] << free
                found[k] = divmod(whole + ((after < before) << free), 1 << PART_BITS)
            else:
                still[k] = (at, below)
        ranges = still
    return [found[k] for k in sorted(found)]


def shard_of(splitters: list[Splitter]) -> Column:
    """The shard of a row with the columns key1 and key2."""
    above = [(F.col("key1") > a) | ((F.col("key1") == a) & (F.col("key2") >= b)) for a, b in splitters]
    return sum((x.cast("int") for x in above), F.lit(0))


def _sized(text: Column) -> list[Column]:
    """A document's size, and the checksum of its text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [(F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")]


def _place(rows: DataFrame, keys: DataFrame, shards: int, tolerance: float) -> DataFrame:
    """``rows`` (key1, key2, doc_id, ...) with shard and slot. ``keys`` has the stored keys and sizes of the same rows."""
    n_rows, size = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // TASK_ROWS, size // TASK_BYTES)
    splitters = find_splitters(keys, shards, tolerance)

    # A shard is numbered in parts, so that its length doesn't depend on what one task can sort.
    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", shard_of(splitters)).withColumn("part", F.pmod("key2", F.lit(-(-tasks // shards))))

    within, across = Window.partitionBy("shard", "part"), Window.partitionBy("shard").orderBy("part")
    before = dealt(keys).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "part", (F.sum("n").over(across) - F.col("n")).alias("before"))
    return dealt(rows).withColumn("place", F.row_number().over(within.orderBy("key1", "key2", "doc_id"))) \
        .join(F.broadcast(before), ["shard", "part"]) \
        .withColumn("slot", F.col("before") + F.col("place") - 1).drop("part", "place", "before")


def assign_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """The place of every document in ``shards`` shards of nearly equal bytes; ``write_shards`` writes them.

    A document counts with the UTF-8 bytes of its text (null: none) plus 8. Equal texts share a
    shard unless a splitter must fall among them. Returns for each row: doc_id, size,
    text_crc32 (unsigned), shard and slot (its place in the shard, from 0 without gaps). With
    fewer documents than shards, some stay empty; an empty table gives no rows. Rows that
    repeat both doc_id and text stay together.
    """
    keys = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_sized(F.col("text")),
                              *sort_key(F.col("text"), F.col("doc_id"))), "shard-keys")
    return _place(keys, keys, shards, tolerance).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """Write the rows of ``docs`` below ``folder``, one subfolder shard=k for each shard, and return them as read from there.

    The splitters are found on keys and sizes alone; then every row is exchanged once. Each row keeps its columns and
    gets its slot and shard, as ``assign_shards`` gives them; so ``docs`` can't have columns of these names.
    """
    if taken := {"shard", "slot"} & {c.lower() for c in docs.columns}:
        raise ValueError(f"documents to be written in shards have columns named {sorted(taken)}")
    key = sort_key(F.col("text"), F.col("doc_id"))
    keys = stored(docs.select(_sized(F.col("text"))[0], *key), "shard-keys")
    placed = _place(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), *key), keys, shards, tolerance) \
        .select("row.*", "slot", "shard")
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def describe_shards(written: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each row of the ``written`` shards, from the texts in them."""
    return written.select(F.col("doc_id").cast("long").alias("doc_id"), *_sized(F.col("text")), "shard", "slot")
