"""Near-duplicates by exact Jaccard similarity of word shingles: a grouped prefix join.

Two sets that are similar share one of their rarest members, so only these, the prefix, are indexed.
Documents with equal prefixes and equally many shingles form one group with one place in the index.
The members of groups that meet there are compared, first by a short bitmap and then exactly.

1. Each text becomes a set of shingle hashes. Of these only the lowest are counted: two similar sets
   also agree in a known number of their lowest hashes, so a prefix within them is enough.
2. Hashes of one set alone, however many copies it has, link nothing and are dropped; the rarest of the
   others are the prefix.
3. Groups that share a hash meet in a list. A first pass links what the bitmaps call similar to what
   is linked already, which takes one pair for each member. A second pass takes all pairs that are still
   apart and pass the bitmap test. Both are verified on the whole sets, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.components import connected_groups
from retailflow.llm.storage import stored
from retailflow.llm.words import BLOCK_BYTES, text_blocks

#: Bits of a set's bitmap. Sets of a few hundred shingles are told apart by it.
BITMAP_BITS = 1024
#: Members of a group that stand in one row; a larger group has several rows.
GROUP_ROWS = 512
#: Members of a list that are compared in one piece; a longer list is cut into pairs of blocks.
LIST_ROWS = 8192
#: Bits in a piece of the filter for the texts that are compared, and pieces that it has at most (16 MB).
PIECE_BITS = 32_768
MOST_PIECES = 4096

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each number's bits spread over all 64, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """An odd factor for each of the first ``n`` places in a word."""
    return _mixed(np.arange(1, n + 1, dtype=np.uint64) * _PLACES[0]) | np.uint64(1)


_IN_WORD = np.array([byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)])
#: A number for each byte; A-Z have those of a-z.
_BYTES = _mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) * _PLACES[1] + _PLACES[2])
_FACTORS = _factors(1024)


def _hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash, A-Z in lower case: the sum of its bytes' numbers, each times its
    place's factor."""
    data = np.frombuffer(text, np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return edges, np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    numbers = _BYTES[data[inside]]
    place = np.arange(len(numbers)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    numbers *= (_FACTORS if longest <= len(_FACTORS) else _factors(longest))[place]
    return edges[::2], _mixed(np.add.reduceat(numbers, first))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` words that follow one another."""
    found = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        # Each place in the shingle has its own odd factor, so the order of words counts.
        found += words[k:len(found) + k] * (_PLACES[k % 3] + np.uint64(2 * k * k))
    return found


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_hashes(text: bytes | None, shingle: int = 5) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    blocks = [_hashed_words(block)[1] for block in text_blocks(text or b"")]
    words = np.concatenate(blocks) if blocks else np.empty(0, np.uint64)
    return _distinct(_shingles(words, min(shingle, len(words)))) if len(words) else words


def shingle_sets(texts: list[bytes | None], shingle: int = 5) -> list[np.ndarray]:
    """``shingle_hashes`` of each text. Short texts are hashed together, which is several times faster."""
    texts = [text or b"" for text in texts]
    if sum(map(len, texts)) > BLOCK_BYTES:
        return [shingle_hashes(text, shingle) for text in texts]
    starts, words = _hashed_words(b" ".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])).tolist()
    found = _shingles(words, shingle) if len(words) >= shingle else words
    return [_distinct(found[first:end - shingle + 1]) if end - first >= shingle
            else _shingles(words[first:end], end - first) if end > first else words[:0]
            for first, end in zip([0, *ends], ends)]


def least_shared(n: int, percent: int) -> int:
    """Members that a set of ``n`` shares at least with any similar set; also the least size of one."""
    return -(-percent * n // 100)


def _spare(n: int, percent: int) -> int:
    return min(n // 6 + 1, least_shared(n, percent))


def lowest_hashes(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The part of a set that is counted. Similar sets agree in ``_spare`` of these at least, for the
    smaller one of the two."""
    return hashes[:len(hashes) - least_shared(len(hashes), percent) + _spare(len(hashes), percent)]


def _bitmap(hashes: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them has it."""
    counts = np.bincount((hashes % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _set_id(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _with_sets(docs: DataFrame, shingle: int, schema: str,
               describe: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """``docs`` with its last column, the text, replaced by what ``describe`` forms from the shingle sets of a
    batch; ``schema`` names all columns of the result."""
    names = [column.split()[0] for column in schema.split(", ")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                *kept, texts = whole.slice(first, 512).columns
                texts = texts.to_pylist()
                sets = [found for k in range(0, len(texts), 64) for found in shingle_sets(texts[k:k + 64], shingle)]
                yield pa.RecordBatch.from_arrays([*kept, *describe(sets)], names)

    return docs.mapInArrow(compute, schema)


def _prefixes(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """set_id, n and prefix (its rarest hashes that other sets have too) of each set that may link."""
    low = _with_sets(texts.select("text"), shingle, "set_id binary, n bigint, low array<bigint>", lambda sets: [
        pa.array([_set_id(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
        _lists([lowest_hashes(s, percent) for s in sets])])
    # One shuffle by hash serves both to count its documents and to drop it where all of them are copies.
    same_hash = Window.partitionBy("hash")
    places = low.select("set_id", "n", F.explode("low").alias("hash")).withColumns({
        "documents": F.count(F.lit(1)).over(same_hash),
        "differ": F.min("set_id").over(same_hash) < F.max("set_id").over(same_hash)})
    shared = places.where("differ").groupBy("set_id", "n") \
        .agg(F.sort_array(F.collect_set(F.struct("documents", "hash"))).alias("shared"))
    # Hashes of one set come first in the order; the rest of the prefix is taken from the shared ones.
    least = lambda n: F.ceil(n * percent / 100)
    smallest = least(F.col("n"))
    agreed = F.least(F.floor(smallest / 6) + 1, least(smallest))
    prefix = F.slice(F.col("shared")["hash"], 1, F.greatest(F.lit(0), F.size("shared") - agreed + 1).cast("int"))
    return shared.select("set_id", "n", prefix.alias("prefix")).where("size(prefix) > 0")


def _groups(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with the group of each set: equal size and prefix, in rows of a bounded length."""
    rows = prefixes.withColumn("key", F.md5(F.concat_ws(",", "n", F.array_sort(F.col("prefix")).cast("string"))))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("members") / GROUP_ROWS))
    return rows.join(sizes, "key").withColumn("group", F.concat_ws("-", "key", part)).drop("key")


def _meetings(groups: DataFrame) -> DataFrame:
    """Lists of groups that share a hash: list, group. Lists with the same groups are kept once, and
    one with over ``LIST_ROWS`` members is cut into blocks, of which any two form a list."""
    rows = groups.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count(F.lit(1)).alias("rows"))
    places = stored(rows.select(F.explode("prefix").alias("hash"), "group", "rows"), "prefix-places")
    same = [F.sum(F.xxhash64("group", F.lit(k)).cast("decimal(38,0)")).alias(f"sum{k}") for k in (1, 2)]
    lists = places.groupBy("hash").agg(F.sum("rows").alias("members"), *same).where("members > 1") \
        .groupBy("sum1", "sum2", "members").agg(F.min("hash").alias("hash")) \
        .select("hash", F.ceil(F.col("members") / LIST_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("group"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return places.join(lists, "hash").select("hash", "group", block.alias("block"), other.alias("other")) \
        .select("group", F.concat_ws("-", "hash", F.least("block", "other"), F.greatest("block", "other")).alias("list"))


def _near(n: np.ndarray, bits: np.ndarray, one: int, rest: np.ndarray, percent: int) -> np.ndarray:
    """Which members ``rest`` may be similar to ``one``; similar ones always are among them."""
    both, differing = n[rest] + n[one], np.bitwise_count(bits[rest] ^ bits[one]).sum(axis=1, dtype=np.int64)
    fits = 100 * np.minimum(n[rest], n[one]) >= percent * np.maximum(n[rest], n[one])
    return fits & ((100 + percent) * differing <= (100 - percent) * both)


def _tree(n: np.ndarray, bits: np.ndarray, _: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs that connect what may be similar, one for each member at most."""
    rest = np.arange(len(n))
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = _near(n, bits, one, rest, percent)
            yield one, rest[near]
            frontier.extend(rest[near])
            rest = rest[~near]


def _apart(n: np.ndarray, bits: np.ndarray, root: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """All pairs that may be similar and aren't connected yet."""
    if (root != root[0]).any():
        for one in range(len(n) - 1):
            rest = one + 1 + np.flatnonzero(root[one + 1:] != root[one])
            yield one, rest[_near(n, bits, one, rest, percent)]


def _candidates(meetings: DataFrame, members: DataFrame, choose: Callable, percent: int) -> DataFrame:
    """Pairs a, b of sets that ``choose`` takes from each list."""
    rows = members.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("set_id", "n", "bitmap", "root"))).alias("rows"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _runs(batches):
            found = sorted((row for part in held for row in part), key=lambda r: r["set_id"])
            n = np.array([r["n"] for r in found])
            bits = np.frombuffer(b"".join(r["bitmap"] for r in found), np.uint64).reshape(len(n), -1)
            _, root = np.unique(np.array([r["root"].hex() for r in found]), return_inverse=True)
            links = [(found[a]["set_id"], found[b]["set_id"]) for a, near in choose(n, bits, root, percent) for b in near]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])

    return meetings.join(rows, "group").repartition("list").sortWithinPartitions("list").select("list", "rows") \
        .mapInArrow(pairs, "a binary, b binary").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The second column's values for each value of the first one, by which the rows are sorted."""
    key, held = None, []
    for batch in batches:
        for name, value in zip(batch.column(0), batch.column(1)):
            name = name.as_py()
            if name != key and held:
                yield held
                held = []
            key = name
            held.append(value.as_py())
    if held:
        yield held


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    x, y = (sets.select(F.col("set_id").alias(side), F.col("hashes").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(x, "a").join(y, "b") \
        .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _probably_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose text_key isn't in ``wanted``, so that a join needn't shuffle all texts.

    One bit stands for several keys. The bits are kept in pieces of 4 KB, which are small enough to send to each task.
    """
    pieces = min(1 + wanted.count() * 32 // PIECE_BITS, MOST_PIECES)
    place = F.pmod("text_key", F.lit(pieces * PIECE_BITS))
    at = (place % PIECE_BITS).cast("int")
    bits = wanted.groupBy(F.floor(place / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, at % 8) == 1
    return texts.withColumn("piece", F.floor(place / PIECE_BITS)).join(F.broadcast(bits), "piece").where(found).select(*texts.columns)


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each document the size of its shingle set and its group of similar documents.

    Two documents are linked when the shingles in both are at least ``percent`` of those in either one, and links
    connect groups. Returns for each row of ``docs``: doc_id, n_shingles and component_id, the smallest
    doc_id of the group. Texts without words, null ones included, are linked with nothing and name
    themselves. Repeated rows are kept; rows without doc_id belong to groups but don't name them. An empty
    table gives no rows. Only doc_id and text are read; a text's words are held in memory as numbers.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key"),
                        F.col("text").cast("string").cast("binary").alias("text"))
    rows = stored(_with_sets(texts, shingle, "doc_id bigint, text_key bigint, set_id binary, n bigint", lambda sets: [
        pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
        pa.array([len(s) for s in sets], pa.int64())]), "shingle-sets")

    groups = stored(_groups(_prefixes(texts, shingle, percent)), "prefix-groups")
    # An inner join stays behind the filter; Spark would move a semi-join before it.
    wanted = stored(rows.join(groups.select("set_id"), "set_id", "left_semi").groupBy("set_id")
                    .agg(F.min("text_key").alias("text_key")).select("text_key"), "compared-texts")
    sets = stored(_with_sets(_probably_wanted(texts, wanted).join(wanted, "text_key").dropDuplicates(["text_key"])
                             .select("text"), shingle, "set_id binary, bitmap binary, hashes array<bigint>", lambda sets: [
        pa.array([_set_id(s) for s in sets], pa.binary()), pa.array([_bitmap(s) for s in sets], pa.binary()), _lists(sets)]),
        "similar-sets")

    meetings = stored(_meetings(groups), "prefix-lists")
    members = groups.select("set_id", "n", "group").join(sets.select("set_id", "bitmap"), "set_id")
    alone = members.withColumn("root", F.col("set_id"))
    links = stored(_verified(_candidates(meetings, alone, _tree, percent), sets, percent), "similar-pairs")
    roots = stored(connected_groups(links), "similar-roots")
    joined = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    more = stored(_verified(_candidates(meetings, joined, _apart, percent), sets, percent), "similar-pairs")
    if not more.isEmpty():
        roots = stored(connected_groups(links.unionByName(more)), "similar-roots")

    # Names are stored first, so that a large group's rows can be divided among tasks.
    first = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")) \
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = stored(first, "similar-names")
    names = stored(first.groupBy("root").agg(F.min("first_id").alias("component_id")), "similar-names")
    named = stored(first.join(names, "root").select("set_id", "component_id"), "similar-names")
    return rows.where("n > 0").join(named, "set_id").unionByName(rows.where("n = 0").withColumn("component_id", F.col("doc_id"))) \
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
