"""Mix overlapping sources to target weights by a min-cost flow over membership patterns."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

#: Different membership patterns that the flow takes; their table is the only one collected. With more,
#: each document must have one source at most, and no flow is needed.
MOST_PATTERNS = 100_000
#: The documents of a pattern are first summed in 2**16 ranges of their random points.
POINT_BITS, RANGE_BITS = 63, 16

Source = str | None
Pattern = tuple[Source, ...]


class Mix(NamedTuple):
    """``documents``: a row for each document with doc_id, size, sources, copies (times that the mix
    takes it). ``sources``: source, source_size, target. ``cuts``: what decides the copies. The last two
    are small enough to broadcast if ``few``."""

    documents: DataFrame
    sources: DataFrame
    cuts: DataFrame
    few: bool


def broadcast_if(few: bool, table: DataFrame) -> DataFrame:
    return F.broadcast(table) if few else table


def source_targets(sizes: dict[Source, int], total: Fraction, weights: Sequence[int], most: int) -> dict[Source, Fraction]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[Source, Fraction] = {}
    while rest := [s for s in names if s not in targets]:
        left, share = total - sum(targets.values()), sum(weight[s] for s in rest)
        wanted = {s: left * weight[s] / share for s in rest}
        full = {s: Fraction(most * sizes[s]) for s in rest if wanted[s] > most * sizes[s]}
        targets |= full or wanted
    return targets


def route_words(patterns: dict[Pattern, int], quotas: dict[Source, int], most: int) -> dict[Pattern, int]:
    """Words that each pattern gives so that the sources' quotas are met with the least repetition.

    Words flow from a source through the patterns that contain it. A pattern's first pass costs 1
    a word, its second 3, its third 5: it is repeated only where the quotas can't be met with
    documents not yet taken as often. Nothing else costs, so the passes are opened one after the
    other, and each takes all that can still flow.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # to, room; the arc back follows each arc
    leaving: dict[tuple, list[int]] = {start: [], end: []}

    def arc(a: tuple, b: tuple, room: int) -> int:
        for frm, to, r in ((a, b, room), (b, a, 0)):
            leaving.setdefault(frm, []).append(len(arcs))
            arcs.append([to, r])
        return len(arcs) - 2

    for source, quota in quotas.items():
        arc(start, ("source", source), quota)
    last: dict[Pattern, int] = {}
    for pattern, size in patterns.items():
        for source in set(pattern):
            arc(("source", source), ("pattern", pattern), most * size)
        last[pattern] = arc(("pattern", pattern), end, 0)
    for _ in range(most):
        for pattern, size in patterns.items():
            arcs[last[pattern]][1] += size
        while steps := _steps_from(start, end, arcs, leaving):
            _fill_shortest_paths(start, end, arcs, leaving, steps)
    return {pattern: arcs[k ^ 1][1] for pattern, k in last.items()}


def _steps_from(start: tuple, end: tuple, arcs: list[list], leaving: dict[tuple, list[int]]) -> dict[tuple, int]:
    """How many arcs with room lead from ``start`` to each node; empty if none lead to ``end``."""
    steps, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for k in leaving[node]:
            to, room = arcs[k]
            if room and to not in steps:
                steps[to] = steps[node] + 1
                queue.append(to)
    return steps if end in steps else {}


def _fill_shortest_paths(start: tuple, end: tuple, arcs: list[list], leaving: dict[tuple, list[int]],
                         steps: dict[tuple, int]) -> None:
    """Send words along paths as short as ``steps`` to ``end`` until each has a full arc."""
    tried = dict.fromkeys(steps, 0)
    path: list[int] = []
    node = start
    while True:
        if node == end:
            room = min(arcs[k][1] for k in path)
            for k in path:
                arcs[k][1] -= room
                arcs[k ^ 1][1] += room
            full = next(n for n, k in enumerate(path) if not arcs[k][1])
            node = arcs[path[full] ^ 1][0]
            del path[full:]
        elif tried[node] < len(leaving[node]):
            k = leaving[node][tried[node]]
            to, room = arcs[k]
            if room and steps.get(to) == steps[node] + 1:
                path.append(k)
                node = to
            else:
                tried[node] += 1
        elif path:
            node = arcs[path.pop() ^ 1][0]
            tried[node] += 1
        else:
            return


def _point(doc_id: Column, seed: int) -> Column:
    """A number of ``POINT_BITS`` bits that orders the documents at random."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("long"), F.lit(seed)), 64 - POINT_BITS)


def _pattern(sources: Column) -> Column:
    return F.array_sort(F.array_distinct(sources))


def _cut_points(units: DataFrame, flows: DataFrame, few: bool) -> DataFrame:
    """For each pattern: the point up to which its documents are taken once more, and one document
    beyond it that brings the sum closest to the pattern's words."""
    by_range = Window.partitionBy("pattern").orderBy("range")
    by_point = Window.partitionBy("pattern").orderBy("point")
    units = units.withColumn("range", F.shiftright("point", POINT_BITS - RANGE_BITS))
    sums = units.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
    last = sums.withColumn("sum", F.sum("words").over(by_range)).join(broadcast_if(few, flows), "pattern") \
        .where((F.col("rest") > 0) & (F.col("sum") > F.col("rest"))) \
        .groupBy("pattern").agg(F.min_by(F.struct("range", (F.col("sum") - F.col("words")).alias("before")), "range")
                                .alias("last")).select("pattern", "last.*")
    inside = units.join(broadcast_if(few, last), ["pattern", "range"]).join(broadcast_if(few, flows), "pattern") \
        .withColumn("sum", F.col("before") + F.sum("size").over(by_point))
    fits = F.col("sum") <= F.col("rest")
    cuts = inside.groupBy("pattern").agg(F.max(F.when(fits, F.col("point"))).alias("point"),
                                         F.coalesce(F.max(F.when(fits, F.col("sum"))), F.min("before")).alias("taken"),
                                         F.min("range").alias("range"))
    # Where no document of the last range fits, all those of the ranges before it are taken.
    cuts = flows.join(cuts, "pattern", "left").select(
        "pattern", "passes", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("gap"),
        F.coalesce("point", F.shiftleft(F.col("range"), POINT_BITS - RANGE_BITS) - 1, F.lit(-1)).alias("up_to"))
    cuts = stored(cuts, "mix-cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    closest = units.join(broadcast_if(few, cuts), "pattern").where((F.col("point") > F.col("up_to")) & (off < F.col("gap"))) \
        .groupBy("pattern").agg(F.min(F.struct(off.alias("off"), "point", "doc_id")).alias("best"))
    return cuts.join(closest, "pattern", "left") \
        .select("pattern", "passes", "up_to", F.col("best.doc_id").alias("closest"))


def _copies(docs: DataFrame, pattern: Column, seed: int, cuts: DataFrame, few: bool) -> DataFrame:
    """``docs`` with the column copies. ``cuts`` has a row for each pattern."""
    cuts = broadcast_if(few, cuts.withColumnsRenamed({c: f"cut_{c}" for c in cuts.columns}))
    again = (_point(F.col("doc_id"), seed) <= F.col("cut_up_to")) | (F.col("doc_id") == F.col("cut_closest"))
    return docs.join(cuts, pattern == F.col("cut_pattern")) \
        .withColumn("copies", F.col("cut_passes") + F.when(again, 1).otherwise(0)).drop(*cuts.columns)


def _single_flows(units: DataFrame, share: Fraction, weights: Sequence[int], most: int) -> DataFrame:
    """pattern, size, target, passes and rest of each source, where no document has more than one.

    This gives the targets of ``source_targets`` for any number of sources. A source gets ``most`` times
    its size if that is less than its share, so for each weight there is a size below which sources
    are full. These bounds rise until no more sources become full.
    """
    name, none = F.get("pattern", F.lit(0)), F.size("pattern") == 0
    rows = units.groupBy("pattern").agg(F.sum("size").alias("size"))
    order = [none.asc(), name.asc_nulls_last()]
    # Stored with its part's number, so that the parts' counts give each source's place by name.
    parts = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-sources")
    before, n = {}, 0
    for r in parts.groupBy("part").count().orderBy("part").collect():
        before[r["part"]], n = n, n + r["count"]
    first = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("part"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + first
    turn = (place % len(weights)).cast("int")
    sources = stored(parts.select("pattern", "size", F.when(~none, turn).alias("turn")), "mix-turns")
    total = share * sources.agg(F.sum("size")).first()[0]
    below = [0] * len(weights)

    def by_turn(values: Sequence) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("turn") + 1)

    while True:
        full = F.col("size") < by_turn(below)
        sums = sources.where("turn is not null").groupBy("turn").agg(
            F.count("*").alias("n"), F.count_if(full).alias("full"),
            F.sum(F.when(full, F.col("size")).otherwise(0)).alias("words")).collect()
        left = total - most * sum(r["words"] for r in sums)
        rest = sum(weights[r["turn"]] * (r["n"] - r["full"]) for r in sums)
        wanted = [left * w / rest if rest else Fraction(0) for w in weights]
        bounds = [math.ceil(w / most) for w in wanted]
        if not rest or bounds == below:
            break
        below = bounds
    quota = F.when(none, 0).when(full, most * F.col("size")).otherwise(by_turn([round(w) for w in wanted])).cast("long")
    target = F.when(full, (most * F.col("size")).cast("double")).otherwise(by_turn([float(w) for w in wanted]))
    some, over = F.col("size") > 0, quota % F.col("size")
    passes = F.when(some, (quota - over) / F.col("size")).otherwise(0).cast("long")
    return stored(sources.select("pattern", "size", target.alias("target"), passes.alias("passes"),
                                 F.when(some, over).otherwise(0).cast("long").alias("rest")), "mix-flows")


def _mixed(units: DataFrame, flows: DataFrame, table: DataFrame, seed: int, few: bool) -> Mix:
    cuts = stored(_cut_points(units, flows, few), "mix-plan")
    documents = _copies(units, F.col("pattern"), seed, cuts, few)
    return Mix(documents.select("doc_id", "size", F.col("pattern").alias("sources"),
                                F.col("copies").cast("long").alias("copies")), table, cuts, few)


def mix_sources(docs: DataFrame, sources: Column, size: Column, weights: Sequence[int] = (5, 2, 1),
                share: Fraction = Fraction(3, 2), most: int = 2, seed: int = 42) -> Mix:
    """Choose how often each document is taken so that sources come near their target words.

    ``sources`` is the array of the sources that a document belongs to, ``size`` its words. The
    sources, by name and null last, weigh ``weights`` in turn; together they get ``share`` times all
    words, each at most ``most`` times its own. Documents with the same sources form a pattern; a
    min-cost flow over the patterns decides how many words each gives. A pattern's documents are
    then taken in whole passes and, for what is left, in the order of a seeded hash of doc_id, plus
    the one document that comes closest to the target. The same rows and seed give the same mix.

    Null sizes count as 0. Rows that repeat a doc_id share its fate, as do rows without one. An
    empty table gives an empty mix. Over ``MOST_PATTERNS`` patterns raise an error if sources overlap.
    """
    units = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _pattern(sources).alias("pattern"),
                               F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                               _point(F.col("doc_id"), seed).alias("point")), "mix-units")
    rows = units.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        if not units.where(F.size("pattern") > 1).isEmpty():
            raise ValueError(f"the documents have over {MOST_PATTERNS} combinations of overlapping sources")
        flows = _single_flows(units, share, weights, most)
        table = flows.where(F.size("pattern") == 1).select(F.col("pattern")[0].alias("source"),
                                                           F.col("size").alias("source_size"), "target")
        return _mixed(units, flows.select("pattern", "passes", "rest"), table, seed, few=False)
    patterns = {tuple(r["pattern"]): r["size"] for r in rows}
    sizes: dict[Source, int] = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    targets = source_targets(sizes, share * sum(patterns.values()), weights, most)
    flows = route_words(patterns, {s: round(t) for s, t in targets.items()}, most)
    spark = docs.sparkSession
    flow_rows = [(list(p), *(divmod(flows[p], words) if words else (0, 0))) for p, words in patterns.items()]
    table = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()],
                                  "source string, source_size long, target double")
    return _mixed(units, spark.createDataFrame(flow_rows, "pattern array<string>, passes long, rest long"), table, seed,
                  few=True)


def word_count(text: Column) -> Column:
    """Runs of other characters than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeat_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mix of ``docs`` by their column source: each row as often as the mix takes it."""
    sources = F.array(F.col("source").cast("string"))
    mix = mix_sources(docs, sources, word_count(F.col("text")), seed=seed)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       _pattern(sources).alias("sources"))
    return _copies(rows, F.col("sources"), seed, mix.cuts, mix.few) \
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
