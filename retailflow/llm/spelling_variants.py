"""Spelling variants: words that differ by one letter, grouped around their most frequent form.

The pairs come from pivotal grams. Of a word's letter pairs (bigrams) the three rarest form its prefix, and two
of these that don't overlap are its pivots. One changed letter leaves one pivot whole. So of
two near words, one has a pivot in the prefix of the other, at the same place from the start or from the
end, and they are equal but for a piece beside it; those that meet so are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

#: Letters of a word: Latin ones with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Characters of a text whose words are counted at once; a longer text is cut between words.
SEGMENT_CHARS = 1 << 20

_LETTERS = re.compile(LETTERS)
_LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def _segments(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + SEGMENT_CHARS
        while end < len(text) and _LETTERS.match(text, end):
            end += 1
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n (how often it occurs) of all words of the texts, A-Z in lower case, that are long and
    frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                for part in _segments(text.as_py() or ""):
                    counts.update(_LETTERS.findall(part.translate(_LOWER) if not part.isascii() else part.lower()))
                    if len(counts) > COUNTED_WORDS:
                        yield flushed()
        yield flushed()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long") \
        .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def choose_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two cheapest bigrams that don't overlap, as positions in ``places`` (sorted by place).

    Goes through the bigrams once, with the cheapest one that ends before each.
    """
    best, cheapest, ended = None, None, 0
    for k, place in enumerate(places):
        while places[ended] <= place - 2:
            if cheapest is None or costs[ended] < costs[cheapest]:
                cheapest = ended
            ended += 1
        if cheapest is not None and (best is None or costs[cheapest] + costs[k] < best[0]):
            best = costs[cheapest] + costs[k], cheapest, k
    return best[1:]


def _bigrams(words: DataFrame) -> DataFrame:
    """word, length, place and gram of each bigram."""
    place = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    return words.select("word", F.length("word").alias("length"), place.alias("place")) \
        .withColumn("gram", F.substring("word", F.col("place"), F.lit(2)))


def prefix_grams(words: DataFrame) -> DataFrame:
    """word, length, place, gram and pivot (whether it is one of the two pivots) of the rarest bigrams of each word.

    The prefix is the three rarest ones, with all that are equal to the last of them.
    """
    grams = _bigrams(words)
    rarity = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("words"))
    # One row for each pair of letters that occurs: some thousands at most.
    ranked = grams.join(F.broadcast(rarity), "gram").groupBy("word", "length") \
        .agg(F.sort_array(F.collect_list(F.struct("words", "gram", "place"))).alias("grams"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for word, length, grams in zip(batch["word"], batch["length"], batch["grams"]):
                last = grams[2]["gram"]
                rarest = sorted(((g["place"], g["words"]) for g in grams[:3]))
                pivots = {rarest[k][0] for k in choose_pivots(*map(list, zip(*rarest)))}
                for k, g in enumerate(grams):
                    if k > 2 and g["gram"] != last:
                        break
                    out.append((word, length, g["place"], g["gram"], g["place"] in pivots))
            yield pd.DataFrame(out, columns=["word", "length", "place", "gram", "pivot"])

    return ranked.mapInPandas(choose, "word string, length int, place int, gram string, pivot boolean")


def _rests(longer: int) -> Column:
    """Hashes of a word without each of four pieces around a bigram.

    A near word that is ``longer`` letters shorter is cut at the same letters. Whichever piece the changed letter
    lies in, both words are equal without it.
    """
    length, place = F.col("length") - longer, F.col("place")

    def rest(piece: int, first: Column, after: Column) -> Column:
        parts = F.substring("word", F.lit(1), first), F.substring("word", after + 1, F.col("length"))
        return F.xxhash64(F.lit(piece), length, *parts)

    before = F.floor((place - longer - 1) / 2).cast("int")
    behind = place + 1 + F.floor((length - place - 1) / 2).cast("int")
    return F.array(rest(1, F.lit(0), before + longer), rest(2, before, place - 1),
                   rest(3, place + 1, behind + longer), rest(4, behind, F.col("length")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs word, other that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` holds different words of five letters or more.
    """
    # The stored words are small files that grow many times over in memory, so Spark's size check would
    # send them to every executor. All joins of words are merge joins instead.
    grams = stored(prefix_grams(words), "prefix-grams")
    pivots = grams.where("pivot").select("word", F.explode(_rests(0)).alias("rest"))
    others = grams.select(F.col("word").alias("other"), F.explode(F.array_distinct(F.concat(*map(_rests, (-1, 0, 1))))).alias("rest"))
    found = pivots.join(others.hint("merge"), "rest") \
        .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "other")
    return found.unionByName(found.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual spelling of each word of the texts.

    Words are runs of Latin letters, A-Z in lower case, of ``least_letters`` (5 at least) and with ``least_count``
    occurrences. A word's form is its most frequent near word, the first in code point order of several, if
    that is at least ``ratio`` (2 or more) times as frequent. Returns one row for each word: word, form, root (the last of the forms
    that follow one another; the word itself without a form), n, n_near (its near words) and form_n. Null and
    empty texts have no words, repeated rows count each time, and an empty table gives no rows. Only text is read.
    """
    if least_letters < 5 or ratio < 2:
        raise ValueError("words need five letters, and forms twice the count, at least")
    words = stored(count_words(docs, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(words.select("word")) \
        .join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge"), "other") \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    rows = words.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.rank"))
    rows = rows.withColumn("form_n", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")))
    rows = stored(rows.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.other")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "word-forms")
    # Each form is more frequent than its word, so the chains end. Every round doubles the steps taken.
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = stored(steps, "word-roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further.hint("merge"), "root", "left")
        if joined.where("next is not null").isEmpty():
            break
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(steps.hint("merge"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
