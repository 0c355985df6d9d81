"""Licence statements by a positional index of rare words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.license_texts import NOTICES, PHRASES
from retailflow.llm.words import word_blocks

#: Part of a notice's words that must stand there in order. Others may be missing, and up to half as
#: many words as the notice has may be added.
LEAST_MATCH = 0.8

#: Lower-cases A-Z; all other ASCII characters but letters and digits become spaces.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                    for c in range(256))


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[bytes, ...], ...]
    exact: bool


class Match(NamedTuple):
    start: int
    template: int
    score: float


class Place(NamedTuple):
    start: int
    end: int
    score: float


def split_words(text: str) -> tuple[bytes, ...]:
    return tuple(text.encode().translate(_WORD_BYTES).split())


def templates(phrases: Sequence = PHRASES, notices: Sequence = NOTICES) -> list[Template]:
    return [Template(label, split_words(text), (), True) for label, text in phrases] + \
        [Template(label, split_words(text), tuple(map(split_words, keys)), False) for label, text, keys in notices]


def _holds(words: Sequence[bytes], phrase: tuple[bytes, ...]) -> bool:
    return any(tuple(words[k:k + len(phrase)]) == phrase for k in range(len(words) - len(phrase) + 1))


def _in_order(words: Sequence[bytes], places: dict[bytes, int], length: int) -> tuple[int, int]:
    """The most words of a template that stand in ``words`` in order, and where the last of them ends.

    ``places`` has a bit for each place of a word in the template. The bits of ``left`` hold a row of
    the table of longest common subsequences: a cleared bit is a place where the number grows.
    """
    full = left = (1 << length) - 1
    most = end = 0
    for at, word in enumerate(words, 1):
        if here := left & places.get(word, 0):
            left = ((left + here) | (left - here)) & full
            if length - left.bit_count() > most:
                most, end = length - left.bit_count(), at
    return most, end


def _apart(places: Iterable[Place]) -> Iterator[Place]:
    """The places of one template, only the best of those that overlap."""
    best = None
    for place in sorted(places):
        if best and place.start >= best.end:
            yield best
            best = None
        if not best or place.score > best.score:
            best = place
    if best:
        yield best


class LicenseIndex:
    """Postings of the templates' rarest words: word -> templates and the word's places there."""

    def __init__(self, known: list[Template], documents_with: dict[bytes, int]):
        self.templates = known
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.places: list[dict[bytes, int]] = []
        self.missing = [0 if t.exact else len(t.words) - math.ceil(LEAST_MATCH * len(t.words)) for t in known]
        self.reach = [len(t.words) + (0 if t.exact else (len(t.words) + 1) // 2) for t in known]
        for k, template in enumerate(known):
            rare = sorted(set(template.words), key=lambda w: (documents_with.get(w, 0), w))
            # Whichever words are missing, two of these are there.
            rare = rare[:1 if template.exact else self.missing[k] + 2]
            places: dict[bytes, int] = {}
            for place, word in enumerate(template.words):
                places[word] = places.get(word, 0) | 1 << place
                if word in rare:
                    self.postings.setdefault(word, []).append((k, place))
            self.places.append(places)

    def _starts(self, k: int, votes: list[tuple[int, bytes]]) -> set[int]:
        """Where the template may start: two looked-up words nearly agree on it."""
        if self.templates[k].exact:
            return {start for start, _ in votes}
        votes.sort()
        drift = self.reach[k] - len(self.templates[k].words) + self.missing[k]
        return {a for (a, word), (b, other) in pairwise(votes) if word != other and b - a <= drift}

    def _verified(self, words: Sequence[bytes], start: int, k: int) -> Place | None:
        """The best place near ``start`` with enough of the template's words in order and its key phrases."""
        template, reach, missing = self.templates[k], self.reach[k], self.missing[k]
        length = len(template.words)
        if template.exact:
            same = start >= 0 and tuple(words[start:start + length]) == template.words
            return Place(start, start + length, 1.0) if same else None
        # Words added before a looked-up word move its vote to the right, missing ones to the left.
        first, last = max(start - (reach - length) - missing, 0), start + missing
        if not all(_holds(words[first:last + reach], p) for p in template.phrases):
            return None
        best, found = length - missing - 1, None
        for at in range(min(last, len(words) - 1), first - 1, -1):
            if words[at] in self.places[k]:
                same, end = _in_order(words[at:at + reach], self.places[k], length)
                if same > best and all(_holds(words[at:at + end], p) for p in template.phrases):
                    best, found = same, Place(at, at + end, same / length)
                    if same == length:
                        break
        return found

    def find(self, text: bytes | None) -> tuple[int, set[Match]]:
        """The number of words, and every place where a template is stated."""
        found: dict[int, set[Place]] = {}
        held: list[bytes] = []
        count = 0
        for block in word_blocks((text or b"").translate(_WORD_BYTES)):
            words, first = held + block, count - len(held)
            count += len(block)
            if not self.postings.keys().isdisjoint(words):
                votes: dict[int, list[tuple[int, bytes]]] = {}
                for at, word in enumerate(words):
                    if word in self.postings:
                        for k, place in self.postings[word]:
                            votes.setdefault(k, []).append((at - place, word))
                for k, some in votes.items():
                    for start in self._starts(k, some):
                        if place := self._verified(words, start, k):
                            found.setdefault(k, set()).add(Place(first + place.start, first + place.end, place.score))
            held = words[-max(self.reach):]
        return count, {Match(p.start, k, p.score) for k, places in found.items() for p in _apart(places)}


def document_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[bytes] = Counter()
            for text in batch.column(0):
                present = set()
                for words in word_blocks((text.as_py() or b"").translate(_WORD_BYTES)):
                    present |= vocabulary.intersection(words)
                n.update(present)
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64())],
                                             ["word", "n"])

    rows = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def scan_licenses(docs: DataFrame, known: list[Template] | None = None) -> DataFrame:
    """doc_id, n_words and matches (start in words from 0, label, exact, score) for each document.

    First the documents with each licence word are counted. Then each document's licence words are
    looked up, the rarest of every template; where two of them nearly agree on the place at which the
    template starts, enough of its words must stand there in order, and its key phrases must occur.
    Words may be added or missing in between. Short phrases must match word by word. A null or empty text has no words and no matches.
    """
    known = known or templates()
    index = LicenseIndex(known, document_counts(docs, {w for t in known for w in t.words}))
    match = pa.struct([("start", pa.int64()), ("label", pa.string()), ("exact", pa.bool_()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                count, found = index.find(text.as_py())
                counts.append(count)
                matches.append([{"start": m.start, "label": known[m.template].label,
                                 "exact": known[m.template].exact, "score": m.score} for m in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(matches, pa.list_(match))], ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary")) \
        .mapInArrow(scan, "doc_id long, n_words long, "
                          "matches array<struct<start: long, label: string, exact: boolean, score: double>>")
