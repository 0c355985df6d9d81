"""Periodic runs: stretches of words that repeat with a fixed period, such as looping text.

A run of period q holds the same words q places on, so the minima of its windows of word hashes repeat at
distance q. For each scale P, the periods from P to 2P - 1 are sought among equal minima; those below
``FIRST_SCALE`` by comparing the text with itself shifted. Each find is extended as far as it goes.

Minima say nothing inside a stretch that already repeats with a much shorter period, as all its windows look alike.
They are taken elsewhere, and where two such stretches follow one another closely, the shifts of the
scale are tried on the place where they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import word_blocks

#: Periods below this are found by shifting; a power of two, and 4 * LEAST_WORDS / 3 at least.
FIRST_SCALE = 32
#: Words that a run has at least.
LEAST_WORDS = 12

_BLOCK = 4096
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.ones(1, np.uint64), np.ones(1, np.uint64)

Run = tuple[int, int, int]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    global _FACTORS
    if len(_FACTORS[0]) < n:
        size = 1 << n.bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _FACTORS = both[0], both[1]
    return _FACTORS[0][:n], _FACTORS[1][:n]


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values start and end."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _reach(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The first and last place around ``at``, the end exclusive, whose words recur ``lag`` places on."""
    end, last = at, len(words) - lag
    while end < last:
        block = words[end:min(end + _BLOCK, last)] != words[end + lag:min(end + _BLOCK, last) + lag]
        if block.any():
            end += int(block.argmax())
            break
        end += len(block)
    start = at
    while start > 0:
        low = max(0, start - _BLOCK)
        block = (words[low:start] != words[low + lag:start + lag])[::-1]
        if block.any():
            start -= int(block.argmax())
            break
        start = low
    return start, end


class _Runs:
    """The runs found so far, by rising period."""

    def __init__(self, words: np.ndarray):
        self.words, self.found, self.reached = words, [], {}

    def add(self, start: int, end: int, lag: int) -> None:
        """Note the run whose words from ``start`` to ``end`` recur, unless it has a shorter period."""
        length = end - start + lag
        if length >= max(LEAST_WORDS, 2 * lag) and not any(
                lag % period == 0 and first <= start and start + length <= first + size
                for first, size, period in self.found if period < lag):
            self.found.append((start, length, lag))

    def extend(self, lag: int, at: int) -> None:
        """Extend the recurrence at ``at``; places must rise for each lag."""
        if at >= self.reached.get(lag, 0):
            start, end = _reach(self.words, lag, at)
            self.reached[lag] = max(end, at + 1)
            self.add(start, end, lag)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def _search_scale(runs: _Runs, sums: np.ndarray, scale: int) -> None:
    """Find runs with a period from ``scale`` to 2 * scale - 1; all shorter periods are known."""
    n, gram = len(runs.words), scale // 2
    places = n - gram + 1
    hashes = (sums[gram:] - sums[:-gram]) * _powers(places)[1]
    long = sorted(r for r in runs.found if r[2] <= gram // 2 and r[1] >= gram)
    none = np.uint64((1 << 64) - 1)
    for start, length, _ in long:
        hashes[start:start + length - gram + 1] = none
    windows = _least(hashes, gram)
    # A place is a minimum if it is the least of some window around it.
    padded = np.concatenate([np.zeros(gram - 1, np.uint64), windows, np.zeros(gram - 1, np.uint64)])
    chosen = np.flatnonzero((~_least(~padded, gram) == hashes) & (hashes != none))
    order = chosen[np.argsort(hashes[chosen], kind="stable")]
    seeds, gap = [], 1
    while gap < len(order):
        near = (hashes[order[gap:]] == hashes[order[:-gap]]) & (order[gap:] - order[:-gap] < 2 * scale)
        if not near.any():
            break
        seeds += [(int(b - a), int(a)) for a, b in zip(order[:-gap][near], order[gap:][near]) if b - a >= scale]
        gap += 1
    long = [r for r in long if r[1] >= scale - 1]
    for k, (start, length, period) in enumerate(long):
        for other, _, same in long[k + 1:]:
            if other > start + length + scale:
                break
            if same == period:
                low = max(0, other - 2 * scale)
                part = runs.words[low:start + length + 2 * scale]
                for lag in range(scale, min(2 * scale, len(part))):
                    first, last = _stretches(part[:-lag] == part[lag:])
                    seeds += [(lag, low + int(at)) for at in first[last - first >= scale - 1]]
    for lag, at in sorted(seeds):
        runs.extend(lag, at)


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs (start, length, period) of a text whose words are given as numbers, by start and period.

    A run is a stretch that its smallest period repeats at least twice, of ``LEAST_WORDS`` words or more, and
    that no neighbouring word continues.
    """
    n, runs = len(words), _Runs(words)
    for lag in range(1, min(FIRST_SCALE, n // 2 + 1)):
        same, least = words[:-lag] == words[lag:], max(LEAST_WORDS - lag, lag)
        if np.count_nonzero(same) >= least:
            for start, end in zip(*_stretches(same)):
                if end - start >= least:
                    runs.add(int(start), int(end), lag)
    if n >= 2 * FIRST_SCALE:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(n)[0], dtype=np.uint64)])
        scale = FIRST_SCALE
        while 2 * scale <= n:
            _search_scale(runs, sums, scale)
            scale *= 2
    return sorted(runs.found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words, spread over 64 bits; different ones for different words."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * np.uint64(_BASE)
    # Both steps can be undone, so different numbers stay different.
    return (ids ^ (ids >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


def scan_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut down to its first period.

    Words stand between ASCII white space. Returns for each row of ``docs``: doc_id, runs (structs of start,
    length and period, in words, by start and period), collapsed (the words left, joined by one space) and
    collapsed_sha256. A null text is empty; a text without runs only loses surplus white space; repeated rows
    are kept; an empty table gives no rows. Only doc_id and text are read; a whole text's words are held in memory.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                found, left = [], []
                for text in batch.column(1):
                    words = [w for block in word_blocks(text.as_py() or b"") for w in block]
                    runs = find_runs(_numbered(words)) if len(words) >= LEAST_WORDS else []
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    left.append(b" ".join(without_repeats(words, runs)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(run)), pa.array([t.decode() for t in left], pa.string()),
                     pa.array([hashlib.sha256(t).hexdigest() for t in left], pa.string())],
                    ["doc_id", "runs", "collapsed", "collapsed_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")) \
        .mapInArrow(scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                          "collapsed string, collapsed_sha256 string")
