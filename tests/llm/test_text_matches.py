"""Similar documents, periodic runs and spelling variants against brute-force versions on small made-up rows."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from retailflow.llm import jaccard_join, periodic_runs, spelling_variants

#: Columns that share names with those that the jobs use inside.
SCHEMA = "doc_id long, text string, n long, hash string, root string, word string, runs int"


def frame(spark, rows):
    return spark.createDataFrame([(d, t, 1, "h", "r", "w", 2) for d, t in rows], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def changed(rng, text, share):
    return " ".join(f"new{rng.integers(10**6)}" if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def similar_rows():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choice(vocabulary, n)) for n in (6, 40, 150, 151, 300)]
    passage = " ".join(rng.choice(vocabulary, 60))
    rows = [changed(rng, base[3], 0.02) for _ in range(150)] + [changed(rng, base[4], 0.01) for _ in range(30)]
    rows += [passage + " " + " ".join(rng.choice(vocabulary, 8)) for _ in range(40)]
    rows += base + [base[2]] * 20 + [base[2].upper().replace(" ", " \n")]
    rows += [None, "", " \t", "one", "One", "one two", "é É", "x " * 3000, "x " * 6, "y" * 100_000]
    numbered = [(int(k), t) for k, t in zip(rng.permutation(len(rows)), rows)]
    return numbered + [numbered[0], numbered[0], (None, base[0]), (None, None)]


def shingle_set(text):
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def linked_groups(rows):
    sets, root = [shingle_set(t) for _, t in rows], list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    names = {}
    for k, (doc_id, _) in enumerate(rows):
        names.setdefault(find(k), []).append(doc_id)
    return [(d, len(s), min((x for x in names[find(k)] if x is not None), default=None))
            for k, ((d, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("list_rows", [8192, 16])
def test_similar_groups_equal_all_comparisons(spark, similar_rows, monkeypatch, list_rows):
    monkeypatch.setattr(jaccard_join, "LIST_ROWS", list_rows)
    monkeypatch.setattr(jaccard_join, "GROUP_ROWS", list_rows // 4)
    got = jaccard_join.similar_groups(frame(spark, similar_rows)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, linked_groups(similar_rows)))


def test_similar_sets_share_a_prefix_and_pass_the_bitmap():
    rng = np.random.default_rng(2)
    for _ in range(300):
        n = int(rng.integers(1, 200))
        both, extra = rng.integers(0, 1 << 63, n).astype(np.uint64), rng.integers(0, 1 << 63, (2, n // 9)).astype(np.uint64)
        a, b = (np.unique(np.concatenate([both, e])) for e in extra)
        shared = np.intersect1d(a, b)
        assert 100 * len(shared) >= 80 * (len(a) + len(b) - len(shared))
        low = np.intersect1d(jaccard_join.lowest_hashes(a, 80), jaccard_join.lowest_hashes(b, 80))
        assert len(low) >= jaccard_join._spare(min(len(a), len(b)), 80)
        bits = np.frombuffer(jaccard_join._bitmap(a) + jaccard_join._bitmap(b), np.uint64).reshape(2, -1)
        assert jaccard_join._near(np.array([len(a), len(b)]), bits, 0, np.array([1]), 80).all()


def test_texts_hashed_together_have_the_sets_they_have_alone():
    texts = [b"", None, b"one Two three four FIVE six", b" a \x0b b ", b"  ", "É é b c d  x".encode(), b"w" * 3000 + b" w", b"a b c d e"]
    together = jaccard_join.shingle_sets(texts)
    assert [len(s) for s in together] == [0, 0, 2, 1, 0, 2, 1, 1]
    assert all(np.array_equal(s, jaccard_join.shingle_hashes(t)) for s, t in zip(together, texts))
    assert np.array_equal(together[7], jaccard_join.shingle_hashes(b"A b\nC d e\t"))


def test_only_shingles_of_different_sets_are_indexed(spark):
    copies = [(k, "the same eight words stand in each copy") for k in range(4)]
    near = [(9, "one two three four five six"), (10, "zero one two three four five six")]
    prefixes = jaccard_join._prefixes(frame(spark, copies + near).selectExpr("cast(text as binary) as text"), 5, 50)
    assert sorted(r["n"] for r in prefixes.collect()) == [2, 3]


def test_filter_keeps_wanted_texts_and_drops_most_others(spark):
    texts = spark.range(20_000).selectExpr("xxhash64(id) as text_key", "id")
    wanted = texts.where("id % 10 = 0").select("text_key")
    kept = {r["id"] for r in jaccard_join._probably_wanted(texts, wanted).collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 3000


def all_runs(text):
    """Every maximal repetition, found by comparing the text with itself at every distance."""
    found = []
    for lag in range(1, len(text) // 2 + 1):
        start = 0
        while start < len(text) - lag:
            end = start
            while end < len(text) - lag and text[end] == text[end + lag]:
                end += 1
            whole = text[start:end + lag]
            if len(whole) >= max(12, 2 * lag) and not any(whole[p:] == whole[:-p] for p in range(1, lag)):
                found.append((start, len(whole), lag))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    """Random loops, loops of loops, and stretches that repeat with one period but meet out of step."""
    rng = np.random.default_rng(11)
    for k in range(250):
        unit = "".join(rng.choice(list("abc"), rng.integers(1, 6)))
        if k % 4 == 0:
            yield "".join(rng.choice(list("ab"), rng.integers(0, 150)))
        elif k % 4 == 1:
            loop = "".join(rng.choice(list("abcdef"), rng.integers(1, 90)))
            yield "xyz" * int(rng.integers(0, 3)) + (loop * 5)[:int(len(loop) * rng.uniform(2, 4))] + loop[::-1]
        elif k % 4 == 2:
            yield ((unit * 40)[:rng.integers(20, 80)] * int(rng.integers(2, 5)))[:300]
        else:
            yield "".join((unit * 60)[rng.integers(0, 3):][:rng.integers(20, 100)] for _ in range(4))


def test_runs_equal_comparison_at_every_distance():
    for text in looping_texts():
        assert periodic_runs.find_runs(periodic_runs._numbered([c.encode() for c in text])) == all_runs(text), text


def test_runs_of_documents(spark):
    texts = ["a b c d e f  " * 4, "one two\tthree", None, "", " ", "x " * 50_000, "é " * 12 + "end", "a " * 11]
    rows = [(k, t) for k, t in enumerate(texts)] + [(0, texts[0]), (None, "b a " * 9)]
    got = periodic_runs.scan_runs(frame(spark, rows)).collect()
    expected = []
    for doc_id, text in rows:
        w = words(text)
        runs = [(0, 50_000, 1)] if len(w) == 50_000 else all_runs(w)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(x for k, x in enumerate(w) if k not in dropped)
        expected.append((doc_id, runs, left, hashlib.sha256(left.encode()).hexdigest()))
    assert sorted(repr((r[0], [tuple(x) for x in r[1]], r[2], r[3])) for r in got) == sorted(map(repr, expected))
    assert periodic_runs.scan_runs(frame(spark, [])).count() == 0


def spellings(counts):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    others = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {w: min(o, key=lambda x: (-counts[x], x)) if o else None for w, o in others.items()}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(others[w]), counts.get(form[w])))
    return out


def test_spellings_equal_all_comparisons(spark, monkeypatch):
    # Made-up words of few letters, so that bigrams repeat within a word and most words have neighbours.
    rng = np.random.default_rng(4)
    some = ["".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa", "abababa"]
    texts = [" ".join(np.repeat(some, rng.geometric(0.2, len(some)))), "Aaaaa,AAAAA;aaaaaa-1aaaaaa", None, "", "ÀÀÀÀÀ ààààà " * 3]
    rows = [(k, t) for k, t in enumerate(texts)] + [(4, texts[4]), (None, "abababa")]
    monkeypatch.setattr(spelling_variants, "SEGMENT_CHARS", 100)
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 50)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling_variants.group_spellings(frame(spark, rows)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, spellings(counts)))
    assert spelling_variants.group_spellings(frame(spark, [])).count() == 0


def test_pivots_are_the_cheapest_apart():
    rng = np.random.default_rng(8)
    for _ in range(300):
        places = sorted(rng.choice(12, 3, replace=False).tolist())
        costs = rng.integers(1, 9, 3).tolist()
        a, b = spelling_variants.choose_pivots(places, costs)
        best = min(costs[x] + costs[y] for x, y in combinations(range(3), 2) if places[y] - places[x] >= 2)
        assert places[b] - places[a] >= 2 and costs[a] + costs[b] == best


def test_no_similar_groups_of_no_documents(spark):
    assert jaccard_join.similar_groups(frame(spark, [])).count() == 0


def test_words_are_never_sent_to_all_executors(spark):
    words = spark.createDataFrame([(w,) for w in ("river", "rivers", "stone", "stones")], "word string")
    near = spelling_variants.near_words(words)
    assert near.count() == 4
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
