"""The text jobs against brute-force versions on small made-up rows, odd ones included."""

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import re
import zlib
from itertools import combinations, product
from urllib.parse import quote

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retailflow.llm import crc32c, exact_dedup, license_scan, packing, quality_model, quality_rules, secret_scan, \
    sharding, simhash_dedup, source_mixing, token_records
from retailflow.llm import jobs as text_jobs
from retailflow.session import scratch_path

WORDS = "the of a river stone über cafe green, walks. home 12 naïve quickly\tonce".split(" ")
#: Columns that share names with those that the jobs use inside.
SCHEMA = "doc_id long, text string, source string, row string, size long, part int, run string, copies int, label string"


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(7)
    texts = [" ".join(rng.choice(WORDS, n)) for n in [3, 60, 70, 80, 90, 120, 300, 2500] * 4]
    near = [t + " end" for t in texts[4:8]]
    return texts + near + [texts[1]] * 6 + [texts[2].replace(" ", "  \n"), None, "", " \t", "one", "one two", "x" * 5000]


def frame(spark, rows):
    return spark.createDataFrame([(d, t, s, "r", 1, 2, "n", 3, "l") for d, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    some = [(k, t, [None, "a", "b", "ß"][k % 4]) for k, t in enumerate(texts)]
    return some + [some[3], some[3], (None, "no id here", "a"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def by_id(row):
    return (row[0] is not None, row[0] or 0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_crc32c_of_known_strings():
    data = [b"123456789", bytes(32), b"\xff" * 32, bytes(range(32))]
    assert crc32c.crc32c(data).tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0x46DD794E]


def test_token_records_round_trip(spark, rows, docs, empty, tokenizer_file, encode):
    index = token_records.write_token_records(docs, scratch_path(spark, "records"), tokenizer_file)
    got = sorted(token_records.read_token_records(index.orderBy(F.rand(1))).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=by_id), strict=True):
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        start += row["n_tokens"]
    assert sorted((by_id(r), r["ids"]) for r in got) == sorted((by_id(r), encode(r[1])) for r in rows)
    none = token_records.write_token_records(empty, scratch_path(spark, "records"), tokenizer_file)
    assert token_records.read_token_records(none).count() == 0


def test_a_changed_record_is_noticed():
    record = token_records._frames([b"some payload that is long enough"])[0]
    assert token_records._payloads([record]) == [b"some payload that is long enough"]
    for place in (0, 9, 20, len(record) - 1):
        broken = bytearray(record)
        broken[place] ^= 1
        with pytest.raises(token_records.BrokenRecord):
            token_records._payloads([bytes(broken)])


def test_tightest_window_is_taken():
    rng = np.random.default_rng(3)
    windows, kept = packing.OpenWindows(64), []
    for k in range(3000):
        if rng.random() < 0.5:
            capacity = int(rng.integers(0, 65))
            windows.add(k, capacity)
            kept += [capacity] * (capacity > 0)
        else:
            length = int(rng.integers(1, 65))
            best = min((c for c in kept if c >= length), default=None)
            found = windows.take_tightest(length)
            assert (found and found[1]) == best
            if best:
                kept.remove(best)


def test_packing_keeps_every_id_once(rows, docs, empty, tokenizer_file, encode):
    pieces = packing.pack_documents(docs, tokenizer_file, 128).collect()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 128
    assert sum(filled.values()) > 0.97 * 128 * len(filled)
    wanted = sorted((by_id(r), at, encode(r[1])[at:at + 128]) for r in rows for at in range(0, len(encode(r[1])), 128))
    assert sorted((by_id(p), p["start"], np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces) == wanted
    assert packing.pack_documents(empty, tokenizer_file).count() == 0


def test_exact_copies(rows, docs, empty):
    digest = {t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for _, t, _ in rows}
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(digest[text], []).append(doc_id)
    keep = {h: min((i for i in ids if i is not None), default=None) for h, ids in groups.items()}
    got = exact_dedup.find_copies(docs).collect()
    assert sorted(map(repr, ((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got))) == \
        sorted(map(repr, ((d, keep[h], len(groups[h]), d == keep[h], h) for d, t, _ in rows for h in [digest[t]])))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(by_id, kept.collect())) == sorted(by_id([i]) for i in keep.values())
    assert exact_dedup.find_copies(empty).count() == 0 and exact_dedup.drop_copies(empty).count() == 0


def slow_fingerprint(text):
    found = [w.encode().lower() for w in words(text)]
    shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance=3):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def test_near_copies(rows, docs, empty, monkeypatch):
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    group = slow_groups(prints)
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = sorted(map(repr, ((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))))
    got = simhash_dedup.find_near_copies(docs).collect()
    assert sorted(repr(tuple(r)) for r in got) == wanted
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(by_id, kept.collect())) == sorted(by_id([i]) for i in first.values())
    assert simhash_dedup.find_near_copies(empty).count() == 0 and simhash_dedup.drop_near_copies(empty).count() == 0


def test_full_blocks_are_split_again_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = 0x8F3A_5C71_09BE_42D6
    prints = {centre}
    while len(prints) < 400:
        prints.add(list(prints)[int(rng.integers(len(prints)))] ^ sum(1 << int(b) for b in rng.choice(64, 3, False)))
    prints = sorted(prints | {int(x) for x in rng.integers(0, 1 << 63, 200)})
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", 20)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash_dedup.find_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    place = {s: k for k, (s,) in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= 3
        old, new = group[place[a]], group[place[b]]
        group = [new if g == old else g for g in group]
    slow = slow_groups(prints)
    assert len(set(group)) == len(set(slow)) == len(set(zip(group, slow)))


def test_rule_ledger(rows, docs, empty):
    def measured(text):
        found = words(text)
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        seen = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), \
            len(lines) - len(set(lines)), len(seen)

    ledger = quality_rules.rule_ledger(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(repr((r["doc_id"], *(r[n] for n in names))) for r in ledger.collect()) == \
        sorted(repr((d, *measured(t))) for d, t, _ in rows)
    verdicts = quality_rules.apply_policy(ledger).collect()
    bits = quality_rules.mask(quality_rules.POLICIES[-1].rules)
    assert all(v["kept"] == (v["failures"] & bits == 0) for v in verdicts)
    for row in quality_rules.ablations(ledger).collect():
        policy = next(quality_rules.mask(p.rules) for p in quality_rules.POLICIES if p.version == row["policy"])
        bit = quality_rules.mask((row["rule"],))
        assert row["failed"] == sum(bool(v["failures"] & bit) for v in verdicts)
        assert row["only_this"] == sum(v["failures"] & policy == bit for v in verdicts)
    assert quality_rules.rule_ledger(empty).count() == 0


def test_source_mix(rows, docs, empty):
    mix = source_mixing.mix_sources(docs, F.array("source"), source_mixing.word_count(F.col("text")))
    taken, sizes = {}, {}
    for r in mix.documents.collect():
        source = r["sources"][0]
        assert 0 <= r["copies"] <= 2
        taken[source] = taken.get(source, 0) + r["copies"] * r["size"]
        sizes[source] = sizes.get(source, 0) + r["size"]
    table = {r["source"]: r for r in mix.sources.collect()}
    assert {s: r["source_size"] for s, r in table.items()} == sizes
    assert sum(r["target"] for r in table.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - r["target"]) <= 0.1 * r["target"] for s, r in table.items())
    mixed = source_mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert source_mixing.repeat_documents(empty).count() == 0


@pytest.mark.parametrize("weights", [(5, 2, 1), (1, 40)])
def test_any_number_of_single_sources(spark, monkeypatch, weights):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 17 * (F.col("id") % 5)).alias("size"), F.when(
        F.col("id") % 90 > 0, F.array(F.when(F.col("id") % 23 > 0, F.concat(F.lit("s"), F.floor(F.sqrt("id") * 2)))))
        .otherwise(F.array().cast("array<string>")).alias("sources"))

    def mixed():
        mix = source_mixing.mix_sources(docs, F.col("sources"), F.col("size"), weights)
        return [sorted(map(repr, table.collect())) for table in (mix.documents, mix.sources)]

    few = mixed()
    monkeypatch.setattr(source_mixing, "MOST_PATTERNS", 5)
    assert mixed() == few and len(few[1]) > 30
    assert source_mixing.mix_sources(docs, F.col("sources"), F.lit(0)).documents.where("copies > 0").count() == 0
    with pytest.raises(ValueError, match="overlapping"):
        source_mixing.mix_sources(docs, F.array(F.col("doc_id").cast("string"), F.lit("a")), F.col("size"))


def test_overlapping_sources_repeat_as_little_as_possible():
    # Source b can only come from the shared documents, so a must take its own ones first.
    flows = source_mixing.route_words({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 2)
    assert flows == {("a",): 100, ("a", "b"): 100}
    flows = source_mixing.route_words({("a",): 100, ("a", "b"): 100}, {"a": 150, "b": 150}, 2)
    assert sum(flows.values()) == 300 and flows[("a", "b")] >= 150


def test_random_flows_meet_the_most_at_the_least_cost():
    rng = np.random.default_rng(3)
    cost = lambda words, size: sum((2 * k + 1) * min(max(words - k * size, 0), size) for k in range(2))
    for _ in range(60):
        names = [("a",), ("b",), ("a", "b"), ("b", "c"), ("c",)]
        patterns = {names[k]: int(rng.integers(0, 4)) for k in rng.permutation(5)[:4]}
        quotas = {s: int(rng.integers(0, 6)) for s in "abc"}
        # Words can be routed if no set of patterns takes more than its sources have.
        groups = [g for n in range(1, 5) for g in combinations(patterns, n)]
        possible = [t for t in product(*(range(2 * size + 1) for size in patterns.values()))
                    if all(sum(x for p, x in zip(patterns, t) if p in g) <= sum(quotas[s] for s in set().union(*g)) for g in groups)]
        price = lambda t: (-sum(t), sum(map(cost, t, patterns.values())))
        found = source_mixing.route_words(patterns, quotas, 2)
        assert price(tuple(found[p] for p in patterns)) == min(map(price, possible))


def test_empty_documents_are_taken_twice_at_most(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 39, "a").otherwise("b").alias("source"),
                                  F.when(F.col("id") % 2 == 0, "").otherwise("w " * 50).alias("text"))
    mix = source_mixing.mix_sources(docs, F.array("source"), source_mixing.word_count(F.col("text")), share=2)
    assert {r["copies"] for r in mix.documents.collect()} == {2}


def test_shards(rows, docs, empty, spark):
    shards = sharding.assign_shards(docs, 5).collect()
    assert sorted(repr((r["doc_id"], r["size"], r["text_crc32"])) for r in shards) == \
        sorted(repr((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))) for d, t, _ in rows)
    for k in range(5):
        slots = sorted(r["slot"] for r in shards if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty).count() == 0
    # One text holds a third of the rows and still spreads evenly.
    many = spark.range(6000).select(F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r["n"] for r in sharding.assign_shards(many, 8).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)


def test_written_shards_hold_every_row(docs, rows, spark):
    folder = scratch_path(spark, "shards")
    sharding.write_shards(docs, folder, 4)
    written = spark.read.parquet(folder)
    assert written.count() == len(rows) and set(docs.columns) <= set(written.columns)


def test_written_shards_lie_as_assigned(docs, rows, empty, spark):
    written = sharding.write_shards(docs, scratch_path(spark, "shards"), 4)
    assert sorted(repr(tuple(r)) for r in written.select("doc_id", "text", "source").collect()) == sorted(map(repr, rows))
    described = sharding.describe_shards(written)
    assert sorted(map(repr, described.collect())) == sorted(map(repr, sharding.assign_shards(docs, 4).collect()))
    assert sharding.write_shards(empty, scratch_path(spark, "shards"), 4).count() == 0
    with pytest.raises(ValueError):
        sharding.write_shards(docs.withColumn("shard", F.lit(1)), scratch_path(spark, "shards"))


def test_shard_layout_comes_from_written_documents(docs, spark, monkeypatch):
    folders = []
    write = sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda d, folder, n: folders.append(folder) or write(d, folder, n))
    folder = scratch_path(spark, "given")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert text_jobs.shard_layout(spark, folder).count() == docs.count() == spark.read.parquet(*folders).count()


# The credentials below are made up for the test.
SECRET = "api_key = 'Zx81kLmNoP42'"


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""),
    lambda s: quote(quote(s, safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(zlib.compress(base64.b64encode(s.encode()))).decode(),
    lambda s: quote(base64.b64encode(gzip.compress(quote(s, safe="").encode())).decode(), safe=""),
])
def test_encoded_secrets_are_found_in_place(wrap):
    inner = wrap(SECRET)
    text = f"überall steht {inner} im Text"
    plain, found, skipped = secret_scan.find_secrets(text)
    assert plain == [] and skipped == 0
    assert found and all(14 <= a < b <= 14 + len(inner) for a, b, _ in found)


@pytest.mark.parametrize("before", ["path/", "k_", "v1-", "https://example.com/d/", "a/b/c/d/e/f/", "id="])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_encoded_secrets_behind_paths_and_names(before, pack):
    word = base64.b64encode(pack(SECRET.encode())).decode()
    found = secret_scan.find_secrets(f"see {before}{word} there")[1]
    assert found and all(4 <= a <= 4 + len(before) and b == 4 + len(before + word) for a, b, _ in found)


@pytest.mark.parametrize("before", ["Prix\u00a0: ".encode(), "\u3000\u200d\u00ad\ufeff\f".encode(), "caf\u00e9 ".encode("latin-1"),
                                    bytes(range(256))])
def test_secrets_beside_unprintable_characters(before):
    data = before + SECRET.encode()
    for word in [base64.b64encode(data).decode(), base64.b64encode(gzip.compress(data)).decode()]:
        assert secret_scan.find_secrets(word)[1] == {(0, len(word), 0)}
    assert secret_scan.find_secrets("".join(f"%{b:02X}" for b in data))[1]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize("around", [("see ", " there"), ("see\n", "\nthe next line"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END")])
def test_secrets_in_wrapped_base64(pack, line_break, around):
    # The secret crosses the end of the first line; the rest is noise that doesn't compress.
    noise = base64.b85encode(np.random.default_rng(1).bytes(150)).decode()
    word = base64.b64encode(pack(f"{noise[:45]} {SECRET} {noise[45:]}".encode())).decode().rstrip("=")
    lines = line_break.join(word[k:k + 76] for k in range(0, len(word), 76))
    text = lines.join(around)
    found = secret_scan.find_secrets(text)[1]
    assert found and all(len(around[0]) <= a < b <= len(around[0] + lines) for a, b, _ in found)


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, bz2.compress, lzma.compress])
def test_secrets_in_all_members_and_beyond_the_limit(pack):
    secret, noise = SECRET.encode(), bytes(range(128, 256)) * 400
    joined = pack(b"first") + pack(secret[:9]) + pack(secret[9:])
    large = pack(noise + secret + noise)
    for data, n_large in [(joined, 0), (pack(joined), 0), (pack(b"first") + bytes(20) + pack(secret), 0), (large, 1),
                          (pack(large + pack(b"end")), 1)]:
        word = base64.b64encode(data).decode()
        _, found, in_blocks = secret_scan.find_secrets(word, most_layer_bytes=10_000)
        assert found == {(0, len(word), 0)} and in_blocks == n_large
    nested = secret
    for _ in range(120):
        nested = pack(nested)
    assert secret_scan.find_secrets(base64.b64encode(nested).decode())[1]


def test_one_word_before_a_line_break_keeps_its_place():
    word = base64.b64encode(SECRET.encode()).decode().rstrip("=")
    assert secret_scan.find_secrets(f"{word}\nand more\n{word}\n{word}")[1] == \
        {(a, a + len(word), 0) for a in (0, len(word) + 10, 2 * len(word) + 11)}


def test_plain_secrets_and_odd_rows(docs, empty, rows):
    text = 'Token: "abcdefgh12" secret=short AKIAABCDEFGHIJKL 0123456789abcdef0123456789abcdef'
    assert secret_scan.find_secrets(text)[0] == [(0, 18, 0), (33, 49, 1), (50, 82, 2)]
    assert secret_scan.find_secrets(None) == ([], set(), 0)
    assert secret_scan.scan_secrets(docs).where("size(found) > 0").count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0
    bomb = base64.b64encode(zlib.compress(bytes(100_000))).decode()
    assert secret_scan.find_secrets(bomb, most_layer_bytes=10_000)[2] == 1


def test_license_statements(docs, empty, spark):
    texts = ["All rights  reserved. (CC-BY) all rights reserved", "some words\nReleased under the MIT License.",
             "permission is hereby granted free of charge to any person getting a copy of this software and associated "
             "documentation files to deal in the software without restriction", "license of the mit", None, "",
             "word " * 300_000 + "GNU General Public License"]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(frame(spark, [(k, t, "a") for k, t in enumerate(texts)])).collect()}
    labels = {k: sorted((m["label"], m["start"]) for m in r["matches"]) for k, r in found.items()}
    assert labels == {0: [("cc-by", 3), ("reserved", 0), ("reserved", 5)], 1: [("mit", 2)], 2: [("mit", 0)], 3: [], 4: [],
                      5: [], 6: [("gpl", 300_001)]}
    assert found[6]["n_words"] == 300_004 and 0.8 <= found[2]["matches"][0]["score"] < 1
    assert license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("label, text", [
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies'),
    ("mit", "This package is released under the terms of the MIT License."),
    ("cc0", "To the extent possible under law, Ada has waived all copyright and related or neighboring rights to Primer."),
    ("cc0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
            "related or neighboring rights to this work."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted (subject to the "
            "limitations in the disclaimer below) provided that the following conditions are met:"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "See https://creativecommons.org/licenses/by-nc/4.0/ for details."),
    ("mit", "# SPDX-License-Identifier: MIT"),
    ("gpl", "// SPDX-License-Identifier: GPL-2.0-only"),
    ("apache-2.0", "The code is under the Apache License 2.0."),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
])
def test_standard_notices_with_added_words(label, text):
    known = license_scan.templates()
    index = license_scan.LicenseIndex(known, {})
    # The second copy crosses the end of a block of words.
    for before in ["", "word " * 209_710]:
        _, found = index.find(f"{before}{text}\n{text}".encode())
        assert [known[m.template].label for m in found if not known[m.template].exact].count(label) == 2


def test_scattered_words_are_no_notice():
    index = license_scan.LicenseIndex(license_scan.templates(), {})
    text = "The license was released by a school, MIT, and under it the students may copy software free of charge."
    assert index.find(text.encode())[1] == set()


def test_quality_of_held_out_documents(spark, docs, empty):
    rng = np.random.default_rng(11)
    good = [" ".join(rng.choice(WORDS, 80)) for _ in range(300)]
    bad = [" ".join(["!!".join(rng.choice(WORDS, 2)).upper()] * 40) for _ in range(100)]
    rows = frame(spark, [(k, t, "a") for k, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(rows, labels).collect()
    held = [r for r in scored if r["held_out"]]
    assert sorted(r["doc_id"] for r in held) == [k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sum(r["predicted"] == int(r["doc_id"] < 300) for r in held) >= 0.95 * len(held)
    kept = quality_model.keep_good(rows, labels)
    assert kept.columns == rows.columns and 290 <= kept.count() <= 310
    for some in (docs, empty):
        odd = quality_model.score_quality(some, labels.limit(0)).collect()
        assert all(r["score"] == 0.5 for r in odd) and len(odd) == some.count()
