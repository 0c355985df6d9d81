"""Stored tables: configuration seeding and updates, keyed updates and idempotent appends.

Rows are made up for the test.
"""

import datetime as dt
import os
import re
from decimal import Decimal as D

import pytest

from retailflow.operators import audit
from retailflow.schemas import REQUEST_SCHEMA
from retailflow.sources.config import (config_from_table, default_config_row, seed_config,
                                       update_config, update_rows)
from retailflow.sources.requests import append_requests, days_of_log, requests_of_day
from retailflow.sources.store import read_table, replace_table
from retailflow.sources.tables import SchemaMismatch, read_requests


def test_seed_config_never_overwrites(spark):
    empty = spark.createDataFrame([], default_config_row(spark).schema)
    seeded = seed_config(empty)
    assert config_from_table(seeded).min_bid_increment == D("0.05")
    changed = update_config(seeded, min_bid_increment="0.10")
    assert config_from_table(seed_config(changed)).min_bid_increment == D("0.10")
    assert config_from_table(changed).max_bid_multiplier == D("1.00")
    with pytest.raises(ValueError):
        update_config(seeded, no_such_threshold=1)


def test_update_rows_changes_only_given_values(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, s string, n long")
    changes = spark.createDataFrame([(2, None, 99), (3, "c", 30)], "k long, s string, n long")
    got = sorted(tuple(r) for r in update_rows(table, changes, "k").collect())
    assert got == [(1, "a", 10), (2, "b", 99)]


def _request(seq, day):
    ts = dt.datetime(2026, 11, day)
    return (seq, ts, ts, "bid", 1, 7, D("1.00"), None, None, None, None, "web")


def test_append_adds_each_seq_once(spark, scratch):
    log = os.path.join(scratch, "log")
    first = spark.createDataFrame([_request(1, 16), _request(2, 17), _request(2, 17)], REQUEST_SCHEMA)
    second = spark.createDataFrame([_request(3, 18), _request(1, 16)], REQUEST_SCHEMA)
    append_requests(first, log)
    append_requests(second, log)
    final = append_requests(second, log)
    assert sorted(r.seq for r in final.collect()) == [1, 2, 3]


def test_one_day_of_the_log_is_read_alone(spark, scratch):
    log = os.path.join(scratch, "log")
    append_requests(spark.createDataFrame([_request(k, 1 + k % 20) for k in range(60)], REQUEST_SCHEMA), log)
    plan = requests_of_day(spark, log, dt.date(2026, 11, 3))._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part_day#\d+ = 2026-11-03", plan)
    assert [r.seq for r in requests_of_day(spark, log, dt.date(2026, 11, 3)).orderBy("seq").collect()] == [2, 22, 42]
    assert days_of_log(spark, log) == [dt.date(2026, 11, 1 + k) for k in range(20)]


def test_replace_table_reads_back_the_new_version(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.createDataFrame([(1,)], "x long"), path)
    replace_table(read_table(spark, path).selectExpr("x + 1 as x"), path)
    assert [r.x for r in read_table(spark, path).collect()] == [2]


def test_request_log_schema_is_checked(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "x")], "seq long, op string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_requests(spark, path)


def test_repeated_keys_are_found_whatever_task_counts_them(spark, monkeypatch):
    monkeypatch.setattr(audit, "KEYS_PER_TASK", 3)
    keys = spark.createDataFrame([(k % 17,) for k in range(20)] + [(None,), (None,)], "order_id long")
    repeated = audit._duplicates(keys, "order_id")
    assert repeated.rdd.getNumPartitions() == 8
    assert {r["order_id"] for r in repeated.collect()} == {0, 1, 2, None}
