"""The season under settings that change part-way, against the brute-force serial model."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from retailflow.sources.config import CONFIG_SCHEMA, seed_config, setting_periods
from tests.compare import  rows_of_spark
from tests.conftest import data_root

FOLDERS = [n for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), n))]


def test_periods_carry_settings_forward(spark):
    day = lambda d: dt.datetime(2026, 11, d)
    changes = spark.createDataFrame(
        [(3, day(2), None, D("1.10"), None, None), (1, day(3), D("0"), None, None, None),
         (4, day(2), None, D("1.20"), D("0.80"), None), (5, day(4), None, None, None, None)],
        "change_id long, changed_at timestamp_ntz, min_bid_increment decimal(19,4), max_bid_multiplier decimal(5,2), "
        "make_flag0_multiplier decimal(5,2), make_flag1_multiplier decimal(5,2)")
    periods = setting_periods(seed_config(spark.createDataFrame([], CONFIG_SCHEMA)), changes)
    half = D("0.50")
    assert sorted((tuple(r) for r in periods.collect()), key=lambda r: r[0] or day(1)) == [
        (None, D("0.05"), D("1.00"), D("0.75"), half), (day(2), D("0.05"), D("1.20"), D("0.80"), half),
        (day(3), D("0"), D("1.20"), D("0.80"), half), (day(4), D("0"), D("1.20"), D("0.80"), half)]
