"""Hand cases for site selection on tables the test builds (all rows made up)."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from retailflow.functions.columns import average_money, zip_prefix
from retailflow.operators import sites
from retailflow.sources.tables import load_tables

METRICS = ("city string, state_name string, total_revenue decimal(29,4), customer_count long, "
           "order_count long, avg_order_value decimal(19,4), zip_prefix int")


def metrics(spark, rows):
    return spark.createDataFrame([(c, s, D(r), 1, 1, D(r), z) for c, s, r, z in rows], METRICS)


def test_second_pick_is_farther_than_the_gap(spark):
    m = metrics(spark, [("A", "S", "50", 907), ("B", "S", "40", 915), ("C", "S", "30", 927),
                        ("D", "S", "20", None), ("E", "S", "10", 947)])
    picks = [(r.pick, r.city, r.zip_prefix) for r in sites.pick_sites(m).orderBy("pick").collect()]
    assert picks == [(1, "A", 907), (2, "E", 947)]
    greedy = [r.city for r in sites.pick_sites_greedy(m, k=5).orderBy("pick").collect()]
    assert greedy == ["A", "E"]


def test_a_null_first_prefix_gives_one_pick(spark):
    m = metrics(spark, [("A", "S", "50", None), ("B", "S", "40", 100)])
    assert [r.city for r in sites.pick_sites(m).collect()] == ["A"]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    m = metrics(spark, [("A", "S", "10", 1), ("B", "S", "10", 2), ("C", "S", "5", 3)])
    ranks = [(r.city, r.revenue_rank) for r in sites.rank_cities(m).orderBy("city").collect()]
    assert ranks == [("A", 1), ("B", 1), ("C", 3)]


def test_prefix_and_average_rules(spark):
    df = spark.createDataFrame([("02139",), ("02140",), ("90210",), ("K1A 0B1",), (" 021",)], "p string")
    assert [r.z for r in df.select(zip_prefix(F.col("p")).alias("z")).collect()] == [21, 21, 902, None, None]
    cases = [(D("2"), 3, D("0.6666")), (D("-2"), 3, D("-0.6666")),
             # One ten-thousandth short of 123.4567 for each of many orders.
             (D("123.4567") * 30_000_000 - D("0.0001"), 30_000_000, D("123.4566"))]
    df = spark.createDataFrame(cases, "total decimal(29,4), n long, want decimal(19,4)")
    assert [r.a for r in df.select(average_money(F.col("total"), F.col("n")).alias("a")).collect()] == [c[2] for c in cases]


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_reseller_revenue_counts_each_us_address_row(spark, scratch):
    """Store 1 sells 60 and has addresses in two US cities; store 2 sells 100 from one."""
    day = dt.datetime(2025, 1, 1)
    _write(spark, scratch, "state_provinces", [(1, "AA", "Alpha", "US"), (2, "BB", "Beta", "US")],
           "state_id int, state_code string, name string, country_code string")
    _write(spark, scratch, "stores", [(1, "X"), (2, "Y")], "store_id long, name string")
    _write(spark, scratch, "addresses",
           [(11, "North", 1, "10001"), (12, "South", 2, "20001"), (21, "East", 1, "30001")],
           "address_id long, city string, state_id int, postal_code string")
    _write(spark, scratch, "store_addresses",
           [(1, 11, "Main Office"), (1, 12, "Shipping"), (2, 21, "Main Office")],
           "store_id long, address_id long, address_type string")
    _write(spark, scratch, "customers", [(100, 1), (200, 2)], "customer_id long, store_id long")
    _write(spark, scratch, "order_headers",
           [(1, 100, 11, day, D("60.00")), (2, 200, 21, day, D("100.00"))],
           "order_id long, customer_id long, ship_to_address_id long, order_date timestamp_ntz, "
           "total_due decimal(19,4)")
    t = load_tables(spark, scratch)
    top = [(r.rank, r.store_id, r.revenue) for r in sites.top_resellers(t).orderBy("rank").collect()]
    assert top == [(1, 1, D("120.0000")), (2, 2, D("100.0000"))]
    board = [(r.store_id, r.city, r.total_sales)
             for r in sites.reseller_leaderboard(t).orderBy("rank").collect()]
    assert board == [(2, "East", D("100.0000")), (1, "North", D("60.0000")), (1, "South", D("60.0000"))]
    assert sorted(tuple(r) for r in sites.excluded_cities(t).collect()) == [
        ("East", "Alpha"), ("North", "Alpha"), ("South", "Beta")]
