import datetime as dt
import re

import pytest

from retailflow.operators import sites_sql
from retailflow.plans import site_jobs
from tests.compare import assert_same_rows, duck

CASES = [
    ("reseller_overlap", sites_sql.RESELLER_OVERLAP_SQL),
    ("store_assortment", sites_sql.STORE_ASSORTMENT_SQL),
    ("city_spellings", sites_sql.CITY_SPELLINGS_SQL),
    ("city_site_scores", sites_sql.CITY_SITE_SCORES_SQL),
    ("metro_demand", sites_sql.METRO_DEMAND_SQL),
    ("city_customer_concentration", sites_sql.CITY_CUSTOMER_CONCENTRATION_SQL),
    ("top_resellers", sites_sql.TOP_RESELLERS_SQL),
    ("reseller_leaderboard", sites_sql.RESELLER_LEADERBOARD_SQL),
    ("excluded_cities", sites_sql.EXCLUDED_CITIES_SQL),
    ("city_zip_prefix", sites_sql.CITY_ZIP_PREFIX_SQL),
    ("city_category_coverage", sites_sql.CITY_CATEGORY_COVERAGE_SQL),
    ("city_metrics", sites_sql.CITY_METRICS_SQL),
    ("city_metrics_refresh", sites_sql.CITY_METRICS_SQL),
    ("rank_cities", sites_sql.RANK_CITIES_SQL),
    ("pick_sites", sites_sql.PICK_SITES_SQL),
    ("category_breakdown", sites_sql.CATEGORY_BREAKDOWN_SQL),
    ("yearly_trend", sites_sql.YEARLY_TREND_SQL),
    ("site_selection_funnel", sites_sql.SITE_SELECTION_FUNNEL_SQL),
    ("fanout_only_resellers", sites_sql.FANOUT_ONLY_RESELLERS_SQL),
    ("city_category_revenue", sites_sql.CITY_CATEGORY_REVENUE_SQL),
    ("city_trend_direction", sites_sql.CITY_TREND_DIRECTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_site_query_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(site_jobs, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:15], ids=[c[0] for c in CASES[:15]])
def test_site_query_on_dirty_copy(spark, name, sql):
    import os
    from tests.conftest import data_root
    folder = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    df = getattr(site_jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)


def test_pick_history_ends_with_the_current_picks(spark, sf0001):
    rows = site_jobs.pick_history(spark, sf0001).collect()
    last = max(r.as_of_year for r in rows)
    now = {tuple(r) for r in site_jobs.pick_sites(spark, sf0001).collect()}
    assert {tuple(r)[1:-1] for r in rows if r.as_of_year == last} == now
    cities = {r[1:3] for r in now}
    assert len({r.as_of_year for r in rows}) > 1 and all(r.lasting == ((r.city, r.state_name) in cities) for r in rows)


def test_pick_history_sees_no_later_orders(spark, sf0001):
    from retailflow.operators import sites
    from retailflow.sources.tables import load_tables
    year = min(r.as_of_year for r in site_jobs.pick_history(spark, sf0001).collect())
    con = duck(sf0001)
    con.execute(f"CREATE OR REPLACE VIEW order_headers AS SELECT * FROM read_parquet('{sf0001}/order_headers.parquet') "
                f"WHERE year(order_date) <= {year}")
    assert_same_rows(sites.pick_sites(sites.city_metrics(load_tables(spark, sf0001).until_year(year))), con, sites_sql.PICK_SITES_SQL)


def test_a_refresh_reads_only_new_orders_and_a_repeated_one_adds_nothing(spark, scratch, sf0001):
    from retailflow.sources.store import read_table
    days = [dt.date(2000, 1, 1), dt.date(2100, 1, 1)]
    metrics = [sorted(map(tuple, site_jobs.refresh_city_metrics(spark, sf0001, scratch, d).collect())) for d in (*days, *days)]
    assert metrics[1] == metrics[2] == metrics[3] == sorted(map(tuple, site_jobs.city_metrics(spark, sf0001).collect()))
    assert read_table(spark, f"{scratch}/demand").select("until").distinct().collect() == [(days[1],)]


def test_the_trend_skips_old_orders_in_the_scan(spark, sf0001):
    plan = site_jobs.yearly_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date,", plan)
