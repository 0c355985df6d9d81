"""Site-selection jobs over one data folder: each takes (spark, folder) and returns a DataFrame.

``store_site_selection`` is the full job that also writes the five published reports; the other
functions return one report or intermediate each, computed from the same operators.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import sites
from retailflow.session import scratch_path
from retailflow.sources.store import materialize, read_table, replace_table, table_exists
from retailflow.sources.tables import load_tables


def top_resellers(spark: SparkSession, folder: str) -> DataFrame:
    return sites.top_resellers(load_tables(spark, folder))


def reseller_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return sites.reseller_leaderboard(load_tables(spark, folder))


def excluded_cities(spark: SparkSession, folder: str) -> DataFrame:
    return sites.excluded_cities_report(load_tables(spark, folder))


def fanout_only_resellers(spark: SparkSession, folder: str) -> DataFrame:
    return sites.fanout_only_resellers(load_tables(spark, folder))


def city_zip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_zip_prefix(load_tables(spark, folder))


def city_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_category_coverage(load_tables(spark, folder))


def city_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_metrics(load_tables(spark, folder))


def stored_metrics(spark: SparkSession, t) -> DataFrame:
    """City metrics written once below the checkpoint root; the pick steps and reports then
    read one small stored table instead of recomputing the joins behind it."""
    return materialize(sites.city_metrics(t), scratch_path(spark, "city-metrics"))


def refresh_city_metrics(spark: SparkSession, folder: str, out: str, until: dt.date) -> DataFrame:
    """City metrics over the orders dated before ``until``, reading only those since the last refresh.

    The demand so far is stored under ``out/demand`` with the day up to which it holds; new orders are added to it.
    With no later ``until`` than before, the stored demand stays as it is.
    """
    t, path = load_tables(spark, folder), os.path.join(out, "demand")
    stored = read_table(spark, path) if table_exists(spark, path) else None
    since = stored.agg(F.max("until")).first()[0] if stored is not None else None
    if since is None or since < until:
        demand = sites.city_demand(t, since, until)
        if since is not None:
            demand = sites.add_demand(stored.drop("until"), demand)
        stored = replace_table(demand.withColumn("until", F.lit(until)), path)
    return sites.metrics_of_demand(t, stored)


def city_metrics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The city metrics as a yearly refresh gives them: each year's orders are added to the stored demand."""
    out = scratch_path(spark, "city-demand")
    years = load_tables(spark, folder).order_headers.agg(F.year(F.min("order_date")), F.year(F.max("order_date"))).first()
    if years[0] is None:
        return city_metrics(spark, folder)
    for year in range(*years):
        refresh_city_metrics(spark, folder, out, dt.date(year + 1, 1, 1))
    return refresh_city_metrics(spark, folder, out, dt.date(years[1] + 1, 1, 1))


def rank_cities(spark: SparkSession, folder: str) -> DataFrame:
    return sites.rank_cities(sites.city_metrics(load_tables(spark, folder)))


def pick_sites(spark: SparkSession, folder: str) -> DataFrame:
    return sites.pick_sites(stored_metrics(spark, load_tables(spark, folder)))


def pick_sites_greedy(spark: SparkSession, folder: str) -> DataFrame:
    store = lambda picks: materialize(picks, scratch_path(spark, "picks"))
    return sites.pick_sites_greedy(stored_metrics(spark, load_tables(spark, folder)), k=5,
                                   store_step=store)


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sites.category_breakdown(t, sites.pick_sites(stored_metrics(spark, t)))


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sites.yearly_trend(t, sites.pick_sites(stored_metrics(spark, t)))


def city_trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sites.city_trend_direction(sites.yearly_trend(t, sites.pick_sites(stored_metrics(spark, t))))


def site_selection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sites.site_selection_funnel(load_tables(spark, folder))


def city_customer_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_customer_count_approx(load_tables(spark, folder))


def city_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_category_revenue(load_tables(spark, folder))


def city_site_scores(spark: SparkSession, folder: str) -> DataFrame:
    metrics = stored_metrics(spark, load_tables(spark, folder))
    return sites.city_site_scores(metrics, sites.pick_sites(metrics))


def metro_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    metrics = stored_metrics(spark, t)
    return sites.metro_demand(metrics, sites.customer_spend(t, metrics))


def city_customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    metrics = stored_metrics(spark, t)
    spend = materialize(sites.customer_spend(t, metrics), scratch_path(spark, "customer-spend"))
    return sites.city_customer_concentration(metrics, spend)


def reseller_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sites.reseller_overlap(t, sites.pick_sites(stored_metrics(spark, t)))


def store_assortment(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    metrics = stored_metrics(spark, t)
    return sites.store_assortment(t, metrics, sites.pick_sites(metrics))


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return sites.city_spellings(load_tables(spark, folder))


def pick_history(spark: SparkSession, folder: str) -> DataFrame:
    """The picks as of the end of each year with orders: one site selection for each calendar year."""
    t = load_tables(spark, folder)
    years = sorted(r[0] for r in t.order_headers.select(F.year("order_date")).distinct().collect())
    picks = None
    for year in years:
        one = sites.pick_sites(stored_metrics(spark, t.until_year(year))).select(F.lit(year).alias("as_of_year"), "*")
        picks = one if picks is None else picks.unionByName(one)
    if picks is None:
        raise ValueError("there are no orders to choose sites by")
    return sites.pick_history(materialize(picks, scratch_path(spark, "pick-history")))


REPORTS = ("reseller_leaderboard", "excluded_cities", "rank_cities", "category_breakdown",
           "yearly_trend")


def run_site_selection(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The whole job: store the excluded cities and city metrics, pick the sites from them and
    replace the five report tables under ``out``. Returns the stored picks.

    The stored intermediates cut the lineage, so every report reads the same excluded cities and
    metrics, and a lost executor re-reads them instead of recomputing the joins.
    """
    t = load_tables(spark, folder)
    excluded = replace_table(sites.excluded_cities(t), os.path.join(out, "_excluded_cities"))
    metrics = replace_table(sites.city_metrics(t, excluded=excluded),
                            os.path.join(out, "_city_metrics"))
    picks = replace_table(sites.pick_sites(metrics), os.path.join(out, "_picks"))
    reports = {
        "reseller_leaderboard": sites.reseller_leaderboard(t),
        "excluded_cities": excluded.orderBy("city", "state_name"),
        "rank_cities": sites.rank_cities(metrics),
        "category_breakdown": sites.category_breakdown(t, picks),
        "yearly_trend": sites.yearly_trend(t, picks),
    }
    for name, df in reports.items():
        replace_table(df, os.path.join(out, name))
    return picks


def store_site_selection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the job into ``out`` (a fresh folder below the checkpoint root when not given)."""
    out = out or scratch_path(spark, "site-selection")
    return run_site_selection(spark, folder, out)
