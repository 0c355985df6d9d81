"""Store site selection: rank resellers, exclude their cities, score the rest, pick sites.

A city is the exact pair (city name, state name): case, blanks and Unicode form all count, and
equal names in two states are two cities. Individuals are customers without a store; they are
placed by the order's ship-to address, resellers by their stores' business addresses.

Every function here is a composition of joins and aggregates; only the Unicode form of city names needs Python. Large
inputs (orders, order lines) are aggregated before they meet other tables where the result
allows it, and the chosen sites are broadcast only after a limit bounds them to a few rows.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retailflow.functions.columns import (attach_one_row, average_money, lookup, money_sum, position,
                                          zip_prefix)
from retailflow.schemas import MONEY_SUM
from retailflow.sources.tables import Tables

CITY = ["city", "state_name"]


def states(t: Tables) -> DataFrame:
    return t.state_provinces.select("state_id", F.col("name").alias("state_name"), "country_code")


def located_addresses(t: Tables, country: str | None = None) -> DataFrame:
    """Addresses with their state's name; only those in ``country`` when it is given."""
    s = states(t)
    if country is not None:
        s = s.filter(F.col("country_code") == F.lit(country))
    return t.addresses.join(s, "state_id").select("address_id", "city", "state_name",
                                                  "postal_code", "country_code")


def individual_orders(t: Tables) -> DataFrame:
    """Orders of customers that exist and have no store."""
    individuals = t.customers.filter(F.col("store_id").isNull()).select("customer_id")
    return t.order_headers.join(individuals, "customer_id", "left_semi")


def individual_orders_by_city(t: Tables, country: str | None = "US") -> DataFrame:
    """Individuals' orders with the city of their ship-to address."""
    addr = located_addresses(t, country).select(
        F.col("address_id").alias("ship_to_address_id"), "city", "state_name")
    return individual_orders(t).join(addr, "ship_to_address_id")


def line_categories(t: Tables) -> DataFrame:
    """Order lines whose product exists, with the category name (null when unreachable)."""
    cats = t.product_categories.select("category_id", F.col("name").alias("category"))
    subs = t.product_subcategories.select("subcategory_id", "category_id")
    prod = t.products.select("product_id", "subcategory_id")
    prod_cat = lookup(lookup(prod, subs, "subcategory_id", "product_id"), cats, "category_id",
                      "product_id").select(
        "product_id", "category")
    return t.order_details.join(prod_cat, "product_id").select(
        "order_id", "detail_id", "product_id", "order_qty", "line_total", "category")


# ---------------------------------------------------------------- resellers (R1-R3)

def store_order_revenue(t: Tables) -> DataFrame:
    """Sum of total_due per store over its contacts' orders, each order once.

    Orders are summed per customer first, so only one row per customer meets the customer table.
    """
    per_customer = t.order_headers.groupBy("customer_id").agg(money_sum("total_due").alias("rev"))
    contacts = t.customers.filter(F.col("store_id").isNotNull()).select("customer_id", "store_id")
    return (per_customer.join(contacts, "customer_id").groupBy("store_id")
            .agg(F.sum("rev").cast(MONEY_SUM).alias("single_revenue")))


def store_country_address_rows(t: Tables, country: str = "US") -> DataFrame:
    """Each store's address rows in ``country`` with city and state name; stores must exist."""
    addr = located_addresses(t, country).select("address_id", "city", "state_name")
    return (t.store_addresses.join(t.stores.select("store_id"), "store_id")
            .join(addr, "address_id").select("store_id", "address_id", "address_type",
                                              "city", "state_name"))


def reseller_revenue(t: Tables, country: str = "US") -> DataFrame:
    """Every store with a US address row, contacts and orders: revenue counted once per
    US address row (so k rows multiply it by k), beside its revenue counted once."""
    rows = (store_country_address_rows(t, country).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("address_rows")))
    return (store_order_revenue(t).join(rows, "store_id")
            .withColumn("revenue", (F.col("single_revenue") * F.col("address_rows")).cast(MONEY_SUM)))


def top_resellers(t: Tables, n: int = 30, country: str = "US") -> DataFrame:
    """The n stores with the largest revenue counted once per in-country address row."""
    top = reseller_revenue(t, country).orderBy(F.desc("revenue"), "store_id").limit(n)
    return top.select(position([F.desc("revenue"), F.asc("store_id")]).alias("rank"),
                      "store_id", "revenue")


def reseller_leaderboard(t: Tables, n: int = 30, country: str = "US") -> DataFrame:
    """Top n (store, city, state) groups by sales: each group counts the store's orders once per
    address row of the store in that city."""
    rows = (store_country_address_rows(t, country).groupBy("store_id", "city", "state_name")
            .agg(F.count(F.lit(1)).alias("address_rows")))
    groups = (store_order_revenue(t).join(rows, "store_id")
              .withColumn("total_sales",
                          (F.col("single_revenue") * F.col("address_rows")).cast(MONEY_SUM))
              .join(t.stores.select("store_id", F.col("name").alias("store_name")), "store_id"))
    order = [F.desc("total_sales"), F.asc("store_id"), F.asc("city"), F.asc("state_name")]
    top = groups.orderBy(*order).limit(n)
    return top.select(position(order).alias("rank"), "store_id", "store_name", "city",
                      "state_name", "total_sales")


def excluded_cities(t: Tables, top: DataFrame | None = None, country: str = "US") -> DataFrame:
    """Distinct in-country cities of all business addresses of the top resellers."""
    top = top if top is not None else top_resellers(t, country=country)
    return (store_country_address_rows(t, country)
            .join(F.broadcast(top.select("store_id")), "store_id")
            .select(*CITY).distinct())


def excluded_cities_report(t: Tables, country: str = "US") -> DataFrame:
    """The excluded cities in presentation order (by city)."""
    return excluded_cities(t, country=country).orderBy("city", "state_name")


def fanout_only_resellers(t: Tables, n: int = 30, country: str = "US") -> DataFrame:
    """Stores in the top n only because their revenue counts once per address row."""
    revenue = reseller_revenue(t, country)
    top = top_resellers(t, n, country)
    single_order = [F.desc("single_revenue"), F.asc("store_id")]
    single_top = revenue.orderBy(*single_order).limit(n).select("store_id")
    return (top.join(single_top, "store_id", "left_anti")
            .join(revenue.select("store_id", "single_revenue",
                                 F.col("address_rows").alias("us_address_rows")), "store_id")
            .select("store_id", "rank", "revenue", "single_revenue", "us_address_rows"))


# ---------------------------------------------------------------- cities (R4-R7)

def city_zip_prefix(t: Tables) -> DataFrame:
    """Most frequent three-digit postal prefix per city over all its addresses, any country;
    ties go to the smaller prefix, and a city without a usable code gets null."""
    addr = located_addresses(t).withColumn("prefix", zip_prefix(F.col("postal_code")))
    counts = addr.groupBy("city", "state_name", "prefix").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.when(F.col("prefix").isNotNull(), F.struct(F.col("n"), (-F.col("prefix")).alias("neg"))))
    return (counts.groupBy(*CITY).agg(best.alias("best"))
            .select(*CITY, (-F.col("best.neg")).cast("int").alias("zip_prefix")))


def city_category_coverage(t: Tables) -> DataFrame:
    """Distinct category names individuals bought per ship-to city, any country."""
    orders = individual_orders_by_city(t, country=None).select("order_id", *CITY)
    lines = line_categories(t).select("order_id", "category")
    return (orders.join(lines, "order_id").groupBy(*CITY)
            .agg(F.countDistinct("category").alias("category_count")))


def city_demand(t: Tables, since=None, until=None, country: str = "US") -> DataFrame:
    """What individuals ordered in each in-country city, in rows that can be added up: revenue, orders, and which
    customers of a range of 32,768 ids ordered, as a bitmap of 4 KB.

    Only orders dated from ``since`` on and before ``until`` count, where these are given. Customers are placed, and
    taken for individuals, by what the tables say now.
    """
    orders = individual_orders_by_city(t, country)
    for bound, keep in ((since, F.col("order_date") >= F.lit(since)), (until, F.col("order_date") < F.lit(until))):
        if bound is not None:
            orders = orders.filter(keep)
    return orders.groupBy(*CITY, F.bitmap_bucket_number("customer_id").alias("id_range")).agg(
        money_sum("total_due").alias("revenue"), F.count("order_id").alias("orders"),
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))


def add_demand(one: DataFrame, other: DataFrame) -> DataFrame:
    """The demand of two sets of orders together; a customer who is in both counts once."""
    return one.unionByName(other).groupBy(*CITY, "id_range").agg(
        money_sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.bitmap_or_agg("customers").alias("customers"))


def metrics_of_demand(t: Tables, demand: DataFrame, excluded: DataFrame | None = None, coverage: DataFrame | None = None,
                      min_categories: int = 3, country: str = "US") -> DataFrame:
    """The metrics of ``city_metrics`` from stored demand, without reading the orders behind it."""
    totals = demand.groupBy(*CITY).agg(money_sum("revenue").alias("total_revenue"),
                                       F.sum(F.bitmap_count("customers")).alias("customer_count"), F.sum("orders").alias("order_count"))
    return _eligible_metrics(t, totals, excluded, coverage, min_categories, country)


def city_metrics(t: Tables, excluded: DataFrame | None = None, coverage: DataFrame | None = None,
                 min_categories: int = 3, country: str = "US") -> DataFrame:
    """Individuals' demand per in-country city that is not excluded and buys enough categories."""
    totals = individual_orders_by_city(t, country).groupBy(*CITY).agg(
        money_sum("total_due").alias("total_revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count("order_id").alias("order_count"))
    return _eligible_metrics(t, totals, excluded, coverage, min_categories, country)


def _eligible_metrics(t: Tables, totals: DataFrame, excluded: DataFrame | None, coverage: DataFrame | None,
                      min_categories: int, country: str) -> DataFrame:
    """``totals`` (a row for each city) of the eligible cities, with average order value and postal prefix."""
    excluded = excluded if excluded is not None else excluded_cities(t, country=country)
    coverage = coverage if coverage is not None else city_category_coverage(t)
    eligible = coverage.filter(F.col("category_count") >= min_categories).select(*CITY)
    kept = totals.join(excluded.select(*CITY), CITY, "left_anti").join(eligible, CITY, "left_semi")
    return (kept.join(city_zip_prefix(t), CITY, "left")
            .withColumn("avg_order_value",
                        average_money(F.col("total_revenue"), F.col("order_count")))
            .select(*CITY, "total_revenue", "customer_count", "order_count", "avg_order_value",
                    "zip_prefix"))


def rank_cities(metrics: DataFrame, n: int = 20) -> DataFrame:
    """First n cities by revenue; tied revenues share a rank and leave a gap after them.

    The ranks of a sorted prefix equal the ranks over all cities, so ranking after the limit
    keeps the window on n rows.
    """
    order = [F.desc("total_revenue"), F.asc("city"), F.asc("state_name")]
    top = metrics.orderBy(*order).limit(n)
    rank = F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("int")
    return top.select(*CITY, "zip_prefix", "total_revenue", "customer_count", "order_count",
                      "avg_order_value", rank.alias("revenue_rank"))


# ---------------------------------------------------------------- picks (R8)

def _pick_order():
    return [F.desc("total_revenue"), F.asc("city"), F.asc("state_name")]


PICK_COLUMNS = ["pick", "city", "state_name", "zip_prefix", "total_revenue"]


def pick_sites(metrics: DataFrame, min_zip_gap: int = 20) -> DataFrame:
    """The best city, and the best city whose prefix differs from the first by more than the gap."""
    return pick_sites_greedy(metrics, k=2, min_zip_gap=min_zip_gap)


def pick_sites_greedy(metrics: DataFrame, k: int = 5, min_zip_gap: int = 20,
                      store_step=None) -> DataFrame:
    """Up to k picks, each the best remaining city farther than the gap from every earlier pick.

    Each step is one filter and a top-1 over the metrics; the earlier picks (at most k rows)
    are the broadcast side of an anti join. A null prefix on pick 1 ends the list.
    ``store_step`` (a function of a DataFrame) stores the picks after each step, so that the
    next step's plan starts from at most k stored rows instead of repeating every earlier step.
    """
    cols = [c for c in PICK_COLUMNS if c != "pick"]
    picks = metrics.orderBy(*_pick_order()).limit(1).select(F.lit(1).alias("pick"), *cols)
    for step in range(2, k + 1):
        if store_step is not None:
            picks = store_step(picks)
        taken = picks.select(F.col("zip_prefix").alias("taken_prefix"))
        near = (F.col("taken_prefix").isNull()
                | (F.abs(F.col("zip_prefix") - F.col("taken_prefix")) <= min_zip_gap))
        nxt = (metrics.filter(F.col("zip_prefix").isNotNull())
               .join(F.broadcast(taken), near, "left_anti")
               .orderBy(*_pick_order()).limit(1).select(F.lit(step).alias("pick"), *cols))
        picks = picks.unionByName(nxt)
    return picks.select(F.col("pick").cast("int").alias("pick"), *cols)


# ---------------------------------------------------------------- reports on the picks (R9, R10)

def _pick_addresses(t: Tables, sites: DataFrame) -> DataFrame:
    """Addresses (any country) whose city and state name equal a pick's. The picks (at most k
    rows) are broadcast; the addresses of a big city are not, and the join to orders is left
    to the runtime size check."""
    return located_addresses(t).join(F.broadcast(sites.select(*CITY)), CITY).select(
        F.col("address_id").alias("ship_to_address_id"), *CITY)


def category_breakdown(t: Tables, sites: DataFrame,
                       categories=("Bikes", "Clothing", "Accessories")) -> DataFrame:
    """Individuals' line revenue per chosen city, one column per category, 0 when absent."""
    orders = individual_orders(t).join(_pick_addresses(t, sites), "ship_to_address_id")
    lines = line_categories(t).join(orders.select("order_id", *CITY), "order_id")
    sums = [F.coalesce(F.sum(F.when(F.col("category") == F.lit(c), F.col("line_total"))),
                       F.lit(0)).cast(MONEY_SUM).alias(c.lower()) for c in categories]
    return lines.groupBy(*CITY).agg(*sums)


def latest_order_year(t: Tables) -> int | None:
    """The greatest order year over all orders, resellers and every country included; None without orders."""
    return t.order_headers.agg(F.year(F.max("order_date"))).first()[0]


def yearly_trend(t: Tables, sites: DataFrame, years: int = 3) -> DataFrame:
    """Individuals' orders and revenue per chosen city and year, over the last ``years``
    calendar years of the data; years without orders are absent.

    The latest year is looked up first, so that the scan of the orders can skip what is older.
    """
    latest = latest_order_year(t)
    recent = F.lit(False) if latest is None else F.col("order_date") >= F.lit(dt.datetime(latest - years + 1, 1, 1)).cast(
        t.order_headers.schema["order_date"].dataType)
    orders = individual_orders(t).filter(recent).join(_pick_addresses(t, sites), "ship_to_address_id")
    return (orders.groupBy(*CITY, F.year("order_date").alias("order_year"))
            .agg(F.count("order_id").alias("order_count"),
                 money_sum("total_due").alias("yearly_revenue"))
            .select(*CITY, F.col("order_year").cast("int").alias("order_year"), "order_count",
                    "yearly_revenue")
            .orderBy("city", "order_year", "state_name"))


def city_trend_direction(trend: DataFrame) -> DataFrame:
    """Whether each city's revenue grew or fell between the first and last year of its trend."""
    agg = trend.groupBy(*CITY).agg(
        F.min("order_year").alias("first_year"), F.max("order_year").alias("last_year"),
        F.min_by("yearly_revenue", "order_year").alias("first_revenue"),
        F.max_by("yearly_revenue", "order_year").alias("last_revenue"))
    direction = (F.when(F.col("first_year") == F.col("last_year"), F.lit("flat"))
                 .when(F.col("last_revenue") > F.col("first_revenue"), F.lit("growing"))
                 .when(F.col("last_revenue") < F.col("first_revenue"), F.lit("declining"))
                 .otherwise(F.lit("flat")))
    return agg.select(*CITY, F.col("first_year").cast("int").alias("first_year"),
                      F.col("last_year").cast("int").alias("last_year"),
                      F.col("first_revenue").cast(MONEY_SUM).alias("first_revenue"),
                      F.col("last_revenue").cast(MONEY_SUM).alias("last_revenue"),
                      direction.alias("direction"))


# ---------------------------------------------------------------- wider city views

def site_selection_funnel(t: Tables, country: str = "US") -> DataFrame:
    """One row: in-country cities with individual sales, those left after reseller exclusion,
    and those that also pass the category gate."""
    with_sales = individual_orders_by_city(t, country).select(*CITY).distinct()
    excluded = excluded_cities(t, country=country).select(*CITY)
    kept = with_sales.join(excluded, CITY, "left_anti")
    gated = kept.join(city_category_coverage(t).filter(F.col("category_count") >= 3), CITY,
                      "left_semi")
    flags = (with_sales.join(kept.withColumn("k", F.lit(1)), CITY, "left")
             .join(gated.withColumn("g", F.lit(1)), CITY, "left"))
    return flags.agg(F.count(F.lit(1)).alias("with_sales"), F.count("k").alias("not_excluded"),
                     F.count("g").alias("eligible"))


def city_customer_count_approx(t: Tables, country: str = "US", rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog distinct-customer estimates per in-country city."""
    return (individual_orders_by_city(t, country).groupBy(*CITY)
            .agg(F.count("order_id").alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers_approx")))


def city_category_revenue(t: Tables, country: str = "US") -> DataFrame:
    """Individuals' line revenue and line count per in-country city and category."""
    orders = individual_orders_by_city(t, country).select("order_id", *CITY)
    return (line_categories(t).join(orders, "order_id").groupBy(*CITY, "category")
            .agg(money_sum("line_total").alias("line_revenue"),
                 F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- how cities compare with the picks

def city_site_scores(metrics: DataFrame, sites: DataFrame) -> DataFrame:
    """Every eligible city with its revenue rank, its prefix distance to the two picks, and whether
    it was passed over only because it lies too near the first.

    The ranks come from one window over a row per city, which grows with the map, not with orders.
    """
    first, second = (F.max(F.when(F.col("pick") == k, F.struct(F.negate("total_revenue").alias("r"), *CITY, "zip_prefix")))
                     .alias(f"site_{k}") for k in (1, 2))
    c = attach_one_row(metrics, sites.agg(first, second))
    is_site = lambda k: (F.col("city") == F.col(f"site_{k}.city")) & (F.col("state_name") == F.col(f"site_{k}.state_name"))
    distance = lambda k: F.abs(F.col("zip_prefix") - F.col(f"site_{k}.zip_prefix")).cast("int").alias(f"distance_{k}")
    earlier = F.struct(F.negate("total_revenue").alias("r"), *CITY) < F.struct(*[f"site_2.{x}" for x in ("r", *CITY)])
    pick = F.when(is_site(1), 1).when(is_site(2), 2).cast("int")
    return c.select(*CITY, "zip_prefix", "total_revenue",
                    F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("int").alias("revenue_rank"),
                    pick.alias("pick"), distance(1), distance(2),
                    (pick.isNull() & (F.col("site_2").isNull() | earlier)).alias("passed_over"))


def customer_spend(t: Tables, metrics: DataFrame, country: str = "US") -> DataFrame:
    """What each individual spent in each eligible city: city, state_name, zip_prefix, customer_id, spend."""
    return (individual_orders_by_city(t, country).groupBy(*CITY, "customer_id").agg(money_sum("total_due").alias("spend"))
            .join(metrics.select(*CITY, "zip_prefix"), CITY))


def metro_demand(metrics: DataFrame, spend: DataFrame, reach: int = 20) -> DataFrame:
    """Revenue and distinct customers of all eligible cities within ``reach`` prefix points of each.

    Cities, revenue and customers are added where a range of prefixes begins and taken off after its
    end; their running sum over the prefixes (at most a thousand) gives each metro area. A customer
    counts once for each prefix: of the ranges around the places they ordered to, only the part that
    the one before doesn't cover is added. So no city is paired with another.
    """
    cities = metrics.filter(F.col("zip_prefix").isNotNull()).select(
        "zip_prefix", (F.col("zip_prefix") - reach).alias("start"), F.lit(1).alias("cities"),
        F.col("total_revenue").alias("revenue"), F.lit(0).alias("customers"))
    before = F.lag("zip_prefix").over(Window.partitionBy("customer_id").orderBy("zip_prefix"))
    customers = spend.filter(F.col("zip_prefix").isNotNull()).select("customer_id", "zip_prefix").distinct().select(
        "zip_prefix", F.greatest(F.col("zip_prefix") - reach, before + reach + 1).alias("start"), F.lit(0).alias("cities"),
        F.lit(0).cast(MONEY_SUM).alias("revenue"), F.lit(1).alias("customers"))
    added = cities.unionByName(customers)
    sums = ("cities", "revenue", "customers")
    steps = added.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), *sums),
        F.struct((F.col("zip_prefix") + reach + 1).alias("at"), *[F.negate(c).alias(c) for c in sums]),
        F.struct(F.col("zip_prefix").alias("at"), *[(F.col(c) * 0).cast(added.schema[c].dataType).alias(c) for c in sums]),
    )).alias("s")).groupBy("s.at").agg(*[F.sum(f"s.{c}").alias(c) for c in sums])
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    areas = steps.select(F.col("at").alias("zip_prefix"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    return metrics.join(areas, "zip_prefix", "left").select(
        *CITY, "zip_prefix", F.coalesce("cities", F.lit(1)).cast("long").alias("metro_cities"),
        F.coalesce("revenue", "total_revenue").cast(MONEY_SUM).alias("metro_revenue"),
        F.coalesce("customers", "customer_count").cast("long").alias("metro_customers"))


def city_customer_concentration(metrics: DataFrame, spend: DataFrame) -> DataFrame:
    """Each eligible city's greatest spend of one customer, and how many of its greatest spenders make
    up half of its revenue; null if none do, which takes refunds beyond all sales.

    Equal spends are counted together, and spends are first summed in narrow bands (32 for each
    doubling), so that only the band in which half is reached is ordered by customer, however many
    customers a city has.
    """
    spends = spend.groupBy(*CITY, "spend").agg(F.count(F.lit(1)).alias("n"))
    top = spends.groupBy(*CITY).agg(F.max("spend").alias("top_spend"))
    paid = spends.filter("spend > 0").withColumns({
        "band": F.floor(F.log2(F.col("spend").cast("double")) * 32), "sum": (F.col("spend") * F.col("n")).cast("decimal(38,4)")})
    half = F.col("total_revenue") / 2
    by_city = Window.partitionBy(*CITY).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c, order: F.coalesce(F.sum(c).over(by_city.orderBy(F.desc(order))), F.lit(0))
    bands = paid.groupBy(*CITY, "band").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).select(
        *CITY, "band", "sum", earlier("sum", "band").alias("sum_above"), earlier("n", "band").alias("n_above"))
    reached = bands.join(metrics.select(*CITY, "total_revenue"), CITY).filter(
        (F.col("sum_above") < half) & (F.col("sum_above") + F.col("sum") >= half)).drop("sum")
    within = paid.join(reached, [*CITY, "band"]).select(
        *CITY, "spend", "n", "total_revenue", "sum", (F.col("sum_above") + earlier("sum", "spend")).alias("sum_before"),
        (F.col("n_above") + earlier("n", "spend")).alias("n_before"))
    left, twice = F.col("total_revenue") - 2 * F.col("sum_before"), 2 * F.col("spend")
    needed = F.call_function("div", left, twice) + (left % twice > 0).cast("long")
    found = within.filter((F.col("sum_before") < half) & (F.col("sum_before") + F.col("sum") >= half)).select(
        *CITY, (F.col("n_before") + needed).alias("reached"))
    return metrics.join(top, CITY).join(found, CITY, "left").select(
        *CITY, "total_revenue", "customer_count", F.col("top_spend").cast(MONEY_SUM).alias("top_spend"),
        F.when(F.col("top_spend") >= half, 1).otherwise(F.col("reached")).cast("long").alias("half_customers"))


# ---------------------------------------------------------------- what surrounds the chosen sites

def _near_picks(cities: DataFrame, picks: DataFrame, reach: int) -> DataFrame:
    """``cities`` (city, state_name, zip_prefix) in or around each pick: pick, city, state_name, same_city, distance."""
    p = F.broadcast(picks.select("pick", F.col("city").alias("p_city"), F.col("state_name").alias("p_state"),
                                 F.col("zip_prefix").alias("p_prefix")))  # a row for each pick
    same = (F.col("city") == F.col("p_city")) & (F.col("state_name") == F.col("p_state"))
    distance = F.when(same, F.lit(0)).otherwise(F.abs(F.col("zip_prefix") - F.col("p_prefix")))
    return cities.join(p, same | (F.abs(F.col("zip_prefix") - F.col("p_prefix")) <= reach)) \
        .select("pick", *CITY, same.alias("same_city"), distance.cast("int").alias("distance"))


def reseller_overlap(t: Tables, picks: DataFrame, reach: int = 20, country: str = "US") -> DataFrame:
    """The stores with an address in or around each pick, how near they are and what they buy."""
    near = store_country_address_rows(t, country).join(_near_picks(city_zip_prefix(t), picks, reach), CITY) \
        .groupBy("pick", "store_id").agg(F.max("same_city").alias("same_city"), F.min("distance").alias("distance"))
    top = top_resellers(t, country=country).select("store_id", F.lit(True).alias("top"))
    return near.join(t.stores.select("store_id", F.col("name").alias("store_name")), "store_id") \
        .join(store_order_revenue(t), "store_id", "left").join(top, "store_id", "left").select(
            "pick", "store_id", "store_name", "same_city", "distance",
            F.coalesce("single_revenue", F.lit(0)).cast(MONEY_SUM).alias("wholesale_revenue"),
            F.coalesce("top", F.lit(False)).alias("top_reseller"))


def store_assortment(t: Tables, metrics: DataFrame, picks: DataFrame, reach: int = 20, not_stocked: str = "Components",
                     country: str = "US") -> DataFrame:
    """The products on sale that individuals around each pick buy, with units, revenue, customers and rank."""
    orders = individual_orders_by_city(t, country).join(_near_picks(metrics, picks, reach), CITY) \
        .select("pick", "order_id", "customer_id")
    on_sale = t.products.filter(F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull()).select("product_id")
    lines = line_categories(t).filter(F.col("category").isNull() | (F.col("category") != not_stocked)) \
        .join(on_sale, "product_id", "left_semi")
    rows = orders.join(lines, "order_id").groupBy("pick", "product_id", "category").agg(
        F.sum("order_qty").cast("long").alias("units"), money_sum("line_total").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"))
    return rows.withColumn("revenue_rank", F.rank().over(Window.partitionBy("pick").orderBy(F.desc("revenue"))).cast("int"))


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode, with single blanks and none at the ends."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).split()))


def city_spellings(t: Tables) -> DataFrame:
    """Every stored city name with the usual spelling of its city, and the revenue of the name and of the city.

    Names of one state are one city if they differ only in letter case, Unicode composition or white space.
    """
    stored = located_addresses(t).groupBy(*CITY).agg(F.count(F.lit(1)).alias("addresses"))
    revenue = individual_orders_by_city(t, country=None).groupBy(*CITY).agg(money_sum("total_due").alias("revenue"))
    rows = stored.join(revenue, CITY, "left").select(
        *CITY, "addresses", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"), _composed("city").alias("name")) \
        .withColumn("key", F.lower("name"))
    cities = rows.groupBy("state_name", "key", "name").agg(F.sum("addresses").alias("n"), F.sum("revenue").alias("of_name")) \
        .groupBy("state_name", "key").agg(F.max(F.struct("n", "name")).alias("usual"), money_sum("of_name").alias("city_revenue"))
    return rows.join(cities, ["state_name", "key"]) \
        .select(*CITY, F.col("usual.name").alias("standard_city"), "addresses", "revenue", "city_revenue")


def pick_history(picks_by_year: DataFrame) -> DataFrame:
    """``picks_by_year`` (as_of_year and the columns of the picks) with whether each is still a pick in the last year."""
    last = picks_by_year.groupBy("as_of_year").agg(F.collect_set(F.struct(*CITY)).alias("last")) \
        .orderBy(F.desc("as_of_year")).limit(1).select("last")
    return attach_one_row(picks_by_year, last).withColumn("lasting", F.array_contains("last", F.struct(*CITY))).drop("last")
