"""The auction configuration as a stored one-row table.

Thresholds change without code changes: ``seed_config`` writes the defaults only when no row
exists, ``update_config`` changes the given columns and keeps the others, and
``config_from_table`` turns the stored row into the ``AuctionConfig`` the jobs take. Where settings
change part-way through a log, ``setting_periods`` gives the periods in which each held, and the
replay takes those instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.schemas import DEFAULT_CONFIG, MONEY, MULTIPLIER, AuctionConfig

CONFIG_SCHEMA = ("config_id int, min_bid_increment decimal(19,4), max_bid_multiplier decimal(5,2), "
                 "make_flag0_multiplier decimal(5,2), make_flag1_multiplier decimal(5,2)")
CONFIG_COLUMNS = ["min_bid_increment", "max_bid_multiplier", "make_flag0_multiplier",
                  "make_flag1_multiplier"]


def default_config_row(spark: SparkSession, config: AuctionConfig = DEFAULT_CONFIG) -> DataFrame:
    return spark.createDataFrame([(1, config.min_bid_increment, config.max_bid_multiplier,
                                   config.make_flag0_multiplier, config.make_flag1_multiplier)],
                                 CONFIG_SCHEMA)


def seed_config(existing: DataFrame) -> DataFrame:
    """The stored rows plus the default row when no row with config_id 1 exists; a stored
    row is never overwritten."""
    defaults = default_config_row(existing.sparkSession)
    return existing.unionByName(defaults.join(existing.select("config_id"), "config_id", "left_anti"))


def update_config(config: DataFrame, **changes) -> DataFrame:
    """Change the named thresholds of the configuration row and keep the others."""
    unknown = set(changes) - set(CONFIG_COLUMNS)
    if unknown:
        raise ValueError(f"unknown configuration columns: {sorted(unknown)}")
    types = {"min_bid_increment": MONEY}
    return config.withColumns({
        name: F.lit(Decimal(str(value))).cast(types.get(name, MULTIPLIER))
        for name, value in changes.items()})


def config_from_table(config: DataFrame) -> AuctionConfig:
    """The configuration row with config_id 1, as the value the jobs take (one row)."""
    rows = config.filter(F.col("config_id") == 1).select(*CONFIG_COLUMNS).limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the configuration table must hold exactly one row with config_id 1")
    row = rows[0]
    return AuctionConfig(**{c: Decimal(str(row[c])) for c in CONFIG_COLUMNS})


def update_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keyed update: rows of ``table`` whose key appears in ``changes`` take the non-null
    values of the change row; other rows and columns are kept. Keys not in ``table`` are not
    added (appending is ``retailflow.sources.store.append_new_keys``)."""
    changed = [c for c in changes.columns if c != key and c in table.columns]
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed])
    joined = table.join(renamed, key, "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in changed
                           else F.col(c) for c in table.columns])


# ------------------------------------------------------------------ settings that change with time

def setting_periods(config: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods in which settings held: valid_from and the four settings.

    The first period has no valid_from and holds the row of ``config`` with config_id 1. Each distinct
    ``changes``.changed_at starts another; a change replaces the settings it gives and keeps the others,
    and changes at one time apply by change_id. There is one row for each change that an
    administrator made, so one window orders them all.
    """
    start = config.filter(F.col("config_id") == 1).select(
        F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp_ntz").alias("changed_at"), *CONFIG_COLUMNS)
    order = [F.asc_nulls_first("changed_at"), F.asc_nulls_first("change_id")]
    so_far = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    held = start.unionByName(changes.select("change_id", "changed_at", *CONFIG_COLUMNS)).select(
        F.col("changed_at").alias("valid_from"), "change_id",
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in CONFIG_COLUMNS])
    last_change = F.row_number().over(Window.partitionBy("valid_from").orderBy(F.desc_nulls_last("change_id")))
    return held.withColumn("_place", last_change).filter("_place = 1").select("valid_from", *CONFIG_COLUMNS)


def with_period(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """``requests`` (ts, ...) with valid_from of the period that holds at ts.

    Each period is listed under the days that it covers between the first and the last request, so a request meets
    only the periods of its day. The list has a row for each day and each change of the settings.
    """
    first, last = requests.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return requests.withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    until = F.lead("valid_from").over(Window.orderBy(F.asc_nulls_first("valid_from")))
    held = periods.select("valid_from", until.alias("_until")) \
        .withColumns({"_a": F.greatest("valid_from", first), "_b": F.least("_until", last)}).filter("_a <= _b") \
        .select("valid_from", "_until", F.explode(F.sequence(F.to_date("_a"), F.to_date("_b"))).alias("_day"))
    ts = F.col("ts")
    holds = (F.to_date(ts) == F.col("_day")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= ts)) & \
        (F.col("_until").isNull() | (ts < F.col("_until")))
    return requests.join(F.broadcast(held), holds, "left").drop("_day", "_until")


def with_settings(requests: DataFrame, config: AuctionConfig | DataFrame) -> DataFrame:
    """``requests`` with the four settings: those of ``config``, or of the period that holds at ts."""
    if isinstance(config, AuctionConfig):
        return requests.withColumns({c: F.lit(getattr(config, c)) for c in CONFIG_COLUMNS})
    periods = config.withColumnRenamed("valid_from", "_from")
    placed = with_period(requests, config)
    return placed.join(F.broadcast(periods), F.col("valid_from").eqNullSafe(F.col("_from"))).drop("valid_from", "_from")
