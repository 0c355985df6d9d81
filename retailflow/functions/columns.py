"""Column expressions shared by the jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.schemas import MONEY, MONEY_SUM


def money(col) -> Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col) -> Column:
    """Exact decimal sum of a money column, as decimal(29,4)."""
    return F.sum(col).cast(MONEY_SUM)


def average_money(total: Column, count: Column) -> Column:
    """total / count, truncated toward zero to four places, as money.

    Whole ten-thousandths are divided as integers, so no digit is rounded however large the count.
    """
    units = F.call_function("div", total.cast(MONEY_SUM) * F.lit(10000), count.cast("decimal(19,0)"))
    return (units.cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast(MONEY)


def zip_prefix(postal_code: Column) -> Column:
    """The first three characters as an integer when they are all ASCII digits, else null.

    Leading zeros vanish ('021' gives 21); a leading blank or a letter code gives null.
    """
    return F.when(postal_code.rlike("^[0-9]{3}"),
                  F.substring(postal_code, 1, 3).cast("int"))


def with_constant_key(df: DataFrame, name: str = "_k") -> DataFrame:
    return df.withColumn(name, F.lit(0))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    The one-row side is broadcast as the build side of an equi-join on a constant key, so the
    plan stays a hash join whose broadcast size is one row.
    """
    joined = with_constant_key(df).join(F.broadcast(with_constant_key(one_row)), "_k")
    return joined.drop("_k")


def position(order: list[Column]) -> Column:
    """1-based position in ``order``; only used on already limited, small results."""
    from pyspark.sql import Window
    return F.row_number().over(Window.orderBy(*order)).cast("int")


# Null join keys are replaced by values in [NO_MATCH, NO_MATCH + SPREAD): no real key lies there,
# so they match nothing, and they spread over SPREAD hash buckets instead of one.
NO_MATCH = -(1 << 63)
SPREAD = 4096


def lookup(df: DataFrame, other: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``df`` to ``other`` on ``key`` that keeps rows with a null key out of one
    partition: under a shuffle join they would all hash together, and they can never match.
    Their key is replaced for the join by a value derived from the unique column ``spread``
    that matches nothing; the original (null) key is kept."""
    salt = F.lit(NO_MATCH) + F.pmod(F.xxhash64(F.col(spread)), F.lit(SPREAD))
    left = df.withColumn("_lookup_key", F.coalesce(F.col(key).cast("long"), salt))
    right = other.withColumn("_lookup_key", F.col(key).cast("long")).drop(key)
    return left.join(right, "_lookup_key", "left").drop("_lookup_key")
