"""Constraint audits: rows that break declared keys, references, labels or the one-open-auction
rule. Each check is a filter or an anti join; results are (table_name, row_id, rule) rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.schemas import ACTIVE, AUCTION_STATUSES, BID_STATUSES
from retailflow.sources.tables import Tables

AUDIT_COLUMNS = ["table_name", "row_id", "rule"]


def _violations(df: DataFrame, table: str, id_col: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"),
                     F.lit(rule).alias("rule"))


def _missing_ref(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Rows whose non-null ``col`` is not a value of ``ref_col``; nulls never break a reference."""
    keys = ref.select(F.col(ref_col).alias(col))
    return df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


#: Keys that one task counts at a time.
KEYS_PER_TASK = 1_000_000


def _duplicates(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that occur twice or more.

    Nearly all keys differ, so counting them before the shuffle would keep a whole input split in memory. They are
    dealt out by value first, to as many tasks as the table needs.
    """
    keys = df.select(col)
    dealt = keys.repartition(1 + keys.count() // KEYS_PER_TASK, col)
    return dealt.groupBy(col).count().filter(F.col("count") > 1).select(col)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def audit_snapshot(auctions: DataFrame, bids: DataFrame, products: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Violations in an imported auction state."""
    a = auctions
    two_active = (a.filter(F.col("auction_status") == F.lit(ACTIVE)).groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("product_id"))
    parts = [
        _violations(a.filter(F.col("initial_bid_price").isNull() | F.col("max_bid_price").isNull()),
                    "auctions", "auction_id", "not_null"),
        _violations(a.filter(~F.coalesce(F.col("auction_status").isin(*AUCTION_STATUSES), F.lit(False))),
                    "auctions", "auction_id", "status"),
        _violations(_missing_ref(a, "product_id", products, "product_id"),
                    "auctions", "auction_id", "product_fk"),
        _violations(a.filter(F.col("auction_status") == F.lit(ACTIVE)).join(two_active, "product_id"),
                    "auctions", "auction_id", "two_active"),
        _violations(bids.filter(F.col("bid_value").isNull()), "bids", "bid_id", "not_null"),
        _violations(bids.filter(~F.coalesce(F.col("bid_status").isin(*BID_STATUSES), F.lit(False))),
                    "bids", "bid_id", "status"),
        _violations(_missing_ref(bids, "customer_id", customers, "customer_id"),
                    "bids", "bid_id", "customer_fk"),
    ]
    return _union(parts)


def audit_base_tables(t: Tables) -> DataFrame:
    """Broken keys and references in the base tables the jobs rely on."""
    orders_with_lines = t.order_details.select("order_id")
    parts = [
        _violations(_missing_ref(t.products, "subcategory_id", t.product_subcategories, "subcategory_id"),
                    "products", "product_id", "subcategory_fk"),
        _violations(_missing_ref(t.product_subcategories, "category_id", t.product_categories, "category_id"),
                    "product_subcategories", "subcategory_id", "category_fk"),
        _violations(_missing_ref(t.customers, "store_id", t.stores, "store_id"),
                    "customers", "customer_id", "store_fk"),
        _violations(_missing_ref(t.addresses, "state_id", t.state_provinces, "state_id"),
                    "addresses", "address_id", "state_fk"),
        _violations(_missing_ref(t.store_addresses, "store_id", t.stores, "store_id"),
                    "store_addresses", "address_id", "store_fk"),
        _violations(_missing_ref(t.store_addresses, "address_id", t.addresses, "address_id"),
                    "store_addresses", "address_id", "address_fk"),
        _violations(_missing_ref(t.order_headers, "customer_id", t.customers, "customer_id"),
                    "order_headers", "order_id", "customer_fk"),
        _violations(_missing_ref(t.order_headers, "ship_to_address_id", t.addresses, "address_id"),
                    "order_headers", "order_id", "ship_to_fk"),
        _violations(t.order_headers.join(orders_with_lines, "order_id", "left_anti"),
                    "order_headers", "order_id", "no_lines"),
        _violations(_missing_ref(t.order_details, "order_id", t.order_headers, "order_id"),
                    "order_details", "detail_id", "order_fk"),
        _violations(_missing_ref(t.order_details, "product_id", t.products, "product_id"),
                    "order_details", "detail_id", "product_fk"),
    ]
    for table, key in [("products", "product_id"), ("customers", "customer_id"),
                       ("stores", "store_id"), ("addresses", "address_id"),
                       ("order_headers", "order_id"), ("order_details", "detail_id")]:
        parts.append(_violations(_duplicates(getattr(t, table), key), table, key, "duplicate_key"))
    return _union(parts)
