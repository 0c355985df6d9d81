"""Typed scans of the base tables, the request log and the exported auction season."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schemas import REQUEST_SCHEMA, SNAPSHOT_SCHEMA

# Base tables and the columns the jobs use from each.
BASE_COLUMNS = {
    "state_provinces": ["state_id", "state_code", "name", "country_code"],
    "product_categories": ["category_id", "name"],
    "product_subcategories": ["subcategory_id", "category_id", "name"],
    "products": ["product_id", "name", "make_flag", "list_price", "subcategory_id",
                 "sell_end_date", "discontinued_date"],
    "stores": ["store_id", "name"],
    "customers": ["customer_id", "store_id"],
    "addresses": ["address_id", "city", "state_id", "postal_code"],
    "store_addresses": ["store_id", "address_id", "address_type"],
    "order_headers": ["order_id", "customer_id", "ship_to_address_id", "order_date", "total_due"],
    "order_details": ["order_id", "detail_id", "product_id", "order_qty", "line_total"],
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


class Tables:
    """The base tables of one data folder, read lazily and projected to the used columns.

    Column pruning and filters reach the Parquet scan through Catalyst, so reading a table here
    costs nothing until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def until_year(self, year: int) -> Tables:
        """The same tables as if only the orders dated in ``year`` or earlier existed."""
        t = Tables(self.spark, self.folder)
        t._cache["order_headers"] = self.order_headers.filter(F.year("order_date") <= year)
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BASE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.read.parquet(table_path(self.folder, name))
            self._cache[name] = df.select(*BASE_COLUMNS[name])
        return self._cache[name]


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _check_schema(df: DataFrame, declared, what: str) -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The raw request log as delivered, checked against its declared schema."""
    return _check_schema(spark.read.parquet(path), REQUEST_SCHEMA, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The exported auction season with its nested bid lists, checked against its schema."""
    return _check_schema(spark.read.parquet(path), SNAPSHOT_SCHEMA, path)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq. Re-delivered rows are identical copies of the first delivery, so a
    distinct over whole rows keeps one per seq; it runs as a hash aggregate with map-side
    combining, where a first-value aggregate per seq would need a sort."""
    return requests.distinct()


def requests_of(requests: DataFrame, op: str) -> DataFrame:
    return requests.filter(F.col("op") == F.lit(op))
