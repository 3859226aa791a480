"""Dimension keys that last: natural keys keep their numbers as the input grows.

Dense keys numbered anew by each build change whenever a natural key is added, and
then every fact has to be built again. Here the numbers are stored. A refresh
numbers only natural keys that have none, after all earlier ones: those that the orders of an earlier
month name come first, so months that arrive together get the same
numbers as if they had come one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.keys import with_surrogate_key
from parcelstar.plans.warehouse import default_root
from parcelstar.session import join_path
from parcelstar.sources.raw import Tables, read_staging
from parcelstar.streaming.sources import BATCH_COLUMN, read_batches, write_batch

_KEYS = "dimension string, natural_key string, first_month int, surrogate_key bigint"


def arriving_keys(tables: Tables, until: int | None = None) -> DataFrame:
    """(dimension, natural_key, first_month): keys with the first month (yyyymm) whose orders name them.

    With ``until``, only what is named up to that month; otherwise also keys that no
    order names, without a month.
    """
    orders = tables.order_headers.select("order_id", "customer_id", F.date_format("order_purchase_timestamp", "yyyyMM").cast("int").alias("month"))
    people = orders.join(tables.shoppers, "customer_id")
    lines = orders.join(tables.order_lines, "order_id")
    parts = []
    for dimension, named, column, table, key in (
            ("dim_customer", people, "customer_unique_id", "shoppers", "customer_unique_id"),
            ("dim_geography", people, "customer_zip_code_prefix", "zip_locations", "geolocation_zip_code_prefix"),
            ("dim_product", lines, "product_id", "catalog_products", "product_id"),
            ("dim_seller", lines, "seller_id", "merchants", "seller_id")):
        known = tables[table].select(F.col(key).cast("string").alias("natural_key")).where("natural_key is not null").distinct()
        first = named.groupBy(F.col(column).cast("string").alias("natural_key")).agg(F.min("month").alias("first_month"))
        parts.append(known.join(first, "natural_key", "left").select(F.lit(dimension).alias("dimension"), "natural_key", "first_month"))
    keys = reduce(DataFrame.union, parts)
    return keys if until is None else keys.where(F.col("first_month") <= until)


def refresh_keys(spark: SparkSession, root: str, arriving: DataFrame) -> DataFrame:
    """Store numbers for those of ``arriving_keys`` that have none, and return all stored keys."""
    stored = read_batches(spark, root)
    batch, new = 0, arriving
    used = spark.createDataFrame([], "dimension string, used bigint")
    if stored is not None:
        batch = (stored.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1
        new = arriving.join(stored.select("dimension", "natural_key"), ["dimension", "natural_key"], "left_anti")
        used = stored.groupBy("dimension").agg(F.max("surrogate_key").alias("used"))
    numbered = with_surrogate_key(new, "place", ["dimension", F.asc_nulls_last("first_month"), "natural_key"])
    starts = numbered.groupBy("dimension").agg(F.min("place").alias("start")).join(used, "dimension", "left")  # a row per dimension
    key = F.col("place") - F.col("start") + 1 + F.coalesce("used", F.lit(0))
    fresh = numbered.join(F.broadcast(starts), "dimension").select("dimension", "natural_key", "first_month", key.alias("surrogate_key"))
    if not numbered.isEmpty():
        write_batch(fresh, root, batch)
    stored = read_batches(spark, root)
    return spark.createDataFrame([], _KEYS) if stored is None else stored.drop(BATCH_COLUMN)


def refresh_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number the natural keys that have arrived since the last run; old numbers stay."""
    tables = read_staging(spark, raw_dir, names=("order_headers", "order_lines", "shoppers", "merchants", "catalog_products", "zip_locations"))
    return refresh_keys(spark, join_path(default_root(spark, raw_dir), "dimension_keys"), arriving_keys(tables))


DIMENSION_KEYS_SQL = """
WITH o AS (SELECT order_id, customer_id, CAST(strftime(order_purchase_timestamp, '%Y%m') AS INTEGER) AS m FROM order_headers),
people AS (SELECT * FROM o JOIN shoppers USING (customer_id)),
items AS (SELECT * FROM o JOIN order_lines USING (order_id)),
known AS (
    SELECT 'dim_customer' AS dimension, customer_unique_id AS natural_key FROM shoppers
    UNION SELECT 'dim_geography', CAST(geolocation_zip_code_prefix AS VARCHAR) FROM zip_locations
    UNION SELECT 'dim_product', product_id FROM catalog_products
    UNION SELECT 'dim_seller', seller_id FROM merchants
),
named AS (
    SELECT 'dim_customer' AS dimension, customer_unique_id AS natural_key, m FROM people
    UNION ALL SELECT 'dim_geography', CAST(customer_zip_code_prefix AS VARCHAR), m FROM people
    UNION ALL SELECT 'dim_product', product_id, m FROM items
    UNION ALL SELECT 'dim_seller', seller_id, m FROM items
),
dated AS (SELECT k.dimension, k.natural_key, min(m) AS first_month FROM known k LEFT JOIN named n
          ON n.dimension = k.dimension AND n.natural_key = k.natural_key WHERE k.natural_key IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY first_month NULLS LAST, natural_key) AS surrogate_key FROM dated
"""
