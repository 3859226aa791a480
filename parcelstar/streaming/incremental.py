"""Keep the fact current by merging what changed instead of rebuilding it.

Every order has a fingerprint, a hash over its header, lines, reviews and
customer row, and the number of rows of each product and seller. A run compares the fingerprints of all orders with those kept by the run
before: orders that are new, changed or gone are the touched ones, however late
their rows arrived and whatever month they belong to. Their fact rows are
rebuilt and replace the old ones.

The fact table is partitioned by purchase day, and only days that hold touched
orders, before or after the change, are rewritten. Their new content is
checkpointed first, since a table cannot be overwritten while its own files are
being read. The new fingerprints are committed last; a run that stopped
before that is simply repeated by the next one, with the same result.

Surrogate keys and dimension attributes are not stored: they belong to one build
of the dimensions, so readers look them up by natural key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.functions.ids import packed_id, unpacked_id
from parcelstar.operators.fact import build_star, star_for_orders
from parcelstar.operators.joins import lookup_join
from parcelstar.plans.warehouse import Warehouse
from parcelstar.session import ensure_checkpoint_dir, join_path
from parcelstar.sources.raw import Tables
from parcelstar.streaming.jobs import STREAMED_FACT_COLUMNS
from parcelstar.streaming.sources import read_batches

PARTITION = "purchase_day"
COMMIT_SCHEMA = T.StructType([
    T.StructField("fingerprints", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def order_fingerprints(tables: Tables) -> DataFrame:
    """(order_id, fingerprint) over all rows that make an order's fact rows.

    Rows are hashed where they are read, so that only keys and hashes move.
    """
    def hashed(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys, F.xxhash64(F.lit(name), *(F.col(f"`{c}`") for c in df.columns)).alias("hash"))

    def by_order(df: DataFrame) -> DataFrame:
        return df.select(packed_id(F.col("order_id")).alias("order_id"), "hash")

    def packed(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(key, packed_id(F.col(key)))

    customers = packed(hashed(tables.shoppers, "customer", "customer_id"), "customer_id")
    people = packed(tables.order_headers.select("order_id", "customer_id"), "customer_id").join(customers, "customer_id")
    # Repeated products and sellers multiply fact rows, so their numbers count too.
    lines = hashed(tables.order_lines, "line", "order_id", "product_id", "seller_id")
    for table, key in (("catalog_products", "product_id"), ("merchants", "seller_id")):
        repeats = packed(tables[table].select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        lines = (lookup_join(packed(lines, key), repeats, key)
                 .withColumn("hash", F.xxhash64("hash", F.lit(table), "rows")).drop(key, "rows"))
    rows = (by_order(hashed(tables.order_headers, "order", "order_id")).union(by_order(lines))
            .union(by_order(hashed(tables.order_reviews, "review", "order_id"))).union(by_order(people)))
    return (rows.groupBy("order_id").agg(F.sum(F.col("hash").cast("decimal(20,0)")).alias("fingerprint"))
            .select(unpacked_id(F.col("order_id")).alias("order_id"), "fingerprint"))


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    commits = read_batches(spark, join_path(root, "_commits"))
    newest = commits.orderBy(F.desc("committed_at")).first() if commits is not None else None
    return spark.read.parquet(newest["fingerprints"]) if newest else None


def _commit(spark: SparkSession, root: str, fingerprints: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(fingerprints, now)], COMMIT_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(join_path(root, "_commits"))


def _replace_orders(spark: SparkSession, warehouse: Warehouse, fact_dir: str, touched: DataFrame, every: bool) -> None:
    """Rebuild the fact rows of ``touched`` orders (order_id) and put them in place of the old ones.

    ``every`` tells that no order of the input is untouched, so nothing needs narrowing.
    """
    t = warehouse.tables
    build, orders = ((build_star, t.order_headers) if every
                     else (star_for_orders, t.order_headers.join(touched, "order_id", "left_semi")))
    star = build(orders, t.order_lines, t.order_reviews, t.shoppers, warehouse.dims)
    rebuilt = (star.select(*STREAMED_FACT_COLUMNS, "customer_nk", "seller_nk", "purchase_ts")
               .withColumn(PARTITION, F.coalesce(F.date_format("purchase_ts", "yyyyMMdd").cast("int"), F.lit(0))))
    existing = read_batches(spark, fact_dir)
    content = rebuilt
    if existing is not None:
        ensure_checkpoint_dir(spark)
        rebuilt = rebuilt.checkpoint(eager=True)
        names = touched.withColumnRenamed("order_id", "order_nk")
        days = rebuilt.select(PARTITION).union(existing.join(names, "order_nk", "left_semi").select(PARTITION)).distinct()
        kept = existing.join(days, PARTITION, "left_semi").join(names, "order_nk", "left_anti").where("order_nk is not null")
        content = kept.unionByName(rebuilt.select(*existing.columns)).checkpoint(eager=True)
        # A day whose last order is gone gets one row without an order: a day without rows would keep its old ones.
        emptied = days.join(content.select(PARTITION), PARTITION, "left_anti")
        content = content.unionByName(emptied, allowMissingColumns=True)
    (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(fact_dir))


def upsert(spark: SparkSession, warehouse: Warehouse, root: str) -> DataFrame:
    """Bring the fact under ``root`` up to date with the warehouse's input; return it."""
    fact_dir = join_path(root, "fact")
    path = join_path(root, "fingerprints", uuid.uuid4().hex)
    order_fingerprints(warehouse.tables).write.parquet(path)
    current, seen = spark.read.parquet(path), _committed(spark, root)
    touched = current.select("order_id")
    if seen is not None:
        before = seen.withColumnRenamed("fingerprint", "before")
        touched = (current.join(before, "order_id", "full")
                   .where(~F.col("fingerprint").eqNullSafe(F.col("before"))).select("order_id"))
    if not touched.isEmpty():
        _replace_orders(spark, warehouse, fact_dir, touched, every=seen is None)
    _commit(spark, root, path)
    result = read_batches(spark, fact_dir)
    return warehouse.star.limit(0) if result is None else result.where("order_nk is not null")
