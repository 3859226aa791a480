"""Each person's address as dated versions, kept up to date as orders arrive.

An unbroken run of a person's orders with one zip prefix is a version. A late order can
split a version or join two, so stored versions alone aren't enough: the orders
are stored too, and the versions of each person who has a new one are made
again from all of theirs. Both tables grow by batches. Of a person's versions
those of the newest batch count, and a batch counts once its orders are written,
which comes last; so a run that stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.operators.joins import broadcast_if_small
from parcelstar.plans.warehouse import default_root
from parcelstar.session import ensure_checkpoint_dir, join_path
from parcelstar.sources.raw import read_staging
from parcelstar.streaming.sources import BATCH_COLUMN, read_batches, write_batch


def addressed_orders(order_headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(customer_nk, zip_code, purchase_ts, order_id) of all orders with a known customer."""
    people = shoppers.select("customer_id", F.col("customer_unique_id").alias("customer_nk"), F.col("customer_zip_code_prefix").alias("zip_code"))
    return (order_headers.join(people, "customer_id")
            .select("customer_nk", "zip_code", F.col("order_purchase_timestamp").alias("purchase_ts"), "order_id"))


def address_versions(orders: DataFrame) -> DataFrame:
    """The versions that follow from a set of persons' ``addressed_orders``, all of them."""
    in_time = Window.partitionBy("customer_nk").orderBy("purchase_ts", "order_id")
    moved = (F.row_number().over(in_time) == 1) | ~F.col("zip_code").eqNullSafe(F.lag("zip_code").over(in_time))
    runs = (orders.withColumn("moved", moved.cast("int")).withColumn("version", F.sum("moved").over(in_time).cast("int"))
            .groupBy("customer_nk", "version").agg(F.max("zip_code").alias("zip_code"), F.min("purchase_ts").alias("valid_from"),
                                                   F.count(F.lit(1)).alias("orders")))
    following = F.lead("valid_from").over(Window.partitionBy("customer_nk").orderBy("version"))
    last = F.lead("version").over(Window.partitionBy("customer_nk").orderBy("version")).isNull()
    return runs.select("customer_nk", "version", "zip_code", "valid_from", following.alias("valid_to"), last.alias("is_current"), "orders")


def apply_orders(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """Bring the history under ``root`` up to date with ``addressed_orders``; return it.

    Orders that are stored already are passed over, so applying them again changes nothing.
    """
    orders_dir, history_dir = join_path(root, "orders"), join_path(root, "history")
    stored = read_batches(spark, orders_dir)
    batch, new = 0, orders
    if stored is not None:
        batch = (stored.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1
        new = orders.join(stored.select("order_id"), "order_id", "left_anti").select(*orders.columns)
    ensure_checkpoint_dir(spark)
    new = new.checkpoint(eager=True)
    if not new.isEmpty():
        touched = new
        if stored is not None:
            people = broadcast_if_small(new.select("customer_nk").distinct())
            touched = new.union(stored.join(people, "customer_nk", "left_semi").select(*new.columns))
        write_batch(address_versions(touched), history_dir, batch)
        write_batch(new, orders_dir, batch)
    return read_history(spark, root, address_versions(new))


def read_history(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The versions that count now; ``empty`` is returned if nothing was stored yet."""
    stored, history = (read_batches(spark, join_path(root, name)) for name in ("orders", "history"))
    if stored is None or history is None:
        return empty
    newest = stored.groupBy("customer_nk").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return history.join(newest, ["customer_nk", BATCH_COLUMN]).select(*empty.columns)


def build_customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply the orders that have arrived since the last run to the stored history, and return it."""
    t = read_staging(spark, raw_dir, names=("order_headers", "shoppers"))
    return apply_orders(spark, join_path(default_root(spark, raw_dir), "address_history"), addressed_orders(t.order_headers, t.shoppers))


ADDRESS_HISTORY_SQL = """
WITH o AS (SELECT customer_unique_id AS customer_nk, customer_zip_code_prefix AS zip_code, order_purchase_timestamp AS t, order_id
           FROM order_headers JOIN shoppers USING (customer_id)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_nk ORDER BY t, order_id) AS i,
                    row_number() OVER (PARTITION BY customer_nk, zip_code ORDER BY t, order_id) AS j FROM o),
runs AS (SELECT customer_nk, zip_code, min(i) AS i, min(t) AS valid_from, count(*) AS orders FROM numbered GROUP BY customer_nk, zip_code, i - j)
SELECT customer_nk, CAST(row_number() OVER w AS INTEGER) AS version, zip_code, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(i) OVER w IS NULL AS is_current, orders
FROM runs WINDOW w AS (PARTITION BY customer_nk ORDER BY i)
"""
