"""Stored address histories and dimension keys: any order of arrival leads to the same, and nothing old changes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parcelstar.plans.address_history import address_versions, addressed_orders, apply_orders
from parcelstar.plans.stored_keys import arriving_keys, refresh_keys
from parcelstar.sources.raw import read_staging


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_late_orders_split_and_join_versions(spark, scratch):
    orders = [("p", zip_code, f"2017-0{month}-01 00:00:00", f"o{month}") for month, zip_code in ((1, 10), (2, 20), (3, 10), (4, 10), (5, None), (6, 10))]
    table = spark.createDataFrame(orders, "customer_nk string, zip_code int, purchase_ts string, order_id string").withColumn(
        "purchase_ts", F.col("purchase_ts").cast("timestamp_ntz"))
    root = os.path.join(scratch, "made-up-history")
    for part, versions in ((["o3", "o1"], [(1, 10, 2)]), (["o2"], [(1, 10, 1), (2, 20, 1), (3, 10, 1)]), (["o2", "o6", "o4"], [(1, 10, 1), (2, 20, 1), (3, 10, 3)]),
                           (["o5"], [(1, 10, 1), (2, 20, 1), (3, 10, 2), (4, None, 1), (5, 10, 1)])):
        found = apply_orders(spark, root, table.where(F.col("order_id").isin(part)))
        assert sorted((r["version"], r["zip_code"], r["orders"]) for r in found.collect()) == versions
    assert rows(found) == rows(address_versions(table))


def test_history_equals_a_rebuild(spark, scratch, small_dir):
    t = read_staging(spark, small_dir, names=("order_headers", "shoppers"))
    orders = addressed_orders(t.order_headers, t.shoppers)
    root = os.path.join(scratch, "history")
    for part in (2, 0, 0, 1):
        found = apply_orders(spark, root, orders.where(F.pmod(F.hash("order_id"), F.lit(3)) == part))
    assert rows(found) == rows(address_versions(orders))


def test_keys_last(spark, scratch, small_dir):
    tables = read_staging(spark, small_dir)
    root, at_once = os.path.join(scratch, "keys"), os.path.join(scratch, "keys-at-once")
    early = rows(refresh_keys(spark, root, arriving_keys(tables, 201712)))
    assert rows(refresh_keys(spark, root, arriving_keys(tables, 201712))) == early
    full = rows(refresh_keys(spark, root, arriving_keys(tables)))
    assert set(early) < set(full)
    assert full == rows(refresh_keys(spark, at_once, arriving_keys(tables)))
