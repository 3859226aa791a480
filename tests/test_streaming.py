"""Streaming jobs survive restarts, accept late files and equal the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelstar.plans import report_sql as r
from parcelstar.plans.warehouse import Warehouse, warehouse_for
from parcelstar.sources.raw import Tables
from parcelstar.streaming import incremental
from parcelstar.streaming import jobs as sj
from parcelstar.streaming.sources import write_batch
from tests.compare import assert_same_rows
from tests.conftest import duck_over


def split_table(raw_dir: str, table: str, folder: str, parts: int) -> list[str]:
    """Cut a raw table into ``parts`` files ``<table>-<i>.parquet`` (not yet in ``folder``)."""
    data = pq.read_table(os.path.join(raw_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i}.parquet.part")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(path: str) -> None:
    """Make a prepared file visible to the stream (renamed into place, as a writer would)."""
    os.rename(path, path[: -len(".part")])


@pytest.fixture()
def stream_root(scratch, request):
    root = os.path.join(scratch, "streams", request.node.name)
    os.makedirs(root, exist_ok=True)
    return root


def test_orders_to_fact_restarts_without_loss_or_repeats(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    files = split_table(small_dir, "order_headers", source, 3)
    wh = warehouse_for(spark, small_dir)
    sink, checkpoint = os.path.join(stream_root, "fact"), os.path.join(stream_root, "ck")
    arrive(files[0])
    arrive(files[1])
    first = sj.orders_to_fact(spark, source, wh, sink, checkpoint, max_files_per_trigger=1).count()
    arrive(files[2])
    result = sj.orders_to_fact(spark, source, wh, sink, checkpoint, max_files_per_trigger=1)
    assert 0 < first < result.count()
    assert_same_rows(result, duck_over(small_dir), r.STREAMED_FACT_SQL)
    again = sj.orders_to_fact(spark, source, wh, sink, checkpoint)
    assert again.count() == result.count()


def test_replayed_batch_replaces_its_output(spark, stream_root):
    rows = spark.range(5).withColumn("v", F.col("id") * 2)
    table = os.path.join(stream_root, "table")
    write_batch(rows, table, 7)
    write_batch(rows, table, 7)
    assert spark.read.parquet(table).count() == 5


def test_daily_late_rate_revises_days_from_late_files(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    files = split_table(small_dir, "order_headers", source, 4)
    sink, checkpoint = os.path.join(stream_root, "daily"), os.path.join(stream_root, "ck")
    for path in files[:2]:
        arrive(path)
    sj.daily_late_rate(spark, source, sink, checkpoint)
    for path in files[2:]:
        arrive(path)
    result = sj.daily_late_rate(spark, source, sink, checkpoint)
    assert_same_rows(result, duck_over(small_dir), r.DAILY_LATE_RATE_SQL)


def test_review_impact_follows_late_reviews(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    files = split_table(small_dir, "order_reviews", source, 3)
    wh = warehouse_for(spark, small_dir)
    sink, checkpoint = os.path.join(stream_root, "sums"), os.path.join(stream_root, "ck")
    arrive(files[0])
    sj.streamed_review_impact(spark, source, wh, sink, checkpoint)
    arrive(files[1])
    arrive(files[2])
    result = sj.streamed_review_impact(spark, source, wh, sink, checkpoint)
    assert_same_rows(result, duck_over(small_dir), r.REVIEW_IMPACT_SQL)


def test_weekly_sla_misses_accept_lines_for_closed_weeks(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    files = split_table(small_dir, "order_lines", source, 3)
    orders = warehouse_for(spark, small_dir).tables.order_headers
    sink, checkpoint = os.path.join(stream_root, "weekly"), os.path.join(stream_root, "ck")
    arrive(files[0])
    sj.weekly_sla_misses_by_seller(spark, source, orders, sink, checkpoint)
    arrive(files[1])
    arrive(files[2])
    result = sj.weekly_sla_misses_by_seller(spark, source, orders, sink, checkpoint)
    assert_same_rows(result, duck_over(small_dir), r.WEEKLY_SLA_MISSES_BY_SELLER_SQL)


def test_seller_scorecard_stream_equals_batch(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    files = split_table(small_dir, "order_headers", source, 3)
    wh = warehouse_for(spark, small_dir)
    checkpoint = os.path.join(stream_root, "ck")
    arrive(files[0])
    sj.seller_scorecard_stream(spark, source, wh, stream_root + "/card", checkpoint, min_orders=5)
    arrive(files[1])
    arrive(files[2])
    result = sj.seller_scorecard_stream(spark, source, wh, stream_root + "/card", checkpoint,
                                        min_orders=5)
    expected = r.SELLER_SCORECARD_SQL.replace("total_orders >= 50", "total_orders >= 5")
    assert_same_rows(result, duck_over(small_dir), expected)


def test_upsert_merges_late_orders_and_reviews(spark, small_dir, stream_root):
    whole = warehouse_for(spark, small_dir)
    t = whole.tables

    def arrived(share: int) -> Warehouse:
        """Some orders of every month, with the reviews that are there by then."""
        orders = t.order_headers.where(F.abs(F.xxhash64("order_id")) % 10 < share)
        reviews = t.order_reviews.where(F.abs(F.xxhash64("review_id")) % 10 < share)
        return Warehouse(Tables({**t, "order_headers": orders, "order_reviews": reviews}), whole.dims, whole.star)

    first = incremental.upsert(spark, arrived(6), stream_root).select("order_nk").distinct().count()
    for _ in range(2):  # the second time nothing has changed
        result = incremental.upsert(spark, whole, stream_root).select(*sj.STREAMED_FACT_COLUMNS)
        assert_same_rows(result, duck_over(small_dir), r.STREAMED_FACT_SQL)
    assert 0 < first < result.select("order_nk").distinct().count()
    # Orders that are withdrawn go.
    assert incremental.upsert(spark, arrived(6), stream_root).select("order_nk").distinct().count() == first


def test_streams_read_tables_that_are_folders(spark, small_dir, stream_root):
    source = os.path.join(stream_root, "source")
    spark.read.parquet(f"{small_dir}/order_headers.parquet").repartition(3).write.parquet(f"{source}/order_headers.parquet")
    result = sj.daily_late_rate(spark, source, os.path.join(stream_root, "daily"), os.path.join(stream_root, "ck"))
    assert_same_rows(result, duck_over(small_dir), r.DAILY_LATE_RATE_SQL)
