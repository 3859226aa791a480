"""Structured Streaming jobs over arriving orders, order lines and reviews.

Every job reads one raw table as a file stream with its declared schema and
the other tables as static tables; jobs that build fact rows narrow those to
each batch's orders before any lookup, so a batch shuffles its own rows. Nothing is dropped for arriving late: no watermark
discards rows, and results for an earlier day, week, seller or order are
revised when late rows come. Results are written per micro-batch into an
idempotent sink (see ``sources.write_batch``); with the query checkpoint, a
restart neither loses nor repeats rows. ``availableNow`` processes what is
there and stops, so the same code serves a scheduled catch-up or, with a
processing-time trigger, a continuous job.

Stateful aggregations keep one state row per key (arrival day, seller-week); the state store spills to disk, and the RocksDB provider is
the setting for large key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.blank import blank_plus, nullif_zero, ratio
from parcelstar.functions.delivery import is_delivered_order, is_late, missed_sla
from parcelstar.operators.fact import star_for_orders
from parcelstar.plans import reports
from parcelstar.plans.warehouse import Warehouse, build_frames, warehouse_for
from parcelstar.session import dataset_root, join_path
from parcelstar.sources.raw import read_staging
from parcelstar.streaming.sources import (
    BATCH_COLUMN,
    latest_by_key,
    read_batches,
    run_available,
    table_stream,
    write_batch,
)

STREAMED_FACT_COLUMNS = (
    "order_nk", "order_item_nk", "price", "freight_value", "is_late", "missed_sla", "delay_days",
    "handoff_days", "transit_days", "review_score",
)


def _star_for_orders(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    t = warehouse.tables
    return star_for_orders(orders, t.order_lines, t.order_reviews, t.shoppers, warehouse.dims)


# ---------------------------------------------------------------- fact rows

def orders_to_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse, sink_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append fact rows for each micro-batch of arriving orders; return the fact table.

    Each batch of orders is joined with its lines, reviews and the
    dimensions of ``warehouse`` by the same build as the batch fact, and
    written as its own idempotent partition.
    """
    orders = table_stream(spark, source_dir, "order_headers", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        star = _star_for_orders(batch, warehouse)
        write_batch(star.select(*STREAMED_FACT_COLUMNS), sink_dir, batch_id)

    run_available(orders.writeStream.foreachBatch(process), checkpoint_dir)
    written = read_batches(spark, sink_dir)
    if written is None:
        return spark.createDataFrame([], warehouse.star.select(*STREAMED_FACT_COLUMNS).schema)
    return written.select(*STREAMED_FACT_COLUMNS)


# ---------------------------------------------------------------- daily late rate

def daily_late_rate(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered and late orders per arrival day, revised as late rows arrive."""
    orders = table_stream(spark, source_dir, "order_headers", max_files_per_trigger)
    delivered = orders.where(is_delivered_order(
        F.col("order_status"), F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date")))
    per_day = delivered.groupBy(F.to_date("order_delivered_customer_date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(is_late(F.col("order_delivered_customer_date"),
                           F.col("order_estimated_delivery_date"))).alias("late_orders"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    run_available(per_day.writeStream.outputMode("update").foreachBatch(process), checkpoint_dir)
    written = read_batches(spark, sink_dir)
    if written is None:
        return spark.createDataFrame([], "arrival_date date, delivered_orders bigint, "
                                         "late_orders bigint, late_rate double")
    latest = latest_by_key(written, ["arrival_date"])
    return latest.select(
        "arrival_date", F.col("delivered_orders").cast("long"), F.col("late_orders").cast("long"),
        (F.col("late_orders").cast("double") / F.col("delivered_orders").cast("double"))
        .alias("late_rate"))


# ---------------------------------------------------------------- review impact

def review_sums_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Per-order sum and count of review scores, kept current as reviews arrive.

    Each batch writes the sums of its own reviews, which add up over batches,
    so the stream keeps no state however many orders there are.
    """
    reviews = table_stream(spark, source_dir, "order_reviews", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"),
                                                  F.count("review_score").alias("score_count")),
                    sink_dir, batch_id)

    run_available(reviews.writeStream.foreachBatch(process), checkpoint_dir)
    written = read_batches(spark, sink_dir)
    return None if written is None else written.groupBy("order_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_count").alias("score_count"))


def streamed_review_impact(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                           sink_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Late against on-time review scores, with each order's score from streamed reviews."""
    sums = review_sums_stream(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger)
    star = warehouse.star.drop("review_score")
    if sums is None:
        scored = star.withColumn("review_score", F.lit(None).cast("decimal(10,2)"))
    else:
        score = F.round(F.try_divide(F.col("score_sum").cast("decimal(20,0)"),
                                     F.col("score_count").cast("decimal(20,0)")), 2)
        per_order = sums.select(F.col("order_id").alias("order_nk"),
                                score.cast("decimal(10,2)").alias("review_score"))
        scored = star.join(per_order, "order_nk", "left")
    return reports.review_impact(scored)


# ---------------------------------------------------------------- weekly SLA misses

def weekly_sla_misses_by_seller(spark: SparkSession, source_dir: str, order_headers: DataFrame,
                                sink_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Items handed over and items past their deadline, per seller and hand-over week."""
    lines = table_stream(spark, source_dir, "order_lines", max_files_per_trigger)
    handed = order_headers.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", F.col("order_delivered_carrier_date").alias("carrier_ts"))
    weekly = (
        lines.join(handed, "order_id", "inner")
        .groupBy("seller_id",
                 F.to_date(F.date_trunc("week", F.col("carrier_ts"))).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("items"),
             F.count_if(missed_sla(F.col("carrier_ts"), F.col("shipping_limit_date")))
             .alias("missed_items"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    run_available(weekly.writeStream.outputMode("update").foreachBatch(process), checkpoint_dir)
    written = read_batches(spark, sink_dir)
    if written is None:
        return spark.createDataFrame([], "seller_id string, week_start date, items bigint, "
                                         "missed_items bigint")
    latest = latest_by_key(written, ["seller_id", "week_start"])
    return latest.select("seller_id", "week_start", F.col("items").cast("long"),
                         F.col("missed_items").cast("long"))


# ---------------------------------------------------------------- seller scorecard

def _seller_partials(star: DataFrame) -> DataFrame:
    """Per seller: orders, late orders and revenue sums of the given fact rows."""
    per_order = star.where(F.col("seller_sk").isNotNull()).groupBy("seller_nk", "order_nk").agg(
        F.bool_or("is_late").alias("_late"),
        F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"),
        F.sum(F.when(F.col("is_late"), F.col("price"))).alias("_lp"),
        F.sum(F.when(F.col("is_late"), F.col("freight_value"))).alias("_lf"))
    return per_order.groupBy("seller_nk").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_late").alias("late_orders"),
        F.sum("_p").alias("price_sum"), F.sum("_f").alias("freight_sum"),
        F.sum("_lp").alias("late_price_sum"), F.sum("_lf").alias("late_freight_sum"))


def _scorecard_from_partials(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("seller_nk").agg(
        F.sum("orders").alias("o"), F.sum("late_orders").alias("l"),
        F.sum("price_sum").alias("p"), F.sum("freight_sum").alias("f"),
        F.sum("late_price_sum").alias("lp"), F.sum("late_freight_sum").alias("lf"))
    return totals.select(
        "seller_nk",
        blank_plus(F.col("lp"), F.col("lf")).cast("decimal(38,4)").alias("revenue_at_risk"),
        blank_plus(F.col("p"), F.col("f")).cast("decimal(38,4)").alias("total_revenue"),
        F.col("o").cast("long").alias("total_orders"),
        ratio(nullif_zero(F.col("l")), F.col("o")).alias("late_rate"),
    )


def seller_scorecard_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse, root: str,
                            checkpoint_dir: str, min_orders: int = 50,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Seller scorecard kept current as orders arrive; sellers appear on crossing ``min_orders``.

    Each order id arrives once, so per-seller order counts and sums add up
    over batches: every batch writes its fact rows and its per-seller partial
    sums into its own partitions (a replayed batch replaces them), and the
    sellers it touched get their scorecard row recomputed from all partials
    and replaced in the scorecard table. Partials are one row per seller and
    batch, far smaller than the fact, so no batch rereads the fact.
    """
    fact_dir = join_path(root, "fact")
    partials_dir = join_path(root, "partials")
    card_dir = join_path(root, "scorecard")
    orders = table_stream(spark, source_dir, "order_headers", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        star = _star_for_orders(batch, warehouse)
        rows = star.select("order_nk", "order_item_nk", "seller_sk", "seller_nk", "is_late",
                           "price", "freight_value")
        write_batch(rows, fact_dir, batch_id)
        new_rows = spark.read.parquet(fact_dir).where(F.col(BATCH_COLUMN) == batch_id)
        write_batch(_seller_partials(new_rows), partials_dir, batch_id)
        partials = spark.read.parquet(partials_dir)
        touched = partials.where(F.col(BATCH_COLUMN) == batch_id).select("seller_nk")
        current = _scorecard_from_partials(
            partials.where(F.col(BATCH_COLUMN) <= batch_id).join(touched, "seller_nk", "left_semi"))
        write_batch(current, card_dir, batch_id)

    run_available(orders.writeStream.foreachBatch(process), checkpoint_dir)
    written = read_batches(spark, card_dir)
    if written is None:
        return spark.createDataFrame([], "seller_nk string, revenue_at_risk decimal(38,4), "
                                         "total_revenue decimal(38,4), total_orders bigint, "
                                         "late_rate double")
    card = latest_by_key(written, ["seller_nk"])
    return (card.where(F.col("total_orders") >= min_orders)
            .select("seller_nk", "revenue_at_risk", "total_revenue", "total_orders", "late_rate"))


# ---------------------------------------------------------------- entry points

def _stream_dirs(spark: SparkSession, raw_dir: str, name: str) -> tuple[str, str]:
    base = join_path(dataset_root(spark, raw_dir), "streams", name)
    return join_path(base, "table"), join_path(base, "checkpoint")


def stream_orders_to_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, raw_dir, "orders_to_fact")
    return orders_to_fact(spark, raw_dir, warehouse_for(spark, raw_dir), sink, checkpoint)


def stream_daily_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, raw_dir, "daily_late_rate")
    return daily_late_rate(spark, raw_dir, sink, checkpoint)


def stream_review_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, raw_dir, "review_impact")
    return streamed_review_impact(spark, raw_dir, warehouse_for(spark, raw_dir), sink, checkpoint)


def stream_weekly_sla_misses_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, raw_dir, "weekly_sla_misses")
    orders = read_staging(spark, raw_dir, names=("order_headers",)).order_headers
    return weekly_sla_misses_by_seller(spark, raw_dir, orders, sink, checkpoint)


def stream_seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, raw_dir, "seller_scorecard")
    return seller_scorecard_stream(spark, raw_dir, warehouse_for(spark, raw_dir), sink, checkpoint)


def incremental_fact_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    from parcelstar.streaming.incremental import upsert
    root = join_path(dataset_root(spark, raw_dir), "incremental_fact")
    # Touched orders need the dimensions, but not a star of the whole history.
    return upsert(spark, build_frames(spark, read_staging(spark, raw_dir)), root).select(*STREAMED_FACT_COLUMNS)
