"""Publish a warehouse from dirty tables, setting aside what can't be resolved.

Repeated rows would multiply fact rows, and lines of unknown orders, products,
sellers or customers would lack keys; either keeps a warehouse from being
published. ``triage`` gives every row of four tables one outcome, ``kept`` or the first
reason against it. Rows set aside go to a quarantine, the others to a staging
area, and the usual build, with a calendar that covers every purchase, makes
the warehouse from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.dimensions import DATE_END, DATE_START
from parcelstar.operators.joins import lookup_join
from parcelstar.plans.warehouse import (
    build_staged_run,
    default_root,
    input_state,
    new_run_id,
    read_run,
    read_written_staging,
)
from parcelstar.session import join_path
from parcelstar.sources.raw import Tables, read_staging
from parcelstar.sources.sinks import write_table

#: Tables in which a row equal to another in every column is a copy.
COPIED = ("order_lines", "merchants", "catalog_products")


def _counted(df: DataFrame) -> DataFrame:
    """Distinct rows with their number, added up before they are shuffled."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))


def _with_flag(df: DataFrame, known: DataFrame, on: str, flag: str) -> DataFrame:
    """Adds whether ``on`` occurs in ``known``."""
    return lookup_join(df, known.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True)), on)


def triage(tables: Tables) -> dict[str, DataFrame]:
    """The distinct rows of lines, reviews, merchants and products, each with ``_rows``, how often
    it occurs, and ``_outcome``: 'kept' or why the first of them is set aside. In tables
    of ``COPIED`` the others are copies."""
    people = _with_flag(tables.order_headers.select("order_id", "customer_id"), tables.shoppers, "customer_id", "_customer")
    orders = people.groupBy("order_id").agg(F.coalesce(F.bool_or("_customer"), F.lit(False)).alias("_customer"))
    lines = _with_flag(_counted(tables.order_lines), tables.catalog_products, "product_id", "_product")
    lines = _with_flag(lines, tables.merchants, "seller_id", "_seller").join(orders, "order_id", "left")

    def first(*reasons: tuple[Column, str]) -> Column:
        return F.coalesce(*(F.when(applies, reason) for applies, reason in reasons), F.lit("kept")).alias("_outcome")

    score = F.col("review_score")
    outcome = first((F.col("_customer").isNull(), "unknown_order"), (F.col("_product").isNull(), "unknown_product"),
                    (F.col("_seller").isNull(), "unknown_seller"), (~F.col("_customer"), "unknown_customer"),
                    (F.col("price") < 0, "negative_price"))
    return {
        "order_lines": lines.select(*tables.order_lines.columns, "_rows", outcome),
        "order_reviews": tables.order_reviews.select("*", F.lit(1).cast("long").alias("_rows"),
                                                     first(((score < 1) | (score > 5), "score_out_of_range"))),
        **{name: _counted(tables[name]).withColumn("_outcome", F.lit("kept")) for name in ("merchants", "catalog_products")},
    }


def publish_clean(spark: SparkSession, tables: Tables, root: str, state: str) -> DataFrame:
    """Clean ``tables``, build, validate and publish under ``root``; (table_name, outcome, row_count).

    A run's folder holds the staged rows in ``_staging`` and those set aside in
    ``_quarantine``, with their ``_outcome`` and number of ``_rows``.
    """
    run_id = new_run_id()
    run_dir = join_path(root, "runs", run_id)
    staging_dir = join_path(run_dir, "_staging")
    sorted_out = triage(tables)
    counts = []
    for name, df in tables.items():
        if name not in sorted_out:
            write_table(df, join_path(staging_dir, name))
            continue
        path = join_path(run_dir, "_triage", name)
        write_table(sorted_out[name], path, ["_outcome"])
        rows = spark.read.parquet(path)
        write_table(rows.where("_outcome = 'kept'").select(*df.columns), join_path(staging_dir, name))
        copies = F.col("_rows") - 1
        aside = rows.where("_outcome <> 'kept'").withColumn("_rows", F.lit(1) if name in COPIED else F.col("_rows"))
        repeats = rows.where(copies > 0).withColumn("_rows", copies).withColumn("_outcome", F.lit("repeat"))
        write_table(aside.unionByName(repeats), join_path(run_dir, "_quarantine", name))
        kept = rows.where("_outcome = 'kept'").select("_outcome", F.lit(1).cast("long").alias("_rows"))
        quarantined = spark.read.parquet(join_path(run_dir, "_quarantine", name)).select("_outcome", F.col("_rows").cast("long"))
        counts.append(kept.union(quarantined).groupBy(F.lit(name).alias("table_name"), F.col("_outcome").alias("outcome"))
                      .agg(F.sum("_rows").alias("row_count")))

    staging = read_written_staging(spark, staging_dir)
    purchase = F.to_date("order_purchase_timestamp")
    first, last = staging.order_headers.agg(F.min(purchase), F.max(purchase)).first()
    start = min(DATE_START, str(first or DATE_START))
    end = max(DATE_END, str(last or DATE_END))
    _, published, _ = build_staged_run(spark, root, run_id, staging, state, start, end)
    fact = read_run(spark, run_dir)["fact_order_item"].agg(
        F.lit("fact_order_item").alias("table_name"), F.lit("published" if published else "rejected").alias("outcome"),
        F.count(F.lit(1)).alias("row_count"))
    for part in counts:
        fact = fact.union(part)
    write_table(fact.coalesce(1), join_path(run_dir, "_outcomes"))
    return spark.read.parquet(join_path(run_dir, "_outcomes"))


def publish_clean_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw tables and publish a warehouse from what is kept, apart from uncleaned ones."""
    root = join_path(default_root(spark, raw_dir), "clean")
    return publish_clean(spark, read_staging(spark, raw_dir), root, input_state(spark, raw_dir))


#: Counts of outcomes, for tables whose only obstacles to publishing are those that the cleaning removes.
CLEAN_WAREHOUSE_SQL = """
WITH lines AS (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL),
judged AS (
    SELECT l.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
        WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = l.seller_id) THEN 'unknown_seller'
        WHEN NOT EXISTS (SELECT 1 FROM order_headers o JOIN shoppers s ON s.customer_id = o.customer_id
                         WHERE o.order_id = l.order_id) THEN 'unknown_customer'
        WHEN l.price < 0 THEN 'negative_price' ELSE 'kept' END AS outcome
    FROM lines l
),
sellers AS (SELECT *, count(*) AS n FROM merchants GROUP BY ALL),
products AS (SELECT *, count(*) AS n FROM catalog_products GROUP BY ALL),
outcomes AS (
    SELECT 'order_lines' AS table_name, outcome, 1 AS n FROM judged
    UNION ALL SELECT 'order_lines', 'repeat', n - 1 FROM judged
    UNION ALL SELECT 'merchants', 'kept', 1 FROM sellers
    UNION ALL SELECT 'merchants', 'repeat', n - 1 FROM sellers
    UNION ALL SELECT 'catalog_products', 'kept', 1 FROM products
    UNION ALL SELECT 'catalog_products', 'repeat', n - 1 FROM products
    UNION ALL SELECT 'order_reviews', CASE WHEN review_score < 1 OR review_score > 5 THEN 'score_out_of_range' ELSE 'kept' END, 1
              FROM order_reviews
    UNION ALL SELECT 'fact_order_item', 'published', 1 FROM judged JOIN order_headers o USING (order_id)
              WHERE outcome = 'kept' AND lower(rtrim(o.order_status)) = 'delivered'
                AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
)
SELECT table_name, outcome, CAST(sum(n) AS BIGINT) AS row_count FROM outcomes GROUP BY 1, 2 HAVING sum(n) > 0
"""
