"""Warehouse build: staging, five dimensions, the fact, validation, publishing.

``build_frames`` composes the dimension and fact builds over typed staging
tables. ``warehouse_for`` keeps one built warehouse per session and input
folder, so a batch of reports over the same input builds it once. Its star
is written once as a Parquet table bucketed by order: every report then
reads only the columns it needs, aggregations by order reuse the buckets
instead of shuffling, and the written table survives executor loss.

``build_warehouse`` is the production job: it stages the raw tables, writes
every table of one build into a new run folder, validates what was written,
and publishes the run (all tables together) only when no error check fails.
Publishing appends a pointer row naming the run; readers take the newest
pointer, so a failed or interrupted build never changes what readers see.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.dimensions import (
    DATE_END,
    DATE_START,
    dim_customer,
    dim_date,
    dim_geography,
    dim_product,
    dim_seller,
)
from parcelstar.operators.fact import (
    Dimensions,
    build_star,
    fact_columns,
    order_delivery_summary,
)
from parcelstar.operators.keys import with_row_key
from parcelstar.operators.quality import table_counts, validation_report
from parcelstar.session import dataset_root, dataset_slug, join_path
from parcelstar.sources.raw import Tables, read_staging
from parcelstar.sources.schemas import RAW_TABLES
from parcelstar.sources.sinks import (
    latest_published_run,
    newest_complete_run,
    note_complete_run,
    publish_run,
    save_bucketed,
    write_fact_layout,
    write_table,
)

WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_date", "dim_geography", "dim_customer", "dim_product", "dim_seller", "fact_order_item",
)


@dataclass
class Warehouse:
    """Staged inputs, the five dimensions and the wide fact (star) of one build."""

    tables: Tables
    dims: Dimensions
    star: DataFrame
    _keyed_fact: list = field(default_factory=list, repr=False)

    @property
    def fact_rows(self) -> DataFrame:
        """The fact's columns without the row key (all that measures and checks need)."""
        return fact_columns(self.star, with_key=False)

    @property
    def fact(self) -> DataFrame:
        """The fact with its ``order_item_sk`` row key, numbered once on first use."""
        if not self._keyed_fact:
            self._keyed_fact.append(with_row_key(self.fact_rows, "order_item_sk"))
        return self._keyed_fact[0]

    def dim_map(self) -> dict[str, DataFrame]:
        """The five dimensions by table name (does not number the fact)."""
        return {
            "dim_date": self.dims.date, "dim_geography": self.dims.geography,
            "dim_customer": self.dims.customer, "dim_product": self.dims.product,
            "dim_seller": self.dims.seller,
        }

    def table_map(self) -> dict[str, DataFrame]:
        return {**self.dim_map(), "fact_order_item": self.fact}


def build_dimensions(spark: SparkSession, tables: Tables, date_start: str = DATE_START,
                     date_end: str = DATE_END) -> Dimensions:
    """The five dimensions; independent ones are keyed by concurrent Spark jobs.

    Customer and product do not depend on anything else, so their key jobs run
    from their own threads while geography and then seller are built.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        customer = pool.submit(dim_customer, tables.shoppers)
        product = pool.submit(dim_product, tables.catalog_products, tables.category_names)
        geography = dim_geography(tables.zip_locations)
        seller = dim_seller(tables.merchants, geography)
        return Dimensions(
            date=dim_date(spark, date_start, date_end),
            geography=geography,
            customer=customer.result(),
            product=product.result(),
            seller=seller,
        )


def build_frames(spark: SparkSession, tables: Tables, date_start: str = DATE_START,
                 date_end: str = DATE_END) -> Warehouse:
    """Dimensions and fact over typed staging tables (the star stays a lazy plan)."""
    dims = build_dimensions(spark, tables, date_start, date_end)
    star = build_star(tables.order_headers, tables.order_lines, tables.order_reviews,
                      tables.shoppers, dims)
    return Warehouse(tables=tables, dims=dims, star=star)


def _table_name(*parts: str) -> str:
    return "parcelstar_" + re.sub(r"\W", "_", "_".join(parts)).lower()


def materialize_star(spark: SparkSession, star: DataFrame, root: str, label: str) -> DataFrame:
    """Write the star once under ``root`` as a table bucketed by order; return the table."""
    app = spark.sparkContext.applicationId
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return save_bucketed(star, join_path(root, "sessions", app, label),
                         _table_name(label, app, root), "order_nk", buckets)


_CACHE: dict[tuple[str, ...], Warehouse] = {}
_CACHE_LOCK = threading.Lock()


def input_state(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> str:
    """A short text that changes with the files of the raw tables (names, sizes, times of writing)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([join_path(raw_dir, f"{name}.{fmt}") for name in RAW_TABLES]))
    row = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return format(int(row[0] or 0) % (1 << 64), "016x")


def warehouse_for(spark: SparkSession, raw_dir: str, fmt: str = "parquet", date_start: str = DATE_START,
                  date_end: str = DATE_END) -> Warehouse:
    """The warehouse built from ``raw_dir``, built once per session, calendar and state of the input files."""
    state = input_state(spark, raw_dir, fmt)
    key = (spark.sparkContext.applicationId, os.path.normpath(raw_dir), fmt, date_start, date_end, state)
    with _CACHE_LOCK:
        cached = _CACHE.get(key)
        if cached is None:
            built = build_frames(spark, read_staging(spark, raw_dir, fmt), date_start, date_end)
            label = "_".join(["star", dataset_slug(raw_dir), date_start, date_end, state])
            star = materialize_star(spark, built.star, dataset_root(spark, raw_dir), label)
            cached = Warehouse(tables=built.tables, dims=built.dims, star=star)
            _CACHE[key] = cached
        return cached


def clear_warehouse_cache() -> None:
    with _CACHE_LOCK:
        _CACHE.clear()


# ------------------------------------------------------------------ jobs

def stage_raw_tables(spark: SparkSession, raw_dir: str, staging_dir: str,
                     fmt: str = "parquet") -> DataFrame:
    """Write the nine raw tables, typed by name, to ``staging_dir``; row count per table.

    Each table is overwritten, so a run after a stop gives the same staging.
    Counts are read back from what was written.
    """
    tables = read_staging(spark, raw_dir, fmt)
    _write_all({join_path(staging_dir, name): df for name, df in tables.items()})
    return table_counts(read_written_staging(spark, staging_dir), RAW_TABLES)


def new_run_id() -> str:
    """A new folder name for what one call writes, so that calls never touch each other's files."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _write_all(targets: dict[str, DataFrame], writer=write_table) -> None:
    """Write independent tables as concurrent Spark jobs (small tables leave slots idle)."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(writer, df, path) for path, df in targets.items()]:
            done.result()


def read_written_staging(spark: SparkSession, staging_dir: str) -> Tables:
    return Tables({name: spark.read.parquet(join_path(staging_dir, name)) for name in RAW_TABLES})


def read_run(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The six tables of one written run."""
    tables = {name: spark.read.parquet(join_path(run_dir, name)) for name in WAREHOUSE_TABLES}
    tables["fact_order_item"] = tables["fact_order_item"].drop("purchase_month")
    return tables


def dimensions_of(tables: dict[str, DataFrame]) -> Dimensions:
    return Dimensions(date=tables["dim_date"], geography=tables["dim_geography"],
                      customer=tables["dim_customer"], product=tables["dim_product"],
                      seller=tables["dim_seller"])


def validate_run(spark: SparkSession, run_dir: str, staging: Tables) -> DataFrame:
    tables = read_run(spark, run_dir)
    dims = {k: v for k, v in tables.items() if k != "fact_order_item"}
    return validation_report(tables["fact_order_item"], dims, staging.order_lines,
                             staging.order_headers)


def build_warehouse(spark: SparkSession, raw_dir: str, root: str, fmt: str = "parquet",
                    date_start: str = DATE_START, date_end: str = DATE_END) -> DataFrame:
    """Stage, build, validate and publish; one row per table with its count and flag.

    Every table of a run comes from the same staged input and key assignment
    and is written into a new run folder under ``root/runs``. The validation
    report is kept with the run. The run is published only when no error
    check fails; otherwise the previously published warehouse stays current.
    """
    return build_warehouse_run(spark, raw_dir, root, fmt, date_start, date_end)[2]


def build_warehouse_run(spark: SparkSession, raw_dir: str, root: str, fmt: str = "parquet",
                        date_start: str = DATE_START, date_end: str = DATE_END
                        ) -> tuple[str, bool, DataFrame]:
    """``build_warehouse`` returning (run id, published, counts)."""
    run_id = new_run_id()
    state = input_state(spark, raw_dir, fmt)
    staging_dir = join_path(root, "runs", run_id, "_staging")
    stage_raw_tables(spark, raw_dir, staging_dir, fmt)
    return build_staged_run(spark, root, run_id, read_written_staging(spark, staging_dir), state, date_start, date_end)


def build_staged_run(spark: SparkSession, root: str, run_id: str, staging: Tables, state: str,
                     date_start: str = DATE_START, date_end: str = DATE_END) -> tuple[str, bool, DataFrame]:
    """Build, validate and publish run ``run_id`` from written staging tables.

    The run is noted as complete with ``state``, which tells the input that it was made from.
    """
    run_dir = join_path(root, "runs", run_id)
    wh = build_frames(spark, staging, date_start, date_end)
    tables = wh.table_map()
    fact = tables.pop("fact_order_item")
    _write_all({join_path(run_dir, name): df for name, df in tables.items()})
    write_fact_layout(fact, join_path(run_dir, "fact_order_item"))
    written = read_run(spark, run_dir)
    # The summary needs the fact's own columns only.
    write_table(order_delivery_summary(written["fact_order_item"]), join_path(run_dir, "order_delivery_summary"))

    report = validate_run(spark, run_dir, staging)
    write_table(report, join_path(run_dir, "_validation"))
    report = spark.read.parquet(join_path(run_dir, "_validation"))
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).limit(1).count()
    published = failed == 0
    if published:
        publish_run(spark, root, run_id)
    note_complete_run(spark, root, run_id, state, published)
    counts = table_counts(written, WAREHOUSE_TABLES)
    return run_id, published, counts.withColumn("published", F.lit(published))


def complete_run(spark: SparkSession, raw_dir: str, root: str) -> tuple[str, bool]:
    """(run id, published) of the newest complete build of the tables as they are now, made if there is none."""
    found = newest_complete_run(spark, root, input_state(spark, raw_dir))
    return found or build_warehouse_run(spark, raw_dir, root)[:2]


def published_warehouse(spark: SparkSession, root: str) -> tuple[str, dict[str, DataFrame]] | None:
    """The newest published run under ``root`` and its tables, or None."""
    run_id = latest_published_run(spark, root)
    if run_id is None:
        return None
    return run_id, read_run(spark, join_path(root, "runs", run_id))


def run_tables(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    """The tables of one run under ``root``, published or not."""
    return read_run(spark, join_path(root, "runs", run_id))


def default_root(spark: SparkSession, raw_dir: str) -> str:
    """Where jobs started with only an input folder keep their tables."""
    return dataset_root(spark, raw_dir)
