"""Publish the dashboard report tables from one published warehouse version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.fact import assemble_star
from parcelstar.operators.quality import table_counts
from parcelstar.plans.reports import DASHBOARD_REPORTS
from parcelstar.plans.warehouse import (
    dimensions_of,
    materialize_star,
    new_run_id,
    published_warehouse,
    run_tables,
)
from parcelstar.session import join_path
from parcelstar.sources.sinks import write_table


def publish_report_tables(spark: SparkSession, root: str, run_id: str | None = None, published: bool = True) -> DataFrame:
    """Write the thirteen report tables of one warehouse run; rows per report.

    The run is the newest published one, or ``run_id`` when given. The star
    is assembled once from that run's fact and dimensions and written as a
    table bucketed by order, so every report reads the same warehouse
    version, the fact is joined to its dimensions once, and order-grain
    aggregations reuse the buckets. Category reports merge
    near-duplicate labels before grouping. Reports are written to a new
    folder inside the run, so earlier ones stay readable; its table ``_reports``
    lists them and marks them as ``published`` or not.
    """
    if run_id is None:
        found = published_warehouse(spark, root)
        if found is None:
            raise RuntimeError(f"no published warehouse under {root}")
        run_id, tables = found
    else:
        tables = run_tables(spark, root, run_id)
    star = materialize_star(spark, assemble_star(tables["fact_order_item"], dimensions_of(tables)),
                            root, "report_star_" + new_run_id())
    folder = join_path(root, "runs", run_id, "_reports", new_run_id())
    written = {}
    for name, report in DASHBOARD_REPORTS.items():
        path = join_path(folder, name)
        write_table(report(star), path)
        written[name] = spark.read.parquet(path)
    counts = table_counts(written, list(DASHBOARD_REPORTS), label="report_name")
    write_table(counts.withColumn("published", F.lit(published)).coalesce(1), join_path(folder, "_reports"))
    return spark.read.parquet(join_path(folder, "_reports")).drop("published")
