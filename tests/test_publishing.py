"""A run is published only when validation passes, and reports read the published run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parcelstar.plans.publish import publish_report_tables
from parcelstar.plans.warehouse import build_warehouse, published_warehouse
from parcelstar.sources.sinks import latest_published_run
from tests.edge_case_data import write_raw


def test_clean_run_is_published_and_a_failing_run_is_not(spark, scratch):
    root = os.path.join(scratch, "publishing", "warehouse")
    clean = write_raw(spark, os.path.join(scratch, "publishing", "clean"), clean=True)
    counts = {r.table_name: (r.row_count, r.published)
              for r in build_warehouse(spark, clean, root).collect()}
    assert counts["fact_order_item"] == (6, True)
    assert counts["dim_date"] == (791, True)
    assert all(published for _, published in counts.values())
    first = latest_published_run(spark, root)
    assert first is not None

    reports = {r.report_name: r.row_count for r in publish_report_tables(spark, root).collect()}
    assert len(reports) == 13
    assert reports["kpi_overview"] == 1 and reports["delivery_outcomes"] == 2
    overview = spark.read.parquet(os.path.join(root, "runs", first, "_reports", "*", "kpi_overview")).collect()[0]
    assert overview.total_orders == 3

    faulty = write_raw(spark, os.path.join(scratch, "publishing", "faulty"), clean=True,
                       negative_price=True)
    flags = {r.published for r in build_warehouse(spark, faulty, root).collect()}
    assert flags == {False}
    assert latest_published_run(spark, root) == first
    run_id, tables = published_warehouse(spark, root)
    assert run_id == first
    assert tables["fact_order_item"].where(F.col("price") < 0).count() == 0
