"""Cleaning dirty tables until a warehouse can be published, from CSV exports to reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parcelstar.plans.clean import CLEAN_WAREHOUSE_SQL, publish_clean, publish_clean_warehouse
from parcelstar.plans.publish import publish_report_tables
from parcelstar.sources.csv_exports import import_csv_exports, write_csv_exports
from parcelstar.sources.raw import read_staging
from parcelstar.plans.warehouse import read_written_staging
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_match_reference_sql(spark, scale):
    assert_same_rows(publish_clean_warehouse(spark, data_dir(scale)), duck_over(data_dir(scale)), CLEAN_WAREHOUSE_SQL)


def test_from_csv_to_published_reports(spark, scratch, small_dir):
    folder = os.path.join(scratch, "csv-to-reports")
    tables = read_staging(spark, small_dir)
    line = tables.order_lines.orderBy("order_id", "order_item_id").limit(1)
    faults = {  # made-up faults, one of each kind
        "unknown_order": line.withColumn("order_id", F.lit("none")), "unknown_product": line.withColumn("product_id", F.lit("none")),
        "unknown_seller": line.withColumn("seller_id", F.lit("none")), "negative_price": line.withColumn("price", F.lit(-1).cast("decimal(19,4)"))}
    for df in faults.values():
        tables["order_lines"] = tables.order_lines.union(df)
    write_csv_exports(tables, folder)
    import_csv_exports(spark, folder, f"{folder}/staging")
    root = f"{folder}/warehouse"
    found = {(r["table_name"], r["outcome"]): r["row_count"] for r in
             publish_clean(spark, read_written_staging(spark, f"{folder}/staging"), root, "csv").collect()}
    for name in ("order_lines", "order_reviews", "merchants", "catalog_products"):
        assert sum(n for (table, _), n in found.items() if table == name) == tables[name].count()
    assert found["order_lines", "unknown_product"] == found["order_lines", "unknown_seller"] == found["order_lines", "negative_price"] == 1
    assert found["fact_order_item", "published"] > 0
    reports = publish_report_tables(spark, root)
    assert reports.count() == 13 and reports.where("row_count = 0").isEmpty()
