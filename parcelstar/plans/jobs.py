"""Entry points taking a session and a folder of raw tables.

Each job reads the raw tables of ``raw_dir`` (one Parquet file per table),
builds the warehouse once per session and folder (``warehouse_for``), and
returns a DataFrame. Jobs that write tables keep them under the session's
work root, in a folder named after the input (see ``parcelstar.session``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from parcelstar.operators import quality
from parcelstar.operators.dimensions import (
    DATE_END,
    DATE_START,
    category_label_counts,
    dim_customer,
    dim_date,
    dim_geography,
    dim_product,
    dim_seller,
)
from parcelstar.operators.fact import (
    delivered_items as _delivered_items,
    delivery_flags_and_legs as _flags_and_legs,
    order_delivery_summary as _order_delivery_summary,
    order_review_score as _order_review_score,
    star_view as _star_view,
)
from parcelstar.plans import reports
from parcelstar.plans.publish import publish_report_tables as publish
from parcelstar.plans import warehouse as wh
from parcelstar.session import join_path
from parcelstar.sources.raw import read_source, read_staging
from parcelstar.sources.sinks import write_fact_layout, write_table


def _star(spark: SparkSession, raw_dir: str, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    return wh.warehouse_for(spark, raw_dir, date_start=start, date_end=end).star


def _geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dim_geography(read_staging(spark, raw_dir, names=("zip_locations",)).zip_locations)


def _products(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("catalog_products", "category_names"))
    return dim_product(t.catalog_products, t.category_names)


def _written(spark: SparkSession, raw_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` of this input's build and return what was written."""
    path = join_path(wh.default_root(spark, raw_dir), "tables", wh.new_run_id(), name)
    if name == "fact_order_item":
        write_fact_layout(df, path)
        return spark.read.parquet(path).drop("purchase_month").select(*df.columns)
    write_table(df, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- build steps

def stage_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the nine raw tables with declared types; row count per table."""
    root = wh.default_root(spark, raw_dir)
    return wh.stage_raw_tables(spark, raw_dir, join_path(root, "staging", wh.new_run_id()))


def build_dim_date(spark: SparkSession, raw_dir: str, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Write the date dimension: one row per day from ``start`` to ``end``.

    Purchases outside it get no date key. How many there are is written as table
    ``dim_date_coverage``, and a warning tells if there are any.
    """
    dates = dim_date(spark, start, end)
    orders = read_staging(spark, raw_dir, names=("order_headers",)).order_headers
    coverage = _written(spark, raw_dir, "dim_date_coverage", quality.calendar_coverage(orders, dates)).first()
    if coverage["orders_outside_calendar"]:
        logging.getLogger(__name__).warning("%d orders fall outside the calendar %s to %s",
                                            coverage["orders_outside_calendar"], start, end)
    return _written(spark, raw_dir, "dim_date", dates)


def build_dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the geography dimension, after checking that no zip repeats."""
    geography = _geography(spark, raw_dir)
    repeated = quality.duplicate_keys(geography, "zip_code", "dim_geography").limit(1).count()
    if repeated:
        raise ValueError("the geography dimension repeats a zip prefix")
    return _written(spark, raw_dir, "dim_geography", geography)


def build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("shoppers",))
    return _written(spark, raw_dir, "dim_customer", dim_customer(t.shoppers))


def build_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _written(spark, raw_dir, "dim_product", _products(spark, raw_dir))


def build_dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("merchants",))
    return _written(spark, raw_dir, "dim_seller", dim_seller(t.merchants, _geography(spark, raw_dir)))


def build_fact_order_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact partitioned by purchase month, sorted by month, late flag and seller."""
    return _written(spark, raw_dir, "fact_order_item", wh.warehouse_for(spark, raw_dir).fact)


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage, build, validate and publish; (table_name, row_count, published)."""
    return wh.build_warehouse(spark, raw_dir, wh.default_root(spark, raw_dir))


def validate_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The validation report that is kept with the newest complete build of these tables."""
    root = wh.default_root(spark, raw_dir)
    run_id, _ = wh.complete_run(spark, raw_dir, root)
    return spark.read.parquet(join_path(root, "runs", run_id, "_validation"))


def publish_report_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the thirteen dashboard tables from one warehouse version; rows per report.

    This is the newest complete build of these tables, made first if there is
    none. If validation kept it from being published, the reports are
    marked as not published, and published ones stay as they are.
    """
    root = wh.default_root(spark, raw_dir)
    return publish(spark, root, *wh.complete_run(spark, raw_dir, root))


def delivered_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of delivered orders with the source's own column types."""
    return _delivered_items(read_source(spark, raw_dir, "order_lines"),
                            read_source(spark, raw_dir, "order_headers"))


def order_review_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _order_review_score(read_staging(spark, raw_dir, names=("order_reviews",)).order_reviews)


def delivery_flags_and_legs(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("order_headers", "order_lines"))
    return _flags_and_legs(_delivered_items(t.order_lines, t.order_headers))


def star_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star_view(_star(spark, raw_dir))


def merge_category_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_label_counts(_products(spark, raw_dir))


def order_delivery_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per delivered order, written next to the fact."""
    return _written(spark, raw_dir, "order_delivery_summary",
                    _order_delivery_summary(_star(spark, raw_dir)))


# ------------------------------------------------------------- measures

def kpi_measures_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_measures_overall(_star(spark, raw_dir))


def measures_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.measures_by_seller(_star(spark, raw_dir))


def measures_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.measures_by_category(_star(spark, raw_dir))


def measures_by_purchase_month(spark: SparkSession, raw_dir: str, start: str = DATE_START,
                               end: str = DATE_END) -> DataFrame:
    return reports.measures_by_purchase_month(_star(spark, raw_dir, start, end))


def measures_by_customer_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.measures_by_customer_state(_star(spark, raw_dir))


def measures_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.measures_by_seller_state(_star(spark, raw_dir))


# ------------------------------------------------------------- dashboard

def review_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_impact(_star(spark, raw_dir))


def kpi_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_overview(_star(spark, raw_dir))


def delivery_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_outcomes(_star(spark, raw_dir))


def late_trend(spark: SparkSession, raw_dir: str, start: str = DATE_START,
               end: str = DATE_END) -> DataFrame:
    return reports.late_trend(_star(spark, raw_dir, start, end))


def late_by_category_top10(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_by_category_top10(_star(spark, raw_dir))


def late_by_state_top10(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_by_state_top10(_star(spark, raw_dir))


def seller_scatter(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_scatter(_star(spark, raw_dir))


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_scorecard(_star(spark, raw_dir))


def scorecard_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.scorecard_total(_star(spark, raw_dir))


def fault_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fault_split(_star(spark, raw_dir))


def leg_trend(spark: SparkSession, raw_dir: str, start: str = DATE_START,
              end: str = DATE_END) -> DataFrame:
    return reports.leg_trend(_star(spark, raw_dir, start, end))


def sla_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sla_by_seller(_star(spark, raw_dir))


def legs_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.legs_by_state(_star(spark, raw_dir))


# ------------------------------------------------------------- analyses

def late_rate_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_rate_by_route(_star(spark, raw_dir))


def late_rate_by_distance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_rate_by_distance_band(_star(spark, raw_dir))


def review_by_delay_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_by_delay_days(_star(spark, raw_dir))


def seller_month_sla_trend(spark: SparkSession, raw_dir: str, start: str = DATE_START,
                           end: str = DATE_END) -> DataFrame:
    return reports.seller_month_sla_trend(_star(spark, raw_dir, start, end))


def late_rate_by_category_and_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_rate_by_category_and_state(_star(spark, raw_dir))


def fault_split_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fault_split_by_seller(_star(spark, raw_dir))


def late_rate_by_state_month(spark: SparkSession, raw_dir: str, start: str = DATE_START,
                             end: str = DATE_END) -> DataFrame:
    return reports.late_rate_by_state_month(_star(spark, raw_dir, start, end))


def approx_orders_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_orders_by_seller(_star(spark, raw_dir))


def approx_delay_quantiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_delay_quantiles_by_state(_star(spark, raw_dir))


def approx_transit_quantiles_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_transit_quantiles_by_month(_star(spark, raw_dir))


def payment_mix_by_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment types, installments and split payments of late against on-time orders."""
    w = wh.warehouse_for(spark, raw_dir)
    return reports.payment_mix_by_outcome(w.star, w.tables.order_payments)


def review_text_by_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of reviews with a title or message, and message length, by delivery outcome."""
    w = wh.warehouse_for(spark, raw_dir)
    return reports.review_text_by_outcome(w.star, w.tables.order_reviews)


def seller_priority_quadrant(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_priority_quadrant(_star(spark, raw_dir))


def carrier_transit_by_route_month(spark: SparkSession, raw_dir: str, start: str = DATE_START,
                                   end: str = DATE_END) -> DataFrame:
    return reports.carrier_transit_by_route_month(_star(spark, raw_dir, start, end))


def measures_by_purchase_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = wh.warehouse_for(spark, raw_dir)
    return reports.measures_by_purchase_weekday(w.star, w.dims.date)


def estimate_padding_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.estimate_padding_by_state(_star(spark, raw_dir))


def repeat_purchase_after_late(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeat purchases of customers whose first delivered order was late or on time."""
    return reports.repeat_purchase_after_late(_star(spark, raw_dir))


def late_rate_by_product_weight(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = wh.warehouse_for(spark, raw_dir)
    return reports.late_rate_by_product_weight(w.star, w.dims.product)


def late_rate_by_package_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = wh.warehouse_for(spark, raw_dir)
    return reports.late_rate_by_package_volume(w.star, w.dims.product)


# ------------------------------------------------------------- quality

def duplicate_natural_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_natural_keys(read_staging(spark, raw_dir), _geography(spark, raw_dir))


def reconcile_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = wh.warehouse_for(spark, raw_dir)
    return quality.reconcile_rows(w.fact_rows, w.tables.order_lines, w.tables.order_headers)


def orphan_key_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = wh.warehouse_for(spark, raw_dir)
    return quality.orphan_counts(w.fact_rows, w.dim_map())


def fact_null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.null_counts(wh.warehouse_for(spark, raw_dir).fact_rows)


def fact_measure_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.measure_ranges(wh.warehouse_for(spark, raw_dir).fact_rows)


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.constraint_violations(wh.warehouse_for(spark, raw_dir).table_map())


def multi_address_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.multi_address_customers(read_staging(spark, raw_dir, names=("shoppers",)).shoppers)


def missing_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("zip_locations",))
    return quality.missing_coordinates(t.zip_locations)


def untranslated_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.untranslated_products(_products(spark, raw_dir))


def unmatched_zips(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("shoppers", "merchants", "zip_locations"))
    return quality.unmatched_zips(t.shoppers, t.merchants, t.zip_locations)


def zip_state_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("zip_locations",))
    return quality.zip_state_conflicts(t.zip_locations)


def seller_city_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.seller_city_anomalies(read_staging(spark, raw_dir, names=("merchants",)).merchants)


def category_label_near_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("category_names",))
    return quality.category_label_near_duplicates(t.category_names)


def delivered_order_population(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = read_staging(spark, raw_dir, names=("order_headers", "order_lines"))
    return quality.delivered_order_population(t.order_headers, t.order_lines)



def calendar_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar span against purchase dates, with orders that fall outside it."""
    t = read_staging(spark, raw_dir, names=("order_headers",))
    return quality.calendar_coverage(t.order_headers, dim_date(spark))
