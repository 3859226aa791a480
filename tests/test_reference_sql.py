"""Every job with reference SQL agrees with it on the small sample and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from parcelstar.plans import analyses as a
from parcelstar.plans import address_history, cities, jobs, stored_keys, transit_history
from parcelstar.plans import quality_sql as q
from parcelstar.plans import report_sql as r
from parcelstar.plans import warehouse_sql as w
from parcelstar.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

CASES = [
    (jobs.stage_raw_tables, w.STAGE_RAW_TABLES_SQL),
    (jobs.build_dim_geography, w.BUILD_DIM_GEOGRAPHY_SQL),
    (jobs.build_dim_customer, w.BUILD_DIM_CUSTOMER_SQL),
    (jobs.build_dim_product, w.BUILD_DIM_PRODUCT_SQL),
    (jobs.build_dim_seller, w.BUILD_DIM_SELLER_SQL),
    (jobs.delivered_items, w.DELIVERED_ITEMS_SQL),
    (jobs.order_review_score, w.ORDER_REVIEW_SCORE_SQL),
    (jobs.delivery_flags_and_legs, w.DELIVERY_FLAGS_AND_LEGS_SQL),
    (jobs.star_view, w.STAR_VIEW_SQL),
    (jobs.merge_category_labels, w.MERGE_CATEGORY_LABELS_SQL),
    (jobs.order_delivery_summary, w.ORDER_DELIVERY_SUMMARY_SQL),
    (jobs.validate_warehouse, q.VALIDATE_WAREHOUSE_SQL),
    (jobs.duplicate_natural_keys, q.DUPLICATE_NATURAL_KEYS_SQL),
    (jobs.reconcile_fact_rows, q.RECONCILE_FACT_ROWS_SQL),
    (jobs.orphan_key_counts, q.ORPHAN_KEY_COUNTS_SQL),
    (jobs.fact_null_counts, q.FACT_NULL_COUNTS_SQL),
    (jobs.fact_measure_ranges, q.FACT_MEASURE_RANGES_SQL),
    (jobs.constraint_violations, q.CONSTRAINT_VIOLATIONS_SQL),
    (jobs.multi_address_customers, q.MULTI_ADDRESS_CUSTOMERS_SQL),
    (jobs.missing_coordinates, q.MISSING_COORDINATES_SQL),
    (jobs.untranslated_products, q.UNTRANSLATED_PRODUCTS_SQL),
    (jobs.unmatched_zips, q.UNMATCHED_ZIPS_SQL),
    (jobs.zip_state_conflicts, q.ZIP_STATE_CONFLICTS_SQL),
    (jobs.seller_city_anomalies, q.SELLER_CITY_ANOMALIES_SQL),
    (jobs.category_label_near_duplicates, q.CATEGORY_LABEL_NEAR_DUPLICATES_SQL),
    (jobs.delivered_order_population, q.DELIVERED_ORDER_POPULATION_SQL),
    (jobs.calendar_coverage, q.CALENDAR_COVERAGE_SQL),
    (jobs.kpi_measures_overall, r.KPI_MEASURES_OVERALL_SQL),
    (jobs.measures_by_seller, r.MEASURES_BY_SELLER_SQL),
    (jobs.measures_by_category, r.MEASURES_BY_CATEGORY_SQL),
    (jobs.measures_by_purchase_month, r.MEASURES_BY_PURCHASE_MONTH_SQL),
    (jobs.measures_by_customer_state, r.MEASURES_BY_CUSTOMER_STATE_SQL),
    (jobs.measures_by_seller_state, r.MEASURES_BY_SELLER_STATE_SQL),
    (jobs.review_impact, r.REVIEW_IMPACT_SQL),
    (jobs.kpi_overview, r.KPI_OVERVIEW_SQL),
    (jobs.delivery_outcomes, r.DELIVERY_OUTCOMES_SQL),
    (jobs.late_trend, r.LATE_TREND_SQL),
    (jobs.late_by_category_top10, r.LATE_BY_CATEGORY_TOP10_SQL),
    (jobs.late_by_state_top10, r.LATE_BY_STATE_TOP10_SQL),
    (jobs.seller_scatter, r.SELLER_SCATTER_SQL),
    (jobs.seller_scorecard, r.SELLER_SCORECARD_SQL),
    (jobs.scorecard_total, r.SCORECARD_TOTAL_SQL),
    (jobs.fault_split, r.FAULT_SPLIT_SQL),
    (jobs.leg_trend, r.LEG_TREND_SQL),
    (jobs.sla_by_seller, r.SLA_BY_SELLER_SQL),
    (jobs.legs_by_state, r.LEGS_BY_STATE_SQL),
    (jobs.late_rate_by_route, r.LATE_RATE_BY_ROUTE_SQL),
    (jobs.late_rate_by_distance_band, r.LATE_RATE_BY_DISTANCE_BAND_SQL),
    (jobs.review_by_delay_days, r.REVIEW_BY_DELAY_DAYS_SQL),
    (jobs.seller_month_sla_trend, r.SELLER_MONTH_SLA_TREND_SQL),
    (jobs.late_rate_by_category_and_state, r.LATE_RATE_BY_CATEGORY_AND_STATE_SQL),
    (jobs.fault_split_by_seller, r.FAULT_SPLIT_BY_SELLER_SQL),
    (jobs.late_rate_by_state_month, r.LATE_RATE_BY_STATE_MONTH_SQL),
    (jobs.carrier_transit_by_route_month, r.CARRIER_TRANSIT_BY_ROUTE_MONTH_SQL),
    (jobs.payment_mix_by_outcome, r.PAYMENT_MIX_BY_OUTCOME_SQL),
    (jobs.review_text_by_outcome, r.REVIEW_TEXT_BY_OUTCOME_SQL),
    (jobs.seller_priority_quadrant, r.SELLER_PRIORITY_QUADRANT_SQL),
    (jobs.measures_by_purchase_weekday, r.MEASURES_BY_PURCHASE_WEEKDAY_SQL),
    (jobs.estimate_padding_by_state, r.ESTIMATE_PADDING_BY_STATE_SQL),
    (jobs.repeat_purchase_after_late, r.REPEAT_PURCHASE_AFTER_LATE_SQL),
    (jobs.late_rate_by_product_weight, r.LATE_RATE_BY_PRODUCT_WEIGHT_SQL),
    (jobs.late_rate_by_package_volume, r.LATE_RATE_BY_PACKAGE_VOLUME_SQL),
    (address_history.build_customer_address_history, address_history.ADDRESS_HISTORY_SQL),
    (stored_keys.refresh_dimension_keys, stored_keys.DIMENSION_KEYS_SQL),
    (a.promise_days_by_route, a.PROMISE_DAYS_BY_ROUTE_SQL),
    (a.transit_change_drivers, a.TRANSIT_CHANGE_DRIVERS_SQL),
    (a.review_words_by_outcome, a.REVIEW_WORDS_BY_OUTCOME_SQL),
    (a.revenue_payment_mismatches, a.REVENUE_PAYMENT_MISMATCHES_SQL),
    (a.overdue_open_orders, a.OVERDUE_OPEN_ORDERS_SQL),
    (a.seller_late_vs_expected, a.SELLER_LATE_VS_EXPECTED_SQL),
    (a.order_backlog_by_day, a.ORDER_BACKLOG_BY_DAY_SQL),
    (cities.unite_city_spellings, cities.CITY_SPELLINGS_SQL),
    (transit_history.promise_backtest_by_month, transit_history.PROMISE_BACKTEST_SQL),
    (transit_history.slow_transit_period_by_state, transit_history.SLOW_TRANSIT_PERIOD_SQL),
    (stream_jobs.stream_orders_to_fact, r.STREAMED_FACT_SQL),
    (stream_jobs.stream_daily_late_rate, r.DAILY_LATE_RATE_SQL),
    (stream_jobs.stream_review_impact, r.REVIEW_IMPACT_SQL),
    (stream_jobs.stream_weekly_sla_misses_by_seller, r.WEEKLY_SLA_MISSES_BY_SELLER_SQL),
    (stream_jobs.stream_seller_scorecard, r.SELLER_SCORECARD_SQL),
]

# Coordinates are means rounded to six places; the last place may differ.
TOLERANCE = {"build_dim_geography": 1.5e-6}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    raw_dir = data_dir(scale)
    assert_same_rows(job(spark, raw_dir), duck_over(raw_dir), sql,
                     tol=TOLERANCE.get(job.__name__, 1e-9))


def test_fact_matches_reference_sql_without_row_key(spark, small_dir):
    fact = jobs.build_fact_order_item(spark, small_dir)
    keys = sorted(r.order_item_sk for r in fact.select("order_item_sk").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert_same_rows(fact.drop("order_item_sk"), duck_over(small_dir), w.FACT_WITHOUT_KEY_SQL)
