"""The build, measures and checks on the hand-computed edge-case marketplace."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelstar.operators import quality
from parcelstar.operators.measures import ALL_MEASURES, measures
from parcelstar.plans import reports
from parcelstar.plans.warehouse import build_frames
from parcelstar.sources.raw import read_staging
from tests.edge_case_data import write_raw

# Expected measures over all rows, seller s1 and seller s2, computed by hand.
EXPECTED = {
    "total_orders": (5, 3, 2),
    "total_revenue": (503, 209, 264),
    "late_rate": (0.4, 2 / 3, 0.5),
    "avg_delay_late": (2.5, 2.5, 5),
    "avg_review_late": (2.25, 2.25, 1.5),
    "avg_review_on_time": (4.665, 4.33, 5),
    "sla_miss_rate": (0.4, None, 0.5),
    "sellers_missing_sla": (2, None, 1),
    "revenue_at_risk": (385, 165, 220),
    "avg_handoff_days": (3.125, 2.8, 3),
    "avg_transit_days": (9, 8.8, 12.5),
    "late_seller_caused": (1, None, 1),
    "late_carrier_caused": (2, 2, None),
    "seller_caused_share": (1 / 3, None, 1),
}

# Expected fact rows: order, item, is_late, delay, handoff, transit, missed, review, date key.
EXPECTED_FACT = {
    ("o1", 1): (False, -10, 2, 6, False, Decimal("4.33"), 20170102),
    ("o1", 2): (False, -10, 2, 6, False, Decimal("4.33"), 20170102),
    ("o1", 3): (False, -10, 2, 6, False, Decimal("4.33"), 20170102),
    ("o2", 1): (True, 0, 1, 9, False, Decimal("3.00"), 20170105),
    ("o3", 1): (True, 5, 7, 17, False, Decimal("1.50"), 20170201),
    ("o3", 2): (True, 5, 7, 17, True, Decimal("1.50"), 20170201),
    ("o4", 1): (False, None, 5, 3, True, None, 20170210),
    ("o7", 1): (False, 0, -1, 8, False, Decimal("5.00"), None),
}


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def edge_dir(spark, scratch):
    return write_raw(spark, os.path.join(scratch, "edge_cases"))


@pytest.fixture(scope="module")
def warehouse(spark, edge_dir):
    return build_frames(spark, read_staging(spark, edge_dir))


def test_fact_rows(warehouse):
    rows = warehouse.fact.collect()
    got = {(r.order_nk, r.order_item_nk): (r.is_late, r.delay_days, r.handoff_days, r.transit_days,
                                           r.missed_sla, r.review_score, r.purchase_date_sk)
           for r in rows}
    assert len(rows) == 8
    assert got == EXPECTED_FACT
    assert sorted(r.order_item_sk for r in rows) == list(range(1, 9))


def test_measures_overall_and_by_seller(warehouse):
    overall = measures(warehouse.star).collect()[0].asDict()
    by_seller = {r.seller_nk: r.asDict() for r in reports.measures_by_seller(warehouse.star).collect()}
    assert set(by_seller) == {"s1", "s2"}
    for name in ALL_MEASURES:
        want_all, want_s1, want_s2 = EXPECTED[name]
        assert _same(overall[name], want_all), (name, overall[name])
        assert _same(by_seller["s1"][name], want_s1), (name, "s1", by_seller["s1"][name])
        assert _same(by_seller["s2"][name], want_s2), (name, "s2", by_seller["s2"][name])


def test_dimensions(warehouse):
    geo = {r.zip_code: r for r in warehouse.dims.geography.collect()}
    assert (geo[1001].city, geo[1001].state) == ("sao paulo", "SP")
    assert geo[1001].latitude == Decimal("-23.600000")
    assert geo[1001].longitude == Decimal("-46.700000")
    assert (geo[2002].city, geo[2002].state, geo[2002].latitude) == ("maceio", "AL", None)
    assert warehouse.dims.customer.count() == 4
    assert warehouse.dims.date.count() == 791
    date_row = warehouse.dims.date.where(F.col("date_sk") == 20170101).collect()[0]
    assert (date_row.day_name, date_row.month_name, date_row.day_of_week, date_row.is_weekend) == \
        ("Sunday", "January", 1, True)


def test_validation_counts(warehouse):
    t = warehouse.tables
    dims = {k: v for k, v in warehouse.table_map().items() if k != "fact_order_item"}
    assert {r.label: r.row_count for r in quality.reconcile_rows(
        warehouse.fact, t.order_lines, t.order_headers).collect()} == {"fact": 8, "source": 8}
    assert all(r.orphan_rows == 0 for r in quality.orphan_counts(warehouse.fact, dims).collect())
    nulls = quality.null_counts(warehouse.fact).collect()[0]
    assert (nulls.total_rows, nulls.null_customer_sk, nulls.null_product_sk, nulls.null_seller_sk,
            nulls.null_purchase_date_sk, nulls.null_customer_geo_sk, nulls.null_seller_geo_sk,
            nulls.null_review_score) == (8, 0, 1, 1, 1, 1, 3, 1)
    ranges = quality.measure_ranges(warehouse.fact).collect()[0]
    assert (float(ranges.min_price), float(ranges.max_price)) == (10.0, 200.0)
    assert (ranges.min_delay_days, ranges.max_delay_days) == (-10, 5)
    assert (float(ranges.min_review), float(ranges.max_review)) == (1.5, 5.0)
    assert (ranges.late_items, ranges.sla_missing_items) == (3, 2)


def test_profiling(warehouse):
    t = warehouse.tables
    assert [r.customer_unique_id for r in quality.multi_address_customers(t.shoppers).collect()] == ["u1"]
    missing = quality.missing_coordinates(t.zip_locations).collect()[0]
    assert (missing.missing_rows, missing.total_rows) == (2, 4)
    untranslated = quality.untranslated_products(warehouse.dims.product).collect()[0]
    assert (untranslated.untranslated, untranslated.total, untranslated.share) == (2, 4, 0.5)
    unmatched = {r.role: r.unmatched_zips for r in
                 quality.unmatched_zips(t.shoppers, t.merchants, t.zip_locations).collect()}
    assert unmatched == {"customer": 1, "seller": 1}


def test_validation_report_flags_known_errors(warehouse):
    t = warehouse.tables
    dims = {k: v for k, v in warehouse.table_map().items() if k != "fact_order_item"}
    report = {r.check: r for r in quality.validation_report(
        warehouse.fact, dims, t.order_lines, t.order_headers).collect()}
    assert len(report) == 16
    assert not report["null_product_key"].passed and report["null_product_key"].observed == 1
    assert not report["null_date_key"].passed
    assert report["reconcile_rows"].passed and report["orphan_seller"].passed
    assert report["null_review_score"].passed and report["null_review_score"].severity == "info"


def test_fault_repeated_translation_multiplies_lines(spark, scratch):
    folder = write_raw(spark, os.path.join(scratch, "fault_translation"), repeat_translation=True)
    w = build_frames(spark, read_staging(spark, folder))
    counts = {r.label: r.row_count for r in quality.reconcile_rows(
        w.fact, w.tables.order_lines, w.tables.order_headers).collect()}
    assert counts == {"fact": 11, "source": 8}


def test_fault_missing_seller_row_is_an_orphan(warehouse):
    dims = {k: v for k, v in warehouse.table_map().items() if k != "fact_order_item"}
    dims["dim_seller"] = dims["dim_seller"].where(F.col("seller_nk") != "s2")
    orphans = {r.dimension: r.orphan_rows for r in quality.orphan_counts(warehouse.fact, dims).collect()}
    assert orphans["seller"] == 2
    tables = dict(warehouse.table_map(), dim_seller=dims["dim_seller"])
    violations = {r.constraint_name: r.violations for r in
                  quality.constraint_violations(tables).collect()}
    assert violations["fk:fact_order_item.seller_sk"] == 2


def test_fault_repeated_geography_row(warehouse):
    geo = warehouse.dims.geography
    repeated = geo.unionByName(geo.where(F.col("zip_code") == 1001))
    dups = quality.duplicate_keys(repeated, "zip_code", "dim_geography").collect()
    assert [(r.key_value, r.row_count) for r in dups] == [("1001", 2)]
    tables = dict(warehouse.table_map(), dim_geography=repeated)
    violations = {r.constraint_name: r.violations for r in
                  quality.constraint_violations(tables).collect()}
    assert violations["pk:dim_geography"] == 1


@pytest.mark.parametrize("fault,check", [("negative_price", "negative_price"),
                                         ("review_six", "review_out_of_range")])
def test_fault_value_checks(spark, scratch, fault, check):
    folder = write_raw(spark, os.path.join(scratch, f"fault_{fault}"), **{fault: True})
    w = build_frames(spark, read_staging(spark, folder))
    dims = {k: v for k, v in w.table_map().items() if k != "fact_order_item"}
    report = {r.check: r for r in quality.validation_report(
        w.fact, dims, w.tables.order_lines, w.tables.order_headers).collect()}
    assert not report[check].passed and report[check].observed >= 1


def test_named_building_blocks(spark, warehouse):
    from parcelstar.operators import measures as m
    from parcelstar.operators.fact import fact_order_item
    from parcelstar.operators.quality import date_coverage

    coverage = date_coverage(warehouse.dims.date).collect()[0]
    assert coverage.row_count == 791
    assert (str(coverage.earliest), str(coverage.latest)) == ("2016-09-01", "2018-10-31")
    t = warehouse.tables
    fact = fact_order_item(t.order_headers, t.order_lines, t.order_reviews, t.shoppers,
                           warehouse.dims)
    assert fact.count() == 8 and "order_item_sk" not in fact.columns
    for name in ALL_MEASURES:
        single = getattr(m, name)(warehouse.star, by=["seller_nk"],
                                  where=F.col("seller_sk").isNotNull())
        got = {r.seller_nk: r[name] for r in single.collect()}
        assert all(_same(got[s], EXPECTED[name][i]) for i, s in ((1, "s1"), (2, "s2"))), name
