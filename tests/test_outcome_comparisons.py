"""Payment mix, review text, seller quadrants and repeat purchases on hand-computed stars.

All orders, customers, sellers, payments and review texts below are made up
for the tests. Orders a1, a4 and a7 are late; a8's item has no resolved
seller; x9 is not a delivered order, so its payment and review are ignored.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from parcelstar.plans import reports
from parcelstar.sources.schemas import STAGING_SCHEMAS

STAR_SCHEMA = (
    "order_nk string, is_late boolean, missed_sla boolean, seller_sk long, seller_nk string, "
    "price decimal(19,4), freight_value decimal(19,4), delay_days int, handoff_days int, "
    "transit_days int, review_score decimal(10,2), purchase_date_sk int"
)


def _item(order, late, seller_sk, price, freight):
    seller_nk = None if seller_sk is None else f"s{seller_sk}"
    money = [None if v is None else Decimal(v) for v in (price, freight)]
    return (order, late, False, seller_sk, seller_nk, *money, 0, 1, 2, None, 20170101)


STAR = [
    _item("a1", True, 1, "100", "10"),
    _item("a2", False, 1, "50", "5"),
    _item("a2", False, 2, "20", "2"),
    _item("a3", False, 2, "30", "3"),
    _item("a4", True, 3, "5", "1"),
    _item("a5", False, 3, None, None),
    _item("a6", False, 4, "1", "0"),
    _item("a7", True, 5, "2", "0"),
    _item("a8", False, None, "1000", "0"),
]

PAYMENTS = [
    ("a1", 1, "card", 3, Decimal("60")),
    ("a1", 1, "card", 3, Decimal("60")),  # a copy of the row above
    ("a1", 2, "voucher", 1, Decimal("50")),
    ("a2", 1, "card", 1, Decimal("77")),
    ("a3", 1, "bank_slip", 1, Decimal("33")),
    ("a5", 1, "card", 2, Decimal("0")),
    ("x9", 1, "card", 2, Decimal("10")),
]

REVIEWS = [
    ("r1", "a1", 1, "  ", "late!", None, None),
    ("r2", "a1", 2, "Bad", None, None, None),
    ("r3", "a2", 5, None, "\t\n", None, None),
    ("r4", "a3", None, "ok", "très bien", None, None),
    ("r5", "x9", 3, "ignored", "ignored", None, None),
]


@pytest.fixture(scope="module")
def star(spark):
    return spark.createDataFrame(STAR, STAR_SCHEMA)


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-12)


def test_payment_mix_by_outcome(spark, star):
    payments = spark.createDataFrame(PAYMENTS, STAGING_SCHEMAS["order_payments"])
    got = _rows(reports.payment_mix_by_outcome(star, payments), ["outcome", "payment_type"])
    # outcome, type: orders, order share, payments, value, mean installments, split orders
    want = {
        ("late", "card"): (1, 1 / 3, 1, 60, 3.0, 1),
        ("late", "voucher"): (1, 1 / 3, 1, 50, 1.0, 1),
        ("on_time", "card"): (2, 2 / 5, 2, 77, 1.5, 0),
        ("on_time", "bank_slip"): (1, 1 / 5, 1, 33, 1.0, 0),
    }
    assert set(got) == set(want)
    cols = ["orders", "order_share", "payments", "payment_value", "avg_installments",
            "split_orders"]
    for key, values in want.items():
        assert all(_close(got[key][c], v) for c, v in zip(cols, values)), (key, got[key])


def test_review_text_by_outcome(spark, star):
    reviews = spark.createDataFrame(REVIEWS, STAGING_SCHEMAS["order_reviews"])
    got = _rows(reports.review_text_by_outcome(star, reviews), ["outcome"])
    # Blank-only titles and messages do not count; "très bien" has nine characters.
    want = {
        ("late",): dict(reviews=2, titled_reviews=1, title_share=0.5, messaged_reviews=1,
                        message_share=0.5, avg_message_chars=5.0, avg_review_score=1.5),
        ("on_time",): dict(reviews=2, titled_reviews=1, title_share=0.5, messaged_reviews=1,
                           message_share=0.5, avg_message_chars=9.0, avg_review_score=5.0),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(_close(got[key][c], v) for c, v in values.items()), (key, got[key])


def test_seller_priority_quadrant(star):
    got = _rows(reports.seller_priority_quadrant(star), ["seller_nk"])
    # Revenues 165, 55, 6, 1, 2: the lower median is 6. The overall late rate over
    # items with a seller is 3 late of 7 orders; s2 has no late order (rate 0).
    assert {r["revenue_cutoff"] for r in got.values()} == {Decimal("6")}
    assert all(_close(r["late_rate_cutoff"], 3 / 7) for r in got.values())
    quadrants = {k[0]: (r["quadrant"], r["is_priority"]) for k, r in got.items()}
    assert quadrants == {
        "s1": ("priority", True),
        "s2": ("healthy", False),
        "s3": ("priority", True),
        "s4": ("long_tail", False),
        "s5": ("watch", False),
    }


def test_priority_cutoffs_follow_the_lower_median(star):
    revenue, late = reports.priority_cutoffs(star.where("seller_nk <> 's5'"))
    # Without s5 the revenues are 1, 6, 55, 165: the lower middle value is 6.
    assert revenue == Decimal("6") and _close(late, 2 / 6)


def test_outcome_comparisons_on_empty_input(spark, star):
    empty = star.limit(0)
    payments = spark.createDataFrame([], STAGING_SCHEMAS["order_payments"])
    reviews = spark.createDataFrame([], STAGING_SCHEMAS["order_reviews"])
    assert reports.payment_mix_by_outcome(empty, payments).count() == 0
    assert reports.review_text_by_outcome(empty, reviews).count() == 0
    assert reports.seller_priority_quadrant(empty).count() == 0


def test_repeat_purchase_after_late(spark):
    import datetime as dt

    def order(nk, customer, when, late):
        return (nk, customer, dt.datetime.fromisoformat(when), late)

    rows = [
        order("b1", "c1", "2017-01-01 09:00", True),
        order("b1", "c1", "2017-01-01 09:00", True),  # a second item of b1
        order("b2", "c1", "2017-02-01 09:00", False),
        order("b3", "c2", "2017-01-05 09:00", False),
        order("b4", "c3", "2017-03-01 10:00", False),  # same time as b5: b4 is first by id
        order("b5", "c3", "2017-03-01 10:00", True),
        order("b6", "c4", "2017-04-01 09:00", True),
        order("b7", None, "2017-01-01 09:00", True),  # no resolved customer: left out
        order("b8", "c5", "2017-05-01 09:00", False),
    ]
    star = spark.createDataFrame(
        rows, "order_nk string, customer_nk string, purchase_ts timestamp_ntz, is_late boolean")
    got = _rows(reports.repeat_purchase_after_late(star), ["first_order_outcome"])
    want = {
        ("late",): dict(customers=2, repeat_customers=1, repeat_rate=0.5,
                        avg_orders_per_customer=1.5),
        ("on_time",): dict(customers=3, repeat_customers=1, repeat_rate=1 / 3,
                           avg_orders_per_customer=4 / 3),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(_close(got[key][c], v) for c, v in values.items()), (key, got[key])
