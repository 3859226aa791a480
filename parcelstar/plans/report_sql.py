"""Reference SQL (DuckDB dialect) for the measures, reports and analyses.

Measures are written from their definitions: distinct order counts per
slice with ``count(DISTINCT ...)``, order-grain means over the distinct
(order, value) rows of the slice, item-grain means over all rows. Slices are
joined null-safely, since a slice value can be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from parcelstar.plans.warehouse_sql import WAREHOUSE_CTES

MERGED_CATEGORY = "CASE WHEN category = 'home_confort' THEN 'home_comfort' ELSE category END"

MEASURE_COLUMNS = (
    "total_orders", "total_revenue", "late_rate", "avg_delay_late", "avg_review_late",
    "avg_review_on_time", "sla_miss_rate", "sellers_missing_sla", "revenue_at_risk",
    "avg_handoff_days", "avg_transit_days", "late_seller_caused", "late_carrier_caused",
    "seller_caused_share",
)

_MEASURE_EXPRS = {
    "total_orders": "CAST(i.n_orders AS BIGINT)",
    "total_revenue": "CAST(coalesce(i.p + i.f, i.p, i.f) AS DECIMAL(38,4))",
    "late_rate": "CAST(nullif(i.n_late, 0) AS DOUBLE) / i.n_orders",
    "avg_delay_late": "o.avg_delay_late",
    "avg_review_late": "o.avg_review_late",
    "avg_review_on_time": "o.avg_review_on_time",
    "avg_review": "o.avg_review",
    "sla_miss_rate": "CAST(nullif(i.n_missed, 0) AS DOUBLE) / i.n_orders",
    "sellers_missing_sla": "CAST(nullif(i.n_sellers_missing, 0) AS BIGINT)",
    "revenue_at_risk": "CAST(coalesce(i.lp + i.lf, i.lp, i.lf) AS DECIMAL(38,4))",
    "avg_handoff_days": "CAST(i.hs AS DOUBLE) / nullif(i.hc, 0)",
    "avg_transit_days": "CAST(i.ts AS DOUBLE) / nullif(i.tc, 0)",
    "late_seller_caused": "CAST(nullif(i.n_seller, 0) AS BIGINT)",
    "late_carrier_caused": "CAST(nullif(i.n_carrier, 0) AS BIGINT)",
    "seller_caused_share": "CAST(nullif(i.n_seller, 0) AS DOUBLE) / nullif(i.n_seller + i.n_carrier, 0)",
    "carrier_caused_share":
        "CAST(nullif(i.n_carrier, 0) AS DOUBLE) / nullif(i.n_seller + i.n_carrier, 0)",
}


def measures_sql(group: Sequence[tuple[str, str]] = (), names: Sequence[str] = MEASURE_COLUMNS,
                 where: str = "TRUE") -> str:
    """SQL for the named measures per slice; ``group`` is (expression, alias) pairs."""
    slice_cols = list(group) or [("0", "_all")]
    aliases = [a for _, a in slice_cols]
    alias_list = ", ".join(aliases)
    select_slice = ", ".join(f"{e} AS {a}" for e, a in slice_cols)
    on = " AND ".join(f"i.{a} IS NOT DISTINCT FROM o.{a}" for a in aliases)
    out_slice = [f"i.{a}" for a in aliases if a != "_all"]
    out = ", ".join(out_slice + [f"{_MEASURE_EXPRS[n]} AS {n}" for n in names])
    return WAREHOUSE_CTES + f""",
sliced AS (SELECT {select_slice}, * FROM fact WHERE {where}),
item_agg AS (
    SELECT {alias_list},
           count(DISTINCT order_nk) AS n_orders,
           count(DISTINCT CASE WHEN is_late THEN order_nk END) AS n_late,
           count(DISTINCT CASE WHEN missed_sla THEN order_nk END) AS n_missed,
           count(DISTINCT CASE WHEN is_late AND missed_sla THEN order_nk END) AS n_seller,
           count(DISTINCT CASE WHEN is_late AND NOT missed_sla THEN order_nk END) AS n_carrier,
           count(DISTINCT CASE WHEN missed_sla THEN seller_sk END)
               + max(CASE WHEN missed_sla AND seller_sk IS NULL THEN 1 ELSE 0 END)
               AS n_sellers_missing,
           sum(price) AS p, sum(freight_value) AS f,
           sum(CASE WHEN is_late THEN price END) AS lp,
           sum(CASE WHEN is_late THEN freight_value END) AS lf,
           sum(handoff_days) AS hs, count(handoff_days) AS hc,
           sum(transit_days) AS ts, count(transit_days) AS tc
    FROM sliced GROUP BY {alias_list}
),
per_order AS (
    SELECT DISTINCT {alias_list}, order_nk, is_late, delay_days, review_score FROM sliced
),
order_agg AS (
    SELECT {alias_list},
           CAST(sum(CASE WHEN is_late THEN delay_days END) AS DOUBLE)
               / nullif(count(CASE WHEN is_late THEN delay_days END), 0) AS avg_delay_late,
           CAST(sum(CASE WHEN is_late THEN review_score END) AS DOUBLE)
               / nullif(count(CASE WHEN is_late THEN review_score END), 0) AS avg_review_late,
           CAST(sum(CASE WHEN NOT is_late THEN review_score END) AS DOUBLE)
               / nullif(count(CASE WHEN NOT is_late THEN review_score END), 0) AS avg_review_on_time,
           CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS avg_review
    FROM per_order GROUP BY {alias_list}
)
SELECT {out} FROM item_agg i JOIN order_agg o ON {on}
"""


def _top_sql(inner: str, key: str, n: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY late_rate DESC NULLS LAST, {key} ASC NULLS LAST)
            AS INTEGER) AS "rank", {key}, late_rate, total_orders
FROM ({inner}) t
QUALIFY row_number() OVER (ORDER BY late_rate DESC NULLS LAST, {key} ASC NULLS LAST) <= {n}
"""


SELLER_SLICE = [("seller_nk", "seller_nk")]
SELLER_ROWS = "seller_sk IS NOT NULL"
MONTH_SLICE = [("year", "year"), ("month", "month")]
DATED_ROWS = "purchase_date_sk IS NOT NULL"

KPI_MEASURES_OVERALL_SQL = measures_sql()
MEASURES_BY_SELLER_SQL = measures_sql(SELLER_SLICE, where=SELLER_ROWS)
MEASURES_BY_CATEGORY_SQL = measures_sql([(MERGED_CATEGORY, "category")])
MEASURES_BY_PURCHASE_MONTH_SQL = measures_sql(MONTH_SLICE)
MEASURES_BY_CUSTOMER_STATE_SQL = measures_sql([("customer_state", "customer_state")])
MEASURES_BY_SELLER_STATE_SQL = measures_sql([("seller_state", "seller_state")])

REVIEW_IMPACT_SQL = f"""
SELECT avg_review_late, avg_review_on_time, avg_review_on_time - avg_review_late AS review_gap
FROM ({measures_sql(names=["avg_review_late", "avg_review_on_time"])}) t
"""

KPI_OVERVIEW_SQL = measures_sql(names=["total_revenue", "total_orders", "late_rate",
                                       "avg_delay_late", "sla_miss_rate"])

DELIVERY_OUTCOMES_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS outcome,
       CAST(count(DISTINCT order_nk) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_nk) AS DOUBLE) / sum(count(DISTINCT order_nk)) OVER () AS share
FROM fact GROUP BY is_late
"""

LATE_TREND_SQL = measures_sql(MONTH_SLICE, ["total_orders", "late_rate", "avg_review_late",
                                            "avg_review_on_time", "avg_review"], where=DATED_ROWS)

LATE_BY_CATEGORY_TOP10_SQL = _top_sql(
    measures_sql([(MERGED_CATEGORY, "category")], ["late_rate", "total_orders"]), "category")

LATE_BY_STATE_TOP10_SQL = _top_sql(
    measures_sql([("customer_state", "state")], ["late_rate", "total_orders"]), "state")

SELLER_SCATTER_SQL = f"""
SELECT * FROM ({measures_sql(SELLER_SLICE, ["total_revenue", "late_rate", "total_orders"],
                             where=SELLER_ROWS)}) t WHERE total_orders >= 1
"""

SELLER_SCORECARD_SQL = f"""
SELECT * FROM ({measures_sql(SELLER_SLICE, ["revenue_at_risk", "total_revenue", "total_orders",
                                            "late_rate"], where=SELLER_ROWS)}) t
WHERE total_orders >= 50
"""

SCORECARD_TOTAL_SQL = measures_sql(
    names=["total_orders", "total_revenue", "revenue_at_risk", "late_rate"],
    where=("seller_sk IS NOT NULL AND seller_nk IN (SELECT seller_nk FROM fact "
           "WHERE seller_sk IS NOT NULL GROUP BY seller_nk HAVING count(DISTINCT order_nk) >= 50)"))

FAULT_SPLIT_SQL = measures_sql(names=["late_seller_caused", "late_carrier_caused",
                                      "seller_caused_share", "carrier_caused_share"])

LEG_TREND_SQL = measures_sql(MONTH_SLICE, ["avg_handoff_days", "avg_transit_days"],
                             where=DATED_ROWS)

SLA_BY_SELLER_SQL = f"""
SELECT * FROM ({measures_sql(SELLER_SLICE, ["sla_miss_rate", "total_orders"],
                             where=SELLER_ROWS)}) t WHERE total_orders >= 1
"""

LEGS_BY_STATE_SQL = measures_sql([("customer_state", "state")],
                                 ["avg_handoff_days", "avg_transit_days", "late_seller_caused",
                                  "late_carrier_caused"])

LATE_RATE_BY_ROUTE_SQL = measures_sql([("seller_state", "seller_state"),
                                       ("customer_state", "customer_state")],
                                      ["total_orders", "late_rate", "avg_transit_days"])

_DISTANCE = ("2 * 6371.0 * asin(sqrt(least(1.0, "
             "pow(sin(radians(CAST(customer_lat AS DOUBLE) - CAST(seller_lat AS DOUBLE)) / 2), 2)"
             " + cos(radians(CAST(seller_lat AS DOUBLE))) * cos(radians(CAST(customer_lat AS DOUBLE)))"
             " * pow(sin(radians(CAST(customer_lng AS DOUBLE) - CAST(seller_lng AS DOUBLE)) / 2), 2)"
             ")))")

LATE_RATE_BY_DISTANCE_BAND_SQL = measures_sql(
    [(f"CAST(floor({_DISTANCE} / 250) * 250 AS INTEGER)", "band_start_km")],
    ["total_orders", "late_rate", "avg_transit_days"])

REVIEW_BY_DELAY_DAYS_SQL = WAREHOUSE_CTES + """
SELECT delay_days, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS avg_review
FROM (SELECT DISTINCT order_nk, delay_days, review_score FROM fact) t
GROUP BY delay_days
"""

SELLER_MONTH_SLA_TREND_SQL = measures_sql(
    SELLER_SLICE + MONTH_SLICE, ["total_orders", "sla_miss_rate"],
    where=f"{SELLER_ROWS} AND {DATED_ROWS}")

LATE_RATE_BY_CATEGORY_AND_STATE_SQL = measures_sql(
    [(MERGED_CATEGORY, "category"), ("customer_state", "customer_state")],
    ["total_orders", "late_rate", "revenue_at_risk"])

FAULT_SPLIT_BY_SELLER_SQL = measures_sql(
    SELLER_SLICE, ["total_orders", "late_rate", "late_seller_caused", "late_carrier_caused",
                   "seller_caused_share"], where=SELLER_ROWS)

LATE_RATE_BY_STATE_MONTH_SQL = measures_sql(
    [("customer_state", "customer_state")] + MONTH_SLICE,
    ["total_orders", "late_rate", "avg_transit_days"], where=DATED_ROWS)


CARRIER_TRANSIT_BY_ROUTE_MONTH_SQL = measures_sql(
    [("seller_state", "seller_state"), ("customer_state", "customer_state")] + MONTH_SLICE,
    ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"], where=DATED_ROWS)

_ORDER_OUTCOMES = """,
order_outcome AS (
    SELECT order_nk, CASE WHEN bool_or(is_late) THEN 'late' ELSE 'on_time' END AS outcome
    FROM fact GROUP BY order_nk
),
outcome_orders AS (SELECT outcome, count(*) AS outcome_orders FROM order_outcome GROUP BY outcome)
"""

PAYMENT_MIX_BY_OUTCOME_SQL = WAREHOUSE_CTES + _ORDER_OUTCOMES + """,
pay AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
                    payment_value
    FROM order_payments WHERE order_id IS NOT NULL
),
pay_rows AS (SELECT order_id, count(*) AS n FROM pay GROUP BY order_id)
SELECT o.outcome, p.payment_type,
       CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT p.order_id) AS DOUBLE) / max(t.outcome_orders) AS order_share,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(p.payment_value) AS DECIMAL(38,4)) AS payment_value,
       CAST(sum(p.payment_installments) AS DOUBLE)
           / nullif(count(p.payment_installments), 0) AS avg_installments,
       CAST(count(DISTINCT CASE WHEN r.n > 1 THEN p.order_id END) AS BIGINT) AS split_orders
FROM pay p
JOIN order_outcome o ON o.order_nk = p.order_id
JOIN pay_rows r ON r.order_id = p.order_id
JOIN outcome_orders t ON t.outcome = o.outcome
GROUP BY o.outcome, p.payment_type
"""

REVIEW_TEXT_BY_OUTCOME_SQL = WAREHOUSE_CTES + _ORDER_OUTCOMES + r""",
rv AS (
    SELECT o.outcome,
           coalesce(regexp_matches(r.review_comment_title, '[^ \t\r\n]'), false) AS titled,
           coalesce(regexp_matches(r.review_comment_message, '[^ \t\r\n]'), false) AS messaged,
           length(r.review_comment_message) AS chars, r.review_score
    FROM order_reviews r JOIN order_outcome o ON o.order_nk = r.order_id
)
SELECT outcome, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE titled) AS BIGINT) AS titled_reviews,
       CAST(count(*) FILTER (WHERE titled) AS DOUBLE) / count(*) AS title_share,
       CAST(count(*) FILTER (WHERE messaged) AS BIGINT) AS messaged_reviews,
       CAST(count(*) FILTER (WHERE messaged) AS DOUBLE) / count(*) AS message_share,
       CAST(sum(chars) FILTER (WHERE messaged) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE messaged), 0) AS avg_message_chars,
       CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS avg_review_score
FROM rv GROUP BY outcome
"""

SELLER_PRIORITY_QUADRANT_SQL = f"""
WITH scatter AS ({SELLER_SCATTER_SQL}),
overall AS ({measures_sql(names=["late_rate"], where=SELLER_ROWS)}),
cut AS (
    SELECT (SELECT quantile_disc(total_revenue, 0.5) FROM scatter) AS revenue_cutoff,
           (SELECT late_rate FROM overall) AS late_rate_cutoff
),
placed AS (
    SELECT s.*, CAST(c.revenue_cutoff AS DECIMAL(38,4)) AS revenue_cutoff,
           CAST(c.late_rate_cutoff AS DOUBLE) AS late_rate_cutoff,
           coalesce(s.total_revenue >= c.revenue_cutoff, false) AS high_revenue,
           coalesce(coalesce(s.late_rate, 0) > c.late_rate_cutoff, false) AS often_late
    FROM scatter s, cut c
)
SELECT seller_nk, total_revenue, late_rate, total_orders, revenue_cutoff, late_rate_cutoff,
       CASE WHEN high_revenue AND often_late THEN 'priority'
            WHEN often_late THEN 'watch'
            WHEN high_revenue THEN 'healthy'
            ELSE 'long_tail' END AS quadrant,
       high_revenue AND often_late AS is_priority
FROM placed
"""


_PURCHASE_DAY = "strptime(CAST(purchase_date_sk AS VARCHAR), '%Y%m%d')"

MEASURES_BY_PURCHASE_WEEKDAY_SQL = measures_sql(
    [(f"CAST(dayofweek({_PURCHASE_DAY}) + 1 AS INTEGER)", "day_of_week"),
     (f"strftime({_PURCHASE_DAY}, '%A')", "day_name")], where=DATED_ROWS)

ESTIMATE_PADDING_BY_STATE_SQL = WAREHOUSE_CTES + """,
per_order AS (
    SELECT order_nk, max(customer_state) AS customer_state, bool_or(is_late) AS is_late,
           max(date_diff('day', CAST(purchase_ts AS DATE), CAST(estimated_ts AS DATE)))
               AS promised_days,
           max(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)))
               AS actual_days
    FROM fact GROUP BY order_nk
)
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(nullif(count(*) FILTER (WHERE is_late), 0) AS DOUBLE) / count(*) AS late_rate,
       CAST(sum(promised_days) AS DOUBLE) / nullif(count(promised_days), 0) AS avg_promised_days,
       CAST(sum(actual_days) AS DOUBLE) / nullif(count(actual_days), 0) AS avg_actual_days,
       CAST(sum(promised_days - actual_days) AS DOUBLE)
           / nullif(count(promised_days - actual_days), 0) AS avg_margin_days
FROM per_order GROUP BY customer_state
"""


REPEAT_PURCHASE_AFTER_LATE_SQL = WAREHOUSE_CTES + """,
per_order AS (
    SELECT order_nk, max(customer_nk) AS customer_nk, min(purchase_ts) AS purchase_ts,
           bool_or(is_late) AS is_late
    FROM fact WHERE customer_nk IS NOT NULL GROUP BY order_nk
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_nk
                                 ORDER BY purchase_ts NULLS FIRST, order_nk) AS rn,
           count(*) OVER (PARTITION BY customer_nk) AS orders
    FROM per_order
)
SELECT CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS first_order_outcome,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat_customers,
       CAST(nullif(count(*) FILTER (WHERE orders > 1), 0) AS DOUBLE) / count(*) AS repeat_rate,
       CAST(sum(orders) AS DOUBLE) / count(*) AS avg_orders_per_customer
FROM ranked WHERE rn = 1 GROUP BY is_late
"""


_WEIGHT_BAND = ("(SELECT CASE " + " ".join(
    f"WHEN d.weight_g >= {e} THEN {e}" for e in (20000, 10000, 5000, 2000, 1000, 500, 0))
    + " END FROM dim_product d WHERE d.product_sk = fact.product_sk)")

LATE_RATE_BY_PRODUCT_WEIGHT_SQL = measures_sql(
    [(_WEIGHT_BAND, "weight_band_start_g")],
    ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"],
    where="product_sk IS NOT NULL")


_VOLUME = "CAST(d.length_cm AS BIGINT) * d.height_cm * d.width_cm"
_VOLUME_BAND = ("(SELECT CASE " + " ".join(
    f"WHEN {_VOLUME} >= {e} THEN {e}" for e in (100000, 50000, 20000, 10000, 5000, 1000, 0))
    + " END FROM dim_product d WHERE d.product_sk = fact.product_sk)")

LATE_RATE_BY_PACKAGE_VOLUME_SQL = measures_sql(
    [(_VOLUME_BAND, "volume_band_start_cm3")],
    ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"],
    where="product_sk IS NOT NULL")

EXACT_ORDERS_BY_SELLER_SQL = WAREHOUSE_CTES + """
SELECT seller_nk, CAST(count(DISTINCT order_nk) AS BIGINT) AS exact_orders
FROM fact WHERE seller_sk IS NOT NULL GROUP BY seller_nk
"""

# The fact as the streaming and incremental builds return it.
STREAMED_FACT_SQL = WAREHOUSE_CTES + """
SELECT order_nk, order_item_nk, price, freight_value, is_late, missed_sla, delay_days,
       handoff_days, transit_days, review_score
FROM fact
"""

DAILY_LATE_RATE_SQL = """
SELECT CAST(order_delivered_customer_date AS DATE) AS arrival_date,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE coalesce(order_delivered_customer_date
                                            > order_estimated_delivery_date, false)) AS BIGINT)
           AS late_orders,
       CAST(count(*) FILTER (WHERE coalesce(order_delivered_customer_date
                                            > order_estimated_delivery_date, false)) AS DOUBLE)
           / count(*) AS late_rate
FROM order_headers
WHERE lower(rtrim(order_status)) = 'delivered'
  AND order_delivered_carrier_date IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

WEEKLY_SLA_MISSES_BY_SELLER_SQL = """
SELECT l.seller_id, CAST(date_trunc('week', o.order_delivered_carrier_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date)
            AS BIGINT) AS missed_items
FROM order_lines l JOIN order_headers o ON o.order_id = l.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1, 2
"""


def _count_rows(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t"


PUBLISH_REPORT_TABLES_SQL = "\nUNION ALL\n".join(_count_rows(n, q) for n, q in [
    ("review_impact", REVIEW_IMPACT_SQL), ("kpi_overview", KPI_OVERVIEW_SQL),
    ("delivery_outcomes", DELIVERY_OUTCOMES_SQL), ("late_trend", LATE_TREND_SQL),
    ("late_by_category_top10", LATE_BY_CATEGORY_TOP10_SQL),
    ("late_by_state_top10", LATE_BY_STATE_TOP10_SQL), ("seller_scatter", SELLER_SCATTER_SQL),
    ("seller_scorecard", SELLER_SCORECARD_SQL), ("scorecard_total", SCORECARD_TOTAL_SQL),
    ("fault_split", FAULT_SPLIT_SQL), ("leg_trend", LEG_TREND_SQL),
    ("sla_by_seller", SLA_BY_SELLER_SQL), ("legs_by_state", LEGS_BY_STATE_SQL),
])
