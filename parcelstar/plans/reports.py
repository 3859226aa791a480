"""Dashboard report tables and slice analyses over the star.

Every function takes the star (fact rows plus slicing attributes, see
``parcelstar.operators.fact``) and returns a DataFrame. Measures come from
``parcelstar.operators.measures``, so an order spanning several slices counts
once in each, and totals are recomputed rather than summed from slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.blank import exact_mean, nullif_zero, ratio
from parcelstar.functions.delivery import day_count
from parcelstar.functions.geo import haversine_km
from parcelstar.functions.ids import packed_id
from parcelstar.operators.dimensions import merge_category_column
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.keys import with_surrogate_key
from parcelstar.operators.measures import ALL_MEASURES, measures
from parcelstar.session import ensure_checkpoint_dir

ROLES = ("customer", "seller")


def _state_column(role: str) -> str:
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    return f"{role}_state"


def _with_merged_category(star: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    return star.withColumn("category", merge_category_column(F.col("category"), aliases))


def _since(year: Column, month: Column, since: tuple[int, int] | None) -> Column | None:
    if since is None:
        return None
    first_year, first_month = since
    return (year > first_year) | ((year == first_year) & (month >= first_month))


def _sellers_only(star: DataFrame) -> DataFrame:
    """Rows with a resolved seller (seller reports leave the others out)."""
    return star.where(F.col("seller_sk").isNotNull())


def _top(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n; the ranking window sees only n rows."""
    first = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(rank.alias("rank"), *columns)


# ------------------------------------------------------------ measure tables

def kpi_measures_overall(star: DataFrame) -> DataFrame:
    """The fourteen measures over all fact rows, one row."""
    return measures(star, ALL_MEASURES)


def measures_by(star: DataFrame, by: Sequence[str]) -> DataFrame:
    """The fourteen measures per slice of ``by``."""
    return measures(star, ALL_MEASURES, by=by)


def measures_by_seller(star: DataFrame) -> DataFrame:
    return measures_by(_sellers_only(star), ["seller_nk"])


def measures_by_category(star: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    return measures_by(_with_merged_category(star, aliases), ["category"])


def measures_by_purchase_month(star: DataFrame) -> DataFrame:
    return measures_by(star, ["year", "month"])


def measures_by_customer_state(star: DataFrame) -> DataFrame:
    return measures_by(star, ["customer_state"])


def measures_by_seller_state(star: DataFrame) -> DataFrame:
    return measures_by(star, ["seller_state"])


# ------------------------------------------------------------ dashboard pages

def review_impact(star: DataFrame) -> DataFrame:
    """Review score of late against on-time orders, and the gap."""
    m = measures(star, ["avg_review_late", "avg_review_on_time"])
    return m.withColumn("review_gap", F.col("avg_review_on_time") - F.col("avg_review_late"))


def kpi_overview(star: DataFrame) -> DataFrame:
    """Headline cards: revenue, orders, late rate, delay of late orders, SLA miss rate."""
    return measures(star, ["total_revenue", "total_orders", "late_rate", "avg_delay_late",
                           "sla_miss_rate"])


def delivery_outcomes(star: DataFrame) -> DataFrame:
    """Orders and share for late against early-or-on-time delivery."""
    counts = measures(star, ["total_orders"], by=["is_late"])
    # The share window runs over the (at most two) outcome rows.
    total = F.sum("total_orders").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("on_time")).alias("outcome"),
        F.col("total_orders").alias("orders"),
        (F.col("total_orders").cast("double") / total.cast("double")).alias("share"),
    )


def late_trend(star: DataFrame, since: tuple[int, int] | None = None) -> DataFrame:
    """Orders, late rate and review scores per purchase month (optionally from ``since``)."""
    rows = star.where(F.col("purchase_date_sk").isNotNull())
    return measures(rows, ["total_orders", "late_rate", "avg_review_late", "avg_review_on_time",
                           "avg_review"], by=["year", "month"],
                    where=_since(F.col("year"), F.col("month"), since))


def late_by_category_top10(star: DataFrame, n: int = 10,
                           aliases: Mapping[str, str] | None = None) -> DataFrame:
    """The ``n`` categories with the highest late rate (ties by name, NULL last)."""
    m = measures(_with_merged_category(star, aliases), ["late_rate", "total_orders"],
                 by=["category"])
    order = [F.desc_nulls_last("late_rate"), F.asc_nulls_last("category")]
    return _top(m, n, order, ["category", "late_rate", "total_orders"])


def late_by_state_top10(star: DataFrame, n: int = 10, role: str = "customer") -> DataFrame:
    """The ``n`` states (customer or seller role) with the highest late rate."""
    col = _state_column(role)
    m = measures(star, ["late_rate", "total_orders"], by=[col]).withColumnRenamed(col, "state")
    order = [F.desc_nulls_last("late_rate"), F.asc_nulls_last("state")]
    return _top(m, n, order, ["state", "late_rate", "total_orders"])


def seller_scatter(star: DataFrame, min_orders: int = 1) -> DataFrame:
    """Revenue, late rate and orders per seller with at least ``min_orders`` orders."""
    m = measures(_sellers_only(star), ["total_revenue", "late_rate", "total_orders"],
                 by=["seller_nk"])
    return m.where(F.col("total_orders") >= min_orders)


def seller_scorecard(star: DataFrame, min_orders: int = 50) -> DataFrame:
    """Sellers with at least ``min_orders`` orders, by revenue at risk."""
    m = measures(_sellers_only(star), ["revenue_at_risk", "total_revenue", "total_orders",
                                       "late_rate"], by=["seller_nk"])
    return (m.where(F.col("total_orders") >= min_orders)
            .orderBy(F.desc_nulls_last("revenue_at_risk"), F.asc("seller_nk")))


def qualifying_sellers(star: DataFrame, min_orders: int = 50) -> DataFrame:
    """Sellers with at least ``min_orders`` distinct orders (one row each)."""
    per_seller = measures(_sellers_only(star), ["total_orders"], by=["seller_nk"])
    return per_seller.where(F.col("total_orders") >= min_orders).select("seller_nk")


def scorecard_total(star: DataFrame, min_orders: int = 50) -> DataFrame:
    """The scorecard measures recomputed over all items of qualifying sellers."""
    sellers = broadcast_if_small(qualifying_sellers(star, min_orders))
    rows = _sellers_only(star).join(sellers, "seller_nk", "left_semi")
    return measures(rows, ["total_orders", "total_revenue", "revenue_at_risk", "late_rate"])


def fault_split(star: DataFrame) -> DataFrame:
    """Late orders caused by the seller (missed deadline) or the carrier, with shares."""
    return measures(star, ["late_seller_caused", "late_carrier_caused", "seller_caused_share",
                           "carrier_caused_share"])


def leg_trend(star: DataFrame, since: tuple[int, int] | None = None) -> DataFrame:
    """Mean hand-over and transit days (item grain) per purchase month."""
    rows = star.where(F.col("purchase_date_sk").isNotNull())
    return measures(rows, ["avg_handoff_days", "avg_transit_days"], by=["year", "month"],
                    where=_since(F.col("year"), F.col("month"), since))


def sla_by_seller(star: DataFrame, min_orders: int = 1) -> DataFrame:
    """Deadline miss rate and orders per seller."""
    m = measures(_sellers_only(star), ["sla_miss_rate", "total_orders"], by=["seller_nk"])
    return m.where(F.col("total_orders") >= min_orders)


def legs_by_state(star: DataFrame, role: str = "customer") -> DataFrame:
    """Hand-over and transit days and the late fault split per state."""
    col = _state_column(role)
    m = measures(star, ["avg_handoff_days", "avg_transit_days", "late_seller_caused",
                        "late_carrier_caused"], by=[col])
    return m.withColumnRenamed(col, "state")


DASHBOARD_REPORTS = {
    "review_impact": review_impact,
    "kpi_overview": kpi_overview,
    "delivery_outcomes": delivery_outcomes,
    "late_trend": late_trend,
    "late_by_category_top10": late_by_category_top10,
    "late_by_state_top10": late_by_state_top10,
    "seller_scatter": seller_scatter,
    "seller_scorecard": seller_scorecard,
    "scorecard_total": scorecard_total,
    "fault_split": fault_split,
    "leg_trend": leg_trend,
    "sla_by_seller": sla_by_seller,
    "legs_by_state": legs_by_state,
}


# ------------------------------------------------------------ analyses

def late_rate_by_route(star: DataFrame) -> DataFrame:
    """Orders, late rate and transit days per seller-state to customer-state route."""
    return measures(star, ["total_orders", "late_rate", "avg_transit_days"],
                    by=["seller_state", "customer_state"])


def late_rate_by_distance_band(star: DataFrame, band_km: int = 250) -> DataFrame:
    """Orders, late rate and transit days per band of seller-to-customer distance."""
    distance = haversine_km(F.col("seller_lat"), F.col("seller_lng"),
                            F.col("customer_lat"), F.col("customer_lng"))
    rows = star.withColumn("band_start_km",
                           (F.floor(distance / band_km) * band_km).cast("int"))
    return measures(rows, ["total_orders", "late_rate", "avg_transit_days"], by=["band_start_km"])



def review_by_delay_days(star: DataFrame) -> DataFrame:
    """Orders, reviewed orders and mean review per number of days late (negative: early)."""
    orders = star.select("order_nk", "delay_days", "review_score").groupBy(
        "order_nk", "delay_days").agg(F.max("review_score").alias("review_score"))
    return orders.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed_orders"),
        exact_mean(F.sum("review_score"), F.count("review_score")).alias("avg_review"),
    )


def seller_month_sla_trend(star: DataFrame) -> DataFrame:
    """Orders and deadline miss rate per seller and purchase month."""
    rows = _sellers_only(star).where(F.col("purchase_date_sk").isNotNull())
    return measures(rows, ["total_orders", "sla_miss_rate"], by=["seller_nk", "year", "month"])


def late_rate_by_category_and_state(star: DataFrame,
                                    aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Orders, late rate and revenue at risk per category and customer state."""
    return measures(_with_merged_category(star, aliases),
                    ["total_orders", "late_rate", "revenue_at_risk"],
                    by=["category", "customer_state"])


def fault_split_by_seller(star: DataFrame) -> DataFrame:
    """Per seller: orders, late rate, and late orders by cause (its own items only)."""
    return measures(_sellers_only(star), ["total_orders", "late_rate", "late_seller_caused",
                                          "late_carrier_caused", "seller_caused_share"],
                    by=["seller_nk"])


def late_rate_by_state_month(star: DataFrame) -> DataFrame:
    """Orders, late rate and transit days per customer state and purchase month."""
    rows = star.where(F.col("purchase_date_sk").isNotNull())
    return measures(rows, ["total_orders", "late_rate", "avg_transit_days"],
                    by=["customer_state", "year", "month"])


def approx_orders_by_seller(star: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per seller from a HyperLogLog sketch.

    With a relative standard deviation of 1%, an error of 5% lies five
    standard deviations out. Sketches merge partially before the shuffle. They
    grow with the orders that they have seen, up to their full size, so many
    small sellers take little memory.
    """
    # The deviation is at most 1.04 / sqrt(2 ** size).
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    return (_sellers_only(star).groupBy("seller_nk")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_nk", size)).cast("long")
                 .alias("estimated_orders")))


def approx_delay_quantiles_by_state(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order delay per customer state.

    ``percentile_approx`` keeps a bounded summary per group, so the rank error
    is at most n / accuracy.
    """
    orders = (star.groupBy("order_nk")
              .agg(F.max("delay_days").alias("delay_days"),
                   F.max("customer_state").alias("customer_state"))
              .where(F.col("delay_days").isNotNull()))
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "customer_state", "orders", F.col("_q")[0].cast("int").alias("p50_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"))


def approx_transit_quantiles_by_month(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of item transit days per purchase month."""
    rows = star.where(F.col("transit_days").isNotNull() & F.col("purchase_date_sk").isNotNull())
    q = F.percentile_approx("transit_days", [0.5, 0.9], accuracy)
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("items"), q.alias("_q")).select(
        "year", "month", "items", F.col("_q")[0].cast("int").alias("p50_transit_days"),
        F.col("_q")[1].cast("int").alias("p90_transit_days"))




# ------------------------------------------------------------ outcome comparisons

def _outcome(is_late: Column) -> Column:
    return F.when(is_late, F.lit("late")).otherwise(F.lit("on_time"))


def order_outcomes(star: DataFrame) -> DataFrame:
    """One row per delivered order: ``order_nk`` and its outcome (``late`` or ``on_time``).

    Lateness is an order attribute, so every item of an order carries the
    same flag; grouping by order reuses the star's buckets by order.
    """
    return (star.groupBy("order_nk").agg(F.max("is_late").alias("is_late"))
            .select("order_nk", _outcome(F.col("is_late")).alias("outcome")))


def _orders_per_outcome(orders: DataFrame) -> DataFrame:
    """Delivered orders per outcome; at most two rows (one per outcome), so broadcast."""
    return F.broadcast(orders.groupBy("outcome").agg(F.count(F.lit(1)).alias("outcome_orders")))


def payment_mix_by_outcome(star: DataFrame, order_payments: DataFrame) -> DataFrame:
    """How late and on-time orders were paid: per outcome and payment type.

    ``orders`` counts delivered orders with at least one payment of the type
    and ``order_share`` divides it by all delivered orders of the outcome
    (orders without payment rows count there too); ``payments``,
    ``payment_value`` and ``avg_installments`` are over payment rows;
    ``split_orders`` counts orders of the type paid in more than one payment
    row (a voucher topped up by card, say). Copies of a payment row count
    once.

    Payment rows are aggregated per (order, type) before anything is joined,
    with partial aggregation ahead of each shuffle, so an order or a type
    holding a large share of the rows never reaches one task as raw rows.
    """
    payments = (order_payments.where(F.col("order_id").isNotNull())
                .select("order_id", "payment_sequential", "payment_type",
                        "payment_installments", "payment_value")
                .distinct())
    per_type = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("payment_value"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("installment_rows"),
    ).withColumn("order_payments", F.sum("payments").over(Window.partitionBy("order_id")))
    orders = order_outcomes(star)
    joined = per_type.join(orders.withColumnRenamed("order_nk", "order_id"), "order_id")
    mix = joined.groupBy("outcome", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payments").alias("payments"),
        F.sum("payment_value").cast("decimal(38,4)").alias("payment_value"),
        exact_mean(F.sum("installments"), F.sum("installment_rows")).alias("avg_installments"),
        F.count(F.when(F.col("order_payments") > 1, F.lit(1))).alias("split_orders"),
    )
    return mix.join(_orders_per_outcome(orders), "outcome").select(
        "outcome", "payment_type", "orders",
        exact_mean(F.col("orders"), F.col("outcome_orders")).alias("order_share"),
        "payments", "payment_value", "avg_installments", "split_orders",
    )


_HAS_TEXT = "[^ \\t\\r\\n]"  # at least one character other than a space, tab or line break


def review_text_by_outcome(star: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Whether late and on-time orders get written reviews, and how long they are.

    Per outcome, over the review rows of delivered orders (counted as they
    come, as in the order review score): reviews, reviews with a title and
    with a message (holding more than blanks) and their shares, mean message
    length in characters over reviews with a message (whole messages), and
    mean review score.

    Reviews are reduced to one row per order (with partial aggregation
    before the shuffle) before they are joined to the orders.
    """
    titled = F.coalesce(F.col("review_comment_title").rlike(_HAS_TEXT), F.lit(False))
    messaged = F.coalesce(F.col("review_comment_message").rlike(_HAS_TEXT), F.lit(False))
    per_order = order_reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(titled, F.lit(1))).alias("titled"),
        F.count(F.when(messaged, F.lit(1))).alias("messaged"),
        F.sum(F.when(messaged, F.length("review_comment_message"))).alias("message_chars"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
    )
    orders = order_outcomes(star).withColumnRenamed("order_nk", "order_id")
    return per_order.join(orders, "order_id").groupBy("outcome").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("titled").alias("titled_reviews"),
        exact_mean(F.sum("titled"), F.sum("reviews")).alias("title_share"),
        F.sum("messaged").alias("messaged_reviews"),
        exact_mean(F.sum("messaged"), F.sum("reviews")).alias("message_share"),
        exact_mean(F.sum("message_chars"), F.sum("messaged")).alias("avg_message_chars"),
        exact_mean(F.sum("score_sum"), F.sum("scored")).alias("avg_review_score"),
    )


QUADRANTS = {
    (True, True): "priority",      # high revenue, late more often than overall
    (False, True): "watch",        # low revenue, late more often than overall
    (True, False): "healthy",      # high revenue, late no more often than overall
    (False, False): "long_tail",   # low revenue, late no more often than overall
}


def lower_median(df: DataFrame, column: str) -> object:
    """The lower middle value of ``column`` (NULLs left out), exact at any size: the
    values are sorted and numbered across tasks, and only the middle one is fetched."""
    ranked = with_surrogate_key(df.where(F.col(column).isNotNull()).select(column), "place", [column])
    middle = ranked.where(F.col("place") == (ranked.count() + 1) // 2).first()
    return None if middle is None else middle[column]


def priority_cutoffs(star: DataFrame, min_orders: int = 1,
                     sellers: DataFrame | None = None) -> tuple[object, float | None]:
    """(median seller revenue, overall late rate) that split the seller scatter.

    The median is the lower middle value of the sellers' revenues. The late
    rate is late orders over all orders of items with a seller. Both are one row, so collecting them is bounded.
    ``sellers`` is the seller scatter when the caller already has it.
    """
    if sellers is None:
        sellers = seller_scatter(star, min_orders)
    revenue = lower_median(sellers, "total_revenue")
    overall = measures(_sellers_only(star), ["late_rate"]).first()
    return revenue, None if overall is None else overall[0]


def seller_priority_quadrant(star: DataFrame, min_orders: int = 1) -> DataFrame:
    """Sellers of the revenue against late-rate scatter placed in four quadrants.

    A seller has high revenue at or above the median seller revenue and is
    late often when its late rate is above the overall late rate (no late
    orders counts as a rate of 0). ``priority`` sellers are both.

    The scatter is written once to the session's checkpoint folder, so the
    cut-offs and the placement read it instead of recomputing the seller
    measures from the star.
    """
    ensure_checkpoint_dir(star.sparkSession)
    scatter = seller_scatter(star, min_orders).checkpoint(eager=True)
    revenue_cut, late_cut = priority_cutoffs(star, min_orders, sellers=scatter)
    high_revenue = F.coalesce(F.col("total_revenue") >= F.lit(revenue_cut), F.lit(False))
    often_late = F.coalesce(F.coalesce(F.col("late_rate"), F.lit(0.0)) > F.lit(late_cut),
                            F.lit(False))
    quadrant = F.when(high_revenue & often_late, F.lit(QUADRANTS[(True, True)])) \
        .when(often_late, F.lit(QUADRANTS[(False, True)])) \
        .when(high_revenue, F.lit(QUADRANTS[(True, False)])) \
        .otherwise(F.lit(QUADRANTS[(False, False)]))
    return scatter.select(
        "seller_nk", "total_revenue", "late_rate", "total_orders",
        F.lit(revenue_cut).cast("decimal(38,4)").alias("revenue_cutoff"),
        F.lit(late_cut).cast("double").alias("late_rate_cutoff"),
        quadrant.alias("quadrant"),
        (high_revenue & often_late).alias("is_priority"),
    )


def carrier_transit_by_route_month(star: DataFrame) -> DataFrame:
    """Orders, late rate, hand-over and transit days per route and purchase month.

    A route runs from the seller's state to the customer's state; following
    each route month by month shows where a carrier slowdown starts.
    """
    rows = star.where(F.col("purchase_date_sk").isNotNull())
    return measures(rows, ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"],
                    by=["seller_state", "customer_state", "year", "month"])


def measures_by_purchase_weekday(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The fourteen measures per day of the week of purchase (Sunday = 1).

    Day attributes come from the date dimension, which is bounded by its
    calendar span and so always broadcast: the lookup adds no shuffle.
    """
    days = F.broadcast(dim_date.select(F.col("date_sk").alias("purchase_date_sk"),
                                       "day_of_week", "day_name"))
    rows = star.where(F.col("purchase_date_sk").isNotNull()).join(days, "purchase_date_sk")
    return measures_by(rows, ["day_of_week", "day_name"])


def estimate_padding_by_state(star: DataFrame) -> DataFrame:
    """Promised against actual delivery days per customer state, at order grain.

    Promised days run from the purchase date to the estimated date, actual
    days from the purchase date to arrival (calendar dates); the margin is
    promised minus actual, positive when the parcel came before its date.
    States whose estimates leave little margin are where lateness comes from
    optimistic promises rather than slow carriers. Orders are reduced first
    (the star's buckets by order), then states with partial aggregation.
    """
    orders = star.groupBy("order_nk").agg(
        F.max("customer_state").alias("customer_state"),
        F.max("is_late").alias("is_late"),
        F.max(day_count(F.col("estimated_ts"), F.col("purchase_ts"))).alias("promised_days"),
        F.max(day_count(F.col("delivered_ts"), F.col("purchase_ts"))).alias("actual_days"),
    ).withColumn("margin_days", F.col("promised_days") - F.col("actual_days"))
    late = F.count(F.when(F.col("is_late"), F.lit(1)))
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        ratio(nullif_zero(late), F.count(F.lit(1))).alias("late_rate"),
        exact_mean(F.sum("promised_days"), F.count("promised_days")).alias("avg_promised_days"),
        exact_mean(F.sum("actual_days"), F.count("actual_days")).alias("avg_actual_days"),
        exact_mean(F.sum("margin_days"), F.count("margin_days")).alias("avg_margin_days"),
    )


def repeat_purchase_after_late(star: DataFrame) -> DataFrame:
    """Whether customers come back after a late first delivery.

    Customers (people, by their unique id) are split by the outcome of their
    first delivered order (earliest purchase time, ties by order id); a
    repeat customer has more than one delivered order. Per outcome:
    customers, repeat customers, the repeat rate and mean orders per
    customer. Each step is an aggregate (the first order is the minimum of a
    (purchase time, order, flag) struct), so a customer with many orders is
    reduced before its rows leave their task.
    """
    orders = star.where(F.col("customer_nk").isNotNull()).groupBy("order_nk").agg(
        F.max("customer_nk").alias("customer_nk"),
        F.min("purchase_ts").alias("purchase_ts"),
        F.max("is_late").alias("is_late"),
    )
    customers = orders.groupBy(packed_id(F.col("customer_nk")).alias("customer")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.struct("purchase_ts", "order_nk", "is_late")).alias("first_order"),
    )
    repeat = F.count(F.when(F.col("orders") > 1, F.lit(1)))
    return customers.groupBy(_outcome(F.col("first_order.is_late")).alias("first_order_outcome")) \
        .agg(
            F.count(F.lit(1)).alias("customers"),
            repeat.alias("repeat_customers"),
            ratio(nullif_zero(repeat), F.count(F.lit(1))).alias("repeat_rate"),
            exact_mean(F.sum("orders"), F.count(F.lit(1))).alias("avg_orders_per_customer"),
        )


# Lower edges, in grams, of the product weight bands (the last band is open).
WEIGHT_BANDS_G = (0, 500, 1000, 2000, 5000, 10000, 20000)


def _band_start(value: Column, edges: Sequence[int]) -> Column:
    """The largest edge at or below ``value``; NULL for NULL or values below the first edge."""
    return F.coalesce(*[F.when(value >= e, F.lit(e)) for e in sorted(edges, reverse=True)])


def late_rate_by_product_weight(star: DataFrame, dim_product: DataFrame,
                                edges: Sequence[int] = WEIGHT_BANDS_G) -> DataFrame:
    """Orders, late rate, hand-over and transit days per band of product weight.

    Weight is a product attribute, so an order with light and heavy items
    counts once in each of their bands. The product lookup broadcasts the
    product table only after a row count proves it small, else it is a
    shuffle join.
    """
    products = dim_product.select(
        "product_sk", _band_start(F.col("weight_g"), edges).alias("weight_band_start_g"))
    rows = lookup_join(star.where(F.col("product_sk").isNotNull()), products, "product_sk")
    return measures(rows, ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"],
                    by=["weight_band_start_g"])


# Lower edges, in cubic centimetres, of the package volume bands (the last band is open).
VOLUME_BANDS_CM3 = (0, 1000, 5000, 10000, 20000, 50000, 100000)


def late_rate_by_package_volume(star: DataFrame, dim_product: DataFrame,
                                edges: Sequence[int] = VOLUME_BANDS_CM3) -> DataFrame:
    """Orders, late rate, hand-over and transit days per band of package volume.

    Volume is length × height × width of the product's package; a product
    missing any side has no band. Lookup and counting as for weight bands.
    """
    volume = (F.col("length_cm").cast("long") * F.col("height_cm").cast("long")
              * F.col("width_cm").cast("long"))
    products = dim_product.select(
        "product_sk", _band_start(volume, edges).alias("volume_band_start_cm3"))
    rows = lookup_join(star.where(F.col("product_sk").isNotNull()), products, "product_sk")
    return measures(rows, ["total_orders", "late_rate", "avg_handoff_days", "avg_transit_days"],
                    by=["volume_band_start_cm3"])
