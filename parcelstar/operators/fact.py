"""The order-item fact: one row per item of a delivered order.

Rows are moved as few times and as narrow as possible. Customer keys are looked
up for shoppers, product keys for lines, and orders and lines meet in one join on
``order_id`` together with the per-order review score, with ids in a compact form.
Dimensions small enough to broadcast, flags and day counts come after that join,
since they need no further move.

Besides the 21 fact columns the build keeps the attributes reports slice by
(calendar month, category, natural keys, states, cities, coordinates); this
wide form is the star view, and ``fact_columns`` selects the fact from it.
Failed lookups keep the row with NULL keys; repeated product or seller rows
multiply lines, which reconciliation reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.delivery import day_count, is_delivered_order, is_late, missed_sla
from parcelstar.functions.ids import packed_id, unpacked_id
from parcelstar.operators.joins import fits_broadcast, lookup_join

FACT_COLUMNS: tuple[str, ...] = (
    "order_item_sk", "order_nk", "order_item_nk", "product_sk", "customer_sk", "seller_sk",
    "purchase_date_sk", "seller_geo_sk", "customer_geo_sk", "price", "freight_value",
    "shipping_limit_ts", "delivered_ts", "carrier_ts", "estimated_ts", "is_late", "delay_days",
    "handoff_days", "transit_days", "missed_sla", "review_score",
)

STAR_VIEW_COLUMNS: tuple[str, ...] = (
    "order_nk", "order_item_nk", "price", "freight_value", "is_late", "missed_sla", "delay_days",
    "handoff_days", "transit_days", "review_score", "year", "month", "category", "customer_nk",
    "seller_nk", "customer_state", "customer_city", "seller_state", "seller_city",
)


@dataclass(frozen=True)
class Dimensions:
    """The five dimensions of one build.

    ``join`` looks rows up in a projection of a dimension: broadcast when a
    row count has shown that dimension to be small (the count runs once per
    dimension), else a shuffle join.
    """

    date: DataFrame
    geography: DataFrame
    customer: DataFrame
    product: DataFrame
    seller: DataFrame
    _fits: dict = field(default_factory=dict, compare=False, repr=False)

    def fits(self, name: str) -> bool:
        if name == "date":
            # Bounded by its calendar span, so always broadcast.
            return True
        if name not in self._fits:
            self._fits[name] = fits_broadcast(getattr(self, name))
        return self._fits[name]

    def join(self, left: DataFrame, name: str, projection: DataFrame, on: str) -> DataFrame:
        """``left`` left-joined to ``projection`` of dimension ``name`` on ``on``."""
        return lookup_join(left, projection, on, "left", broadcastable=self.fits(name))


def delivered_orders(order_headers: DataFrame) -> DataFrame:
    """Orders that enter the fact: delivered, with hand-over and arrival times."""
    return order_headers.where(is_delivered_order(
        F.col("order_status"), F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date")))


def delivered_items(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines of delivered orders, repeats kept, with the order's times attached."""
    orders = delivered_orders(order_headers).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    lines = order_lines.select("order_id", "order_item_id", "product_id", "seller_id",
                               "shipping_limit_date", "price", "freight_value")
    return lines.join(orders, "order_id", "inner")


def order_review_score(order_reviews: DataFrame) -> DataFrame:
    """Mean review score per order, before any join so reviews never multiply items.

    The mean is exact (integer sum over count as a decimal) and rounded half up
    to two places, so 4.125 becomes 4.13. Orders whose scores are all NULL get
    a NULL score and a count of 0.
    """
    total = F.sum("review_score").cast("decimal(20,0)")
    count = F.count("review_score")
    return (
        order_reviews.groupBy("order_id")
        .agg(total.alias("_sum"), count.alias("review_count"))
        .select(
            "order_id",
            F.round(F.try_divide(F.col("_sum"), F.col("review_count").cast("decimal(20,0)")), 2)
            .cast("decimal(10,2)").alias("review_score"),
            F.col("review_count").cast("long").alias("review_count"),
        )
    )


def delivery_flags(items: DataFrame) -> DataFrame:
    """Add ``is_late`` (arrival after the promise) and, for lines, ``missed_sla``.

    Both compare full timestamps and are never NULL. ``missed_sla`` needs the
    line's ``shipping_limit_date`` and is added only when it is present.
    """
    flagged = items.withColumn("is_late", is_late(F.col("order_delivered_customer_date"),
                                                  F.col("order_estimated_delivery_date")))
    if "shipping_limit_date" in items.columns:
        flagged = flagged.withColumn("missed_sla", missed_sla(F.col("order_delivered_carrier_date"),
                                                              F.col("shipping_limit_date")))
    return flagged


def delivery_legs(items: DataFrame) -> DataFrame:
    """Add signed calendar-day counts: delay, seller hand-over and carrier transit."""
    return items.withColumns({
        "delay_days": day_count(F.col("order_delivered_customer_date"),
                                F.col("order_estimated_delivery_date")),
        "handoff_days": day_count(F.col("order_delivered_carrier_date"),
                                  F.col("order_purchase_timestamp")),
        "transit_days": day_count(F.col("order_delivered_customer_date"),
                                  F.col("order_delivered_carrier_date")),
    })


def delivery_flags_and_legs(items: DataFrame) -> DataFrame:
    """Flags and day counts for each delivered item (see ``delivered_items``)."""
    return delivery_legs(delivery_flags(items)).select(
        "order_id", "order_item_id", "is_late", "missed_sla", "delay_days", "handoff_days",
        "transit_days")


def _geography_role(geography: DataFrame, role: str) -> DataFrame:
    return geography.select(
        F.col("geography_sk").alias(f"{role}_geo_sk"),
        F.col("zip_code").alias(f"{role}_zip"),
        F.col("state").alias(f"{role}_state"),
        F.col("city").alias(f"{role}_city"),
        F.col("latitude").alias(f"{role}_lat"),
        F.col("longitude").alias(f"{role}_lng"),
    )


def order_side(order_headers: DataFrame, shoppers: DataFrame, dims: Dimensions) -> DataFrame:
    """Delivered orders with their times, person, customer key and zip; ids are packed."""
    orders = delivered_orders(order_headers).select(
        packed_id(F.col("order_id")).alias("order_id"), packed_id(F.col("customer_id")).alias("customer_id"),
        "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    customers = shoppers.select(packed_id(F.col("customer_id")).alias("customer_id"),
                                packed_id(F.col("customer_unique_id")).alias("customer_nk"),
                                F.col("customer_zip_code_prefix").alias("customer_zip"))
    people = dims.customer.select(packed_id(F.col("customer_nk")).alias("customer_nk"), "customer_sk")
    # Keys are looked up for the narrow shopper rows. A customer id names one order, so no key is hot.
    customers = dims.join(customers, "customer", people, "customer_nk")
    return orders.join(customers, "customer_id", "left").drop("customer_id")


def item_side(order_lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Order lines with their product's key and category; ids are packed."""
    products = dims.product.select(packed_id(F.col("product_nk")).alias("product_id"), "product_sk", "category")
    lines = order_lines.select(
        *(packed_id(F.col(c)).alias(c) for c in ("order_id", "product_id", "seller_id")),
        "order_item_id", "shipping_limit_date", "price", "freight_value")
    return dims.join(lines, "product", products, "product_id").drop("product_id")


def _with_customer_place(rows: DataFrame, dims: Dimensions) -> DataFrame:
    return dims.join(rows, "geography", _geography_role(dims.geography, "customer"), "customer_zip")


def _with_seller(rows: DataFrame, dims: Dimensions) -> DataFrame:
    sellers = dims.join(
        dims.seller.select(packed_id(F.col("seller_nk")).alias("seller_id"), "seller_sk",
                           F.col("geo_sk").alias("seller_geo_sk")),
        "geography", _geography_role(dims.geography, "seller"), "seller_geo_sk")
    return dims.join(rows, "seller", sellers, "seller_id")


def build_star(order_headers: DataFrame, order_lines: DataFrame, order_reviews: DataFrame,
               shoppers: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact with its slicing attributes, one row per delivered item."""
    orders = order_side(order_headers, shoppers, dims)
    items = item_side(order_lines, dims)
    reviews = order_review_score(order_reviews.select(packed_id(F.col("order_id")).alias("order_id"), "review_score"))
    # Small dimensions wait until orders and lines have met: until then only their keys move.
    small_geography, small_seller = dims.fits("geography"), dims.fits("seller")
    if not small_geography:
        orders = _with_customer_place(orders, dims)
    if not small_seller:
        items = _with_seller(items, dims)
    joined = (items.join(orders, "order_id", "inner")
              .join(reviews.select("order_id", "review_score"), "order_id", "left"))
    if small_geography:
        joined = _with_customer_place(joined, dims)
    if small_seller:
        joined = _with_seller(joined, dims)
    dates = dims.date.select(F.col("full_date").alias("purchase_date"), F.col("date_sk").alias("purchase_date_sk"),
                             "year", "month")
    joined = dims.join(joined.withColumn("purchase_date", F.to_date("order_purchase_timestamp")),
                       "date", dates, "purchase_date")
    return delivery_legs(delivery_flags(joined)).select(
        unpacked_id(F.col("order_id")).alias("order_nk"),
        F.col("order_item_id").alias("order_item_nk"),
        "product_sk", "customer_sk", "seller_sk", "purchase_date_sk", "seller_geo_sk",
        "customer_geo_sk",
        F.col("price").cast("decimal(19,4)").alias("price"),
        F.col("freight_value").cast("decimal(19,4)").alias("freight_value"),
        F.col("shipping_limit_date").alias("shipping_limit_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        F.col("order_delivered_carrier_date").alias("carrier_ts"),
        F.col("order_estimated_delivery_date").alias("estimated_ts"),
        "is_late", "delay_days", "handoff_days", "transit_days", "missed_sla", "review_score",
        # Slicing attributes.
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        "year", "month", "category",
        F.when(F.col("customer_sk").isNotNull(), unpacked_id(F.col("customer_nk"))).alias("customer_nk"),
        F.when(F.col("seller_sk").isNotNull(), unpacked_id(F.col("seller_id"))).alias("seller_nk"),
        "customer_state", "customer_city", "customer_lat", "customer_lng",
        "seller_state", "seller_city", "seller_lat", "seller_lng",
    )


def star_for_orders(order_headers: DataFrame, order_lines: DataFrame, order_reviews: DataFrame,
                    shoppers: DataFrame, dims: Dimensions) -> DataFrame:
    """``build_star`` for a set of orders (a micro-batch or an increment).

    Lines, reviews and shoppers are first narrowed to the given orders by a
    semi-join, broadcast once a row count shows the order set small (a
    customer id names one order, so the customer set is no larger). Lookups
    and the order join then shuffle the increment's rows, not the history.
    """
    orders = delivered_orders(order_headers)
    ids = orders.select("order_id").distinct()
    people = orders.select("customer_id").distinct()
    if fits_broadcast(ids):
        ids, people = F.broadcast(ids), F.broadcast(people)
    return build_star(
        orders,
        order_lines.join(ids, "order_id", "left_semi"),
        order_reviews.join(ids, "order_id", "left_semi"),
        shoppers.join(people, "customer_id", "left_semi"),
        dims)


def fact_columns(star: DataFrame, with_key: bool = False) -> DataFrame:
    """The fact's own columns (``order_item_sk`` only when ``with_key``)."""
    cols = [c for c in FACT_COLUMNS if with_key or c != "order_item_sk"]
    return star.select(*cols)


def fact_order_item(order_headers: DataFrame, order_lines: DataFrame, order_reviews: DataFrame,
                    shoppers: DataFrame, dims: Dimensions) -> DataFrame:
    """The order-item fact's columns (without its row key) from typed staging tables."""
    return fact_columns(build_star(order_headers, order_lines, order_reviews, shoppers, dims))


def star_view(star: DataFrame) -> DataFrame:
    """Fact rows with the date, product, customer, seller and geography attributes."""
    return star.select(*STAR_VIEW_COLUMNS)


def assemble_star(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The star from a written fact and its dimensions, joined by surrogate key.

    Used when reports read a published warehouse. Each dimension is joined
    left on its key, so a NULL or unmatched key gives NULL attributes and no
    fact row is added or lost. Dimensions are broadcast only after a size
    check; the date dimension is bounded by its calendar span.
    """
    joins = [
        ("date", dims.date.select(F.col("date_sk").alias("purchase_date_sk"), "year", "month"),
         "purchase_date_sk"),
        ("product", dims.product.select("product_sk", "category"), "product_sk"),
        ("customer", dims.customer.select("customer_sk", "customer_nk"), "customer_sk"),
        ("seller", dims.seller.select("seller_sk", "seller_nk"), "seller_sk"),
        ("geography", _geography_role(dims.geography, "customer").drop("customer_zip"),
         "customer_geo_sk"),
        ("geography", _geography_role(dims.geography, "seller").drop("seller_zip"),
         "seller_geo_sk"),
    ]
    star = fact
    for name, projection, key in joins:
        star = dims.join(star, name, projection, key)
    return star


def order_delivery_summary(star: DataFrame) -> DataFrame:
    """One row per delivered order: items, revenue, order-level values, deadline misses.

    Grouping by ``order_nk`` reuses the fact's partitioning by order; the
    distinct seller count is per order, so it never gathers more than one
    order's rows.
    """
    return star.groupBy("order_nk").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("price") + F.sum("freight_value"), F.sum("price"), F.sum("freight_value"))
        .cast("decimal(38,4)").alias("revenue"),
        F.max("is_late").alias("is_late"),
        F.max("delay_days").alias("delay_days"),
        F.max("handoff_days").alias("handoff_days"),
        F.max("transit_days").alias("transit_days"),
        F.max("review_score").alias("review_score"),
        F.bool_or("missed_sla").alias("any_missed_sla"),
        F.bool_and("missed_sla").alias("all_missed_sla"),
        F.count_distinct("seller_sk").alias("sellers"),
        F.max("customer_sk").alias("customer_sk"),
        F.max("purchase_date_sk").alias("purchase_date_sk"),
    )
