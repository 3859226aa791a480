"""Dimension builds: date, geography, customer, product and seller.

Every dimension gets a dense surrogate key numbered in natural-key order, so
a rebuild on the same input repeats its keys. Keys change when the input
does, so the fact and its dimensions are always built together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.joins import broadcast_if_small
from parcelstar.operators.keys import with_surrogate_key

# Calendar span of the date dimension: a few days around the first and last
# purchase of the marketplace history.
DATE_START = "2016-09-01"
DATE_END = "2018-10-31"

# Near-duplicate English category labels merged in the reporting layer.
DEFAULT_CATEGORY_ALIASES = {"home_confort": "home_comfort"}


def dim_date(spark: SparkSession, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    ``date_sk`` is the day as a yyyyMMdd integer. Names are English and the
    week starts on Sunday (``day_of_week`` 1); Saturday and Sunday are weekend.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if first > last:
        raise ValueError(f"date dimension start {start} is after end {end}")
    d = F.col("full_date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def date_span_days(start: str = DATE_START, end: str = DATE_END) -> int:
    """Number of rows ``dim_date`` returns for these bounds (its size bound)."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def dim_geography(zip_locations: DataFrame) -> DataFrame:
    """One row per zip prefix with mean coordinates and one row's city and state.

    Means count repeated rows each time and skip NULLs, rounded half up to six
    places. City and state come together from one row: the smallest
    ``(state, city)`` among rows with a state, else the smallest city. One
    ``groupBy`` combines partial aggregates before the shuffle, so a zip with
    many rows never gathers them in one task.
    """
    pick = F.min(F.struct(
        F.col("geolocation_state").isNull().alias("no_state"),
        F.col("geolocation_state").alias("state"),
        F.col("geolocation_city").alias("city"),
    ))
    geo = (
        zip_locations
        .where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code"))
        .agg(
            F.round(F.avg("geolocation_lat"), 6).cast("decimal(9,6)").alias("latitude"),
            F.round(F.avg("geolocation_lng"), 6).cast("decimal(9,6)").alias("longitude"),
            pick.alias("pick"),
        )
        .select("zip_code", F.col("pick.city").alias("city"), F.col("pick.state").alias("state"),
                "latitude", "longitude")
    )
    return with_surrogate_key(geo, "geography_sk", ["zip_code"])


def dim_customer(shoppers: DataFrame) -> DataFrame:
    """One row per person (``customer_unique_id``); identity only, no address."""
    # Laid out by range first, which both the distinct rows and their sorted keys can use.
    people = (shoppers.select(F.col("customer_unique_id").alias("customer_nk"))
              .where(F.col("customer_nk").isNotNull()).repartitionByRange("customer_nk").distinct())
    return with_surrogate_key(people, "customer_sk", ["customer_nk"])


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category; untranslated categories are NULL.

    Repeated product rows are kept, each with its own key. The category is
    matched exactly (case, blanks and accents matter), with no fallback to the
    source label.
    """
    translation = broadcast_if_small(category_names.select(
        "product_category_name", F.col("product_category_name_english").alias("category")))
    rows = (
        products.join(translation, "product_category_name", "left")
        .select(
            F.col("product_id").alias("product_nk"),
            "category",
            F.col("product_photos_qty").alias("photos_qty"),
            F.col("product_weight_g").alias("weight_g"),
            F.col("product_length_cm").alias("length_cm"),
            F.col("product_height_cm").alias("height_cm"),
            F.col("product_width_cm").alias("width_cm"),
        )
    )
    return with_surrogate_key(rows, "product_sk", [F.asc_nulls_first(c) for c in rows.columns])


def dim_seller(merchants: DataFrame, geography: DataFrame) -> DataFrame:
    """Sellers with the geography key of their zip (NULL when the zip is unknown).

    Repeated seller rows are kept, each with its own key.
    """
    geo = geography.select(F.col("zip_code").alias("seller_zip_code_prefix"),
                           F.col("geography_sk").alias("geo_sk"))
    rows = (merchants.join(geo, "seller_zip_code_prefix", "left")
            .select(F.col("seller_id").alias("seller_nk"), "geo_sk"))
    return with_surrogate_key(rows, "seller_sk", [F.asc_nulls_first("seller_nk"),
                                                  F.asc_nulls_first("geo_sk")])


def merge_category_column(category: Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Replace labels equal to an alias key by its value; others, NULL included, stay."""
    mapping = DEFAULT_CATEGORY_ALIASES if aliases is None else dict(aliases)
    if not mapping:
        return category
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.element_at(lookup, category), category)


def merge_categories(df: DataFrame, aliases: Mapping[str, str] | None = None,
                     column: str = "category") -> DataFrame:
    """``df`` with near-duplicate labels in ``column`` merged (default home_confort)."""
    return df.withColumn(column, merge_category_column(F.col(column), aliases))


def category_label_counts(dim_product_df: DataFrame,
                          aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Product rows per category after merging aliases; NULL is one group."""
    merged = merge_categories(dim_product_df.select("category"), aliases)
    return merged.groupBy("category").agg(F.count(F.lit(1)).alias("product_rows"))
