"""Declared staging schemas of the nine raw marketplace tables.

Columns are bound by name. Ids, names, status, cities, states and free text
are strings; zip prefixes, counts, sizes, item and payment numbers and scores
are ints; all times are timestamps without time zone; money is
decimal(19,4); coordinates are decimal(18,15).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)
COORD = T.DecimalType(18, 15)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "zip_locations": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", COORD), ("geolocation_lng", COORD),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(STAGING_SCHEMAS)
