"""Reference SQL (DuckDB dialect) for the validation and profiling jobs."""

from __future__ import annotations

from parcelstar.plans.warehouse_sql import WAREHOUSE_CTES

DUPLICATE_NATURAL_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'merchants' AS table_name, CAST(seller_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM merchants WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'catalog_products', CAST(product_id AS VARCHAR), count(*)
FROM catalog_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'category_names', CAST(product_category_name AS VARCHAR), count(*)
FROM category_names WHERE product_category_name IS NOT NULL
GROUP BY product_category_name HAVING count(*) > 1
UNION ALL
SELECT 'shoppers', CAST(customer_id AS VARCHAR), count(*)
FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_geography', CAST(zip_code AS VARCHAR), count(*)
FROM dim_geography GROUP BY zip_code HAVING count(*) > 1
"""

RECONCILE_FACT_ROWS_SQL = WAREHOUSE_CTES + """
SELECT 'fact' AS label, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL
SELECT 'source', count(*) FROM order_lines l JOIN delivered o ON o.order_id = l.order_id
"""

ORPHAN_KEY_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'product' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows FROM fact f
WHERE f.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_sk = f.product_sk)
UNION ALL
SELECT 'customer', count(*) FROM fact f
WHERE f.customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_sk = f.customer_sk)
UNION ALL
SELECT 'seller', count(*) FROM fact f
WHERE f.seller_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_sk = f.seller_sk)
UNION ALL
SELECT 'date', count(*) FROM fact f
WHERE f.purchase_date_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar d WHERE d.date_sk = f.purchase_date_sk)
"""

FACT_NULL_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) - count(customer_sk) AS BIGINT) AS null_customer_sk,
       CAST(count(*) - count(product_sk) AS BIGINT) AS null_product_sk,
       CAST(count(*) - count(seller_sk) AS BIGINT) AS null_seller_sk,
       CAST(count(*) - count(purchase_date_sk) AS BIGINT) AS null_purchase_date_sk,
       CAST(count(*) - count(customer_geo_sk) AS BIGINT) AS null_customer_geo_sk,
       CAST(count(*) - count(seller_geo_sk) AS BIGINT) AS null_seller_geo_sk,
       CAST(count(*) - count(review_score) AS BIGINT) AS null_review_score
FROM fact
"""

FACT_MEASURE_RANGES_SQL = WAREHOUSE_CTES + """
SELECT min(price) AS min_price, max(price) AS max_price,
       min(delay_days) AS min_delay_days, max(delay_days) AS max_delay_days,
       min(review_score) AS min_review, max(review_score) AS max_review,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_items,
       CAST(count(*) FILTER (WHERE missed_sla) AS BIGINT) AS sla_missing_items
FROM fact
"""

VALIDATE_WAREHOUSE_SQL = WAREHOUSE_CTES + """,
counts AS (
    SELECT 'reconcile_rows' AS "check",
           abs((SELECT count(*) FROM fact)
               - (SELECT count(*) FROM order_lines l JOIN delivered o ON o.order_id = l.order_id))
               AS observed, 'error' AS severity
    UNION ALL SELECT 'orphan_product', (SELECT count(*) FROM fact f WHERE f.product_sk IS NOT NULL
        AND f.product_sk NOT IN (SELECT product_sk FROM dim_product)), 'error'
    UNION ALL SELECT 'orphan_customer', (SELECT count(*) FROM fact f WHERE f.customer_sk IS NOT NULL
        AND f.customer_sk NOT IN (SELECT customer_sk FROM dim_customer)), 'error'
    UNION ALL SELECT 'orphan_seller', (SELECT count(*) FROM fact f WHERE f.seller_sk IS NOT NULL
        AND f.seller_sk NOT IN (SELECT seller_sk FROM dim_seller)), 'error'
    UNION ALL SELECT 'orphan_date', (SELECT count(*) FROM fact f WHERE f.purchase_date_sk IS NOT NULL
        AND f.purchase_date_sk NOT IN (SELECT date_sk FROM calendar)), 'error'
    UNION ALL SELECT 'null_product_key', (SELECT count(*) FROM fact WHERE product_sk IS NULL), 'error'
    UNION ALL SELECT 'null_customer_key', (SELECT count(*) FROM fact WHERE customer_sk IS NULL), 'error'
    UNION ALL SELECT 'null_seller_key', (SELECT count(*) FROM fact WHERE seller_sk IS NULL), 'error'
    UNION ALL SELECT 'null_date_key', (SELECT count(*) FROM fact WHERE purchase_date_sk IS NULL), 'error'
    UNION ALL SELECT 'duplicate_zip', (SELECT count(*) FROM (SELECT zip_code FROM dim_geography
        GROUP BY zip_code HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'negative_price', (SELECT count(*) FROM fact WHERE price < 0), 'error'
    UNION ALL SELECT 'review_out_of_range', (SELECT count(*) FROM fact
        WHERE review_score < 1 OR review_score > 5), 'error'
    UNION ALL SELECT 'delay_out_of_range', (SELECT count(*) FROM fact
        WHERE delay_days < -200 OR delay_days > 200), 'warning'
    UNION ALL SELECT 'null_customer_geo_key', (SELECT count(*) FROM fact WHERE customer_geo_sk IS NULL), 'info'
    UNION ALL SELECT 'null_seller_geo_key', (SELECT count(*) FROM fact WHERE seller_geo_sk IS NULL), 'info'
    UNION ALL SELECT 'null_review_score', (SELECT count(*) FROM fact WHERE review_score IS NULL), 'info'
)
SELECT "check", CAST(observed AS BIGINT) AS observed, severity,
       severity = 'info' OR observed = 0 AS passed
FROM counts
"""

MULTI_ADDRESS_CUSTOMERS_SQL = """
SELECT customer_unique_id, CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS zip_count
FROM shoppers WHERE customer_zip_code_prefix IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT customer_zip_code_prefix) > 1
"""

MISSING_COORDINATES_SQL = """
SELECT CAST(count(*) FILTER (WHERE geolocation_lat IS NULL OR geolocation_lng IS NULL) AS BIGINT)
           AS missing_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM zip_locations
"""

UNTRANSLATED_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS untranslated,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE category IS NULL) AS DOUBLE) / nullif(count(*), 0) AS share
FROM dim_product
"""

UNMATCHED_ZIPS_SQL = """
SELECT 'customer' AS role, CAST(count(*) AS BIGINT) AS unmatched_zips
FROM (SELECT DISTINCT customer_zip_code_prefix AS z FROM shoppers
      WHERE customer_zip_code_prefix IS NOT NULL) s
WHERE z NOT IN (SELECT geolocation_zip_code_prefix FROM zip_locations
                WHERE geolocation_zip_code_prefix IS NOT NULL)
UNION ALL
SELECT 'seller', count(*)
FROM (SELECT DISTINCT seller_zip_code_prefix AS z FROM merchants
      WHERE seller_zip_code_prefix IS NOT NULL) s
WHERE z NOT IN (SELECT geolocation_zip_code_prefix FROM zip_locations
                WHERE geolocation_zip_code_prefix IS NOT NULL)
"""

ZIP_STATE_CONFLICTS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code,
       CAST(count(DISTINCT geolocation_state) AS BIGINT) AS state_count,
       list_sort(list(DISTINCT geolocation_state)) AS states
FROM zip_locations WHERE geolocation_state IS NOT NULL
GROUP BY geolocation_zip_code_prefix HAVING count(DISTINCT geolocation_state) > 1
"""

SELLER_CITY_ANOMALIES_SQL = """
SELECT seller_id, seller_city FROM merchants WHERE regexp_matches(seller_city, '[@0-9]')
"""

CATEGORY_LABEL_NEAR_DUPLICATES_SQL = """
WITH labels AS (SELECT DISTINCT product_category_name_english AS label FROM category_names
                WHERE product_category_name_english IS NOT NULL)
SELECT a.label AS label_a, b.label AS label_b
FROM labels a JOIN labels b ON a.label < b.label
WHERE levenshtein(a.label, b.label) = 1
"""

DELIVERED_ORDER_POPULATION_SQL = """
WITH classified AS (
    SELECT order_id,
           CASE WHEN NOT coalesce(lower(rtrim(order_status)) = 'delivered', false) THEN 'not_delivered'
                WHEN order_delivered_carrier_date IS NULL THEN 'no_carrier_time'
                WHEN order_delivered_customer_date IS NULL THEN 'no_arrival_time'
                ELSE 'in_fact' END AS reason
    FROM order_headers
), lines AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT reason, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM classified c LEFT JOIN lines l ON l.order_id = c.order_id
GROUP BY reason
"""

CONSTRAINT_VIOLATIONS_SQL = WAREHOUSE_CTES + """,
fact_keyed AS (SELECT row_number() OVER () AS order_item_sk, * FROM fact)
SELECT 'pk:dim_date' AS constraint_name,
       CAST(count(*) - count(DISTINCT date_sk) AS BIGINT) AS violations FROM calendar
UNION ALL SELECT 'pk:dim_geography', count(*) - count(DISTINCT geography_sk) FROM dim_geography
UNION ALL SELECT 'pk:dim_customer', count(*) - count(DISTINCT customer_sk) FROM dim_customer
UNION ALL SELECT 'pk:dim_product', count(*) - count(DISTINCT product_sk) FROM dim_product
UNION ALL SELECT 'pk:dim_seller', count(*) - count(DISTINCT seller_sk) FROM dim_seller
UNION ALL SELECT 'pk:fact_order_item', count(*) - count(DISTINCT order_item_sk) FROM fact_keyed
UNION ALL SELECT 'notnull:dim_date.date_sk', count(*) - count(date_sk) FROM calendar
UNION ALL SELECT 'notnull:dim_date.full_date', count(*) - count(full_date) FROM calendar
UNION ALL SELECT 'notnull:dim_date.year', count(*) - count(year) FROM calendar
UNION ALL SELECT 'notnull:dim_date.quarter', count(*) - count(quarter) FROM calendar
UNION ALL SELECT 'notnull:dim_date.month', count(*) - count(month) FROM calendar
UNION ALL SELECT 'notnull:dim_date.month_name', count(*) - count(month_name) FROM calendar
UNION ALL SELECT 'notnull:dim_date.day', count(*) - count(day) FROM calendar
UNION ALL SELECT 'notnull:dim_date.day_name', count(*) - count(day_name) FROM calendar
UNION ALL SELECT 'notnull:dim_date.day_of_week', count(*) - count(day_of_week) FROM calendar
UNION ALL SELECT 'notnull:dim_date.is_weekend', count(*) - count(is_weekend) FROM calendar
UNION ALL SELECT 'notnull:dim_customer.customer_nk', count(*) - count(customer_nk) FROM dim_customer
UNION ALL SELECT 'notnull:dim_product.product_nk', count(*) - count(product_nk) FROM dim_product
UNION ALL SELECT 'notnull:dim_seller.seller_nk', count(*) - count(seller_nk) FROM dim_seller
UNION ALL SELECT 'notnull:fact_order_item.order_nk', count(*) - count(order_nk) FROM fact
UNION ALL SELECT 'notnull:fact_order_item.order_item_nk', count(*) - count(order_item_nk) FROM fact
UNION ALL SELECT 'notnull:dim_geography.zip_code', count(*) - count(zip_code) FROM dim_geography
UNION ALL SELECT 'length:dim_date.month_name', count(*) FILTER (WHERE length(month_name) > 20) FROM calendar
UNION ALL SELECT 'length:dim_date.day_name', count(*) FILTER (WHERE length(day_name) > 20) FROM calendar
UNION ALL SELECT 'length:dim_geography.city', count(*) FILTER (WHERE length(city) > 100) FROM dim_geography
UNION ALL SELECT 'length:dim_geography.state', count(*) FILTER (WHERE length(state) > 10) FROM dim_geography
UNION ALL SELECT 'length:dim_customer.customer_nk', count(*) FILTER (WHERE length(customer_nk) > 50) FROM dim_customer
UNION ALL SELECT 'length:dim_product.product_nk', count(*) FILTER (WHERE length(product_nk) > 50) FROM dim_product
UNION ALL SELECT 'length:dim_product.category', count(*) FILTER (WHERE length(category) > 50) FROM dim_product
UNION ALL SELECT 'length:dim_seller.seller_nk', count(*) FILTER (WHERE length(seller_nk) > 50) FROM dim_seller
UNION ALL SELECT 'length:fact_order_item.order_nk', count(*) FILTER (WHERE length(order_nk) > 50) FROM fact
UNION ALL SELECT 'fk:fact_order_item.product_sk', count(*) FROM fact f WHERE f.product_sk IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_sk = f.product_sk)
UNION ALL SELECT 'fk:fact_order_item.customer_sk', count(*) FROM fact f WHERE f.customer_sk IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_sk = f.customer_sk)
UNION ALL SELECT 'fk:fact_order_item.seller_sk', count(*) FROM fact f WHERE f.seller_sk IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_sk = f.seller_sk)
UNION ALL SELECT 'fk:fact_order_item.purchase_date_sk', count(*) FROM fact f
    WHERE f.purchase_date_sk IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM calendar d WHERE d.date_sk = f.purchase_date_sk)
"""

BUILD_WAREHOUSE_SQL = WAREHOUSE_CTES + """,
counts AS (
    SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM calendar
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
    UNION ALL SELECT 'fact_order_item', count(*) FROM fact
),
blocking AS (
    SELECT (SELECT count(*) FROM fact) <> (SELECT count(*) FROM order_lines l
                                            JOIN delivered o ON o.order_id = l.order_id)
        OR EXISTS (SELECT 1 FROM fact WHERE product_sk IS NULL OR customer_sk IS NULL
                   OR seller_sk IS NULL OR purchase_date_sk IS NULL OR price < 0
                   OR review_score < 1 OR review_score > 5)
        OR EXISTS (SELECT zip_code FROM dim_geography GROUP BY zip_code HAVING count(*) > 1)
        AS failed
)
SELECT table_name, row_count, NOT (SELECT failed FROM blocking) AS published FROM counts
"""

CALENDAR_COVERAGE_SQL = WAREHOUSE_CTES + """
SELECT (SELECT min(full_date) FROM calendar) AS calendar_start,
       (SELECT max(full_date) FROM calendar) AS calendar_end,
       (SELECT CAST(count(*) AS BIGINT) FROM calendar) AS calendar_days,
       min(CAST(order_purchase_timestamp AS DATE)) AS first_purchase,
       max(CAST(order_purchase_timestamp AS DATE)) AS last_purchase,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE CAST(order_purchase_timestamp AS DATE)
                                   NOT IN (SELECT full_date FROM calendar)) AS BIGINT)
           AS orders_outside_calendar,
       CAST(count(*) FILTER (WHERE CAST(order_purchase_timestamp AS DATE)
                                   NOT IN (SELECT full_date FROM calendar)
                             AND order_id IN (SELECT order_id FROM delivered)) AS BIGINT)
           AS delivered_orders_outside_calendar
FROM order_headers
"""
