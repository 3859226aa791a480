"""Reference SQL (DuckDB dialect) for the warehouse build, over the raw tables.

Each raw table is a view under its own name. The statements restate the
build from its definitions in plain SQL (window de-duplication, per-order
review mean, one left join per lookup), so they check the Spark plans
independently. ``WAREHOUSE_CTES`` defines ``delivered``, ``calendar``,
``dim_geography``, ``dim_customer``, ``dim_product``, ``dim_seller``,
``review`` and ``fact`` (the fact with its slicing attributes).
"""

from __future__ import annotations

WAREHOUSE_CTES = """
WITH
delivered AS (
    SELECT * FROM order_headers
    WHERE lower(rtrim(order_status)) = 'delivered'
      AND order_delivered_carrier_date IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL
),
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
           CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_name,
           CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
           dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(unnest(generate_series(DATE '2016-09-01', DATE '2018-10-31',
                                             INTERVAL 1 DAY)) AS DATE) AS d)
),
geo_pick AS (
    SELECT geolocation_zip_code_prefix AS zip_code, geolocation_city AS city,
           geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY geolocation_state ASC NULLS LAST,
                                       geolocation_city ASC NULLS FIRST) AS rn
    FROM zip_locations WHERE geolocation_zip_code_prefix IS NOT NULL
),
geo_avg AS (
    SELECT geolocation_zip_code_prefix AS zip_code,
           CAST(round(avg(CAST(geolocation_lat AS DECIMAL(18,15))), 6) AS DECIMAL(9,6)) AS latitude,
           CAST(round(avg(CAST(geolocation_lng AS DECIMAL(18,15))), 6) AS DECIMAL(9,6)) AS longitude
    FROM zip_locations WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY geolocation_zip_code_prefix
),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY a.zip_code) AS BIGINT) AS geography_sk,
           a.zip_code, p.city, p.state, a.latitude, a.longitude
    FROM geo_avg a JOIN geo_pick p ON p.zip_code = a.zip_code AND p.rn = 1
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_sk,
           customer_unique_id AS customer_nk
    FROM (SELECT DISTINCT customer_unique_id FROM shoppers
          WHERE customer_unique_id IS NOT NULL)
),
product_rows AS (
    SELECT p.product_id AS product_nk, t.product_category_name_english AS category,
           p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g,
           p.product_length_cm AS length_cm, p.product_height_cm AS height_cm,
           p.product_width_cm AS width_cm
    FROM catalog_products p
    LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_nk NULLS FIRST, category NULLS FIRST,
                photos_qty NULLS FIRST, weight_g NULLS FIRST, length_cm NULLS FIRST,
                height_cm NULLS FIRST, width_cm NULLS FIRST) AS BIGINT) AS product_sk,
           *
    FROM product_rows
),
seller_rows AS (
    SELECT m.seller_id AS seller_nk, g.geography_sk AS geo_sk
    FROM merchants m LEFT JOIN dim_geography g ON g.zip_code = m.seller_zip_code_prefix
),
dim_seller AS (
    SELECT CAST(row_number() OVER (ORDER BY seller_nk NULLS FIRST, geo_sk NULLS FIRST)
                AS BIGINT) AS seller_sk, seller_nk, geo_sk
    FROM seller_rows
),
review AS (
    SELECT order_id,
           CAST(CASE WHEN count(review_score) > 0 THEN
               CAST((200 * sum(review_score) + count(review_score))
                    // (2 * count(review_score)) AS DECIMAL(18,0)) * 0.01
           END AS DECIMAL(10,2)) AS review_score,
           CAST(count(review_score) AS BIGINT) AS review_count
    FROM order_reviews GROUP BY order_id
),
fact AS (
    SELECT l.order_id AS order_nk, l.order_item_id AS order_item_nk,
           p.product_sk, c.customer_sk, s.seller_sk, d.date_sk AS purchase_date_sk,
           s.geo_sk AS seller_geo_sk, cg.geography_sk AS customer_geo_sk,
           CAST(l.price AS DECIMAL(19,4)) AS price,
           CAST(l.freight_value AS DECIMAL(19,4)) AS freight_value,
           l.shipping_limit_date AS shipping_limit_ts,
           o.order_delivered_customer_date AS delivered_ts,
           o.order_delivered_carrier_date AS carrier_ts,
           o.order_estimated_delivery_date AS estimated_ts,
           coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
               AS is_late,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_carrier_date AS DATE)) AS INTEGER) AS handoff_days,
           CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS transit_days,
           coalesce(o.order_delivered_carrier_date > l.shipping_limit_date, false) AS missed_sla,
           r.review_score,
           o.order_purchase_timestamp AS purchase_ts,
           d.year, d.month, p.category, c.customer_nk, s.seller_nk,
           cg.state AS customer_state, cg.city AS customer_city,
           cg.latitude AS customer_lat, cg.longitude AS customer_lng,
           sg.state AS seller_state, sg.city AS seller_city,
           sg.latitude AS seller_lat, sg.longitude AS seller_lng
    FROM order_lines l
    JOIN delivered o ON o.order_id = l.order_id
    LEFT JOIN shoppers cs ON cs.customer_id = o.customer_id
    LEFT JOIN dim_customer c ON c.customer_nk = cs.customer_unique_id
    LEFT JOIN dim_geography cg ON cg.zip_code = cs.customer_zip_code_prefix
    LEFT JOIN calendar d ON d.full_date = CAST(o.order_purchase_timestamp AS DATE)
    LEFT JOIN dim_product p ON p.product_nk = l.product_id
    LEFT JOIN dim_seller s ON s.seller_nk = l.seller_id
    LEFT JOIN dim_geography sg ON sg.geography_sk = s.geo_sk
    LEFT JOIN review r ON r.order_id = o.order_id
)
"""

FACT_COLUMNS_SQL = """order_nk, order_item_nk, product_sk, customer_sk, seller_sk, purchase_date_sk,
    seller_geo_sk, customer_geo_sk, price, freight_value, shipping_limit_ts, delivered_ts,
    carrier_ts, estimated_ts, is_late, delay_days, handoff_days, transit_days, missed_sla,
    review_score"""

STAGE_RAW_TABLES_SQL = """
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'catalog_products', count(*) FROM catalog_products
UNION ALL SELECT 'category_names', count(*) FROM category_names
UNION ALL SELECT 'zip_locations', count(*) FROM zip_locations
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
"""

BUILD_DIM_GEOGRAPHY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_geography"
BUILD_DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
BUILD_DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
BUILD_DIM_SELLER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_seller"
BUILD_DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM calendar"

# The fact without its meaningless row key.
FACT_WITHOUT_KEY_SQL = WAREHOUSE_CTES + f"SELECT {FACT_COLUMNS_SQL} FROM fact"

DELIVERED_ITEMS_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price,
       l.freight_value, o.customer_id, o.order_purchase_timestamp,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date
FROM order_lines l
JOIN order_headers o ON o.order_id = l.order_id
WHERE lower(rtrim(o.order_status)) = 'delivered'
  AND o.order_delivered_carrier_date IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL
"""

ORDER_REVIEW_SCORE_SQL = WAREHOUSE_CTES + "SELECT order_id, review_score, review_count FROM review"

DELIVERY_FLAGS_AND_LEGS_SQL = WAREHOUSE_CTES + """
SELECT order_nk AS order_id, order_item_nk AS order_item_id, is_late, missed_sla, delay_days,
       handoff_days, transit_days
FROM (SELECT l.order_id AS order_nk, l.order_item_id AS order_item_nk,
             coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
                 AS is_late,
             coalesce(o.order_delivered_carrier_date > l.shipping_limit_date, false) AS missed_sla,
             CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                            CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
             CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                            CAST(o.order_delivered_carrier_date AS DATE)) AS INTEGER) AS handoff_days,
             CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE),
                            CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS transit_days
      FROM order_lines l JOIN delivered o ON o.order_id = l.order_id)
"""

STAR_VIEW_SQL = WAREHOUSE_CTES + """
SELECT order_nk, order_item_nk, price, freight_value, is_late, missed_sla, delay_days,
       handoff_days, transit_days, review_score, year, month, category, customer_nk, seller_nk,
       customer_state, customer_city, seller_state, seller_city
FROM fact
"""

MERGE_CATEGORY_LABELS_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN category = 'home_confort' THEN 'home_comfort' ELSE category END AS category,
       CAST(count(*) AS BIGINT) AS product_rows
FROM dim_product GROUP BY 1
"""

ORDER_DELIVERY_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT order_nk, CAST(count(*) AS BIGINT) AS items,
       CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value))
            AS DECIMAL(38,4)) AS revenue,
       bool_or(is_late) AS is_late, max(delay_days) AS delay_days,
       max(handoff_days) AS handoff_days, max(transit_days) AS transit_days,
       max(review_score) AS review_score, bool_or(missed_sla) AS any_missed_sla,
       bool_and(missed_sla) AS all_missed_sla,
       CAST(count(DISTINCT seller_sk) AS BIGINT) AS sellers,
       max(customer_sk) AS customer_sk, max(purchase_date_sk) AS purchase_date_sk
FROM fact GROUP BY order_nk
"""
