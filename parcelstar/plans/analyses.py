"""Analyses beyond the dashboard: promises, transit changes, review words, money and open orders.

Each takes the star or raw tables, and a query with its reference SQL (DuckDB
dialect) stands beside it. Shares and sums are worked out from whole-number
counts per group, which are small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from parcelstar.functions.blank import blank_plus
from parcelstar.functions.delivery import day_count, is_delivered_order, is_late
from parcelstar.operators.dimensions import DATE_END, DATE_START
from parcelstar.plans.warehouse import warehouse_for
from parcelstar.plans.warehouse_sql import WAREHOUSE_CTES
from parcelstar.sources.raw import read_staging

ROUTE = ["seller_state", "customer_state"]


# ------------------------------------------------------------- promises

def reaches_percent(orders: Column, group: WindowSpec, percent: float) -> Column:
    """Whether ``percent`` of a group's orders take at most this row's ``days``; ``orders`` counts those that take just as many."""
    reached = F.sum(orders).over(group.orderBy("days"))
    return reached * 100 >= F.lit(str(percent)).cast("decimal(9,6)") * F.sum(orders).over(group)


def promise_days(star: DataFrame, on_time_percent: float = 95) -> DataFrame:
    """For each route the days that it should promise so that ``on_time_percent`` of its orders arrive in time.

    ``needed_days`` is an exact percentile: the orders of each number of days are
    counted, and the counts, few per route, are added up in order.
    """
    orders = star.groupBy(*ROUTE, "order_nk").agg(
        F.max(day_count(F.col("delivered_ts"), F.col("purchase_ts"))).alias("days"), F.max(day_count(F.col("estimated_ts"), F.col("purchase_ts"))).alias("promised"))
    counts = orders.groupBy(*ROUTE, "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count("promised").alias("with_promise"))
    # Orders without a purchase time have no number of days; they can't be promised any.
    timed = F.when(F.col("days").isNotNull(), F.col("n"))
    enough = reaches_percent(timed, Window.partitionBy(*ROUTE), on_time_percent)
    return (counts.withColumn("needed", F.when(F.col("days").isNotNull() & enough, F.col("days"))).groupBy(*ROUTE).agg(
        F.sum("n").alias("total_orders"), F.try_divide(F.sum("promised"), F.sum("with_promise")).alias("avg_promised_days"),
        F.min("needed").alias("needed_days")))


def promise_days_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many days each route should promise, next to what is promised now."""
    return promise_days(warehouse_for(spark, raw_dir).star)


PROMISE_DAYS_BY_ROUTE_SQL = WAREHOUSE_CTES + """,
orders AS (
    SELECT DISTINCT seller_state, customer_state, order_nk,
           date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS days,
           date_diff('day', CAST(purchase_ts AS DATE), CAST(estimated_ts AS DATE)) AS promised
    FROM fact
)
SELECT seller_state, customer_state, count(*) AS total_orders, avg(promised) AS avg_promised_days,
       CAST((list_sort(list(days)))[CAST(ceil(count(*) * 95 / 100.0) AS INTEGER)] AS INTEGER) AS needed_days
FROM orders GROUP BY ALL
"""


# ------------------------------------------------------------- transit

def transit_drivers(star: DataFrame) -> DataFrame:
    """Each month's change in mean transit days, split into slower carriage on the same routes and longer routes.

    The change of a route's mean counts by the average of its shares in both
    months; what this doesn't explain is a shift between routes.
    """
    routes = star.where("purchase_date_sk is not null").groupBy("year", "month", *ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.sum("transit_days").alias("days"))
    by_time = Window.orderBy("year", "month")  # a row per month
    months = routes.groupBy("year", "month").agg(F.sum("n").alias("rows"), F.sum("days").alias("all_days")).withColumns({
        "place": F.row_number().over(by_time), "mean": F.col("all_days") / F.col("rows")}).withColumn(
        "change", F.col("mean") - F.lag("mean").over(by_time))
    placed = routes.join(F.broadcast(months.select("year", "month", "place", "rows")), ["year", "month"]).select(
        "place", *ROUTE, (F.col("days") / F.col("n")).alias("mean"), (F.col("n") / F.col("rows")).alias("share"))
    before = placed.select((F.col("place") + 1).alias("next"), *(F.col(c).alias(f"{c}_before") for c in (*ROUTE, "mean", "share")))
    both = placed.join(before, (F.col("place") == F.col("next")) & F.col("seller_state").eqNullSafe(F.col("seller_state_before"))
                       & F.col("customer_state").eqNullSafe(F.col("customer_state_before")))
    same = both.groupBy("place").agg(F.sum(
        (F.col("mean") - F.col("mean_before")) * (F.col("share") + F.col("share_before")) / 2).alias("same"))
    same_route = F.when(F.col("change").isNotNull(), F.coalesce("same", F.lit(0.0)))
    return months.join(same, "place", "left").select(
        "year", "month", F.round("mean", 6).alias("avg_transit_days"), F.round("change", 6).alias("change_days"),
        F.round(same_route, 6).alias("same_route_days"), F.round(F.col("change") - same_route, 6).alias("route_mix_days"))


def transit_change_drivers(spark: SparkSession, raw_dir: str, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Why the mean transit time changed from month to month."""
    return transit_drivers(warehouse_for(spark, raw_dir, date_start=start, date_end=end).star)


TRANSIT_CHANGE_DRIVERS_SQL = WAREHOUSE_CTES + """,
routes AS (SELECT year, month, seller_state, customer_state, count(*) AS n, avg(transit_days) AS m
           FROM fact WHERE purchase_date_sk IS NOT NULL GROUP BY ALL),
months AS (SELECT year, month, count(*) AS n, avg(transit_days) AS m, row_number() OVER (ORDER BY year, month) AS p
           FROM fact WHERE purchase_date_sk IS NOT NULL GROUP BY year, month),
placed AS (SELECT r.*, p, r.n / months.n AS share FROM routes r JOIN months USING (year, month)),
same AS (SELECT a.p, sum((a.m - b.m) * (a.share + b.share) / 2) AS d FROM placed a JOIN placed b
         ON a.p = b.p + 1 AND a.seller_state IS NOT DISTINCT FROM b.seller_state
            AND a.customer_state IS NOT DISTINCT FROM b.customer_state GROUP BY a.p)
SELECT a.year, a.month, round(a.m, 6) AS avg_transit_days, round(a.m - b.m, 6) AS change_days,
       CASE WHEN b.p IS NOT NULL THEN round(coalesce(d, 0), 6) END AS same_route_days,
       round(a.m - b.m - coalesce(d, 0), 6) AS route_mix_days
FROM months a LEFT JOIN months b ON a.p = b.p + 1 LEFT JOIN same ON same.p = a.p
"""


# ------------------------------------------------------------- review words

def review_words(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """For each word the late and the on-time delivered orders whose reviews use it, and their shares.

    A word is a longest run of letters and combining marks, in lower case. The few
    words of an order are brought together first, so that each counts once.
    """
    delivered = order_headers.where(is_delivered_order(F.col("order_status"), F.col("order_delivered_carrier_date"),
                                                       F.col("order_delivered_customer_date")))
    outcome = delivered.select("order_id", is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("late"))
    texts = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.regexp_extract_all(F.lower(texts), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    used = (order_reviews.select("order_id", F.array_distinct(words).alias("words")).where(F.size("words") > 0)
            .groupBy("order_id").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words")).join(outcome, "order_id"))
    totals = used.agg(F.count_if("late").alias("all_late"), F.count_if(~F.col("late")).alias("all_on_time"))
    counts = used.select("late", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("late").alias("late_orders"), F.count_if(~F.col("late")).alias("on_time_orders"))
    return counts.join(F.broadcast(totals)).select(
        "word", "late_orders", "on_time_orders", F.try_divide("late_orders", "all_late").alias("late_share"),
        F.try_divide("on_time_orders", "all_on_time").alias("on_time_share"))


def review_words_by_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which words customers use in reviews of late and of on-time orders."""
    t = read_staging(spark, raw_dir, names=("order_headers", "order_reviews"))
    return review_words(t.order_headers, t.order_reviews)


REVIEW_WORDS_BY_OUTCOME_SQL = WAREHOUSE_CTES + r""",
texts AS (SELECT order_id, review_comment_title AS t FROM order_reviews UNION ALL SELECT order_id, review_comment_message FROM order_reviews),
used AS (SELECT DISTINCT order_id, unnest(regexp_extract_all(lower(t), '[\p{L}\p{M}]+')) AS word FROM texts),
outcome AS (SELECT order_id, coalesce(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late FROM delivered),
said AS (SELECT * FROM used JOIN outcome USING (order_id))
SELECT word, count(*) FILTER (late) AS late_orders, count(*) FILTER (NOT late) AS on_time_orders,
       count(*) FILTER (late) / (SELECT nullif(count(DISTINCT order_id), 0) FROM said WHERE late) AS late_share,
       count(*) FILTER (NOT late) / (SELECT nullif(count(DISTINCT order_id), 0) FROM said WHERE NOT late) AS on_time_share
FROM said GROUP BY word
"""


# ------------------------------------------------------------- money

def _line_sums(order_lines: DataFrame) -> DataFrame:
    """Price and freight per order; rows equal in order and item are copies and count once."""
    once = order_lines.groupBy("order_id", "order_item_id").agg(F.max("price").alias("price"), F.max("freight_value").alias("freight"))
    return once.groupBy("order_id").agg(F.sum("price").alias("price"), F.sum("freight").alias("freight"))


def payment_mismatches(order_lines: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose lines and payments don't add up to the same, or that lack either."""
    zero = F.lit(0).cast("decimal(38,4)")
    lines = _line_sums(order_lines).select("order_id", (F.coalesce("price", zero) + F.coalesce("freight", zero)).cast("decimal(38,4)").alias("line_total"))
    paid = order_payments.groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), zero).cast("decimal(38,4)").alias("payment_total"))
    difference = F.coalesce("payment_total", zero) - F.coalesce("line_total", zero)
    return (lines.join(paid, "order_id", "full").withColumn("difference", difference.cast("decimal(38,4)"))
            .where("difference <> 0 or line_total is null or payment_total is null"))


def revenue_payment_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose item and freight total differs from what was paid."""
    t = read_staging(spark, raw_dir, names=("order_lines", "order_payments"))
    return payment_mismatches(t.order_lines, t.order_payments)


REVENUE_PAYMENT_MISMATCHES_SQL = """
WITH lines AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS line_total
               FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines) GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS payment_total FROM order_payments GROUP BY order_id)
SELECT order_id, CAST(line_total AS DECIMAL(38,4)) AS line_total, CAST(payment_total AS DECIMAL(38,4)) AS payment_total,
       CAST(coalesce(payment_total, 0) - coalesce(line_total, 0) AS DECIMAL(38,4)) AS difference
FROM lines FULL JOIN paid USING (order_id)
WHERE payment_total IS NULL OR line_total IS NULL OR payment_total <> line_total
"""


# ------------------------------------------------------------- open orders

def overdue_orders(order_headers: DataFrame, order_lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Orders on their way at the time ``as_of`` (default: the last purchase) whose promised date has passed."""
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else F.lit(order_headers.agg(F.max("order_purchase_timestamp")).first()[0]).cast("timestamp_ntz")
    status = F.lower(F.trim("order_status"))
    late = order_headers.where(F.col("order_delivered_customer_date").isNull() & (F.col("order_estimated_delivery_date") < now)
                               & ~status.isin("delivered", "canceled", "unavailable"))
    open_orders = late.select(
        "order_id", F.when(F.col("order_delivered_carrier_date").isNull(), "seller").otherwise("carrier").alias("waiting_on"),
        day_count(now, F.col("order_estimated_delivery_date")).alias("days_overdue"))
    revenue = blank_plus(F.col("price"), F.col("freight")).cast("decimal(38,4)")
    sums = _line_sums(order_lines.join(open_orders.select("order_id"), "order_id", "left_semi"))
    return open_orders.join(sums, "order_id", "left").select("order_id", "waiting_on", "days_overdue", revenue.alias("revenue"))


def overdue_open_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open orders past their promised date, with who holds them and the revenue waiting."""
    t = read_staging(spark, raw_dir, names=("order_headers", "order_lines"))
    return overdue_orders(t.order_headers, t.order_lines)


OVERDUE_OPEN_ORDERS_SQL = """
WITH now AS (SELECT max(order_purchase_timestamp) AS t FROM order_headers),
sums AS (SELECT order_id, sum(price) AS p, sum(freight_value) AS f
         FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines) GROUP BY order_id)
SELECT o.order_id, CASE WHEN order_delivered_carrier_date IS NULL THEN 'seller' ELSE 'carrier' END AS waiting_on,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(now.t AS DATE)) AS INTEGER) AS days_overdue,
       CAST(coalesce(p + f, p, f) AS DECIMAL(38,4)) AS revenue
FROM order_headers o CROSS JOIN now LEFT JOIN sums ON sums.order_id = o.order_id
WHERE order_delivered_customer_date IS NULL AND order_estimated_delivery_date < now.t
  AND coalesce(lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable'), FALSE)
"""


# ------------------------------------------------------------- sellers

def late_against_expected(star: DataFrame) -> DataFrame:
    """Each seller's late orders next to the number expected from the states and months that it ships to and in."""
    group = ["customer_state", "year", "month"]
    pairs = (star.where("purchase_date_sk is not null and seller_nk is not null").groupBy("order_nk", "seller_nk")
             .agg(F.max("is_late").alias("is_late"), *(F.max(c).alias(c) for c in group)))
    # Orders of a seller in one state and month are counted before anything else, so no seller or state gathers its orders.
    counts = pairs.groupBy("seller_nk", *group).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late"))
    shares = counts.groupBy(*(F.col(c).alias(f"{c}_2") for c in group)).agg((F.sum("late") / F.sum("n")).alias("share"))
    same = (F.col("year") == F.col("year_2")) & (F.col("month") == F.col("month_2")) & F.col("customer_state").eqNullSafe(F.col("customer_state_2"))
    return (counts.join(shares, same).groupBy("seller_nk")
            .agg(F.sum("n").alias("total_orders"), F.sum("late").alias("late_orders"), F.sum(F.col("n") * F.col("share")).alias("expected_late_orders"))
            .withColumn("late_ratio", F.try_divide("late_orders", "expected_late_orders")))


def seller_late_vs_expected(spark: SparkSession, raw_dir: str, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Sellers' late orders against what their regions and months explain."""
    return late_against_expected(warehouse_for(spark, raw_dir, date_start=start, date_end=end).star)


SELLER_LATE_VS_EXPECTED_SQL = WAREHOUSE_CTES + """,
pairs AS (SELECT DISTINCT seller_nk, order_nk, customer_state, year, month, is_late FROM fact
          WHERE purchase_date_sk IS NOT NULL AND seller_nk IS NOT NULL),
expected AS (SELECT *, avg(CAST(is_late AS INTEGER)) OVER (PARTITION BY customer_state, year, month) AS share FROM pairs)
SELECT seller_nk, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders, sum(share) AS expected_late_orders,
       count(*) FILTER (is_late) / nullif(sum(share), 0) AS late_ratio
FROM expected GROUP BY seller_nk
"""


# ------------------------------------------------------------- backlog

def backlog_by_day(order_headers: DataFrame) -> DataFrame:
    """Orders waiting at sellers and with carriers at the end of each day, and those of them that are overdue.

    An order enters a queue on one day and leaves it on another. These changes are
    counted per day and added up over the calendar, so no order is repeated for each day it waits.
    """
    status = F.lower(F.trim("order_status"))
    known = F.coalesce(~(status.isin("canceled", "unavailable") | (status == "delivered") & F.col("order_delivered_customer_date").isNull()), F.lit(True))
    day = {name: F.to_date(f"order_{column}") for name, column in (
        ("bought", "purchase_timestamp"), ("sent", "delivered_carrier_date"), ("arrived", "delivered_customer_date"), ("due", "estimated_delivery_date"))}
    orders = order_headers.where("order_purchase_timestamp is not null").select(*(c.alias(n) for n, c in day.items()), known.alias("known"))
    never = F.lit("9999-12-31").cast("date")
    sent, arrived, due = (F.coalesce(c, never) for c in ("sent", "arrived", "due"))

    def stay(name: str, enter: Column, leave: Column) -> Column:
        inside = F.when(enter < leave, F.array(F.struct(enter.alias("day"), F.lit(1).alias("change")), F.struct(leave.alias("day"), F.lit(-1).alias("change"))))
        return F.transform(F.coalesce(inside, F.array().cast("array<struct<day:date,change:int>>")),
                           lambda x: F.struct(F.lit(name).alias("queue"), x["day"].alias("day"), x["change"].alias("change")))

    at_carrier = F.greatest("bought", sent)
    stays = {"with_seller": (F.col("bought"), F.least(sent, arrived)), "with_carrier": (at_carrier, arrived),
             "seller_overdue": (F.greatest("bought", due), F.least(sent, arrived)), "carrier_overdue": (F.greatest(at_carrier, due), arrived)}
    changes = (orders.where("known").select(F.inline(F.concat(*(stay(n, *ends) for n, ends in stays.items()))))
               .groupBy("day").agg(*(F.sum(F.when(F.col("queue") == n, F.col("change")).otherwise(0)).alias(n) for n in stays)))
    span = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    return (changes.join(calendar, "day", "full").select("day", "listed", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in stays))
            .where("listed").drop("listed"))


def order_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where and when deliveries pile up."""
    return backlog_by_day(read_staging(spark, raw_dir, names=("order_headers",)).order_headers)


ORDER_BACKLOG_BY_DAY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
              FROM order_headers),
o AS (SELECT order_purchase_timestamp AS b, order_delivered_carrier_date AS c, order_delivered_customer_date AS a, order_estimated_delivery_date AS e
      FROM order_headers WHERE coalesce(lower(trim(order_status)) NOT IN ('canceled', 'unavailable'), TRUE)
        AND NOT coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL, FALSE)),
waiting AS (SELECT day, coalesce(c < day + INTERVAL 1 DAY, FALSE) AS sent, coalesce(e < day + INTERVAL 1 DAY, FALSE) AS due
            FROM days JOIN o ON b < day + INTERVAL 1 DAY AND NOT coalesce(a < day + INTERVAL 1 DAY, FALSE))
SELECT day, count(*) FILTER (NOT sent) AS with_seller, count(*) FILTER (sent) AS with_carrier,
       count(*) FILTER (NOT sent AND due) AS seller_overdue, count(*) FILTER (sent AND due) AS carrier_overdue
FROM days LEFT JOIN waiting USING (day) GROUP BY day
"""
