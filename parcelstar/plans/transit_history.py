"""Analyses over time: promises tested against later orders, and each state's slowest stretch of weeks.

Orders are counted per route or state first. All windows run over these counts,
whose number is bounded by places and calendar, not by orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.functions.delivery import day_count
from parcelstar.operators.dimensions import DATE_END, DATE_START
from parcelstar.plans.analyses import ROUTE, reaches_percent
from parcelstar.plans.warehouse import warehouse_for
from parcelstar.plans.warehouse_sql import WAREHOUSE_CTES


# ------------------------------------------------------------- promises put to the test

def _month_number(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _learned_promises(counts: DataFrame, months: DataFrame, on_time_percent: float, min_history: int) -> DataFrame:
    """For each route and month of ``months`` the days that its history up to then calls for.

    ``counts`` has ``n`` orders per route, number of ``days`` and month ``known`` from which on they
    are history. Running totals hold from one such month until the next, so
    each month meets exactly one total per number of days.
    """
    same_days = Window.partitionBy(*ROUTE, "days").orderBy("known")
    totals = counts.select(*(F.col(c).alias(f"{c}_known") for c in ROUTE), "days", "known",
                           F.sum("n").over(same_days).alias("n"), F.lead("known").over(same_days).alias("until"))
    holds = (F.col("known") <= F.col("purchased")) & (F.col("until").isNull() | (F.col("purchased") < F.col("until")))
    same_route = [F.col(c).eqNullSafe(F.col(f"{c}_known")) for c in ROUTE]
    route_month = [*ROUTE, "purchased"]
    enough = reaches_percent(F.col("n"), Window.partitionBy(*route_month), on_time_percent)
    return (months.join(totals, [*same_route, holds]).withColumn("needed", F.when(enough, F.col("days")))
            .groupBy(*route_month).agg(F.sum("n").alias("history"), F.min("needed").alias("learned"))
            .where(F.col("history") >= min_history).drop("history"))


def promise_backtest(star: DataFrame, on_time_percent: float = 95, min_history: int = 20) -> DataFrame:
    """Per purchase month, how promises learned from earlier orders would have held, next to those made.

    A route's history are its orders purchased and delivered before the month began. Orders
    of routes with less than ``min_history`` of them are skipped.
    """
    per_order = star.where("purchase_date_sk is not null").groupBy(*ROUTE, "order_nk").agg(
        *(F.max(c).alias(c) for c in ("purchase_ts", "delivered_ts", "estimated_ts")))
    promised = day_count(F.col("estimated_ts"), F.col("purchase_ts"))
    orders = per_order.select(
        *ROUTE, _month_number(F.col("purchase_ts")).alias("purchased"), day_count(F.col("delivered_ts"), F.col("purchase_ts")).alias("days"),
        (_month_number(F.greatest("purchase_ts", "delivered_ts")) + 1).alias("known"), promised.alias("promised"))
    counts = orders.groupBy(*ROUTE, "purchased", "known", "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count("promised").alias("with_promise"),
        F.count_if(F.col("days") > F.col("promised")).alias("late"))
    history = counts.groupBy(*ROUTE, "days", "known").agg(F.sum("n").alias("n"))
    learned = _learned_promises(history, counts.select(*ROUTE, "purchased").distinct(), on_time_percent, min_history)
    learned = learned.select(*(F.col(c).alias(f"{c}_learned") for c in (*ROUTE, "purchased")), "learned")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_learned")) for c in (*ROUTE, "purchased")]

    def tested(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("learned").isNotNull(), value)), F.lit(0))

    months = counts.join(learned, same, "left").groupBy("purchased").agg(
        tested(F.col("n")).alias("tested"), F.sum("n").alias("all"), tested(F.col("n") * F.col("learned")).alias("learned_days"),
        tested(F.when(F.col("days") > F.col("learned"), F.col("n"))).alias("learned_late"),
        tested(F.col("promised")).alias("promised_days"), tested(F.col("with_promise")).alias("with_promise"),
        tested(F.col("late")).alias("promised_late"))
    return months.select(
        F.floor(F.col("purchased") / 12).cast("int").alias("year"), (F.col("purchased") % 12 + 1).cast("int").alias("month"),
        F.col("tested").alias("tested_orders"), (F.col("all") - F.col("tested")).alias("skipped_orders"),
        F.try_divide("learned_days", "tested").alias("learned_days"), F.try_divide("learned_late", "tested").alias("learned_late_share"),
        F.try_divide("promised_days", "with_promise").alias("promised_days"),
        F.try_divide("promised_late", "tested").alias("promised_late_share"))


def promise_backtest_by_month(spark: SparkSession, raw_dir: str, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Whether delivery promises learned from earlier orders alone would have held, month by month."""
    return promise_backtest(warehouse_for(spark, raw_dir, date_start=start, date_end=end).star)


PROMISE_BACKTEST_SQL = WAREHOUSE_CTES + """,
orders AS (
    SELECT DISTINCT coalesce(seller_state, '-') || '>' || coalesce(customer_state, '-') AS route, order_nk, year, month,
           make_date(year, month, 1) AS start, greatest(purchase_ts, delivered_ts) AS known,
           date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS days,
           date_diff('day', CAST(purchase_ts AS DATE), CAST(estimated_ts AS DATE)) AS promised
    FROM fact WHERE purchase_date_sk IS NOT NULL),
learned AS (
    SELECT m.route, m.start, (list_sort(list(h.days)))[CAST(ceil(count(*) * 95 / 100.0) AS INTEGER)] AS learned
    FROM (SELECT DISTINCT route, start FROM orders) m JOIN orders h ON h.route = m.route AND h.known < m.start
    GROUP BY ALL HAVING count(*) >= 20)
SELECT year, month, count(learned) AS tested_orders, count(*) - count(learned) AS skipped_orders, avg(learned) AS learned_days,
       avg(CAST(days > learned AS INTEGER)) AS learned_late_share, avg(promised) FILTER (learned IS NOT NULL) AS promised_days,
       avg(CAST(coalesce(days > promised, FALSE) AS INTEGER)) FILTER (learned IS NOT NULL) AS promised_late_share
FROM orders LEFT JOIN learned USING (route, start) GROUP BY year, month
"""


# ------------------------------------------------------------- slow weeks

def slow_transit_period(star: DataFrame) -> DataFrame:
    """For each customer state the unbroken run of weeks in which transit cost the most days above its mean.

    The cost of a run is the difference of two running totals, so each week needs only the
    lowest total before it. Totals are whole numbers (days times the state's orders), so
    equal runs are found equal; of these the shortest counts, then the earliest.
    """
    per_order = star.groupBy("order_nk").agg(*(F.max(c).alias(c) for c in ("customer_state", "carrier_ts", "transit_days")))
    weeks = per_order.groupBy("customer_state", F.trunc(F.to_date("carrier_ts"), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("transit_days").alias("days"))
    state = Window.partitionBy("customer_state")
    so_far = state.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    whole = weeks.withColumns({
        "all_n": F.sum("n").over(state), "all_days": F.sum("days").over(state),
        "n_to": F.sum("n").over(so_far), "days_to": F.sum("days").over(so_far)})

    def excess(days: str, n: str) -> Column:
        exact = [F.col(c).cast("decimal(19,0)") for c in (days, "all_n", n, "all_days")]
        return exact[0] * exact[1] - exact[2] * exact[3]

    before = whole.withColumns({"n_before": F.col("n_to") - F.col("n"), "days_before": F.col("days_to") - F.col("days")})
    start = F.struct((-excess("days_before", "n_before")).alias("gain"), "week", "n_before", "days_before")
    runs = before.withColumn("start", F.max(start).over(so_far)).select(
        "customer_state", "all_n", "all_days", F.col("start.week").alias("first_week"), F.col("week").alias("last_week"),
        (F.col("n_to") - F.col("start.n_before")).alias("orders"), (F.col("days_to") - F.col("start.days_before")).alias("days"))
    run = F.struct(excess("days", "orders").alias("total"), F.datediff("first_week", "last_week").alias("shortness"),
                   (-F.unix_date("first_week")).alias("earliness"), "first_week", "last_week", "orders", "days", "all_n", "all_days")
    best = runs.groupBy("customer_state").agg(F.max(run).alias("run")).select("customer_state", "run.*").where("total > 0")
    return best.select(
        "customer_state", "first_week", "last_week", "orders", F.try_divide("days", "orders").alias("avg_transit_days"),
        F.try_divide(F.col("all_days") - F.col("days"), F.col("all_n") - F.col("orders")).alias("other_transit_days"),
        (F.col("total").cast("double") / F.col("all_n")).alias("excess_days"))


def slow_transit_period_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When the carrier slowdown began and ended in each customer state, and how many days it cost."""
    return slow_transit_period(warehouse_for(spark, raw_dir).star)


SLOW_TRANSIT_PERIOD_SQL = WAREHOUSE_CTES + """,
orders AS (SELECT DISTINCT order_nk, coalesce(customer_state, '-') AS s, CAST(date_trunc('week', carrier_ts) AS DATE) AS week, transit_days AS t FROM fact),
states AS (SELECT s, count(*) AS n, sum(t) AS t FROM orders GROUP BY s),
weeks AS (SELECT s, week, count(*) AS n, sum(t) AS t FROM orders GROUP BY s, week),
runs AS (SELECT a.s, a.week AS first_week, b.week AS last_week, sum(w.n) AS n, sum(w.t) AS t
         FROM weeks a JOIN weeks b ON a.s = b.s AND a.week <= b.week JOIN weeks w ON w.s = a.s AND w.week BETWEEN a.week AND b.week GROUP BY ALL),
ranked AS (SELECT runs.*, states.n AS all_n, states.t AS all_t, runs.t * states.n - runs.n * states.t AS total,
                  row_number() OVER (PARTITION BY s ORDER BY total DESC, last_week - first_week, first_week) AS place
           FROM runs JOIN states USING (s))
SELECT nullif(s, '-') AS customer_state, first_week, last_week, CAST(n AS BIGINT) AS orders, t / n AS avg_transit_days,
       (all_t - t) / (all_n - n) AS other_transit_days, total / all_n AS excess_days
FROM ranked WHERE place = 1 AND total > 0
"""
