"""The fourteen delivery measures, sliced by any columns, in two aggregations.

Most measures are defined at order grain while the fact is at item grain:
an order counts once per slice however many items it has, and order-level
values (late flag, delay, review score) are averaged once per order. A
distinct count per measure would make Spark expand every row once per
distinct aggregate, so instead:

1. group by ``(*by, order_nk)``: per-order price and freight sums, late
   price and freight, the order's flag, delay and review, whether any item
   missed or met its shipping limit, and sum and count of each leg;
2. group by ``by``: distinct order counts become ``count_if`` over the
   order rows, order-grain means become ``avg``, item-grain means sum over
   count.

Both steps aggregate partially before their shuffle, so a seller or state
holding a third of all rows never gathers its raw rows in one task. The fact
comes hash-partitioned by order, so step 1 reuses that partitioning. The
count of distinct sellers missing a deadline cannot be rebuilt from order
rows; it is its own aggregate, joined back null-safely on the slice columns.

Missing values follow the dashboard rules: a distinct count over no rows is
NULL, a NULL operand makes a ratio NULL, a NULL plus a number is that number,
and means skip NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.blank import blank_plus, exact_mean, nullif_zero, ratio

MONEY_TOTAL = "decimal(38,4)"

ALL_MEASURES: tuple[str, ...] = (
    "total_orders", "total_revenue", "late_rate", "avg_delay_late", "avg_review_late",
    "avg_review_on_time", "sla_miss_rate", "sellers_missing_sla", "revenue_at_risk",
    "avg_handoff_days", "avg_transit_days", "late_seller_caused", "late_carrier_caused",
    "seller_caused_share",
)

# Extra measures used by some reports.
EXTRA_MEASURES: tuple[str, ...] = ("late_orders", "avg_review", "carrier_caused_share")

# Flags that a measure filters on; slicing such a measure by its own flag
# would intersect instead of replace the slice, so it is rejected.
_FLAG_USE = {
    "late_rate": {"is_late"}, "avg_delay_late": {"is_late"}, "avg_review_late": {"is_late"},
    "avg_review_on_time": {"is_late"}, "sla_miss_rate": {"missed_sla"},
    "sellers_missing_sla": {"missed_sla"}, "revenue_at_risk": {"is_late"},
    "late_seller_caused": {"is_late", "missed_sla"},
    "late_carrier_caused": {"is_late", "missed_sla"},
    "seller_caused_share": {"is_late", "missed_sla"},
    "carrier_caused_share": {"is_late", "missed_sla"}, "late_orders": {"is_late"},
}



def _order_partials(leg_grain: str) -> dict[str, Column]:
    late = F.col("is_late")
    partials = {
        "_price": F.sum("price"),
        "_freight": F.sum("freight_value"),
        "_late_price": F.sum(F.when(late, F.col("price"))),
        "_late_freight": F.sum(F.when(late, F.col("freight_value"))),
        "_late": F.bool_or(late),
        "_missed_any": F.bool_or(F.col("missed_sla")),
        "_met_any": F.bool_or(~F.col("missed_sla")),
        "_delay": F.max("delay_days"),
        "_review": F.max("review_score"),
    }
    if leg_grain == "item":
        partials.update({
            "_handoff_sum": F.sum("handoff_days"), "_handoff_cnt": F.count("handoff_days"),
            "_transit_sum": F.sum("transit_days"), "_transit_cnt": F.count("transit_days"),
        })
    elif leg_grain == "order":
        partials.update({
            "_handoff_sum": F.max("handoff_days"),
            "_handoff_cnt": F.when(F.max("handoff_days").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "_transit_sum": F.max("transit_days"),
            "_transit_cnt": F.when(F.max("transit_days").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        })
    else:
        raise ValueError("leg_grain must be 'item' or 'order'")
    return partials


def _slice_measures() -> dict[str, Column]:
    late = F.col("_late")
    orders = nullif_zero(F.count(F.lit(1)))
    late_orders = nullif_zero(F.count_if(late))
    seller_caused = nullif_zero(F.count_if(late & F.col("_missed_any")))
    carrier_caused = nullif_zero(F.count_if(late & F.col("_met_any")))
    return {
        "total_orders": orders.cast("long"),
        "late_orders": late_orders.cast("long"),
        "total_revenue": blank_plus(F.sum("_price"), F.sum("_freight")).cast(MONEY_TOTAL),
        "late_rate": ratio(late_orders, orders),
        "avg_delay_late": exact_mean(F.sum(F.when(late, F.col("_delay"))),
                                     F.count(F.when(late, F.col("_delay")))),
        "avg_review_late": exact_mean(F.sum(F.when(late, F.col("_review"))),
                                      F.count(F.when(late, F.col("_review")))),
        "avg_review_on_time": exact_mean(F.sum(F.when(~late, F.col("_review"))),
                                         F.count(F.when(~late, F.col("_review")))),
        "avg_review": exact_mean(F.sum("_review"), F.count("_review")),
        "sla_miss_rate": ratio(nullif_zero(F.count_if(F.col("_missed_any"))), orders),
        "revenue_at_risk": blank_plus(F.sum("_late_price"), F.sum("_late_freight"))
        .cast(MONEY_TOTAL),
        "avg_handoff_days": exact_mean(F.sum("_handoff_sum"), F.sum("_handoff_cnt")),
        "avg_transit_days": exact_mean(F.sum("_transit_sum"), F.sum("_transit_cnt")),
        "late_seller_caused": seller_caused.cast("long"),
        "late_carrier_caused": carrier_caused.cast("long"),
        "seller_caused_share": F.try_divide(seller_caused.cast("double"),
                                            blank_plus(seller_caused, carrier_caused)
                                            .cast("double")),
        "carrier_caused_share": F.try_divide(carrier_caused.cast("double"),
                                             blank_plus(seller_caused, carrier_caused)
                                             .cast("double")),
    }


def _check(names: Sequence[str], by: Sequence[str]) -> None:
    known = set(ALL_MEASURES) | set(EXTRA_MEASURES)
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    for name in names:
        clash = _FLAG_USE.get(name, set()) & set(by)
        if clash:
            raise ValueError(f"measure {name} filters on {sorted(clash)} and cannot be sliced by it")


def measures(star: DataFrame, names: Iterable[str] = ALL_MEASURES, by: Sequence[str] = (),
             where: Column | None = None, leg_grain: str = "item") -> DataFrame:
    """The ``by`` columns plus one column per requested measure, one row per slice.

    ``star`` needs ``order_nk``, ``price``, ``freight_value``, ``is_late``,
    ``missed_sla``, ``delay_days``, ``handoff_days``, ``transit_days``,
    ``review_score`` and ``seller_sk`` plus the ``by`` columns. ``where`` is a
    plain row filter applied first. Slices without rows are absent; without ``by`` there
    is always one row, of NULLs if nothing qualifies.
    """
    names = list(names)
    by = list(by)
    _check(names, by)
    rows = star if where is None else star.where(where)
    per_order = rows.groupBy(*by, "order_nk").agg(
        *[expr.alias(name) for name, expr in _order_partials(leg_grain).items()])
    slice_exprs = _slice_measures()
    scalar = [n for n in names if n != "sellers_missing_sla"]
    # The order count keeps one row per slice even when no other measure is asked for.
    result = per_order.groupBy(*by).agg(
        slice_exprs["total_orders"].alias("_orders"),
        *[slice_exprs[n].alias(n) for n in scalar])

    if "sellers_missing_sla" in names:
        missing = (
            rows.where(F.col("missed_sla"))
            .select(*by, "seller_sk").distinct()
            .groupBy(*by).agg(nullif_zero(F.count(F.lit(1))).cast("long").alias("sellers_missing_sla"))
        )
        if by:
            cond = [result[c].eqNullSafe(missing[c]) for c in by]
            joined = result.join(missing, cond, "left")
        else:
            joined = result.crossJoin(missing)  # one row each
        result = joined.select(*[result[c] for c in by], *[result[n] for n in scalar],
                               missing["sellers_missing_sla"])
    return result.select(*by, *names)


def _single(name: str):
    def measure(star: DataFrame, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
        return measures(star, [name], by=by, where=where)
    measure.__name__ = name
    measure.__qualname__ = name
    measure.__doc__ = f"The ``{name}`` measure per slice of ``by`` (see ``measures``)."
    return measure


total_orders = _single("total_orders")
total_revenue = _single("total_revenue")
late_rate = _single("late_rate")
avg_delay_late = _single("avg_delay_late")
avg_review_late = _single("avg_review_late")
avg_review_on_time = _single("avg_review_on_time")
sla_miss_rate = _single("sla_miss_rate")
sellers_missing_sla = _single("sellers_missing_sla")
revenue_at_risk = _single("revenue_at_risk")
avg_handoff_days = _single("avg_handoff_days")
avg_transit_days = _single("avg_transit_days")
late_seller_caused = _single("late_seller_caused")
late_carrier_caused = _single("late_carrier_caused")
seller_caused_share = _single("seller_caused_share")
