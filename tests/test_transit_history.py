"""Promises, slow weeks and city names against plain versions, on made-up orders and spellings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from parcelstar.plans.cities import city_spellings
from parcelstar.plans.transit_history import promise_backtest, slow_transit_period

STAR = ("order_nk string, seller_state string, customer_state string, purchase_date_sk int, purchase_ts timestamp_ntz, "
        "carrier_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz, transit_days int")


def made_up_orders(seed: int, n: int) -> list[tuple]:
    """Orders over seven months; some lack a state or an estimate, some have two items, some come from two states."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        bought = dt.datetime(2017, 11, 1) + dt.timedelta(hours=draw.randrange(24 * 210))
        sent = bought + dt.timedelta(hours=draw.randrange(100))
        arrived = sent + dt.timedelta(days=draw.choice([1, 2, 2, 3, 5, 8, 40]))
        due = draw.choice([None, bought + dt.timedelta(days=draw.randrange(2, 12))])
        state = draw.choice(["SP", "RJ", None])
        for seller_state in draw.choice([["SP"], ["SP", "SP"], ["SP", None]]):
            rows.append((f"o{i}", seller_state, state, 1, bought, sent, arrived, due, (arrived.date() - sent.date()).days))
    return rows


def mean(values) -> float | None:
    values = list(values)
    return sum(values) / len(values) if values else None


def same(got, want) -> bool:
    return all(math.isclose(g, w, rel_tol=1e-12) if isinstance(w, float) else g == w for g, w in zip(got, want, strict=True))


def test_backtest_learns_from_earlier_orders_alone(spark):
    rows = made_up_orders(1, 150)
    orders = {(r[1], r[2], r[0]): r for r in rows}.values()
    want = []
    for year, month in sorted({(r[4].year, r[4].month) for r in orders}):
        tested, skipped = [], 0
        for r in orders:
            if (r[4].year, r[4].month) != (year, month):
                continue
            history = sorted((h[6].date() - h[4].date()).days for h in orders
                             if h[1:3] == r[1:3] and max(h[4], h[6]) < dt.datetime(year, month, 1))
            if len(history) < 5:
                skipped += 1
                continue
            tested.append((history[math.ceil(len(history) * 80 / 100) - 1], r))
        days = [(learned, (r[6].date() - r[4].date()).days, r[7] and (r[7].date() - r[4].date()).days) for learned, r in tested]
        want.append((year, month, len(tested), skipped, mean(d[0] for d in days), mean(float(d[1] > d[0]) for d in days),
                     mean(d[2] for d in days if d[2] is not None), mean(float(d[2] is not None and d[1] > d[2]) for d in days)))
    got = sorted(map(tuple, promise_backtest(spark.createDataFrame(rows, STAR), 80, 5).collect()))
    assert len(got) == len(want) and all(map(same, got, want))
    assert any(w[2] for w in want) and any(w[3] for w in want)


@pytest.mark.parametrize("seed", [2, 3])
def test_slow_period_is_the_costliest_run_of_weeks(spark, seed):
    rows = made_up_orders(seed, 60)
    by_state = defaultdict(list)
    for r in {r[0]: r for r in rows}.values():
        by_state[r[2]].append((r[5].date() - dt.timedelta(days=r[5].weekday()), r[8]))
    want = {}
    for state, orders in by_state.items():
        usual = Fraction(sum(t for _, t in orders), len(orders))
        weeks = sorted({w for w, _ in orders})
        runs = [(sum(t - usual for w, t in orders if a <= w <= b), a - b, dt.date(2020, 1, 1) - a, a, b) for a in weeks for b in weeks if a <= b]
        total, _, _, a, b = max(runs)
        inside = [t for w, t in orders if a <= w <= b]
        want[state] = (state, a, b, len(inside), mean(inside), mean(t for w, t in orders if not a <= w <= b), float(total))
    got = {r[0]: tuple(r) for r in slow_transit_period(spark.createDataFrame(rows, STAR)).collect()}
    assert got.keys() == want.keys() and all(same(got[s], want[s]) for s in want)


def test_slow_period_ties_and_even_states(spark):
    def order(i, state, day, transit):
        sent = dt.datetime(2018, 1, day)
        return (f"t{i}", "SP", state, 1, sent, sent, sent + dt.timedelta(days=transit), None, transit)

    # Weeks of AA cost 1, -1 and 1 day more than usual: the first alone is as good as all three. BB is always the same.
    rows = [order(i, *r) for i, r in enumerate([("AA", 1, 4), ("AA", 8, 2), ("AA", 15, 4), ("AA", 22, 2), ("BB", 1, 3), ("BB", 9, 3)])]
    got = slow_transit_period(spark.createDataFrame(rows, STAR)).collect()
    assert [tuple(r) for r in got] == [("AA", dt.date(2018, 1, 1), dt.date(2018, 1, 1), 1, 4.0, 8 / 3, 1.0)]


def test_no_orders_give_no_periods_or_months(spark):
    empty = spark.createDataFrame([], STAR)
    assert slow_transit_period(empty).count() == 0 and promise_backtest(empty).count() == 0


def test_spellings_of_a_city_meet(spark):
    names = {"São Paulo": "sao paulo", " sao  paulo - SP ": "sao paulo", "sao-paulo": "sao paulo", "São Paulo": "sao paulo",
             "mogi-mirim - s": "mogi mirim s", "a - bc - de": "a bc", "Embu/SP": "embu/sp", "-": "", "04482255": None, "me@example.com": None,
             "한국": "한국", None: None}
    shoppers = spark.createDataFrame([(" sp", n) for n in names] * 2, "customer_state string, customer_city string")
    merchants = spark.createDataFrame([("SP", "sao-paulo"), ("MG", "sao-paulo"), (None, "x")], "seller_state string, seller_city string")
    places = spark.createDataFrame([("sp", "sao-paulo")], "geolocation_state string, geolocation_city string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in city_spellings(shoppers, merchants, places).collect()}
    want = {("SP", n): (city, 2, 0, 0) for n, city in names.items()}
    want |= {("SP", "sao-paulo"): ("sao paulo", 2, 1, 1), ("MG", "sao-paulo"): ("sao paulo", 0, 1, 0), (None, "x"): ("x", 0, 1, 0)}
    assert got == want
