"""A tiny made-up marketplace with one row per edge case, written as raw Parquet.

All ids, dates, prices, places and scores below are invented for the tests.
Each order exercises a rule: several items and reviews (o1), late by zero
days at midnight (o2), both fault causes (o3), missing estimate and status
case (o4), orders that never reach the fact (o5 canceled, o6 no hand-over,
o8 no arrival), and a purchase outside the calendar with a negative leg and
equal timestamps (o7). Line o9 names an order that does not exist.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from parcelstar.sources.schemas import STAGING_SCHEMAS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


ORDERS = [
    ("o1", "c1", "delivered", "2017-01-02 10:00", "2017-01-04 09:00", "2017-01-10 15:00", "2017-01-20 00:00"),
    ("o2", "c2", "delivered", "2017-01-05 23:50", "2017-01-06 00:10", "2017-01-15 14:00", "2017-01-15 00:00"),
    ("o3", "c3", "delivered", "2017-02-01 08:00", "2017-02-08 12:00", "2017-02-25 10:00", "2017-02-20 00:00"),
    ("o4", "c4", "Delivered", "2017-02-10 09:00", "2017-02-15 09:00", "2017-02-18 09:00", None),
    ("o5", "c5", "canceled", "2017-03-01 09:00", "2017-03-02 09:00", "2017-03-05 09:00", "2017-03-10 00:00"),
    ("o6", "c6", "delivered", "2017-03-01 09:00", None, "2017-03-05 09:00", "2017-03-10 00:00"),
    ("o7", "c7", "delivered", "2018-11-05 10:00", "2018-11-04 10:00", "2018-11-12 00:00", "2018-11-12 00:00"),
    ("o8", "c8", "delivered", "2017-03-01 09:00", "2017-03-02 09:00", None, "2017-03-10 00:00"),
]

LINES = [
    ("o1", 1, "p1", "s1", "2017-01-06 00:00", "10", "1"),
    ("o1", 2, "p1", "s1", "2017-01-06 00:00", "10", "1"),
    ("o1", 3, "p2", "s1", "2017-01-06 00:00", "20", "2"),
    ("o2", 1, "p2", "s1", "2017-01-06 00:10", "50", "5"),
    ("o3", 1, "p1", "s1", "2017-02-10 00:00", "100", "10"),
    ("o3", 2, "p3", "s2", "2017-02-05 00:00", "200", "20"),
    ("o4", 1, "p4", "s9", "2017-02-12 00:00", "30", None),
    ("o5", 1, "p1", "s1", "2017-03-04 00:00", "999", "9"),
    ("o6", 1, "p1", "s1", "2017-03-04 00:00", "999", "9"),
    ("o7", 1, "p9", "s2", None, "40", "4"),
    ("o8", 1, "p1", "s1", "2017-03-04 00:00", "999", "9"),
    ("o9", 1, "p1", "s1", "2017-03-04 00:00", "999", "9"),
]

REVIEWS = [("o1", 5), ("o1", 4), ("o1", 4), ("o2", 3), ("o3", 1), ("o3", 2), ("o7", 5)]

CUSTOMERS = [("c1", "u1", 1001), ("c2", "u1", 2002), ("c3", "u2", 2002), ("c4", "u3", 9999),
             ("c5", "u4", 1001), ("c6", "u4", 1001), ("c7", "u2", 2002), ("c8", "u4", 1001)]

SELLERS = [("s1", 1001), ("s2", 8888)]

PRODUCTS = [("p1", "cat_a"), ("p2", "cat_b"), ("p3", "cat_c"), ("p4", None)]

TRANSLATION = [("cat_a", "home_comfort"), ("cat_b", "home_confort")]

GEOLOCATION = [(1001, "sao paulo", "SP", -23.5, -46.6), (1001, "sao paulo - sp", "SP", -23.7, -46.8),
               (1001, "são paulo", "SP", None, None), (2002, "maceio", "AL", None, None)]


def _money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def raw_rows(repeat_translation: bool = False, negative_price: bool = False,
             review_six: bool = False, clean: bool = False) -> dict[str, list[tuple]]:
    """Rows of each raw table in declared column order, with optional injected faults.

    ``clean`` drops the lines of o4 (unknown seller) and o7 (unknown product,
    purchase outside the calendar), so the warehouse passes every error check.
    """
    lines = [(o, i, p, s, ts(lim), _money("-1" if negative_price and (o, i) == ("o1", 1) else pr),
              _money(fr)) for o, i, p, s, lim, pr, fr in LINES
             if not (clean and o in ("o4", "o7"))]
    reviews = [(f"r{n}", o, 6 if review_six and o == "o2" else sc, None, None,
                ts("2017-01-01 00:00"), ts("2017-01-01 00:00")) for n, (o, sc) in enumerate(REVIEWS)]
    translation = TRANSLATION + ([TRANSLATION[0]] if repeat_translation else [])
    return {
        "order_headers": [(o, c, st, ts(p), None, ts(ca), ts(de), ts(es))
                          for o, c, st, p, ca, de, es in ORDERS],
        "order_lines": lines,
        "order_reviews": reviews,
        "shoppers": [(c, u, z, "city", "SP") for c, u, z in CUSTOMERS],
        "merchants": [(s, z, "city", "SP") for s, z in SELLERS],
        "catalog_products": [(p, c, None, None, None, None, None, None, None) for p, c in PRODUCTS],
        "category_names": translation,
        "zip_locations": [(z, None if la is None else Decimal(str(la)),
                           None if ln is None else Decimal(str(ln)), c, s)
                          for z, c, s, la, ln in GEOLOCATION],
        "order_payments": [("o1", 1, "card", 1, Decimal("33"))],
    }


def write_raw(spark: SparkSession, folder: str, **faults: bool) -> str:
    """Write the edge-case tables as ``<folder>/<table>.parquet``; return ``folder``."""
    for name, rows in raw_rows(**faults).items():
        df = spark.createDataFrame(rows, STAGING_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
