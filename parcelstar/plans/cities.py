"""One name for every spelling of a city, so that reports can go below the state level."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.sources.raw import read_staging

_SPACE = r"[\s\x0B\x85\p{Z}]"
_OUTER_SPACE = rf"^{_SPACE}+|{_SPACE}+\z"
_STATE_SUFFIX = rf"{_SPACE}+-{_SPACE}+[A-Za-z]{{2}}\z"

#: The columns (state, city) of each table that names cities, and the column that counts its rows.
_CITY_COLUMNS = {
    "shoppers": ("customer_state", "customer_city", "customer_rows"),
    "merchants": ("seller_state", "seller_city", "seller_rows"),
    "zip_locations": ("geolocation_state", "geolocation_city", "location_rows"),
}


def _without_marks(text: str) -> str:
    return unicodedata.normalize("NFC", "".join(
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")))


@F.pandas_udf(T.StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """The texts without combining marks; what remains is composed."""
    return texts.map(_without_marks, na_action="ignore")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def city_name(spelling: Column) -> Column:
    """The name behind a city's spelling; NULL for values with '@' or a digit, which are no cities.

    'São  Paulo - SP', 'sao-paulo' and 'Sao Paulo' are all 'sao paulo'.
    """
    plain = without_accents(F.lower(F.regexp_replace(_trimmed(spelling), _STATE_SUFFIX, "")))
    name = _trimmed(F.regexp_replace(plain, rf"(?:-|{_SPACE})+", " "))
    return F.when(~spelling.rlike("[@0-9]"), name)


def city_spellings(shoppers: DataFrame, merchants: DataFrame, zip_locations: DataFrame) -> DataFrame:
    """Each state's spellings of its cities with their names, and the rows of each table that use them.

    Rows are counted first, so each spelling is worked out once, however many rows share it.
    """
    tables = {"shoppers": shoppers, "merchants": merchants, "zip_locations": zip_locations}
    named = [tables[table].select(F.upper(_trimmed(F.col(state))).alias("state"), F.col(city).alias("spelling"), F.lit(rows).alias("counted_as"))
             for table, (state, city, rows) in _CITY_COLUMNS.items()]
    counts = [rows for _, _, rows in _CITY_COLUMNS.values()]
    spellings = reduce(DataFrame.union, named).groupBy("state", "spelling").agg(
        *(F.count_if(F.col("counted_as") == rows).alias(rows) for rows in counts))
    return spellings.select("state", "spelling", city_name(F.col("spelling")).alias("city"), *counts)


def unite_city_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every spelling of a city in customer, seller and location rows, mapped to one name per state."""
    t = read_staging(spark, raw_dir, names=tuple(_CITY_COLUMNS))
    return city_spellings(t.shoppers, t.merchants, t.zip_locations)


CITY_SPELLINGS_SQL = r"""
WITH named AS (
    SELECT customer_state AS state, customer_city AS spelling, 'c' AS t FROM shoppers
    UNION ALL SELECT seller_state, seller_city, 's' FROM merchants
    UNION ALL SELECT geolocation_state, geolocation_city, 'l' FROM zip_locations),
counted AS (
    SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, spelling, count(*) FILTER (t = 'c') AS customer_rows,
           count(*) FILTER (t = 's') AS seller_rows, count(*) FILTER (t = 'l') AS location_rows
    FROM named GROUP BY ALL)
SELECT state, spelling, CASE WHEN NOT regexp_matches(spelling, '[@0-9]') THEN
           trim(regexp_replace(strip_accents(lower(regexp_replace(
               regexp_replace(spelling, '^\s+|\s+$', '', 'g'), '\s+-\s+[A-Za-z]{2}$', ''))), '[-\s]+', ' ', 'g')) END AS city,
       customer_rows, seller_rows, location_rows
FROM counted
"""
