"""Join helpers: broadcast a side only after its size has been checked.

Dimensions that grow with the data (products, sellers, geography, customers)
are broadcast only when a row count proves them small; otherwise the join is
left to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_CONF = "parcelstar.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows ."""
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    return df.count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(left: DataFrame, right: DataFrame, on: str, how: str = "left",
                broadcastable: bool | None = None) -> DataFrame:
    """Join ``left`` rows to their lookup rows in ``right`` on column ``on``.

    A ``right`` side proven small is broadcast, so ``left`` is not shuffled at
    all. Otherwise it is one plain shuffle join, and adaptive execution splits
    the partitions of heavy keys, NULL among them. ``left`` is read once.
    """
    if broadcastable is None:
        broadcastable = fits_broadcast(right)
    return left.join(F.broadcast(right) if broadcastable else right, on, how)
