"""Where the operators keep intermediate rows, and when a table may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.session import ensure_checkpoint_dir

#: A table is broadcast only when a count has proved that it has at most this many rows.
BROADCAST_ROWS = 500_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, so that
    later reads neither repeat the work nor depend on an executor that is gone."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(df: DataFrame, name: str) -> str:
    """A new path for a table of this run inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(df.sparkSession)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join when it is small; otherwise unchanged,
    and Spark shuffles both sides. ``df`` should be settled, since it is counted."""
    return F.broadcast(df) if df.count() <= limit else df
