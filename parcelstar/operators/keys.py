"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead the rows
are laid out once and written with a reliable checkpoint (range bounds are
sampled, and shuffle output order varies, so the layout must be fixed before
it is read twice). Each partition's row count gives a running offset; a row's
key is its partition's offset plus its position inside the partition, plus
one. The offsets table has one row per partition, so collecting and
broadcasting it is bounded by the partition count, not by the data.

``with_surrogate_key`` sorts by the natural key first, so its result equals
``row_number() OVER (ORDER BY order_by)`` and repeats on the same input.
``with_row_key`` numbers rows in their current layout without a sort, for
large tables whose keys carry no meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _number_checkpointed(laid_out: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    numbered = laid_out.select(
        "*",
        F.shiftright(row_id, _ROW_BITS).alias("_sk_part"),
        row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_sk_pos"),
    )
    # One row per partition: counted once, so later reads of the key do not
    # rescan the data.
    counts = sorted((r["_sk_part"], r["count"])
                    for r in numbered.groupBy("_sk_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    table = laid_out.sparkSession.createDataFrame(offsets, "_sk_part long, _sk_offset long")
    keep = [F.col(f"`{c}`") for c in columns]
    return (
        numbered.join(F.broadcast(table), "_sk_part")
        .select((F.col("_sk_offset") + F.col("_sk_pos") + 1).cast("long").alias(name), *keep)
    )


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Add ``name``: unique longs 1..n following ``order_by`` (ties in input order)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    return _number_checkpointed(ordered, name, df.columns)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: unique longs 1..n in the rows' current layout (no sort).

    The checkpoint keeps ``df``'s partitioning, so later steps that group by
    the same keys still avoid a shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    laid_out = df.checkpoint(eager=True)
    return _number_checkpointed(laid_out, name, df.columns)
