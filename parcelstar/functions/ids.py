"""A compact form of ids for joins that move many rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 32


def packed_id(text: Column) -> Column:
    """``text`` as bytes, different for every text; NULL stays NULL.

    Marketplace ids are mostly 32 lower-case hex digits, which take 16 bytes. Any other text
    keeps its own bytes and gets an ending, so that it never has 16.
    """
    is_hex = (F.length(text) == _HEX_DIGITS) & text.rlike(f"^[0-9a-f]{{{_HEX_DIGITS}}}")
    ending = F.when(F.octet_length(text) == _HEX_DIGITS // 2 - 1, F.lit(b"\x01\x01")).otherwise(F.lit(b"\x00"))
    return F.when(is_hex, F.unhex(text)).otherwise(F.concat(text.cast("binary"), ending))


def unpacked_id(packed: Column) -> Column:
    """The text that ``packed_id`` packed."""
    size = F.octet_length(packed)
    ending = F.when(F.substring(packed, -1, 1) == F.lit(b"\x01"), 2).otherwise(1)
    return (F.when(size == _HEX_DIGITS // 2, F.lower(F.hex(packed)))
            .otherwise(F.substring(packed, F.lit(1), size - ending).cast("string")))
