"""Column expressions for the delivery population, flags and day counts.

Flags compare full timestamps and are never NULL: a parcel promised for
midnight and delivered at 14:00 that day is late, with a delay of zero days.
Day counts compare calendar dates only, so they count midnights, are signed,
and are NULL when an input is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"


def is_delivered_status(status: Column) -> Column:
    """Status equal to 'delivered' ignoring case and trailing (not leading) blanks."""
    return F.lower(F.rtrim(status)) == F.lit(DELIVERED)


def is_delivered_order(status: Column, carrier_ts: Column, delivered_ts: Column) -> Column:
    """An order that enters the fact: delivered, with hand-over and arrival times."""
    return is_delivered_status(status) & carrier_ts.isNotNull() & delivered_ts.isNotNull()


def later_than(ts: Column, deadline: Column) -> Column:
    """``ts > deadline``; false when either side is NULL. Equal is not later."""
    return F.coalesce(ts > deadline, F.lit(False))


def is_late(delivered_ts: Column, estimated_ts: Column) -> Column:
    """Arrived after the promised date; an order with no promise is on time."""
    return later_than(delivered_ts, estimated_ts)


def missed_sla(carrier_ts: Column, shipping_limit_ts: Column) -> Column:
    """Handed to the carrier after the item's shipping limit; no limit means met."""
    return later_than(carrier_ts, shipping_limit_ts)


def day_count(end: Column, start: Column) -> Column:
    """Signed number of midnights from ``start`` to ``end`` (calendar dates)."""
    return F.datediff(F.to_date(end), F.to_date(start))
