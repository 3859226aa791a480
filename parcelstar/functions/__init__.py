"""Column expressions shared by the operators and jobs."""

from parcelstar.functions.blank import blank_plus, exact_mean, nullif_zero, ratio
from parcelstar.functions.delivery import (
    day_count,
    is_delivered_order,
    is_delivered_status,
    is_late,
    missed_sla,
)

__all__ = [
    "blank_plus", "exact_mean", "nullif_zero", "ratio", "day_count", "is_delivered_order",
    "is_delivered_status", "is_late", "missed_sla",
]
