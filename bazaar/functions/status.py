"""Order status and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts whose revenue counts as realised: shipped or delivered.
REALIZED_STATUSES = ["Shipped", "Shipped - Delivered to Buyer"]
CANCELLED_STATUS = "Cancelled"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(c: Column | str = "status") -> Column:
    """Status text before the first ' - ', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(_col(c), " - ", 1)))


def is_cancelled(c: Column | str = "status") -> Column:
    return normalized_status(c) == F.lit("cancelled")


def has_promotion(c: Column | str = "promotion_ids") -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def b2b_flag(c: Column | str = "b2b") -> Column:
    """True for 'true', false for 'false' in any case, NULL otherwise."""
    v = F.lower(_col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def revenue_class(c: Column | str = "status") -> Column:
    """'realized', 'cancelled' or 'open' by exact status text."""
    c = _col(c)
    return (
        F.when(c.isin(*REALIZED_STATUSES), F.lit("realized"))
        .when(c == F.lit(CANCELLED_STATUS), F.lit("cancelled"))
        .otherwise(F.lit("open"))
    )
