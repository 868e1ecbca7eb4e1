"""Join helpers that keep the large side where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound, in rows, for a derived table to be shipped whole to every task.
# A per-file or per-key summary row is well under 100 bytes, so this keeps a
# broadcast under a few hundred MB.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count is one cheap job over an already-aggregated table. Above the
    limit the table is returned as is and the join shuffles both sides, where
    adaptive execution still handles skewed keys.
    """
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df
