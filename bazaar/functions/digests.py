"""Hashes that stand for whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns) -> list[Column]:
    """Two 64-bit hashes over all values and over which of them are NULL, so NULL equals NULL, and empty text is not NULL."""
    missing = [F.isnull(name) for name in columns]
    return [F.xxhash64(*columns, *missing), F.xxhash64(*missing, *reversed(columns), F.lit(1))]
