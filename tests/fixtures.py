"""Small hand-made report rows for edge cases. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaar.schema import REPORT_COLUMNS

# Eight report lines (subset of columns; the others are NULL):
# index, order_id, date, status, fulfilment, sku, category, courier_status,
# qty, currency, amount, ship_state, ship_postal_code
EIGHT_ROWS = [
    (0, "O-1", "04-01-22", "Shipped", "Amazon", "S1", "Set", "Shipped", "1", "INR", "100.10", "MH", "400081.0"),
    (1, "O-1", "04-01-22", "Shipped", "Amazon", "S2", "kurta", "Shipped", "2", "INR", "50.25", "MH", "400081.0"),
    (2, "O-1", "04-01-22", "Cancelled", "Amazon", "S1", "Set", "Cancelled", "0", None, None, "MH", "400081.0"),
    (3, "O-2", "04-02-22", "Cancelled", "Merchant", "S1", "Set", None, "0", None, None, "KA", "560085.0"),
    (4, "O-3", "04-02-22", None, "Merchant", "S3", "kurta", "Unshipped", "1", "INR", "20.00", None, None),
    (5, "O-4", "bad-date", "Shipped", "Amazon", "S3", "kurta", "Shipped", "x", "INR", "10.00", "KA", "012345"),
    (6, None, "04-02-22", "Shipped", "Amazon", "S4", "Set", "Shipped", "1", "INR", "5.00", "TN", "600001.0"),
    (7, None, "04-02-22", "Shipped", "Amazon", "S4", "Set", "Shipped", "1", "INR", "7.00", "TN", "600001.0"),
]
EIGHT_COLUMNS = [
    "index", "order_id", "date", "status", "fulfilment", "sku", "category", "courier_status",
    "qty", "currency", "amount", "ship_state", "ship_postal_code",
]

LANDED = dt.datetime(2022, 4, 3, 6, 0, 0)


def landed_lines(spark: SparkSession, rows=EIGHT_ROWS, columns=EIGHT_COLUMNS, landing_file="sales_04_02_22_0000.csv",
                 landed_at=LANDED) -> DataFrame:
    """Rows shaped like ``order_lines``: all 22 report columns plus delivery columns."""
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(c) for c in REPORT_COLUMNS) + (landing_file, landed_at))
    schema = ", ".join(
        [f"`{c}` {'bigint' if c == 'index' else 'string'}" for c in REPORT_COLUMNS]
        + ["landing_file string", "landed_at timestamp"]
    )
    return spark.createDataFrame(full, schema)
