"""Column layout of the order-line sales report and of each layer built from it."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 22 report column headers as the shop's export writes them, in file order.
# "Sales Channel " keeps its trailing space and "Unnamed: 22" is the name a
# spreadsheet gives a blank header cell.
RAW_HEADERS = [
    "index", "Order ID", "Date", "Status", "Fulfilment", "Sales Channel ",
    "ship-service-level", "SKU", "Category", "Size", "ASIN", "Courier Status",
    "Qty", "currency", "Amount", "ship-city", "ship-state", "ship-postal-code",
    "promotion-ids", "B2B", "fulfilled-by", "Unnamed: 22",
]

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn each run of characters outside a-z0-9 into one '_',
    and strip outer '_' ("Sales Channel " -> "sales_channel")."""
    return _NON_ALNUM.sub("_", name.strip().lower()).strip("_")


# The normalised report columns, in file order.
REPORT_COLUMNS = [normalize_name(h) for h in RAW_HEADERS]

# Delivery lineage carried by the landed table next to the report columns.
DELIVERY_COLUMNS = ["landing_file", "landed_at"]

# Lineage columns that ingestion adds to bronze.
LINEAGE_COLUMNS = ["source_file", "ingest_timestamp"]

# Report columns that arrive as numbers or dates written as text.
NUMERIC_TEXT_COLUMNS = ["qty", "amount", "ship_postal_code"]

# Silver column order: the report without the junk column, lineage, then date last.
SILVER_COLUMNS = [
    "index", "order_id", "status", "fulfilment", "sales_channel", "ship_service_level",
    "sku", "category", "size", "asin", "courier_status", "qty", "currency", "amount",
    "ship_city", "ship_state", "ship_postal_code", "promotion_ids", "b2b",
    "fulfilled_by", "source_file", "date",
]

# Business key of an order line.
LINE_KEY = ["order_id", "sku"]

ADDRESS_COLUMNS = ["ship_city", "ship_state", "ship_postal_code"]


def report_text_schema() -> T.StructType:
    """The report as landed: every column text except the bigint row number."""
    return T.StructType(
        [T.StructField(c, T.LongType() if c == "index" else T.StringType()) for c in REPORT_COLUMNS]
    )


def positional_text_schema(width: int = len(REPORT_COLUMNS)) -> T.StructType:
    """All-text positional columns, for reading CSV lines before their header is known."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
