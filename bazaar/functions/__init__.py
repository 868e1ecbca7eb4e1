"""Column expressions shared by the operators: text, numbers, dates and order status."""

from bazaar.functions.dates import parse_loose_date, parse_report_date, utc_date
from bazaar.functions.numbers import (
    NUMBER_PATTERN,
    money,
    parse_code,
    parse_int,
    parse_number,
    round_money,
    value_kind,
)
from bazaar.functions.status import (
    b2b_flag,
    has_promotion,
    is_cancelled,
    normalized_status,
    revenue_class,
)

__all__ = [
    "NUMBER_PATTERN",
    "b2b_flag",
    "has_promotion",
    "is_cancelled",
    "money",
    "normalized_status",
    "parse_code",
    "parse_int",
    "parse_loose_date",
    "parse_number",
    "parse_report_date",
    "revenue_class",
    "round_money",
    "utc_date",
    "value_kind",
]
