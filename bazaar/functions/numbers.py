"""Reading numbers written as text, and exact money sums.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and behaves the same with ANSI mode on or off: text that is not
a number gives NULL instead of an error, and 'NaN' or '1,234.56' never slip
through a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, optional fraction and exponent, with
# surrounding white space allowed. Group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
BOOLEAN_PATTERN = r"(?i)^\s*(true|false)\s*$"

# Money is summed as an exact decimal, then rounded half up to cents.
MONEY_TYPE = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Double value of a number written as text; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.regexp_extract(c, NUMBER_PATTERN, 1).cast("double"))


def parse_int(c: Column | str) -> Column:
    """Integer of a number written as text, truncated toward zero ('1.0' -> 1)."""
    return parse_number(c).try_cast("int")


def parse_code(c: Column | str) -> Column:
    """An identifier exported as a float, back to its digits ('400081.0' -> '400081')."""
    return parse_number(c).try_cast("long").cast("string")


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal, ready to be summed."""
    return _col(c).try_cast(MONEY_TYPE)


def round_money(total: Column) -> Column:
    """Round an exact decimal sum half up to cents, returned as a double."""
    return F.round(total, 2).cast("double")


def value_kind(c: Column | str) -> Column:
    """Classify text as null, integer, decimal, boolean or text."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(INTEGER_PATTERN), F.lit("integer"))
        .when(c.rlike(NUMBER_PATTERN), F.lit("decimal"))
        .when(c.rlike(BOOLEAN_PATTERN), F.lit("boolean"))
        .otherwise(F.lit("text"))
    )
