"""Helpers for monetary amounts, which are doubles in raw feeds, integer cents in calculations and decimals in results.

Cents are 64-bit integers, which Spark sorts and sums much faster than wide decimals. They hold
totals of up to 92 quadrillion dollars.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_number, lit

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def dollars_to_cents(value: Decimal | str) -> int:
    """Convert a dollar value to integer cents, raising ``ValueError`` on fractional cents."""
    cents = Decimal(str(value)) * 100
    if cents != cents.to_integral_value():
        raise ValueError(f"{value} is not a whole number of cents")
    return int(cents)


def parse_cents_sql(column: str) -> str:
    """Return SQL that converts raw dollars to cents, rounding half away from zero. Out-of-range amounts fail the job.

    Amounts that are already whole cents take an arithmetic fast path. The rest fall back to
    Spark's slower decimal cast, which converts through a string.
    """
    rounded_sql = f"try_cast({column} AS {AMOUNT_TYPE})"
    return f"""CASE
        WHEN abs({column}) < 1e10 AND rint({column} * 100) / 100 = {column} THEN bigint(rint({column} * 100))
        WHEN {rounded_sql} IS NOT NULL THEN bigint({rounded_sql} * 100)
        WHEN {column} IS NOT NULL THEN raise_error(concat('{column} is not an amount: ', {column}))
    END"""


def dollars(cents: str, name: str | None = None, as_type: str = TOTAL_TYPE) -> Column:
    """Convert a column or SQL expression from cents to decimal dollars, aliased as ``name`` (default: the column name)."""
    return expr(f"CAST(({cents}) * 0.01 AS {as_type}) AS {name or cents}")


def total(amount_sql: str, name: str) -> Column:
    """Return an aggregate that sums a SQL expression in dollars, defaulting to 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount_sql}), 0) AS {TOTAL_TYPE}) AS {name}")


def format_dollars(column: str) -> Column:
    """Format dollars for display, independent of locale: ``$1,234.50`` or ``$-0.75``."""
    return concat(lit("$"), format_number(column, 2))
