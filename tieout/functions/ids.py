"""Column expressions for IDs made of a prefix and a number. IDs sort lexicographically, not numerically."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index


def extract_id_prefix(column: str) -> Column:
    """Extract the prefix of an ID, e.g. ``PMT`` from ``PMT-000042``."""
    return substring_index(column, "-", 1)


def extract_id_number(column: str) -> Column:
    """Extract the numeric suffix of an ID, e.g. 42 from ``PMT-000042``. Return null for other formats."""
    return expr(
        f"IF(instr({column}, '-') > 0, try_cast(substring_index({column}, '-', -1) AS bigint), NULL)"
    )


def extract_cycle_number(column: str = "batch_id") -> Column:
    """Extract the cycle number from a batch ID, e.g. 7 from ``B0007``."""
    return expr(f"bigint(substring({column}, 2))")


def recon_id() -> Column:
    """Build a reconciliation unit's ID in the form ``<account_id>|<batch_id>``."""
    return expr("concat(account_id, '|', batch_id) AS recon_id")
