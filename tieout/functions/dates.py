"""Strict parsers for feed dates and extract timestamps, independent of the session's ANSI mode and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A cast alone would also accept short fields, padding and trailing text.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def _parsed_or_raise_sql(column: str, parsed_sql: str, type_description: str) -> str:
    raise_error_sql = (
        f"raise_error(concat('{column} is not {type_description}: ', {column}))"
    )
    return f"coalesce({parsed_sql}, IF({column} IS NULL, NULL, {raise_error_sql}))"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date. Malformed values fail the job instead of becoming null."""
    return _parsed_or_raise_sql(
        column,
        rf"IF({column} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({column} AS date), NULL)",
        "a date",
    )


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a ``yyyy-MM-ddTHH:mm:ss+00:00`` string as a timestamp. Malformed values fail the job.

    The UTC offset is validated rather than parsed, which is several times faster.
    """
    since_epoch_sql = (
        f"try_cast(left({column}, 19) AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'"
    )
    is_utc_sql = rf"{column} RLIKE r'\A{_DATE_PATTERN}T\d\d:\d\d:\d\d\+00:00\z'"
    return _parsed_or_raise_sql(
        column,
        f"IF({is_utc_sql}, timestamp_seconds(bigint({since_epoch_sql})), NULL)",
        "a time in UTC",
    )


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its calendar date in UTC."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")
