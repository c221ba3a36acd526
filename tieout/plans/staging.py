"""Cast the raw feeds to their target types. Staging never drops, merges or cleans rows.

The seven cycle feeds are staged as *records* with a common schema, so downstream steps can process
all of them in a single pass:

``feed``, ``check_name`` (the check the record belongs to), ``is_summary``, ``record_id``, ``account_id``,
``batch_id``, ``record_date``, ``category``, ``cents`` and ``generated_at``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.functions.dates import parse_date_sql, parse_timestamp_sql
from tieout.functions.money import AMOUNT_TYPE, parse_cents_sql, dollars
from tieout.model import (
    ACCOUNTS,
    ADJUSTMENT_AMTS,
    ADJUSTMENTS,
    CHECK_NAME_BY_FEED,
    CUST_CHARGES,
    CYCLE_FEEDS,
    EXPORT_RC,
    PAYMENTS,
    REMITS,
    EXTRACT_TIME_COLUMN,
    SUMMARY_FEEDS,
    UNIT_KEYS,
    UTILITY_CHARGES,
    Feed,
)
from tieout.operators.frames import union_by_name
from tieout.runtime.commands import command
from tieout.sources.feeds import RawFeeds, read_feed, read_feeds

RECORD_COLUMNS = (
    "feed",
    "check_name",
    "is_summary",
    "record_id",
    *UNIT_KEYS,
    "record_date",
    "category",
    "cents",
    EXTRACT_TIME_COLUMN,
)


def stage_accounts(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn(ACCOUNTS.date, F.expr(parse_date_sql(ACCOUNTS.date)))


def stage_records(feeds: RawFeeds) -> DataFrame:
    """Union the batch or streaming cycle feeds into the record schema. Filtering on ``feed`` prunes the others."""

    def stage_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        expressions = (
            f"'{feed.name}'",
            f"'{CHECK_NAME_BY_FEED[feed]}'",
            feed in SUMMARY_FEEDS,
            feed.id,
            *UNIT_KEYS,
            parse_date_sql(feed.date) if feed.date else "date(NULL)",
            feed.category or "string(NULL)",
            parse_cents_sql(feed.money),
            parse_timestamp_sql(EXTRACT_TIME_COLUMN),
        )
        return raw_df.selectExpr(
            *[
                f"{expr} AS {name}"
                for name, expr in zip(RECORD_COLUMNS, expressions, strict=True)
            ]
        )

    return union_by_name(
        stage_feed(feed, raw_df)
        for feed, raw_df in feeds.items()
        if feed in CYCLE_FEEDS
    )


def stage_all_feeds(feeds: RawFeeds) -> tuple[DataFrame, DataFrame]:
    """Stage all eight feeds and return ``(records, accounts)``."""
    return stage_records(feeds), stage_accounts(feeds[ACCOUNTS])


def read_records(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = CYCLE_FEEDS
) -> DataFrame:
    return stage_records(read_feeds(spark, source, feeds))


def read_accounts(spark: SparkSession, source: str) -> DataFrame:
    return stage_accounts(read_feed(spark, source, ACCOUNTS))


def select_staged_feed(records: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's records using its source column names, excluding the extract time."""
    column_mapping = {"record_date": feed.date, "category": feed.category}
    return records.filter(f"feed = '{feed.name}'").select(
        F.expr(f"record_id AS {feed.id}"),
        *UNIT_KEYS,
        *[
            F.expr(f"{column} AS {feed_column}")
            for column, feed_column in column_mapping.items()
            if feed_column
        ],
        dollars("cents", feed.money, AMOUNT_TYPE),
    )


def staging_name(feed: Feed) -> str:
    return f"stg_{feed.name}"


def build_staging_relations(
    records: DataFrame, accounts: DataFrame
) -> dict[str, DataFrame]:
    """Return the eight staged feeds, keyed by the relation names used in rules and views."""
    staged_feeds = {
        ACCOUNTS: accounts,
        **{feed: select_staged_feed(records, feed) for feed in CYCLE_FEEDS},
    }
    return {staging_name(feed): df for feed, df in staged_feeds.items()}


def extract_to_feed(
    extract: DataFrame, amount_columns: dict[str, str], generated_at: datetime
) -> DataFrame:
    """Convert an extract with amounts in integer cents to a feed.

    ``amount_columns`` maps each cents column to its dollar column name. The extract time is passed in
    rather than read from the system clock so that reruns are deterministic.
    """
    if generated_at.tzinfo is None:
        raise ValueError("the extract time needs a time zone")
    dollar_columns = {
        name: dollars(cents_column, name, AMOUNT_TYPE)
        for cents_column, name in amount_columns.items()
    }
    return extract.withColumns(
        {**dollar_columns, EXTRACT_TIME_COLUMN: lit(generated_at)}
    )


@command
def stage_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Return all rows of the seven cycle feeds with parsed dates and exact decimal amounts."""
    return read_records(spark, source).select(
        "feed",
        "record_id",
        *UNIT_KEYS,
        "record_date",
        "category",
        dollars("cents", "amount", AMOUNT_TYPE),
    )


def _read_staged_feed(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    return select_staged_feed(read_records(spark, source, [feed]), feed)


@command
def stg_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Stage the accounts."""
    return read_accounts(spark, source)


@command
def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Stage the payment lines."""
    return _read_staged_feed(spark, source, PAYMENTS)


@command
def stg_remits(spark: SparkSession, source: str) -> DataFrame:
    """Stage the remits, which report each unit's payment total."""
    return _read_staged_feed(spark, source, REMITS)


@command
def stg_utility_charges(spark: SparkSession, source: str) -> DataFrame:
    """Stage the charge lines."""
    return _read_staged_feed(spark, source, UTILITY_CHARGES)


@command
def stg_cust_charges(spark: SparkSession, source: str) -> DataFrame:
    """Stage the reported charge totals."""
    return _read_staged_feed(spark, source, CUST_CHARGES)


@command
def stg_adjustment_amts(spark: SparkSession, source: str) -> DataFrame:
    """Stage the signed adjustment lines."""
    return _read_staged_feed(spark, source, ADJUSTMENT_AMTS)


@command
def stg_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Stage the reported adjustment totals."""
    return _read_staged_feed(spark, source, ADJUSTMENTS)


@command
def stg_export_rc(spark: SparkSession, source: str) -> DataFrame:
    """Stage the reported R-C differences."""
    return _read_staged_feed(spark, source, EXPORT_RC)
