"""Diagnostics for rule violations and for data issues that silently distort reconciliation results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tieout.functions.ids import recon_id
from tieout.functions.money import AMOUNT_TYPE, dollars
from tieout.model import (
    ACCEPTED_CATEGORIES,
    ACCOUNTS,
    ADJUSTMENTS,
    CUST_CHARGES,
    CYCLE_COLUMN,
    CYCLE_FEEDS,
    EXPORT_RC,
    LEDGERS,
    REMITS,
    SUMMARY_FEEDS,
    UNIT_KEYS,
)
from tieout.operators.frames import union_by_name
from tieout.operators.groups import GroupStrategy, apply_per_group
from tieout.operators.rules import (
    find_null_values,
    find_orphan_rows,
    find_duplicate_keys,
    find_unaccepted_values,
)
from tieout.plans.marts import RECONCILIATION_TABLE
from tieout.plans.staging import read_accounts, read_records
from tieout.plans.verdicts import filter_complete_units, aggregate_reported_totals
from tieout.runtime.commands import command
from tieout.sources.feeds import select_record_ids, read_feeds

_PRESENCE_FLAGS = {
    REMITS: "has_remit",
    CUST_CHARGES: "has_cust_charge",
    ADJUSTMENTS: "has_adjustments",
    EXPORT_RC: "has_export",
}


@command
def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate record IDs within each feed."""
    return find_duplicate_keys(
        select_record_ids(read_feeds(spark, source)), ["feed", "record_id"]
    )


@command
def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List feed rows with a null ID, account or amount, with one output row per null column."""
    return union_by_name(
        find_null_values(raw_df, [feed.id, ACCOUNTS.id, feed.money]).selectExpr(
            f"'{feed.name}' AS feed",
            "column_name",
            f"{feed.id} AS record_id",
            CYCLE_COLUMN,
        )
        for feed, raw_df in read_feeds(spark, source, CYCLE_FEEDS).items()
    )


@command
def check_relationship(spark: SparkSession, source: str) -> DataFrame:
    """List rows in the four fact tables whose account is missing from the account dimension.

    The repair never adds or removes fact rows, so orphans can be found without running it.
    """
    orphan_records = find_orphan_rows(
        read_records(spark, source), read_accounts(spark, source), [ACCOUNTS.id]
    )
    orphan_lines = [
        orphan_records.filter(f"feed = '{ledger.detail.name}'").selectExpr(
            f"'{ledger.fact}' AS relation", "record_id", *UNIT_KEYS
        )
        for ledger in LEDGERS
    ]
    orphan_units = filter_complete_units(aggregate_reported_totals(orphan_records))
    return union_by_name(
        [
            *orphan_lines,
            orphan_units.select(
                lit(RECONCILIATION_TABLE).alias("relation"),
                recon_id().alias("record_id"),
                *UNIT_KEYS,
            ),
        ]
    )


@command
def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """List services, payment methods, charge types and reasons that are not accepted values, with counts."""
    return union_by_name(
        find_unaccepted_values(
            raw_df, feed.category, ACCEPTED_CATEGORIES[feed]
        ).selectExpr(f"'{feed.name}' AS feed", f"'{feed.category}' AS column_name", "*")
        for feed, raw_df in read_feeds(spark, source, list(ACCEPTED_CATEGORIES)).items()
    )


@command
def summary_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find units with multiple rows in a summary feed (resent or restated) and show which amount is used."""
    keys = ("feed", *UNIT_KEYS)

    def find_conflicts(summaries: DataFrame, _: GroupStrategy) -> DataFrame:
        versions = summaries.groupBy(*keys, "record_id", "cents").count()
        units = versions.groupBy(*keys).agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS distinct_ids"),
            expr("max(record_id) AS counted_id"),
            dollars("max_by(cents, record_id)", "counted_amount", AMOUNT_TYPE),
            dollars("min(cents)", "lowest_amount", AMOUNT_TYPE),
            dollars("max(cents)", "highest_amount", AMOUNT_TYPE),
        )
        return units.filter("row_count > 1")

    return apply_per_group(
        read_records(spark, source, SUMMARY_FEEDS).filter("account_id IS NOT NULL"),
        keys,
        find_conflicts,
    )


@command
def units_without_verdict(spark: SparkSession, source: str) -> DataFrame:
    """Find units silently excluded from reconciliation because they are missing from a summary feed."""
    records = read_records(spark, source).filter("account_id IS NOT NULL")
    units = records.groupBy(*UNIT_KEYS).agg(
        *[
            expr(f"bool_or(feed = '{feed.name}') AS {flag}")
            for feed, flag in _PRESENCE_FLAGS.items()
        ],
        expr("count_if(NOT is_summary) AS detail_rows"),
    )
    return units.filter(f"NOT ({' AND '.join(_PRESENCE_FLAGS.values())})")
