"""Streaming monitors that provide early checks and alerts on incoming records.

All aggregates are counts, sums, minimums or maximums, so results are independent of arrival order.
Per-unit and per-amount aggregates grow with data volume, so they are stored in tables partitioned by cycle
and each micro-batch reads only the affected partitions. Only the weekly totals, which grow with time,
are kept in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import AMOUNT_TYPE, dollars
from tieout.model import (
    CHECK_NAMES,
    DETAIL_FEEDS,
    PAYMENTS,
    EXTRACT_TIME_COLUMN,
    SUMMARY_FEEDS,
    UNIT_KEYS,
)
from tieout.plans.staging import stage_records
from tieout.plans.verdicts import aggregate_reported_totals
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.feeds import stream_feeds
from tieout.sources.warehouse import Draft, Warehouse, collect_cycles
from tieout.streaming.runner import run_stream

LANDED_SUMMARIES_TABLE = "landed_summary_records"
RC_CHECKS_TABLE = "rc_checks"
AMOUNT_COUNTS_TABLE = "amount_tallies"
DUPLICATE_ALERTS_TABLE = "duplicate_alerts"
WEEKLY_PAYMENTS_TABLE = "weekly_payments"


def compute_rc_readiness(records_df: DataFrame) -> DataFrame:
    """Return each unit's summary count, plus its ready time and R-C result once all four have arrived."""
    readiness_exprs = [
        f"IF(summaries_seen = {len(CHECK_NAMES)}, {name}, NULL) AS {name}"
        for name in ("ready_at", "computed_rc_difference", "rc_check_passed")
    ]
    return aggregate_reported_totals(records_df).selectExpr(
        *UNIT_KEYS, "summaries_seen", *readiness_exprs
    )


def _merge_amount_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("check_name", *UNIT_KEYS, "cents").agg(
        expr("sum(occurrences) AS occurrences"),
        expr("min(first_record_id) AS first_record_id"),
        expr("max(last_seen_at) AS last_seen_at"),
    )


def amount_tallies(records_df: DataFrame) -> DataFrame:
    """Count each non-zero amount per unit and ledger, with its lowest record id and latest extract time."""
    details_df = records_df.filter(
        "NOT is_summary AND account_id IS NOT NULL AND cents <> 0"
    )
    occurrences_df = details_df.selectExpr(
        "*",
        "1 AS occurrences",
        "record_id AS first_record_id",
        f"{EXTRACT_TIME_COLUMN} AS last_seen_at",
    )
    return _merge_amount_counts(occurrences_df)


def find_repeated_amounts(counts_df: DataFrame) -> DataFrame:
    """Return the amounts that occur more than once, including legitimate repeats."""
    return counts_df.filter("occurrences > 1").select(
        expr("check_name AS ledger"),
        *UNIT_KEYS,
        dollars("cents", "amount", AMOUNT_TYPE),
        "occurrences",
        "first_record_id",
        "last_seen_at",
    )


def aggregate_weekly_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate pre-repair payment counts and amounts by week (starting Monday) and payment method."""
    grouped_payments = payments_df.filter("record_date IS NOT NULL").groupBy(
        expr("trunc(record_date, 'week') AS week_start"),
        expr("coalesce(category, '(none)') AS payment_method"),
    )
    return grouped_payments.agg(
        expr("count(*) AS payment_rows"),
        dollars("coalesce(sum(cents), 0)", "total_amount"),
    )


def _update_rc_checks(draft: Draft, batch: DataFrame) -> None:
    changes = draft.changes(
        draft.append(LANDED_SUMMARIES_TABLE, batch, by_cycle=True),
        UNIT_KEYS,
        [RC_CHECKS_TABLE],
    )
    draft.upsert(
        RC_CHECKS_TABLE,
        compute_rc_readiness(
            changes.select_from(draft.read(LANDED_SUMMARIES_TABLE, changes.cycles))
        ),
        changes,
    )


def _update_alerts(draft: Draft, batch: DataFrame) -> None:
    counts_df = materialize(amount_tallies(batch), session=draft.warehouse.spark)
    cycles = collect_cycles(counts_df)
    if AMOUNT_COUNTS_TABLE in draft:
        counts_df = _merge_amount_counts(
            counts_df.unionByName(draft.read(AMOUNT_COUNTS_TABLE, cycles))
        )
    stored_counts_df = draft.replace(AMOUNT_COUNTS_TABLE, counts_df, by_cycle=True)
    draft.replace(
        DUPLICATE_ALERTS_TABLE, find_repeated_amounts(stored_counts_df), by_cycle=True
    )
    for table in (AMOUNT_COUNTS_TABLE, DUPLICATE_ALERTS_TABLE):
        draft.keep_other_cycles(table, cycles)


def _upsert_weekly_totals(draft: Draft, batch: DataFrame) -> None:
    updated_df = materialize(batch, session=draft.warehouse.spark)
    if WEEKLY_PAYMENTS_TABLE in draft:
        unchanged_df = draft.read(WEEKLY_PAYMENTS_TABLE).join(
            updated_df, ["week_start", "payment_method"], "anti"
        )
        updated_df = updated_df.unionByName(unchanged_df)
    draft.replace(WEEKLY_PAYMENTS_TABLE, updated_df)


@command
def stream_rc_check(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each unit's summaries and run its R-C check as soon as all four have arrived."""
    warehouse = Warehouse(spark, dest)
    summaries_df = stage_records(stream_feeds(spark, source, SUMMARY_FEEDS, max_files))
    run_stream(summaries_df, warehouse, RC_CHECKS_TABLE, _update_rc_checks, every)
    return warehouse.read(RC_CHECKS_TABLE)


@command
def stream_duplicate_alerts(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag repeated amounts as detail lines arrive, without waiting for the summaries."""
    warehouse = Warehouse(spark, dest)
    details_df = stage_records(stream_feeds(spark, source, DETAIL_FEEDS, max_files))
    run_stream(details_df, warehouse, DUPLICATE_ALERTS_TABLE, _update_alerts, every)
    return warehouse.read(DUPLICATE_ALERTS_TABLE)


@command
def stream_weekly_payments(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly payment totals per method, updating them for late-arriving records."""
    warehouse = Warehouse(spark, dest)
    weekly_totals_df = aggregate_weekly_totals(
        stage_records(stream_feeds(spark, source, [PAYMENTS], max_files))
    )
    run_stream(
        weekly_totals_df, warehouse, WEEKLY_PAYMENTS_TABLE, _upsert_weekly_totals, every
    )
    return warehouse.read(WEEKLY_PAYMENTS_TABLE)
