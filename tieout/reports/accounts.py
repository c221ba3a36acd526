"""Account history reports. Each account has one result per cycle, so per-account windows stay small."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from tieout.functions.money import TOTAL_TYPE
from tieout.model import SUMMARY_FEEDS, TOLERANCE, UNIT_KEYS
from tieout.plans.marts import RECONCILIATION_TABLE, load_mart
from tieout.plans.staging import read_records
from tieout.plans.verdicts import filter_complete_units, aggregate_reported_totals
from tieout.reports.workbench import outcome
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import get_current_release

ACCOUNT_WINDOW = "PARTITION BY account_id ORDER BY batch_id"
CUMULATIVE_WINDOW = f"{ACCOUNT_WINDOW} ROWS UNBOUNDED PRECEDING"

# Bucket labels, keyed by inclusive upper bound in days.
AGING_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}


def _load_rc_differences(spark: SparkSession, source: str) -> DataFrame:
    """Load R-C differences from the reconciliation table if published, otherwise from the summary feeds alone."""
    release = get_current_release(spark, source)
    if RECONCILIATION_TABLE in release:
        units_df = release.read(RECONCILIATION_TABLE)
    else:
        units_df = filter_complete_units(
            aggregate_reported_totals(read_records(spark, source, SUMMARY_FEEDS))
        )
    return units_df.select(
        *UNIT_KEYS, "remit_date", "computed_rc_difference", "reported_rc_difference"
    )


@command
def account_running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's running totals of computed and reported R-C differences across cycles."""
    balance_exprs = [
        f"CAST(coalesce(sum({side}_rc_difference) OVER ({CUMULATIVE_WINDOW}), 0) AS {TOTAL_TYPE}) AS {side}_balance"
        for side in ("computed", "reported")
    ]
    balances_df = _load_rc_differences(spark, source).selectExpr(
        *UNIT_KEYS, "computed_rc_difference", *balance_exprs
    )
    return balances_df.selectExpr(
        "*",
        f"CAST(computed_balance - reported_balance AS {TOTAL_TYPE}) AS undisclosed_balance",
    )


@command
def open_difference_aging(spark: SparkSession, source: str) -> DataFrame:
    """Bucket open shortfalls by age after applying each account's overpayments in FIFO order.

    Ages are relative to the latest remit date in the data, not the current date.
    """
    units_df = materialize(
        _load_rc_differences(spark, source).selectExpr(
            *UNIT_KEYS, "remit_date", "computed_rc_difference AS rc"
        )
    )
    cumulative_shortfall = f"sum(greatest(rc, 0)) OVER ({CUMULATIVE_WINDOW})"
    total_credits = "sum(least(rc, 0)) OVER (PARTITION BY account_id)"
    netted_df = units_df.filter(f"abs(rc) > {TOLERANCE}").select(
        *UNIT_KEYS,
        expr("rc AS shortfall"),
        expr(
            f"CAST(least(rc, {cumulative_shortfall} + {total_credits}) AS {TOTAL_TYPE}) AS open_amount"
        ),
        datediff(units_df.agg(F.max("remit_date")).scalar(), "remit_date")
        .cast("bigint")
        .alias("age_days"),
    )
    bucket_cases = " ".join(
        f"WHEN age_days <= {max_days} THEN '{label}'"
        for max_days, label in AGING_BUCKETS.items()
    )
    return netted_df.filter("open_amount > 0").selectExpr(
        "*",
        f"CASE WHEN age_days IS NULL THEN 'undated' {bucket_cases} ELSE 'over {max(AGING_BUCKETS)}' END AS age_band",
    )


@command
def red_streaks(spark: SparkSession, source: str, min_cycles: int = 2) -> DataFrame:
    """Find streaks of consecutive RED cycles per account. Only a GREEN status ends a streak."""
    recon_df = load_mart(spark, source, RECONCILIATION_TABLE).selectExpr(
        *UNIT_KEYS,
        "status",
        "needs_manual_review",
        f"count_if(status = 'GREEN') OVER ({CUMULATIVE_WINDOW}) AS greens_before",
        f"lead(batch_id) OVER ({ACCOUNT_WINDOW}) IS NULL AS is_last",
    )
    streaks_df = (
        recon_df.filter("status = 'RED'")
        .groupBy("account_id", "greens_before")
        .agg(
            expr("min(batch_id) AS first_batch_id"),
            expr("max(batch_id) AS last_batch_id"),
            expr("count(*) AS red_cycles"),
            expr("count_if(needs_manual_review) AS review_cycles"),
            expr("bool_or(is_last) AS is_ongoing"),
        )
    )
    return streaks_df.filter(f"red_cycles >= {min_cycles:d}").drop("greens_before")


@command
def outcome_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of each outcome transition between an account's consecutive cycles."""
    transitions_df = (
        load_mart(spark, source, RECONCILIATION_TABLE)
        .select(*UNIT_KEYS, outcome())
        .selectExpr(
            "outcome AS from_outcome",
            f"lead(outcome) OVER ({ACCOUNT_WINDOW}) AS to_outcome",
        )
    )
    counts_df = (
        transitions_df.dropna()
        .groupBy("from_outcome", "to_outcome")
        .agg(expr("count(*) AS transitions"))
    )
    return counts_df.selectExpr(
        "*", "transitions / sum(transitions) OVER (PARTITION BY from_outcome) AS share"
    )
