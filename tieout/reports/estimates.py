"""Approximate reports with documented error bounds, for metrics that need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, shiftrightunsigned, xxhash64

from tieout.functions.money import AMOUNT_TYPE, dollars
from tieout.model import (
    CHECK_NAMES,
    CYCLE_COLUMN,
    DETAIL_FEEDS,
    LEDGER_FEEDS,
    PAYMENTS,
    UNIT_KEYS,
)
from tieout.plans.ledgers import compute_ledger_gaps
from tieout.plans.staging import read_records
from tieout.plans.verdicts import reconcile
from tieout.runtime.commands import command
from tieout.sources.feeds import read_feed
from tieout.sources.warehouse import publish_table

# A theta sketch of 2^15 entries has a standard error of 0.55%.
THETA_BITS = 15
# Tracking 10,000 amounts bounds every count's error by 0.03% of the ledger's rows.
MAX_TRACKED_AMOUNTS = 10_000
# Rank error is at most 0.1% of the group size.
QUANTILE_ACCURACY = 1_000
# Merge sketches in two stages so that no single task receives a sketch from every input split.
MERGE_BUCKETS = 64


@command
def approx_residual_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the absolute residuals of failed checks, per cycle and check."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    probabilities = ", ".join(map(str, quantiles.values()))
    quantiles_expr = (
        f"percentile_approx(abs(gap), array({probabilities}), {QUANTILE_ACCURACY})"
    )
    failed_df = compute_ledger_gaps(read_records(spark, source, LEDGER_FEEDS)).filter(
        "NOT check_passed"
    )
    return failed_df.groupBy(CYCLE_COLUMN, "check_name").agg(
        expr("count(*) AS failed_units"),
        *[
            dollars(f"{quantiles_expr}[{index}]", name)
            for index, name in enumerate(quantiles)
        ],
        dollars("max(abs(gap))", "max_residual"),
    )


def payer_sketches(payments_df: DataFrame) -> DataFrame:
    """Aggregate each cycle into a ``payment_rows`` count and a mergeable ``sketch`` of paying accounts.

    A merged theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """
    partial_df = payments_df.groupBy(
        CYCLE_COLUMN, expr(f"spark_partition_id() % {MERGE_BUCKETS} AS lane")
    ).agg(
        expr("count(*) AS payment_rows"),
        expr(f"theta_sketch_agg(account_id, {THETA_BITS}) AS sketch"),
    )
    return partial_df.groupBy(CYCLE_COLUMN).agg(
        expr("sum(payment_rows) AS payment_rows"),
        expr(f"theta_union_agg(sketch, {THETA_BITS}) AS sketch"),
    )


@command
def approx_paying_accounts(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Estimate distinct paying accounts per cycle, over the last three cycles and to date, from persisted sketches."""
    sketches_df = publish_table(
        payer_sketches(read_feed(spark, source, PAYMENTS)), dest, "payer_sketches"
    )
    lookbacks = {
        "accounts_in_cycle": "0",
        "accounts_last_three": "2",
        "accounts_to_date": "UNBOUNDED",
    }
    estimate_exprs = [
        f"bigint(theta_sketch_estimate(theta_union_agg(sketch, {THETA_BITS})"
        f" OVER (ORDER BY {CYCLE_COLUMN} ROWS {lookback} PRECEDING))) AS {name}"
        for name, lookback in lookbacks.items()
    ]
    return sketches_df.selectExpr(CYCLE_COLUMN, "payment_rows", *estimate_exprs)


@command
def approx_frequent_amounts(
    spark: SparkSession, source: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the amounts so common in a ledger that honest repeats could be mistaken for duplicates."""
    if min_share < 10 / MAX_TRACKED_AMOUNTS:
        raise ValueError(
            f"shares below {10 / MAX_TRACKED_AMOUNTS} are within the error of the sketch"
        )
    lines_df = read_records(spark, source, DETAIL_FEEDS).filter("cents IS NOT NULL")
    partial_df = lines_df.groupBy(
        "check_name", expr(f"spark_partition_id() % {MERGE_BUCKETS} AS lane")
    ).agg(
        expr("count(*) AS ledger_rows"),
        expr(f"approx_top_k_accumulate(cents, {MAX_TRACKED_AMOUNTS}) AS sketch"),
    )
    sketches_df = partial_df.groupBy(expr("check_name AS ledger")).agg(
        expr("sum(ledger_rows) AS ledger_rows"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_AMOUNTS}) AS sketch"),
    )
    counts_df = sketches_df.selectExpr(
        "ledger",
        "ledger_rows",
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_AMOUNTS}))",
    )
    return counts_df.filter(col("count") >= col("ledger_rows") * min_share).select(
        "ledger",
        dollars("item", "amount", AMOUNT_TYPE),
        expr("count AS estimated_rows"),
        "ledger_rows",
    )


@command
def approx_match_rate(
    spark: SparkSession, source: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate pass rates by reconciling a random sample of units.

    Sampling hashes the unit keys before the shuffle, so a sampled unit keeps all its rows in every feed.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*UNIT_KEYS, lit(seed)), 11) / float(
        1 << 53
    )
    recon_df = reconcile(read_records(spark, source).filter(normalized_hash < fraction))
    result_cols = {
        **{check: f"{check}_check_passed" for check in CHECK_NAMES},
        "all": "all_checks_passed",
    }
    rate_structs = ", ".join(
        f"struct('{name}' AS check_name, count(*) AS sampled_units, avg(int({result_col} IS TRUE)) AS pass_rate)"
        for name, result_col in result_cols.items()
    )
    return recon_df.selectExpr(f"array({rate_structs}) AS rates").select(
        inline("rates")
    )
