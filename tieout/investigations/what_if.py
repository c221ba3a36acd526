"""What-if analysis of less strict repair strategies for failed checks. These simulations never change a verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import AMOUNT_TYPE, dollars, dollars_to_cents
from tieout.model import LEDGER_FEEDS, TOLERANCE
from tieout.operators.frames import union_by_name
from tieout.operators.greedy import greedy_fill
from tieout.operators.groups import GroupStrategy
from tieout.operators.subsets import find_exact_subsets
from tieout.plans.ledgers import (
    CHECK_KEYS,
    records_to_entries,
    apply_per_repaired_unit,
    aggregate_ledger_totals,
)
from tieout.plans.staging import read_records
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize


def get_failed_check_entries(records_df: DataFrame) -> DataFrame:
    """Materialize and return the repaired entries of each failed check, with the check's signed remaining ``gap``."""
    tolerance_cents = dollars_to_cents(TOLERANCE)

    def filter_failed_after_repair(
        candidates_df: DataFrame, strategy: GroupStrategy
    ) -> DataFrame:
        with_totals_df = strategy.totals(
            candidates_df,
            CHECK_KEYS,
            standing="sum(IF(is_summary, NULL, adjusted_amount))",
        )
        return with_totals_df.selectExpr(
            "*", "coalesce(standing, 0) - target_amount AS gap"
        ).filter(f"abs(gap) > {tolerance_cents}")

    failed_before_repair_sql = (
        f"abs(coalesce(raw_detail_sum, 0) - target_amount) > {tolerance_cents}"
    )
    return materialize(
        apply_per_repaired_unit(
            records_to_entries(records_df),
            filter_failed_after_repair,
            only=failed_before_repair_sql,
        )
    )


@command
def repair_skip_and_continue(spark: SparkSession, source: str) -> DataFrame:
    """Report which failed checks would pass if an oversized duplicate were skipped instead of blocking later ones.

    The simulation zeroes the same rows as the standard repair up to the first oversized duplicate, so it
    only needs to process the remaining candidates, using the residual as its budget.
    """
    entries_df = get_failed_check_entries(read_records(spark, source, LEDGER_FEEDS))
    remaining_candidates_df = entries_df.filter(
        "running_total IS NOT NULL AND NOT is_zeroed"
    ).selectExpr(
        *CHECK_KEYS,
        "struct(occurrence, record_id) AS place",
        "abs(amount) AS size",
        "abs(gap) AS budget",
    )
    trials_df = aggregate_ledger_totals(entries_df).join(
        greedy_fill(remaining_candidates_df, CHECK_KEYS), list(CHECK_KEYS), "left"
    )
    trial_residual_sql = "residual_after_dedupe - coalesce(taken_size, 0)"
    return trials_df.select(
        *CHECK_KEYS,
        "zeroed_rows",
        dollars("residual_after_dedupe"),
        expr("zeroed_rows + coalesce(taken_items, 0) AS trial_zeroed_rows"),
        dollars(trial_residual_sql, "trial_residual"),
        expr(f"{trial_residual_sql} <= {dollars_to_cents(TOLERANCE)} AS trial_passed"),
    )


@command
def repair_subset_search(spark: SparkSession, source: str) -> DataFrame:
    """Run a subset-sum search for lines whose removal would reconcile each failed check exactly.

    Any line that is non-zero after the repair is a candidate, duplicate or not. The result has one row per
    proposed line, and one row with ``set_size`` 0 for each check with no matching subset. Subsets of one or two
    lines are preferred. Large subsets may be coincidental: among a few dozen lines, some sum to almost any gap.
    """
    entries_df = get_failed_check_entries(read_records(spark, source, LEDGER_FEEDS))
    candidates_df = entries_df.filter(
        "NOT is_summary AND adjusted_amount <> 0"
    ).selectExpr(
        *CHECK_KEYS,
        "amount AS value",
        "struct(record_id, occurrence) AS item",
        "gap AS goal",
    )
    proposed_df = find_exact_subsets(candidates_df, CHECK_KEYS)
    failed_checks_df = entries_df.filter("is_summary").selectExpr(
        *CHECK_KEYS, "gap AS goal"
    )
    unmatched_df = failed_checks_df.subtract(
        proposed_df.select(failed_checks_df.columns).distinct()
    )
    return union_by_name([proposed_df, unmatched_df]).select(
        *CHECK_KEYS,
        dollars("goal", "gap"),
        expr("coalesce(set_size, 0) AS set_size"),
        "item.record_id",
        dollars("value", "amount", AMOUNT_TYPE),
        expr("item.occurrence > 1 AS is_duplicate"),
    )
