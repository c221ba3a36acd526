"""Build an SCD Type 2 history of each unit's verdict as late and restated rows arrive.

A unit is reconciled as of each extract that contains one of its rows. Its sums and targets at those times
are running aggregates. Only the repair needs to be replayed, and only for out-of-balance checks and the
lines that could affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout.model import (
    CHECK_NAMES,
    CYCLE_COLUMN,
    RC_CHECK,
    EXTRACT_TIME_COLUMN,
    UNIT_KEYS,
)
from tieout.operators.frames import union_by_name
from tieout.operators.groups import GroupStrategy, apply_per_group
from tieout.operators.repair import zero_duplicates
from tieout.operators.skew import join_lookup
from tieout.plans.ledgers import CHECK_KEYS
from tieout.plans.staging import read_records
from tieout.plans.verdicts import (
    build_reconciliation_entries,
    reconcile_repaired_entries,
)
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import publish_table

TRACKED_COLUMNS = ("status", "needs_manual_review", "total_zeroed_rows")

_UNIT_HISTORY_WINDOW = "OVER (PARTITION BY account_id, batch_id ORDER BY as_of)"


def build_check_snapshots(entries_df: DataFrame) -> DataFrame:
    """Return each check's target and raw sum ``as_of`` every extract of its unit, once all summaries have arrived."""
    per_extract_aggs, cumulative_exprs = [], []
    for check in CHECK_NAMES:
        check_filter = f"check_name = '{check}'"
        per_extract_aggs.append(
            f"sum(IF({check_filter} AND NOT is_summary, amount, NULL)) AS {check}_sum"
        )
        per_extract_aggs.append(
            f"max(IF({check_filter} AND is_summary, struct(record_id, amount), NULL)) AS {check}_stated"
        )
        cumulative_exprs.append(
            f"""struct('{check}' AS check_name, max({check}_stated) {_UNIT_HISTORY_WINDOW} AS stated,
            sum({check}_sum) {_UNIT_HISTORY_WINDOW} AS raw_detail_sum)"""
        )
    extracts_df = entries_df.groupBy(
        *UNIT_KEYS, col(EXTRACT_TIME_COLUMN).alias("as_of")
    ).agg(*map(expr, per_extract_aggs))
    snapshots_df = extracts_df.selectExpr(
        *UNIT_KEYS, "as_of", f"array({', '.join(cumulative_exprs)}) AS checks"
    )
    checks_df = snapshots_df.filter(
        "forall(checks, it -> it.stated IS NOT NULL)"
    ).selectExpr(*UNIT_KEYS, "as_of", "inline(checks)")
    return checks_df.selectExpr(
        *CHECK_KEYS, "as_of", "stated.amount AS target_amount", "raw_detail_sum"
    )


def build_line_snapshots(
    entries_df: DataFrame, check_snapshots_df: DataFrame
) -> DataFrame:
    """Return a row per line and ``as_of`` time at which it could be zeroed, block the repair or make another line a duplicate.

    Only the first few occurrences of an amount are relevant: the duplicates that fit within the excess, plus one more.
    """
    excesses_df = check_snapshots_df.selectExpr(
        "*", "raw_detail_sum - coalesce(target_amount, 0) AS excess_amount"
    )
    unbalanced_by_check = excesses_df.filter(
        f"excess_amount <> 0 AND check_name <> '{RC_CHECK}'"
    ).groupBy(*CHECK_KEYS)
    unbalanced_checks_df = materialize(
        unbalanced_by_check.agg(
            expr("collect_list(struct(as_of, excess_amount)) AS moments")
        )
    )
    lines_df = join_lookup(
        entries_df.filter("NOT is_summary AND amount <> 0"),
        unbalanced_checks_df.select(*CHECK_KEYS),
        CHECK_KEYS,
        "semi",
    )

    def find_duplicate_amounts(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        duplicate_keys = [*CHECK_KEYS, "amount"]
        id_ranked_df = strategy.running(df, duplicate_keys, ["record_id"], "by_id")
        time_ranked_df = strategy.running(
            id_ranked_df, duplicate_keys, [EXTRACT_TIME_COLUMN, "record_id"], "by_time"
        )
        # ID rank exceeds arrival rank by at most `slip`, so `surely_before` is a lower bound on the occurrences preceding a line once it arrives.
        counted_df = strategy.totals(
            time_ranked_df,
            duplicate_keys,
            copies="count(*)",
            slip="max(by_id - by_time)",
        )
        return counted_df.filter("copies > 1").selectExpr(
            *df.columns, "by_id - slip - 1 AS surely_before"
        )

    snapshot_filter_sql = f"""it -> it.as_of >= {EXTRACT_TIME_COLUMN} AND sign(it.excess_amount) = sign(amount)
        AND surely_before <= it.excess_amount DIV amount + 1"""
    return join_lookup(
        apply_per_group(
            lines_df.drop("record_date"), UNIT_KEYS, find_duplicate_amounts
        ),
        unbalanced_checks_df,
        CHECK_KEYS,
        "inner",
    ).selectExpr(
        *CHECK_KEYS,
        "is_summary",
        "record_id",
        "amount",
        f"inline(filter(moments, {snapshot_filter_sql}))",
    )


def build_verdict_versions(records_df: DataFrame) -> DataFrame:
    """Return one row per unit and verdict version, valid from the time of the extract that produced it."""
    entries_df = build_reconciliation_entries(records_df, EXTRACT_TIME_COLUMN)
    snapshot_keys = (*UNIT_KEYS, "as_of")
    check_snapshots_df = materialize(build_check_snapshots(entries_df))
    line_snapshots_df = materialize(
        build_line_snapshots(entries_df, check_snapshots_df)
    )
    repaired_df = apply_per_group(
        line_snapshots_df,
        snapshot_keys,
        lambda df, strategy: zero_duplicates(
            df, [*snapshot_keys, "check_name"], strategy
        ),
    )
    summaries_df = check_snapshots_df.selectExpr(
        "*", "true AS is_summary", "false AS is_zeroed", "date(NULL) AS stated_date"
    )
    verdicts_df = reconcile_repaired_entries(
        union_by_name([summaries_df, repaired_df.filter("is_zeroed")]), snapshot_keys
    )

    tracked_struct_sql = f"struct({', '.join(TRACKED_COLUMNS)})"
    flagged_df = verdicts_df.selectExpr(
        "*",
        f"{tracked_struct_sql} IS DISTINCT FROM lag({tracked_struct_sql}) {_UNIT_HISTORY_WINDOW} AS is_change",
    )
    return flagged_df.filter("is_change").selectExpr(
        "recon_id",
        CYCLE_COLUMN,
        f"bigint(row_number() {_UNIT_HISTORY_WINDOW}) AS version",
        *TRACKED_COLUMNS,
        "as_of AS valid_from",
        f"lead(as_of) {_UNIT_HISTORY_WINDOW} AS valid_to",
    )


@command
def verdict_history(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each unit's verdict, with ``valid_from`` and ``valid_to`` for each version."""
    versions_df = build_verdict_versions(read_records(spark, source))
    return publish_table(versions_df, dest, "verdict_history", by_cycle=True).drop(
        CYCLE_COLUMN
    )
