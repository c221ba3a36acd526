"""Maintain the queue of repairs that need manager approval, and report its daily backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from tieout.functions.dates import to_utc_date
from tieout.functions.money import TOTAL_TYPE
from tieout.functions.notes import PENDING
from tieout.model import CYCLE_COLUMN, EXTRACT_TIME_COLUMN, UNIT_KEYS
from tieout.operators.skew import join_lookup
from tieout.plans.staging import read_records
from tieout.plans.verdicts import reconcile_entries, build_reconciliation_entries
from tieout.runtime.commands import command
from tieout.sources.warehouse import Warehouse

APPROVAL_QUEUE_TABLE = "approval_queue"
UNUSED_DECISIONS_TABLE = "unused_decisions"

DECISION_SCHEMA = (
    "approval_id bigint, account_id string, batch_id string, approver string, decision string,"
    " decided_at timestamp_ltz, remark string"
)
VALID_DECISION_PREDICATE = "decision IN ('APPROVED', 'REJECTED') AND approver IS NOT NULL AND decided_at IS NOT NULL"
_DECISION_COLUMNS = ("decided_at", "approval_id", "approver", "decision")


def read_decisions(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(DECISION_SCHEMA).parquet(f"{source}/approvals.parquet")


def approval_queue(records_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return each repaired unit with its latest valid decision, marked stale if it predates the unit's latest data."""
    verdicts_df = reconcile_entries(
        build_reconciliation_entries(records_df, EXTRACT_TIME_COLUMN),
        extra=[F.max(EXTRACT_TIME_COLUMN).alias("data_at")],
    )
    return join_decisions(verdicts_df, decisions_df)


def join_decisions(verdicts_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Build the :func:`approval_queue` from verdicts whose ``data_at`` column holds each unit's latest extract time."""
    latest_decisions_df = (
        decisions_df.filter(VALID_DECISION_PREDICATE)
        .groupBy(*UNIT_KEYS)
        .agg(F.max(struct(*_DECISION_COLUMNS)).alias("latest"))
    )
    status_sql = f"IF(latest.decided_at < data_at, 'STALE', coalesce(latest.decision, '{PENDING}'))"
    return (
        verdicts_df.filter("total_zeroed_rows > 0")
        .join(latest_decisions_df, list(UNIT_KEYS), "left")
        .selectExpr(
            "recon_id",
            *UNIT_KEYS,
            "total_zeroed_amount",
            "data_at",
            f"{status_sql} AS approval_status",
            "latest.*",
        )
    )


def unused_decisions(decisions_df: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Return decisions that are invalid or match no queued repair, with a ``reason`` of ``invalid`` or ``no_repair``."""
    joined_df = join_lookup(
        decisions_df, queue_df.selectExpr(*UNIT_KEYS, "true AS is_queued"), UNIT_KEYS
    )
    reason_sql = f"CASE WHEN ({VALID_DECISION_PREDICATE}) IS NOT TRUE THEN 'invalid' WHEN is_queued IS NULL THEN 'no_repair' END"
    return joined_df.selectExpr(
        *decisions_df.columns, f"{reason_sql} AS reason"
    ).filter("reason IS NOT NULL")


def compute_daily_backlog(queue_df: DataFrame) -> DataFrame:
    """Compute opened and closed counts and the open balance for every day from the first opening to the last event.

    The unpartitioned windows process at most one row per calendar day.
    """
    open_periods_df = queue_df.select(
        expr("abs(total_zeroed_amount) AS amount"),
        to_utc_date("data_at").alias("opens"),
        when(
            expr("approval_status IN ('APPROVED', 'REJECTED')"),
            to_utc_date("decided_at"),
        ).alias("closes"),
    )
    events_df = open_periods_df.selectExpr(
        "stack(2, opens, 1, 0, amount, closes, 0, 1, -amount) AS (day, opened, closed, amount)"
    )
    daily_totals_df = (
        events_df.dropna()
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("opened", "closed", "amount")])
    )
    balances_df = daily_totals_df.selectExpr(
        "*",
        "sum(opened - closed) OVER (ORDER BY day) AS open_units",
        f"CAST(sum(amount) OVER (ORDER BY day) AS {TOTAL_TYPE}) AS open_amount",
        "coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day) AS quiet_until",
    )
    return balances_df.selectExpr(
        "*", "explode(sequence(0, datediff(quiet_until, day))) AS days_after"
    ).selectExpr(
        "date_add(day, days_after) AS backlog_date",
        "IF(days_after = 0, opened, 0) AS opened",
        "IF(days_after = 0, closed, 0) AS closed",
        "open_units",
        "open_amount",
    )


@command
def merge_approvals(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Merge manager decisions into the stored approval queue, marking those that predate late-arriving data as stale.

    Stored and new decisions are evaluated together, so they can arrive out of order, incrementally or more than once.
    """
    draft = Warehouse(spark, dest).draft()
    decisions_df = read_decisions(spark, source)
    if UNUSED_DECISIONS_TABLE in draft:
        decisions_df = decisions_df.unionByName(
            draft.read(UNUSED_DECISIONS_TABLE).drop("reason")
        )
    all_decisions_df = decisions_df.select(*UNIT_KEYS, *_DECISION_COLUMNS)
    if APPROVAL_QUEUE_TABLE in draft:
        all_decisions_df = all_decisions_df.unionByName(
            draft.read(APPROVAL_QUEUE_TABLE).select(*UNIT_KEYS, *_DECISION_COLUMNS)
        )
    queue_df = draft.replace(
        APPROVAL_QUEUE_TABLE,
        approval_queue(read_records(spark, source), all_decisions_df),
        by_cycle=True,
    )
    draft.replace(
        UNUSED_DECISIONS_TABLE, unused_decisions(decisions_df, queue_df).distinct()
    )
    draft.publish()
    return queue_df.select(
        "recon_id",
        CYCLE_COLUMN,
        "total_zeroed_amount",
        "data_at",
        "approval_status",
        "approval_id",
        "approver",
        "decided_at",
    )


@command
def approval_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Report the daily count and total amount of repairs awaiting a manager's decision."""
    return compute_daily_backlog(
        approval_queue(read_records(spark, source), read_decisions(spark, source))
    )
