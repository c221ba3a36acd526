"""Post managers' approval decisions to the ledgers, leaving the marts and their original amounts unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tieout.functions.money import TOTAL_TYPE, total
from tieout.jobs.approvals import read_decisions, join_decisions
from tieout.model import (
    CYCLE_COLUMN,
    LEDGERS,
    EXTRACT_TIME_COLUMN,
    TOLERANCE,
    UNIT_KEYS,
)
from tieout.operators.skew import join_lookup
from tieout.plans.ledgers import repair_records
from tieout.plans.marts import LINE_ATTRIBUTES, build_audit_lines
from tieout.plans.staging import read_records
from tieout.plans.verdicts import reconcile_repaired_entries, with_status
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import Warehouse

CORRECTING_ENTRIES_TABLE = "correcting_entries"
SETTLED_VERDICTS_TABLE = "settled_verdicts"


def correcting_entries(audit_lines: DataFrame, approval_queue: DataFrame) -> DataFrame:
    """Return a reversing entry for each zeroed line of an approved unit, with the approver and approval time."""
    approved = approval_queue.filter("approval_status = 'APPROVED'").select(
        *UNIT_KEYS, "approval_id", "approver", "decided_at"
    )
    return join_lookup(
        audit_lines.filter("is_zeroed"), approved, UNIT_KEYS, "inner"
    ).selectExpr(
        "ledger",
        "record_id",
        *UNIT_KEYS,
        "-original_amount AS amount",
        "approval_id",
        "approver",
        "decided_at",
    )


def settled_verdicts(
    verdicts: DataFrame, approval_queue: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return every verdict with its posted totals. Units with a rejected repair are rechecked on their raw sums."""
    posted_totals = entries.groupBy(*UNIT_KEYS).agg(
        expr("count(*) AS posted_rows"), total("amount", "posted_amount")
    )
    joined = verdicts.join(
        approval_queue.select(*UNIT_KEYS, "approval_status"), list(UNIT_KEYS), "left"
    ).join(posted_totals, list(UNIT_KEYS), "left")
    check_exprs = {
        f"{ledger.name}_check_passed": expr(
            f"""IF(approval_status = 'REJECTED',
            abs({ledger.name}_raw_sum - {ledger.summary.money}) <= {TOLERANCE}, {ledger.name}_check_passed)"""
        )
        for ledger in LEDGERS
    }
    rechecked = joined.withColumns(check_exprs).withColumnRenamed(
        "status", "previous_status"
    )
    return with_status(
        rechecked.drop("all_checks_passed", "needs_manual_review")
    ).selectExpr(
        "recon_id",
        CYCLE_COLUMN,
        "approval_status",
        "previous_status",
        "status",
        "needs_manual_review",
        "coalesce(posted_rows, 0) AS posted_rows",
        f"CAST(coalesce(posted_amount, 0) AS {TOTAL_TYPE}) AS posted_amount",
    )


@command
def settle_repairs(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Post approved repairs as correcting entries, revert rejected ones, and store the settled verdicts.

    The job is idempotent: both tables are recomputed from the feeds and all decisions, then replaced together.
    """
    repaired = materialize(
        repair_records(
            read_records(spark, source), *LINE_ATTRIBUTES, EXTRACT_TIME_COLUMN
        )
    )
    reconciled = reconcile_repaired_entries(
        repaired, extra=[F.max(EXTRACT_TIME_COLUMN).alias("data_at")]
    )
    verdicts = materialize(
        reconciled.drop("notes", "sox_adjustment_note", "approval_status")
    )
    approval_queue = materialize(
        join_decisions(verdicts, read_decisions(spark, source))
    )
    with Warehouse(spark, dest).publishing() as draft:
        entries = draft.replace(
            CORRECTING_ENTRIES_TABLE,
            correcting_entries(build_audit_lines(repaired), approval_queue),
            by_cycle=True,
        )
        return draft.replace(
            SETTLED_VERDICTS_TABLE,
            settled_verdicts(verdicts, approval_queue, entries),
            by_cycle=True,
        )
