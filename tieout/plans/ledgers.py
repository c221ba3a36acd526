"""Duplicate repair and reconciliation of the three billing ledgers against their summaries.

``check_name`` is part of the grouping key, so a single shuffle covers all ledgers of a unit.
Amounts stay in cents until they are formatted for output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import AMOUNT_TYPE, dollars, dollars_to_cents
from tieout.model import (
    ADJUSTMENT,
    CHARGE,
    CYCLE_COLUMN,
    DETAIL_FEEDS,
    LEDGER_FEEDS,
    PAYMENT,
    RC_CHECK,
    TOLERANCE,
    UNIT_KEYS,
    Ledger,
)
from tieout.operators.groups import GroupStrategy, apply_per_group, get_partition_keys
from tieout.operators.repair import (
    AFFECTS_REPAIR_SQL,
    add_duplicate_running_total,
    measure_excess,
    number_occurrences,
    repair,
    compute_repaired_totals,
    stated,
    aggregate_unit_totals,
)
from tieout.plans.staging import read_records
from tieout.runtime.commands import command

ROLLUP_TABLE = "int_recon_rollup"
CHECK_KEYS = (*UNIT_KEYS, "check_name")
LINE_KEYS = ("ledger", "record_id", *UNIT_KEYS)


def records_to_entries(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert staged records to repair entries. Detail lines with a null account form a unit with no summary."""
    return records.filter("NOT is_summary OR account_id IS NOT NULL").selectExpr(
        *CHECK_KEYS, "is_summary", "record_id", "cents AS amount", *passthrough_columns
    )


def repair_ledgers(
    entries: DataFrame,
    groups: GroupStrategy,
    unit: Sequence[str] = UNIT_KEYS,
    only: str = "true",
) -> DataFrame:
    """Repair each ledger per unit. If ``record_date`` is present, also add the effective summary row's date."""
    date_columns = (
        {"stated_date": stated("record_date")}
        if "record_date" in entries.columns
        else {}
    )
    return repair(entries, [*unit, "check_name"], groups, only, **date_columns)


def apply_per_repaired_unit(
    entries: DataFrame,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    only: str = "true",
) -> DataFrame:
    """Repair the entries matching ``only``, then apply ``transform`` while they are still partitioned by unit."""
    return apply_per_group(
        entries,
        UNIT_KEYS,
        lambda df, groups: transform(repair_ledgers(df, groups, only=only), groups),
    )


def repair_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return detail and summary rows with the repair results and ``passthrough_columns``.

    Each task holds only a few cycles, so the output can be written by cycle without repartitioning.
    """
    return apply_per_group(
        records_to_entries(records, *passthrough_columns),
        UNIT_KEYS,
        repair_ledgers,
        section=CYCLE_COLUMN,
    )


def aggregate_ledger_totals(repaired: DataFrame) -> DataFrame:
    """Aggregate repaired entries into tie-out totals for each unit and ledger with a detail or summary row."""
    return aggregate_unit_totals(
        repaired.filter(f"check_name <> '{RC_CHECK}'"),
        CHECK_KEYS,
        dollars_to_cents(TOLERANCE),
    )


def compute_ledger_totals(records: DataFrame, only: str = "true") -> DataFrame:
    """Repair the records matching ``only`` and total them as in :func:`aggregate_ledger_totals`, in one shuffle."""

    def compute_totals(entries: DataFrame, groups: GroupStrategy) -> DataFrame:
        return compute_repaired_totals(
            entries, CHECK_KEYS, groups, dollars_to_cents(TOLERANCE), only
        )

    return apply_per_group(
        records_to_entries(records.filter(f"check_name <> '{RC_CHECK}'")),
        CHECK_KEYS,
        compute_totals,
    )


def compute_ledger_checks(records: DataFrame) -> DataFrame:
    """Compute totals and a check result (true, false or null) for ledgers that have a summary."""
    return compute_ledger_totals(
        records.filter("account_id IS NOT NULL"), only="has_summary"
    )


def compute_ledger_sums(records: DataFrame) -> DataFrame:
    """Compute ledger amounts without row counts, which limits duplicate detection to units with a variance."""
    totals = compute_ledger_totals(
        records, only=f"{AFFECTS_REPAIR_SQL} OR NOT has_summary"
    )
    return totals.select(
        *CHECK_KEYS,
        "target_amount",
        "raw_detail_sum",
        "adjusted_detail_sum",
        "zeroed_amount",
    )


def compute_ledger_gaps(records: DataFrame) -> DataFrame:
    """Compute only each check's result and signed ``gap`` in cents. Much cheaper than computing all totals."""
    totals = apply_per_repaired_unit(
        records_to_entries(records),
        lambda repaired, _: aggregate_ledger_totals(repaired),
        only=AFFECTS_REPAIR_SQL,
    )
    gap_sql = "adjusted_detail_sum - target_amount AS gap"
    return totals.filter("has_summary").selectExpr(*CHECK_KEYS, "check_passed", gap_sql)


def format_rollup(checks: DataFrame) -> DataFrame:
    return checks.select(
        *CHECK_KEYS,
        dollars("target_amount", as_type=AMOUNT_TYPE),
        dollars("raw_detail_sum"),
        dollars("adjusted_detail_sum"),
        "detail_rows",
        "duplicate_rows",
        "zeroed_rows",
        dollars("zeroed_amount"),
        "zero_out_applied",
        "check_passed",
        dollars("residual_after_dedupe"),
    )


def zeroed_ledger(records: DataFrame, ledger: Ledger) -> DataFrame:
    """Return a ledger's detail lines with original and adjusted amounts and the unit totals used in the repair."""
    repaired = repair_records(records.filter(f"check_name = '{ledger.name}'"))
    return repaired.filter("NOT is_summary").select(
        "record_id",
        *UNIT_KEYS,
        dollars("amount", "original_amount", AMOUNT_TYPE),
        "is_duplicate",
        "is_zeroed",
        dollars("adjusted_amount", as_type=AMOUNT_TYPE),
        dollars("target_amount", as_type=AMOUNT_TYPE),
        dollars("raw_detail_sum"),
        dollars("excess_amount"),
    )


def ledger_rollup(records: DataFrame, ledger: Ledger) -> DataFrame:
    """Build the rollup for one ledger. Shares a shuffle with :func:`zeroed_ledger` when a query reads both."""

    def compute_totals(entries: DataFrame, groups: GroupStrategy) -> DataFrame:
        return aggregate_unit_totals(
            repair_ledgers(entries, groups),
            get_partition_keys(entries, CHECK_KEYS),
            dollars_to_cents(TOLERANCE),
        )

    entries = records_to_entries(records.filter(f"check_name = '{ledger.name}'"))
    return format_rollup(
        apply_per_group(
            entries, UNIT_KEYS, compute_totals, section=CYCLE_COLUMN
        ).filter("has_summary")
    )


@command
def payments_zeroed(spark: SparkSession, source: str) -> DataFrame:
    """Zero out duplicate payments while doing so moves a unit toward its remit amount. No rows are dropped."""
    return zeroed_ledger(read_records(spark, source, PAYMENT.feeds), PAYMENT)


@command
def charges_zeroed(spark: SparkSession, source: str) -> DataFrame:
    """Zero repeated charges while that moves a unit toward its charge total, keeping every row."""
    return zeroed_ledger(read_records(spark, source, CHARGE.feeds), CHARGE)


@command
def adjustments_zeroed(spark: SparkSession, source: str) -> DataFrame:
    """Zero out duplicate adjustments, including credits, to move a unit toward its adjustment total."""
    return zeroed_ledger(read_records(spark, source, ADJUSTMENT.feeds), ADJUSTMENT)


@command
def recon_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each repaired ledger to its summary: totals, repairs, residual and result per unit and check."""
    return format_rollup(
        compute_ledger_checks(read_records(spark, source, LEDGER_FEEDS))
    )


@command
def detail_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute detail sums and row counts per unit and ledger, including those without a summary."""
    totals = compute_ledger_totals(read_records(spark, source, LEDGER_FEEDS))
    return totals.filter("detail_rows > 0").select(
        *CHECK_KEYS,
        dollars("raw_detail_sum"),
        dollars("adjusted_detail_sum"),
        "detail_rows",
        "duplicate_rows",
        "zeroed_rows",
        dollars("zeroed_amount"),
    )


def _lines_after_step(records: DataFrame, step: Callable[..., DataFrame]) -> DataFrame:
    """Apply a single repair step and return the detail lines, so intermediate results can be audited."""
    lines = apply_per_group(
        records_to_entries(records),
        UNIT_KEYS,
        lambda df, groups: step(df, CHECK_KEYS, groups),
    )
    return lines.filter("NOT is_summary").select(
        "*",
        expr("check_name AS ledger"),
        dollars("amount", "original_amount", AMOUNT_TYPE),
    )


@command
def mark_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Number equal amounts per unit and ledger in ID order, flagging all but the first as duplicates."""
    lines = _lines_after_step(
        read_records(spark, source, DETAIL_FEEDS), number_occurrences
    )
    return lines.select(*LINE_KEYS, "original_amount", "occurrence", "is_duplicate")


@command
def attach_target(spark: SparkSession, source: str) -> DataFrame:
    """Add the unit's summary total to each detail line, retaining lines without a summary."""
    lines = _lines_after_step(read_records(spark, source, LEDGER_FEEDS), measure_excess)
    return lines.select(
        *LINE_KEYS, "original_amount", dollars("target_amount", as_type=AMOUNT_TYPE)
    )


@command
def unit_excess(spark: SparkSession, source: str) -> DataFrame:
    """Add the unit's raw sum and its excess over the target to each detail line."""
    lines = _lines_after_step(read_records(spark, source, LEDGER_FEEDS), measure_excess)
    return lines.select(
        *LINE_KEYS,
        "original_amount",
        dollars("raw_detail_sum"),
        dollars("excess_amount"),
    )


@command
def duplicate_running_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute running totals of each unit's duplicates in repair order, separately for debits and credits.

    A duplicate's running total is the minimum excess at which the repair would zero it out.
    """

    def add_running_totals(
        df: DataFrame, keys: tuple[str, ...], groups: GroupStrategy
    ) -> DataFrame:
        duplicates = number_occurrences(df, keys, groups).filter(
            "is_duplicate AND amount <> 0"
        )
        with_credit_flag = duplicates.selectExpr("*", "amount < 0 AS is_credit")
        return add_duplicate_running_total(
            with_credit_flag, [*keys, "is_credit"], groups, among="true"
        )

    lines = _lines_after_step(
        read_records(spark, source, DETAIL_FEEDS), add_running_totals
    )
    return lines.select(
        *LINE_KEYS, "original_amount", "occurrence", dollars("running_total")
    )
