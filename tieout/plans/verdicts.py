"""Per-unit reconciliation results: three detail checks, the R-C check, status, notes and review routing.

A unit is evaluated once it has a row in all four summary feeds. Checks use three-valued logic: a null
summary amount gives a null check result, which makes the unit RED without marking the check as failed.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions import notes
from tieout.functions.ids import recon_id
from tieout.functions.money import AMOUNT_TYPE, TOTAL_TYPE, dollars, dollars_to_cents
from tieout.model import (
    CHECK_NAMES,
    LEDGER_FEEDS,
    LEDGERS,
    PAYMENT,
    REMITS,
    EXTRACT_TIME_COLUMN,
    SUMMARY_FEEDS,
    SUMMARY_FEED_BY_CHECK,
    TOLERANCE,
    UNIT_KEYS,
)
from tieout.operators.groups import GroupStrategy
from tieout.operators.repair import AFFECTS_REPAIR_SQL, tie_out_measures
from tieout.plans.ledgers import (
    records_to_entries,
    apply_per_repaired_unit,
    format_rollup,
    aggregate_ledger_totals,
)
from tieout.plans.staging import read_records
from tieout.runtime.commands import command

# Maps each detail check's output column suffix to its source tie-out column.
MEASURE_BY_SUFFIX = {
    "check_passed": "check_passed",
    "raw_sum": "raw_detail_sum",
    "adjusted_sum": "adjusted_detail_sum",
    "zeroed_rows": "zeroed_rows",
    "zeroed_amount": "zeroed_amount",
    "residual": "residual_after_dedupe",
}
CHECK_COLUMNS = tuple(
    f"{ledger.name}_{suffix}" for ledger in LEDGERS for suffix in MEASURE_BY_SUFFIX
)
REPORTED_TOTAL_COLUMNS = tuple(feed.money for feed in SUMMARY_FEEDS)
RECONCILIATION_COLUMNS = (
    "recon_id",
    *UNIT_KEYS,
    "remit_date",
    *REPORTED_TOTAL_COLUMNS,
    "computed_rc_difference",
    *CHECK_COLUMNS,
    "rc_check_passed",
    "total_zeroed_rows",
    "total_zeroed_amount",
    "all_checks_passed",
    "status",
    "needs_manual_review",
    "notes",
    "sox_adjustment_note",
    "approval_status",
)


def build_reconciliation_entries(
    records: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build the input entries for reconciliation. Only the remit feed's date column is read."""
    remit_date_sql = f"IF(feed = '{REMITS.name}', record_date, NULL) AS record_date"
    return records_to_entries(
        records.filter("account_id IS NOT NULL"), remit_date_sql, *passthrough_columns
    )


def check_measures(check: str, tolerance: Decimal = TOLERANCE) -> dict[str, str]:
    """Return one check's SQL aggregates, with amounts in cents, to apply over all of a unit's repaired entries."""
    return tie_out_measures(
        dollars_to_cents(tolerance), among=f"check_name = '{check}'"
    )


def widen_checks(
    repaired: DataFrame,
    keys: Sequence[str] = UNIT_KEYS,
    tolerance: Decimal = TOLERANCE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Pivot repaired entries to one row per unit, with columns for its reported totals and checks.

    Conditional aggregation replaces ``pivot`` and a five-way join, and reuses the repair's partitioning.
    ``summaries_seen`` counts the summary feeds present for the unit. ``extra`` lists additional aggregates.
    """
    measures_by_check = {
        check: check_measures(check, tolerance) for check in CHECK_NAMES
    }
    summary_count_sql = " + ".join(
        f"bigint({measures_by_check[check]['has_summary']})" for check in CHECK_NAMES
    )
    columns = [
        expr(f"{summary_count_sql} AS summaries_seen"),
        expr(
            f"max(IF(check_name = '{PAYMENT.name}', stated_date, NULL)) AS remit_date"
        ),
        *[
            dollars(measures_by_check[check]["target_amount"], feed.money, AMOUNT_TYPE)
            for check, feed in SUMMARY_FEED_BY_CHECK.items()
        ],
    ]
    for ledger in LEDGERS:
        for suffix, measure in MEASURE_BY_SUFFIX.items():
            measure_sql = measures_by_check[ledger.name][measure]
            name = f"{ledger.name}_{suffix}"
            is_monetary = suffix not in ("check_passed", "zeroed_rows")
            columns.append(
                dollars(measure_sql, name)
                if is_monetary
                else expr(f"{measure_sql} AS {name}")
            )
    return repaired.groupBy(*keys).agg(*columns, *extra)


def filter_complete_units(units: DataFrame) -> DataFrame:
    return units.filter(f"summaries_seen = {len(CHECK_NAMES)}")


def with_rc_check(units: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Compute the R-C difference from the three summaries and check the reported value against it."""
    rc_difference_sql = "cust_charge_amount + adjustments_amount - remit_amount"
    return units.selectExpr(
        "*",
        f"CAST({rc_difference_sql} AS {TOTAL_TYPE}) AS computed_rc_difference",
        f"abs({rc_difference_sql} - reported_rc_difference) <= {tolerance} AS rc_check_passed",
    )


def with_repair_totals(units: DataFrame) -> DataFrame:
    """Add the total zeroed row count and amount across ledgers. Amounts are signed, so they can net to 0."""
    return units.selectExpr(
        "*",
        "payment_zeroed_rows + charge_zeroed_rows + adjustment_zeroed_rows AS total_zeroed_rows",
        f"CAST(payment_zeroed_amount + charge_zeroed_amount + adjustment_zeroed_amount AS {TOTAL_TYPE})"
        " AS total_zeroed_amount",
    )


def with_status(units: DataFrame) -> DataFrame:
    """Add the status and manual review flag. GREEN requires all four checks to pass.

    Only a failed detail check triggers manual review; an R-C mismatch must be fixed by the exporter.
    """
    detail_passed_sql = (
        "payment_check_passed AND charge_check_passed AND adjustment_check_passed"
    )
    return units.selectExpr(
        "*",
        f"{detail_passed_sql} AND rc_check_passed AS all_checks_passed",
        f"IF({detail_passed_sql} AND rc_check_passed, 'GREEN', 'RED') AS status",
        f"NOT ({detail_passed_sql}) AS needs_manual_review",
    )


def reconcile_repaired_entries(
    repaired: DataFrame,
    keys: Sequence[str] = UNIT_KEYS,
    tolerance: Decimal = TOLERANCE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Reconcile repaired entries, returning ``RECONCILIATION_COLUMNS``, the keys and the ``extra`` aggregates."""
    return evaluate_units(widen_checks(repaired, keys, tolerance, extra), tolerance)


def evaluate_units(units: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Compute reconciliation results from :func:`widen_checks` output for units with all four summaries."""
    return with_status(
        with_repair_totals(with_rc_check(filter_complete_units(units), tolerance))
    ).select(
        "*",
        recon_id(),
        notes.build_verdict_notes(tolerance).alias("notes"),
        notes.build_audit_note().alias("sox_adjustment_note"),
        notes.initial_approval_status().alias("approval_status"),
    )


def reconcile_entries(
    entries: DataFrame, tolerance: Decimal = TOLERANCE, extra: Sequence[Column] = ()
) -> DataFrame:
    """Repair and reconcile entries from all seven feeds with one shuffle and no joins.

    Lines that cannot affect the result are dropped after summing, unless ``extra`` aggregates need them.
    """
    predicate = "true" if extra else AFFECTS_REPAIR_SQL
    return apply_per_repaired_unit(
        entries,
        lambda repaired, _: reconcile_repaired_entries(
            repaired, UNIT_KEYS, tolerance, extra
        ),
        predicate,
    )


def reconcile(records: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Build the reconciliation fact, with one row of ``RECONCILIATION_COLUMNS`` per unit."""
    return reconcile_entries(
        build_reconciliation_entries(records), tolerance
    ).selectExpr(*RECONCILIATION_COLUMNS)


def aggregate_reported_totals(records: DataFrame) -> DataFrame:
    """Aggregate batch or streaming summary rows per unit, without reading detail lines.

    Returns ``summaries_seen``, ``remit_date``, the four reported totals, the R-C check and ``ready_at``,
    the latest of the summary feeds' first arrival times for the unit.
    """

    def latest_value_sql(check: str, column: str) -> str:
        return f"max_by({column}, IF(check_name = '{check}', record_id, NULL))"

    summary_count_sql = " + ".join(
        f"max(IF(check_name = '{check}', 1L, 0L))" for check in CHECK_NAMES
    )
    first_arrivals_sql = ", ".join(
        f"min(IF(check_name = '{check}', {EXTRACT_TIME_COLUMN}, NULL))"
        for check in CHECK_NAMES
    )
    summaries = records.filter("is_summary AND account_id IS NOT NULL")
    units = summaries.groupBy(*UNIT_KEYS).agg(
        expr(f"{summary_count_sql} AS summaries_seen"),
        expr(f"greatest({first_arrivals_sql}) AS ready_at"),
        expr(f"{latest_value_sql(PAYMENT.name, 'record_date')} AS remit_date"),
        *[
            dollars(latest_value_sql(check, "cents"), feed.money, AMOUNT_TYPE)
            for check, feed in SUMMARY_FEED_BY_CHECK.items()
        ],
    )
    return with_rc_check(units)


@command
def pivot_checks(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each unit's three detail checks into columns, with nulls where a summary is missing."""
    columns = [
        expr(
            f"max(IF(check_name = '{ledger.name}', {measure}, NULL)) AS {ledger.name}_{suffix}"
        )
        for ledger in LEDGERS
        for suffix, measure in MEASURE_BY_SUFFIX.items()
    ]

    def pivot_rollup(repaired: DataFrame, _: GroupStrategy) -> DataFrame:
        return (
            format_rollup(aggregate_ledger_totals(repaired).filter("has_summary"))
            .groupBy(*UNIT_KEYS)
            .agg(*columns)
        )

    records = read_records(spark, source, LEDGER_FEEDS).filter("account_id IS NOT NULL")
    return apply_per_repaired_unit(records_to_entries(records), pivot_rollup)


@command
def assemble_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the inputs to each unit's status: the four reported totals and the three detail checks."""
    units = reconcile(read_records(spark, source))
    return units.select(
        "recon_id", *UNIT_KEYS, "remit_date", *REPORTED_TOTAL_COLUMNS, *CHECK_COLUMNS
    )


@command
def rc_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each unit's reported R-C against its summaries, without reading the detail feeds."""
    units = filter_complete_units(
        aggregate_reported_totals(read_records(spark, source, SUMMARY_FEEDS))
    )
    return units.select(
        *UNIT_KEYS, *REPORTED_TOTAL_COLUMNS, "computed_rc_difference", "rc_check_passed"
    )
