"""Unit-level drill-down reports: outcomes, check breakdowns, and detail lines before and after repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tieout.functions.ids import recon_id
from tieout.functions.money import TOTAL_TYPE
from tieout.model import (
    CHECK_NAMES,
    CYCLE_COLUMN,
    LEDGERS,
    RC_CHECK,
    TOLERANCE,
    UNIT_KEYS,
)
from tieout.operators.skew import join_lookup, running_total
from tieout.plans.marts import RECONCILIATION_TABLE, load_audit_lines, load_mart
from tieout.plans.verdicts import RECONCILIATION_COLUMNS
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize

OUTCOME_CONDITIONS = {
    "clean": "status = 'GREEN' AND total_zeroed_rows = 0",
    "repaired": "status = 'GREEN'",
    "review": "needs_manual_review",
    "misreport": "NOT rc_check_passed AND NOT needs_manual_review",
}
UNDETERMINED = "undetermined"


def outcome() -> Column:
    """Classify a reconciliation result. The outcome is undetermined only when a summary amount is null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in OUTCOME_CONDITIONS.items()
    )
    return expr(f"CASE {cases} ELSE '{UNDETERMINED}' END AS outcome")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number lines per unit and ledger by record ID. Ties sort as original, zeroed duplicates, other duplicates."""
    sort_exprs = ["record_id", "is_duplicate", "NOT is_zeroed"]
    numbered_df = running_total(
        lines_df, [*UNIT_KEYS, "ledger"], sort_exprs, "line_number"
    )
    return numbered_df.select(
        recon_id(),
        "ledger",
        "line_number",
        *lines_df.drop("ledger", *UNIT_KEYS).columns,
    )


def _unit_predicate(account_id: str, batch_id: str) -> Column:
    return (col("account_id") == account_id) & (col(CYCLE_COLUMN) == batch_id)


@command
def account_recon(
    spark: SparkSession, source: str, account_id: str, batch_id: str
) -> DataFrame:
    """Look up one unit's reconciliation result. Predicate pushdown limits reads and repairs to that unit."""
    return load_mart(
        spark, source, RECONCILIATION_TABLE, _unit_predicate(account_id, batch_id)
    )


@command
def account_lines(
    spark: SparkSession, source: str, account_id: str, batch_id: str
) -> DataFrame:
    """Look up one unit's detail lines before and after repair."""
    lines_df = load_audit_lines(
        spark,
        source,
        of_units=lambda df: df.filter(_unit_predicate(account_id, batch_id)),
    )
    return with_line_numbers(lines_df).orderBy(desc("ledger"), "line_number")


@command
def account_detail(spark: SparkSession, source: str) -> DataFrame:
    """List the detail lines of every unit that needs analyst attention because it is RED or was repaired."""
    recon_df = load_mart(spark, source, RECONCILIATION_TABLE)
    units_df = materialize(
        recon_df.filter("status = 'RED' OR total_zeroed_rows > 0").select(*UNIT_KEYS)
    )
    return with_line_numbers(
        load_audit_lines(
            spark,
            source,
            of_units=lambda df: join_lookup(df, units_df, UNIT_KEYS, "semi"),
        )
    )


@command
def classify_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Classify each reconciliation result as clean, repaired, review or misreport."""
    return load_mart(spark, source, RECONCILIATION_TABLE).select(
        "recon_id", *UNIT_KEYS, outcome()
    )


@command
def find_example(spark: SparkSession, source: str) -> DataFrame:
    """Return one full reconciliation result per outcome, choosing the latest cycle and then the lowest account ID."""
    classified_df = (
        load_mart(spark, source, RECONCILIATION_TABLE)
        .select(outcome(), "*")
        .filter(f"outcome <> '{UNDETERMINED}'")
    )
    window_spec = f"PARTITION BY outcome ORDER BY {CYCLE_COLUMN} DESC, account_id"
    ranked_df = classified_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    )
    return ranked_df.filter("place = 1").selectExpr("outcome", *RECONCILIATION_COLUMNS)


@command
def check_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw, repaired and target amounts and the signed gap for each unit's four checks."""

    def build_check_struct(
        check: str,
        raw_col: str,
        repaired_col: str,
        target_col: str,
        is_known_expr: str = "false",
    ) -> str:
        return f"""struct(
            '{check}' AS check_name, {raw_col} AS raw_amount, {repaired_col} AS repaired_amount, {target_col} AS target_amount,
            CAST({repaired_col} - {target_col} AS {TOTAL_TYPE}) AS gap, {check}_check_passed AS passed, {is_known_expr} AS known_difference
        )"""

    check_structs = [
        build_check_struct(
            ledger.name,
            f"{ledger.name}_raw_sum",
            f"{ledger.name}_adjusted_sum",
            ledger.summary.money,
        )
        for ledger in LEDGERS
    ]
    computed_col = "computed_rc_difference"
    is_disclosed_expr = (
        f"(rc_check_passed AND abs({computed_col}) > {TOLERANCE}) IS TRUE"
    )
    check_structs.append(
        build_check_struct(
            RC_CHECK,
            computed_col,
            computed_col,
            "reported_rc_difference",
            is_disclosed_expr,
        )
    )
    return load_mart(spark, source, RECONCILIATION_TABLE).selectExpr(
        "recon_id", f"inline(array({', '.join(check_structs)}))"
    )


@command
def recon_verdict(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's four check results, status and manual review flag."""
    result_cols = [f"{check}_check_passed" for check in CHECK_NAMES]
    recon_df = load_mart(spark, source, RECONCILIATION_TABLE)
    return recon_df.select(
        "recon_id", *result_cols, "all_checks_passed", "status", "needs_manual_review"
    )


@command
def repair_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and signed amount of each unit's zeroed rows, per ledger and in total."""
    prefixes = [ledger.name for ledger in LEDGERS] + ["total"]
    zeroed_cols = [
        f"{prefix}_zeroed_{measure}"
        for prefix in prefixes
        for measure in ("rows", "amount")
    ]
    return load_mart(spark, source, RECONCILIATION_TABLE).select(
        "recon_id", *zeroed_cols
    )


@command
def recon_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's notes describing its repairs, failures and R-C differences, with amounts."""
    return load_mart(spark, source, RECONCILIATION_TABLE).select(
        "recon_id", "status", "notes"
    )


@command
def adjustment_note(spark: SparkSession, source: str) -> DataFrame:
    """Return the audit note and pending approval status assigned to each repaired unit."""
    return load_mart(spark, source, RECONCILIATION_TABLE).select(
        "recon_id",
        "total_zeroed_rows",
        "total_zeroed_amount",
        "sox_adjustment_note",
        "approval_status",
    )
