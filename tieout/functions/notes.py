"""Explanatory notes for verdicts, derived from the columns of the reconciliation fact table."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

from tieout.model import LEDGERS

# Message templates and statuses as they appear in exports. Downstream consumers match them exactly.
REPAIR_NOTE_TEMPLATE = "zero-out: %s duplicate {check} row(s) totaling $%s zeroed"
MANUAL_REVIEW_NOTE_TEMPLATE = "{check} detail off by $%s after dedupe — manual review"
MISMATCH_NOTE_TEMPLATE = "R-C mismatch: computed $%s vs reported $%s"
DISCLOSURE_NOTE_TEMPLATE = "known R-C difference of $%s disclosed on export"
AUDIT_NOTE_TEMPLATE = (
    "SOX adjustment note: %s duplicate record(s) zeroed (payments %s, charges %s, adjustments %s) "
    "totaling $%s to reconcile detail to summary. Original amounts preserved — duplicates zeroed, "
    "no real amounts altered. Requires manager approval."
)
PENDING = "PENDING MANAGER APPROVAL"
CLEAN_PASS_NOTE = "clean pass — no intervention required"


def _format_note_when(condition: str, template: str, *columns: str) -> Column:
    """Format the template with the given columns where the condition is true; return null otherwise."""
    format_args = ", ".join(f"string({column})" for column in columns)
    return expr(f"IF({condition}, format_string('{template}', {format_args}), NULL)")


def build_verdict_notes(tolerance: Decimal) -> Column:
    """Concatenate the notes for repairs, failed detail checks and the R-C check, in that order. Empty if none apply."""
    check_names = [ledger.name for ledger in LEDGERS]
    repair_notes = [
        _format_note_when(
            f"{c}_zeroed_rows > 0",
            REPAIR_NOTE_TEMPLATE.format(check=c),
            f"{c}_zeroed_rows",
            f"{c}_zeroed_amount",
        )
        for c in check_names
    ]
    failure_notes = [
        _format_note_when(
            f"NOT {c}_check_passed",
            MANUAL_REVIEW_NOTE_TEMPLATE.format(check=c),
            f"{c}_residual",
        )
        for c in check_names
    ]
    computed_col = "computed_rc_difference"
    reported_col = "reported_rc_difference"
    return concat_ws(
        "; ",
        *repair_notes,
        *failure_notes,
        _format_note_when(
            "NOT rc_check_passed", MISMATCH_NOTE_TEMPLATE, computed_col, reported_col
        ),
        _format_note_when(
            f"rc_check_passed AND abs({computed_col}) > {tolerance}",
            DISCLOSURE_NOTE_TEMPLATE,
            computed_col,
        ),
    )


def build_audit_note() -> Column:
    """Build the SOX adjustment note that a manager approves for a repaired unit. Null for all other units."""
    zeroed_count_cols = [f"{ledger.name}_zeroed_rows" for ledger in LEDGERS]
    return _format_note_when(
        "total_zeroed_rows > 0",
        AUDIT_NOTE_TEMPLATE,
        "total_zeroed_rows",
        *zeroed_count_cols,
        "total_zeroed_amount",
    )


def initial_approval_status() -> Column:
    """Return the pending approval status for repaired units and null for all others."""
    return expr(f"IF(total_zeroed_rows > 0, '{PENDING}', NULL)")
