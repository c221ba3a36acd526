"""Test reconciliation statuses, notes and outcomes against hand-calculated expected results."""

from decimal import Decimal

import pytest

from tests.books import ABSENT, SECOND, TIES, Book, make_account_id
from tests.support import get_physical_plan
from tieout.model import REMITS
from tieout.plans.marts import (
    EXPORT_TABLE,
    RECONCILIATION_TABLE,
    fct_reconciliation,
    load_mart,
)
from tieout.reports.workbench import account_lines, account_recon, outcome

# Each case holds the unit's inputs, then its expected status, review flag, outcome and notes.
VERDICT_CASES = {
    "clean": (dict(payments=[60, 40], charges=[100]), "GREEN", False, "clean", ""),
    "repeated charge": (
        dict(payments=[1234.5], charges=[1234.5, 1234.5], stated=(TIES, 1234.5, TIES)),
        "GREEN",
        False,
        "repaired",
        "zero-out: 1 duplicate charge row(s) totaling $1234.50 zeroed",
    ),
    "repairs that net to nothing": (
        dict(
            payments=[20, 20],
            charges=[40],
            adjustments=[-20, -20],
            stated=(20, TIES, -20),
        ),
        "GREEN",
        False,
        "repaired",
        "zero-out: 1 duplicate payment row(s) totaling $20.00 zeroed; "
        "zero-out: 1 duplicate adjustment row(s) totaling $-20.00 zeroed",
    ),
    "partly repaired": (
        dict(payments=[40, 40, 70], charges=[100], stated=(100, TIES, TIES)),
        "RED",
        True,
        "review",
        "zero-out: 1 duplicate payment row(s) totaling $40.00 zeroed; "
        "payment detail off by $10.00 after dedupe — manual review",
    ),
    "misreported": (
        dict(payments=[10], charges=[10], reported=-0.02),
        "RED",
        False,
        "misreport",
        "R-C mismatch: computed $0.00 vs reported $-0.02",
    ),
    "disclosed gap": (
        dict(payments=[70], charges=[100]),
        "GREEN",
        False,
        "clean",
        "known R-C difference of $30.00 disclosed on export",
    ),
    "a cent off everywhere": (
        dict(payments=[10.01], charges=[10], stated=(10, 10.01, TIES), reported=0),
        "GREEN",
        False,
        "clean",
        "",
    ),
    "everything wrong": (
        dict(
            payments=[1], charges=[2], adjustments=[3], stated=(10, 10, 10), reported=0
        ),
        "RED",
        True,
        "review",
        "payment detail off by $9.00 after dedupe — manual review; "
        "charge detail off by $8.00 after dedupe — manual review; "
        "adjustment detail off by $7.00 after dedupe — manual review; "
        "R-C mismatch: computed $10.00 vs reported $0.00",
    ),
    "null total": (
        dict(payments=[10], charges=[10], stated=(TIES, None, TIES)),
        "RED",
        None,
        "undetermined",
        "",
    ),
}
ACCOUNT_NUMBER_BY_CASE = {
    name: number
    for number, name in enumerate(
        [*VERDICT_CASES, "no report", "unknown account", "restated"]
    )
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    book = Book()
    for name, (unit_kwargs, *_) in VERDICT_CASES.items():
        book.enrol(ACCOUNT_NUMBER_BY_CASE[name])
        book.unit(ACCOUNT_NUMBER_BY_CASE[name], **unit_kwargs)
    book.unit(ACCOUNT_NUMBER_BY_CASE["no report"], [10], [10], reported=ABSENT)
    book.unit(ACCOUNT_NUMBER_BY_CASE["unknown account"], [10], [10])
    book.unit(
        ACCOUNT_NUMBER_BY_CASE["restated"],
        [10],
        [10],
        stated=(ABSENT, TIES, TIES),
        reported=0,
    )
    book.post(REMITS, ACCOUNT_NUMBER_BY_CASE["restated"], 10)["remit_id"] = "REM-999999"
    book.post(REMITS, ACCOUNT_NUMBER_BY_CASE["restated"], 99, at=SECOND)["remit_id"] = (
        "REM-1000000"
    )
    return book.write(tmp_path_factory.mktemp("verdicts"))


def index_by_case_name(df) -> dict:
    rows_by_account = {row.account_id: row for row in df.collect()}
    return {
        name: rows_by_account[make_account_id(number)]
        for name, number in ACCOUNT_NUMBER_BY_CASE.items()
        if make_account_id(number) in rows_by_account
    }


@pytest.fixture(scope="module")
def verdicts(spark, source):
    return index_by_case_name(
        load_mart(spark, source, RECONCILIATION_TABLE).select("*", outcome())
    )


@pytest.mark.parametrize("name", VERDICT_CASES)
def test_verdict_matches_expected(verdicts, name):
    verdict = verdicts[name]
    assert (
        verdict.status,
        verdict.needs_manual_review,
        verdict.outcome,
        verdict.notes,
    ) == VERDICT_CASES[name][1:]
    assert (verdict.approval_status == "PENDING MANAGER APPROVAL") == (
        "zero-out" in verdict.notes
    )


def test_net_zero_repairs_still_require_approval(verdicts):
    note = verdicts["repairs that net to nothing"].sox_adjustment_note
    assert (
        "2 duplicate record(s) zeroed (payments 1, charges 0, adjustments 1) totaling $0.00 to"
        in note
    )


def test_excludes_unit_with_missing_summary(verdicts):
    assert "no report" not in verdicts


def test_uses_summary_with_lexicographically_greatest_id(verdicts):
    assert (verdicts["restated"].remit_amount, verdicts["restated"].status) == (
        10,
        "GREEN",
    )


def test_export_drops_unknown_accounts_and_omits_clean_note_for_red_status(
    spark, source, verdicts
):
    export = index_by_case_name(load_mart(spark, source, EXPORT_TABLE))
    assert "unknown account" in verdicts and "unknown account" not in export
    assert export["clean"].notes == "clean pass — no intervention required"
    assert (export["null total"].notes, export["null total"].status_color) == (
        "",
        "red",
    )


def test_rebuild_with_stricter_tolerance_overwrites_fact_table(spark, source, dest):
    for tolerance, expected_status in (("0.01", "GREEN"), ("0", "RED")):
        fct_reconciliation(spark, source, dest, Decimal(tolerance))
        stored_df = load_mart(spark, dest, RECONCILIATION_TABLE)
        assert (
            index_by_case_name(stored_df)["a cent off everywhere"].status
            == expected_status
        )
    assert stored_df.count() == len(ACCOUNT_NUMBER_BY_CASE) - 1
    assert all("batch_id=B0001" in file for file in stored_df.inputFiles())


def test_single_unit_lookup_returns_verdict_and_lines(spark, source):
    unit_key = make_account_id(ACCOUNT_NUMBER_BY_CASE["partly repaired"]), "B0001"
    verdict_df = account_recon(spark, source, *unit_key)
    assert [row.payment_residual for row in verdict_df.collect()] == [10]
    assert f"EqualTo(account_id,{unit_key[0]})" in get_physical_plan(verdict_df)
    payments = (
        account_lines(spark, source, *unit_key)
        .filter("ledger = 'payment'")
        .orderBy("line_number")
        .collect()
    )
    assert [(line.original_amount, line.adjusted_amount) for line in payments] == [
        (40, 40),
        (40, 0),
        (70, 70),
    ]


def test_reconciliation_plan_has_one_shuffle_no_joins_and_prunes_columns(spark, source):
    plan = get_physical_plan(load_mart(spark, source, RECONCILIATION_TABLE))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 2
    assert plan.count("FileScan") == 7
    for unwanted in (
        "Join",
        "Python",
        "SortAggregate",
        "generated_at",
        "payment_date",
        "charge_type",
    ):
        assert unwanted not in plan
