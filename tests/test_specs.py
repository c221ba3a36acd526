"""Test that commands return exactly the schema and rows of their SQL specs."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.books import FIRST, SECOND, Book, add_edge_case_rows, build_valid_book
from tests.support import (
    to_multiset,
    connect_duckdb,
    get_physical_plan,
    override_size_thresholds,
)
from tieout.cli import discover_commands
from tieout.model import LEDGERS, PAYMENTS, REMITS
from tieout.specs import get_spec_query, spec_names

COMMANDS = discover_commands()
COMMANDS_WITH_SPECS = [name for name in spec_names() if name in COMMANDS]
# One command for each distinct use of the skew-aware operators.
SKEW_SENSITIVE_COMMANDS = [
    "fct_reconciliation",
    "account_detail",
    "zeroed_row_evidence",
    "cross_cycle_duplicates",
    "duplicate_running_totals",
    "repair_skip_and_continue",
    "tie_out_orders",
    "check_relationship",
]


def run_selected_commands(request, spark, source: str) -> dict:
    """Run the selected tests' commands in a thread pool, since query planning dominates the runtime of small jobs."""

    def run_command(name: str):
        result_df = COMMANDS[name](spark, source)
        return result_df.dtypes, to_multiset(result_df), get_physical_plan(result_df)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_command, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


def assert_matches_spec(source: str, name: str, future) -> None:
    dtypes, rows, plan = future.result()
    cursor = connect_duckdb(source).execute(get_spec_query(name))
    expected_types = [
        str(column[1]).lower().replace(" ", "").replace("varchar", "string")
        for column in cursor.description
    ]
    assert dtypes == [
        (column[0], data_type)
        for column, data_type in zip(cursor.description, expected_types)
    ]
    assert rows == to_multiset(cursor.fetchall())
    assert rows, "an empty result proves nothing"
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def results(request, spark, odd_source):
    return run_selected_commands(request, spark, odd_source)


@pytest.fixture(scope="module")
def skewed_source(tmp_path_factory):
    """Write a dataset skewed towards one unit, one amount, one duplicated row and the null account ID."""
    book = add_edge_case_rows(build_valid_book())
    random_choice = random.Random(1).choice
    for ledger in LEDGERS:
        amounts = [
            random_choice([21.5] * 9 + [-3, 0, None, 0.4, 7, 24, 300, 301])
            for _ in range(300)
        ]
        for amount in amounts:
            book.post(ledger.detail, 1, amount, at=random_choice([FIRST, SECOND]))
        book.post(ledger.detail, 1, 1.25, copies=200)
        book.post(ledger.summary, 1, round(sum(filter(None, amounts)) - 1500, 2))
    book.post(PAYMENTS, 1, 1.25, cycle="B0002", copies=100)
    book.post(PAYMENTS, None, 9, copies=300)
    book.post(PAYMENTS, 404, 9, copies=300)
    book.post(REMITS, 2, 50, copies=300)
    book.row("orders", 1, 900.0)
    for _ in range(300):
        book.row(
            "lineitem",
            1,
            random_choice([None, 1, 2, 3]),
            random_choice([2.0, 5.5, 9.0, None]),
        )
    return book.write(tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="module")
def skewed_results(request, spark, skewed_source):
    with override_size_thresholds(spark, 50, broadcast_rows=10):
        return run_selected_commands(request, spark, skewed_source)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_COMMANDS)
def test_matches_spec_on_skewed_data(skewed_results, skewed_source, name):
    assert_matches_spec(skewed_source, name, skewed_results[name])


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    return Book().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_source):
    return run_selected_commands(request, spark, empty_source)
