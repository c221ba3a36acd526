"""Tests that query plans avoid unnecessary casts, sorts and shuffles."""

import re
from uuid import uuid4

import pytest

from tests.books import build_valid_book
from tests.support import (
    to_multiset,
    get_expected_rows,
    settings,
    override_size_thresholds,
)
from tieout.jobs.layers import store_layers
from tieout.model import PAYMENTS, REMITS, UTILITY_CHARGES
from tieout.operators import skew
from tieout.plans.ledgers import detail_totals, recon_rollup
from tieout.plans.marts import fct_utility_charges
from tieout.runtime.settings import INITIAL_PARTITIONS, JOB_DEFAULTS, PARTITION_ROWS
from tieout.sources.warehouse import Warehouse


def capture_physical_plans(spark, action) -> list[str]:
    """Run ``action`` and return the descriptions of the physical plans it executes."""
    sc = spark.sparkContext
    job_description = f"plans of {uuid4()}"
    sc.setJobDescription(job_description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [
        execution.physicalPlanDescription()
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == job_description
    ]


def test_layers_cast_each_row_and_extract_time_once(spark, tmp_path, dest):
    source = build_valid_book().write(tmp_path / "feeds")
    plans = capture_physical_plans(
        spark, lambda: store_layers(Warehouse(spark, dest), source)
    )
    [cast_plan] = [plan for plan in plans if "payment_date is not a date" in plan]
    assert "is not a time in UTC" not in cast_plan


def test_layers_are_not_published_with_unparseable_extract_time(spark, tmp_path, dest):
    book = build_valid_book()
    warehouse = Warehouse(spark, dest)
    book.post(REMITS, 1, 5, at="a time made up for the test")
    with pytest.raises(Exception, match="is not a time in UTC"):
        store_layers(warehouse, book.write(tmp_path / "feeds"))
    assert warehouse.current().number == 0


@pytest.fixture(scope="module")
def long_ledger(tmp_path_factory) -> str:
    """Write a unit that reconciles once a duplicate of one of its 500 payments is zeroed, and cycles with no summary."""
    book = build_valid_book()
    for amount in (*range(1, 501), 7):
        book.post(PAYMENTS, 1, amount, cycle="B0003")
    book.post(REMITS, 1, sum(range(1, 501)), cycle="B0003")
    for cycle, amount in (("B0004", 5), ("B0004", -5), ("B0005", None)):
        book.post(PAYMENTS, 2, amount, cycle=cycle)
    return book.write(tmp_path_factory.mktemp("long"))


def count_final_sort_rows(spark, build_query) -> int:
    """Return the number of input rows to the final sort in a query's physical plan."""
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = build_query()
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    found_sort = False
    while not (found_sort and node.nodeName() in ("Filter", "Exchange")):
        node, found_sort = (
            node.children().head(),
            found_sort or node.nodeName() == "Sort",
        )
    return (
        node.metrics()
        .apply("numOutputRows" if node.nodeName() == "Filter" else "recordsRead")
        .value()
    )


def test_detail_totals_sort_only_duplicates_for_repair(spark, long_ledger):
    assert to_multiset(detail_totals(spark, long_ledger)) == get_expected_rows(
        long_ledger, "detail_totals"
    )
    assert count_final_sort_rows(spark, lambda: detail_totals(spark, long_ledger)) < 50


def test_rollup_skips_repair_for_units_without_summary(spark, tmp_path, long_ledger):
    book = build_valid_book()
    book.post(PAYMENTS, 1, 2, cycle="B0003", copies=500)
    source_without_summary = book.write(tmp_path)
    for source in (source_without_summary, long_ledger):
        assert to_multiset(recon_rollup(spark, source)) == get_expected_rows(
            source, "recon_rollup"
        )
    assert (
        count_final_sort_rows(
            spark, lambda: recon_rollup(spark, source_without_summary)
        )
        < 50
    )


def test_audit_fact_processes_hot_key_in_bounded_partitions(
    spark, tmp_path, dest, monkeypatch
):
    def materialize_spy(df):
        captured_configs.append(
            (
                spark.conf.get(max_bytes_key, None),
                spark.conf.get(INITIAL_PARTITIONS, None),
            )
        )
        return original_materialize(df)

    book = build_valid_book()
    captured_configs = []
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    original_materialize = skew.materialize
    book.post(UTILITY_CHARGES, 1, 2, copies=500)
    source = book.write(tmp_path / "feeds")
    monkeypatch.setattr(skew, "materialize", materialize_spy)
    with override_size_thresholds(spark, 100), settings(
        spark, {PARTITION_ROWS.name: 50}
    ):
        fact_df = fct_utility_charges(spark, source, dest)
    assert to_multiset(fact_df) == get_expected_rows(source, "fct_utility_charges")
    assert captured_configs and all(
        max_bytes == JOB_DEFAULTS[max_bytes_key] and int(num_partitions) > 10
        for max_bytes, num_partitions in captured_configs
    )
