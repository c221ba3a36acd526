"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.books import Book
from tests.support import to_multiset, connect_duckdb
from tieout.reports.estimates import (
    approx_frequent_amounts,
    approx_match_rate,
    approx_paying_accounts,
    approx_residual_quantiles,
    payer_sketches,
)
from tieout.sources.warehouse import Warehouse
from tieout.specs import with_spec_ctes


def run_exact_query(source: str, sql: str) -> list[tuple]:
    return connect_duckdb(source).execute(with_spec_ctes(sql)).fetchall()


@pytest.fixture(scope="module")
def many_payments(spark, tmp_path_factory):
    """Write payments with enough distinct accounts and amounts to force the sketches into estimation mode."""
    source_dir = tmp_path_factory.mktemp("estimates")
    source = Book().write(source_dir)
    payments_df = spark.range(400_000).selectExpr(
        "string(id) AS payment_id",
        "IF(id % 1000 = 7, NULL, string(id % 100000 + id DIV 100000 * 40000)) AS account_id",
        "concat('B000', id DIV 100000) AS batch_id",
        """CASE WHEN id % 1000 < 5 THEN 0 WHEN id % 10000 < 44 THEN 2D
                WHEN id % 10 = 9 THEN -3 WHEN id % 10 > 0 THEN id END AS payment_amount""",
        *[
            f"string(NULL) AS {name}"
            for name in ("payment_date", "payment_method", "generated_at")
        ],
    )
    pq.write_table(
        payments_df.toArrow(), source_dir / "payments.parquet", row_group_size=50_000
    )
    return source


def test_paying_accounts(spark, many_payments, dest):
    cycles = (
        approx_paying_accounts(spark, many_payments, dest).orderBy("batch_id").collect()
    )
    assert Warehouse(spark, dest).read("payer_sketches").count() == len(cycles) == 4
    for cycle_index, cycle in enumerate(cycles):
        assert cycle.payment_rows == 100_000
        for estimate, start_index in zip(
            cycle[2:], (cycle_index, max(cycle_index - 2, 0), 0)
        ):
            batch_filter = (
                f"batch_id BETWEEN 'B000{start_index}' AND 'B000{cycle_index}'"
            )
            [(exact_count,)] = run_exact_query(
                many_payments,
                f"SELECT count(DISTINCT account_id) FROM payments WHERE {batch_filter}",
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_sketch_is_invariant_to_duplicates_and_row_order(spark, many_payments):
    payments_df = spark.read.parquet(f"{many_payments}/payments.parquet")
    baseline, with_duplicates = (
        to_multiset(
            payer_sketches(df).selectExpr("batch_id", "theta_sketch_estimate(sketch)")
        )
        for df in (payments_df, payments_df.union(payments_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_frequent_amounts(spark, many_payments):
    exact_counts = dict(
        run_exact_query(
            many_payments,
            "SELECT payment_amount, count(payment_amount) FROM payments GROUP BY 1",
        )
    )
    total_rows = sum(exact_counts.values())
    estimates = approx_frequent_amounts(spark, many_payments).collect()
    assert {row.amount for row in estimates} == {Decimal(0), Decimal(-3)}
    for row in estimates:
        assert (row.ledger, row.ledger_rows) == ("payment", total_rows)
        assert row.estimated_rows == pytest.approx(
            exact_counts[float(row.amount)], abs=0.0005 * total_rows
        )


def test_residual_quantiles(spark, medium_source):
    residuals_sql = "SELECT batch_id, check_name, list(abs(gap) ORDER BY abs(gap)) FROM failed_gaps GROUP BY ALL"
    residuals_by_group = {
        row[:2]: row[2] for row in run_exact_query(medium_source, residuals_sql)
    }
    estimates = approx_residual_quantiles(spark, medium_source).collect()
    assert {row[:2] for row in estimates} == residuals_by_group.keys()
    for row in estimates:
        values = residuals_by_group[row[:2]]
        assert (row.failed_units, row.max_residual) == (len(values), values[-1])
        rank_tolerance = 0.01 * len(values) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            assert (
                first_rank - rank_tolerance
                <= quantile * len(values)
                <= last_rank + rank_tolerance
            )


def test_sampled_match_rate(spark, medium_source):
    pass_rates_sql = "SELECT count(*), avg((COLUMNS('_passed$') IS TRUE)::INT) FROM fct_reconciliation"
    [(unit_count, *exact_rates)] = run_exact_query(medium_source, pass_rates_sql)
    estimates = approx_match_rate(spark, medium_source).collect()
    assert [row.check_name for row in estimates] == [
        "payment",
        "charge",
        "adjustment",
        "rc",
        "all",
    ]
    for row, exact_rate in zip(estimates, exact_rates, strict=True):
        assert row.sampled_units == pytest.approx(
            unit_count / 10, abs=1 + 1.2 * unit_count**0.5
        )
        assert row.pass_rate == pytest.approx(
            exact_rate, abs=2 / row.sampled_units**0.5
        )


def test_empty_sample_has_null_pass_rate(spark, odd_source):
    assert {
        row[1:] for row in approx_match_rate(spark, odd_source, fraction=0.0).collect()
    } == {(0, None)}
