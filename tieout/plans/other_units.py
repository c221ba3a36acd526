"""Duplicate repair and reconciliation at grains other than account and cycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import TOTAL_TYPE, dollars, dollars_to_cents
from tieout.model import LEDGER_FEEDS, TOLERANCE
from tieout.operators.groups import GroupStrategy, apply_per_group
from tieout.operators.repair import Side, tie_out, zero_out
from tieout.plans.ledgers import CHECK_KEYS
from tieout.plans.staging import read_records
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize

_SUM_COLUMNS = ("target_amount", "raw_detail_sum", "adjusted_detail_sum")
_OUTCOME_COLUMNS = ("detail_rows", "duplicate_rows", "zeroed_rows", "check_passed")


@command
def tie_out_whole_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Repair and reconcile each ledger per account across all cycles, so timing differences net out."""
    keys = ("account_id", "check_name")

    def sum_across_cycles(summaries: DataFrame, _: GroupStrategy) -> DataFrame:
        cycle_totals = summaries.groupBy(*CHECK_KEYS).agg(
            expr("max_by(cents, record_id) AS cents")
        )
        return cycle_totals.groupBy(*keys).agg(expr("sum(cents) AS cents"))

    records = read_records(spark, source, LEDGER_FEEDS).filter("account_id IS NOT NULL")
    targets = materialize(
        apply_per_group(records.filter("is_summary"), keys, sum_across_cycles)
    )
    lines = Side(records.filter("NOT is_summary"), "cents", order="record_id")
    checks = tie_out(lines, Side(targets, "cents"), keys, dollars_to_cents(TOLERANCE))
    return checks.select(
        *keys,
        *map(dollars, _SUM_COLUMNS),
        *_OUTCOME_COLUMNS,
        dollars("residual_after_dedupe"),
    )


def _order_sides(spark: SparkSession, source: str) -> tuple[Side, Side]:
    """Read order lines and order totals. The line sort key is line number (nulls last), then amount."""

    def price_sql(column: str) -> str:
        return f"CAST(IF(abs({column}) < double('inf'), {column}, NULL) AS {TOTAL_TYPE}) AS price"

    lines = (
        spark.read.parquet(f"{source}/lineitem.parquet")
        .selectExpr(
            "l_orderkey AS o_orderkey", "l_linenumber", price_sql("l_extendedprice")
        )
        .selectExpr(
            "*",
            "struct(l_linenumber IS NULL AS unnumbered, l_linenumber, price) AS line_order",
        )
    )
    orders = spark.read.parquet(f"{source}/orders.parquet").selectExpr(
        "o_orderkey", price_sql("o_totalprice")
    )
    return Side(lines, "price", order="line_order"), Side(orders, "price")


def _cast_to_total_type(*columns: str) -> list[str]:
    return [f"CAST({column} AS {TOTAL_TYPE}) AS {column}" for column in columns]


@command
def tie_out_orders(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each order's total against its lines after zeroing out duplicates."""
    checks = tie_out(*_order_sides(spark, source), ["o_orderkey"], TOLERANCE)
    return checks.selectExpr(
        "o_orderkey",
        *_cast_to_total_type(*_SUM_COLUMNS),
        *_OUTCOME_COLUMNS,
        *_cast_to_total_type("residual_after_dedupe"),
    )


@command
def order_lines_zeroed(spark: SparkSession, source: str) -> DataFrame:
    """Return each order line's amount before and after zeroing out duplicates to approach the order total."""
    return zero_out(*_order_sides(spark, source), ["o_orderkey"]).selectExpr(
        "o_orderkey",
        "bigint(record_id.l_linenumber) AS l_linenumber",
        *_cast_to_total_type("original_amount"),
        "is_duplicate",
        "is_zeroed",
        *_cast_to_total_type(
            "adjusted_amount", "target_amount", "raw_detail_sum", "excess_amount"
        ),
    )
