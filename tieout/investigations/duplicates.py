"""Analyze the sources of duplicates and provide audit evidence for zeroed rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    dollars,
    total,
    dollars_to_cents,
)
from tieout.model import LEDGER_FEEDS, PAYMENTS, UNIT_KEYS
from tieout.operators.groups import GroupStrategy, apply_per_group
from tieout.operators.repair import REDUCES_EXCESS_SQL
from tieout.operators.skew import running_total
from tieout.plans.ledgers import CHECK_KEYS, records_to_entries, apply_per_repaired_unit
from tieout.plans.marts import load_audit_lines
from tieout.plans.staging import read_records
from tieout.runtime.commands import command


@command
def duplicate_sources(spark: SparkSession, source: str) -> DataFrame:
    """Summarize duplicates by payment method, charge type and adjustment reason."""
    lines_df = load_audit_lines(spark, source).fillna("(none)", "category")
    return lines_df.groupBy("ledger", "category").agg(
        expr("count(*) AS detail_rows"),
        expr("count_if(is_duplicate) AS duplicate_rows"),
        expr("count_if(is_zeroed) AS zeroed_rows"),
        total("IF(is_zeroed, original_amount, NULL)", "zeroed_amount"),
        expr("count_if(is_zeroed) / count(*) AS zeroed_share"),
    )


@command
def zeroed_row_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Pair each zeroed row with the original it duplicates, to identify repairs that match on amount only."""

    def attach_original(repaired_df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        zeroed_or_original_df = repaired_df.filter("is_zeroed OR NOT is_duplicate")
        first_occurrence_sql = (
            "min_by(struct(record_id, record_date, category), occurrence)"
        )
        return strategy.totals(
            zeroed_or_original_df, [*CHECK_KEYS, "amount"], kept=first_occurrence_sql
        ).filter("is_zeroed")

    entries_df = records_to_entries(
        read_records(spark, source, LEDGER_FEEDS), "record_date", "category"
    )
    return apply_per_repaired_unit(
        entries_df, attach_original, only=f"NOT is_summary AND {REDUCES_EXCESS_SQL}"
    ).select(
        expr("check_name AS ledger"),
        "record_id",
        *UNIT_KEYS,
        dollars("amount", "original_amount", AMOUNT_TYPE),
        expr("kept.record_id AS kept_record_id"),
        expr("record_id = kept.record_id AS same_id"),
        expr("record_date <=> kept.record_date AS same_date"),
        expr("category <=> kept.category AS same_category"),
    )


@command
def cross_cycle_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find payments reposted in a later cycle, which per-cycle deduplication cannot detect."""
    match_keys = ["account_id", "record_date", "category", "cents"]

    def find_later_duplicates(
        payments_df: DataFrame, strategy: GroupStrategy
    ) -> DataFrame:
        matched_df = strategy.totals(
            payments_df, match_keys, original="min(struct(batch_id, record_id))"
        )
        return (
            matched_df.filter("batch_id <> original.batch_id")
            .select(*payments_df.columns, "original")
            .distinct()
        )

    payments_df = read_records(spark, source, [PAYMENTS]).select(
        "record_id", "batch_id", *match_keys
    )
    return apply_per_group(
        payments_df.dropna().filter("cents <> 0"), match_keys, find_later_duplicates
    ).select(
        expr("record_id AS payment_id"),
        *UNIT_KEYS,
        expr("record_date AS payment_date"),
        dollars("cents", "payment_amount", AMOUNT_TYPE),
        expr("original.record_id AS original_payment_id"),
        expr("original.batch_id AS original_batch_id"),
    )


@command
def audit_sample(
    spark: SparkSession, source: str, interval: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of zeroed rows, with one selection per ``interval`` dollars zeroed.

    Rows are selected in proportion to their absolute amount. A row at least as large as the interval is always selected.
    """
    if dollars_to_cents(interval) <= 0:
        raise ValueError("the sampling interval must be positive")
    output_cols = ("record_id", *UNIT_KEYS, "original_amount")
    zeroed_df = (
        load_audit_lines(spark, source)
        .filter("is_zeroed")
        .select("ledger", *output_cols)
    )
    interval_sql = f"CAST({interval} AS {TOTAL_TYPE})"
    sample_df = running_total(
        zeroed_df, ["ledger"], ["record_id"], "so_far", "abs(original_amount)"
    ).selectExpr(
        "ledger",
        f"CAST(so_far AS {TOTAL_TYPE}) AS running_total",
        *output_cols,
        f"so_far DIV {interval_sql} - (so_far - abs(original_amount)) DIV {interval_sql} AS hits",
    )
    return sample_df.filter("hits > 0")
