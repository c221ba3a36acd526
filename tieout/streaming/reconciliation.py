"""Streaming reconciliation jobs.

A late-arriving record can invalidate a repair, so repairs cannot be kept in streaming state. These jobs
instead append every record to a history table and use it to recompute the units each micro-batch affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.incremental import copy_dimension, recompute_units
from tieout.model import CYCLE_FEEDS, PAYMENT, UNIT_KEYS
from tieout.plans.ledgers import compute_ledger_checks, format_rollup
from tieout.plans.marts import FACT_TABLES, RECONCILIATION_TABLE, record_data_freshness
from tieout.plans.staging import stage_records
from tieout.runtime.commands import command
from tieout.runtime.settings import sized_for
from tieout.sources.feeds import stream_feeds
from tieout.sources.warehouse import Draft, Warehouse
from tieout.streaming.runner import run_stream

LANDED_RECORDS_TABLE = "landed_records"
LANDED_PAYMENTS_TABLE = "landed_payment_records"
PAYMENT_CHECKS_TABLE = "payment_checks"


def _update_reconciliation(draft: Draft, batch: DataFrame, source: str) -> None:
    # Skip the count to avoid scanning the batch twice; the write already splits large cycles by byte size.
    with sized_for(batch, count=0):
        appended_df = draft.append(LANDED_RECORDS_TABLE, batch, by_cycle=True)
    with sized_for(appended_df):
        changes = draft.changes(appended_df, UNIT_KEYS, FACT_TABLES)
    history_df = draft.read(LANDED_RECORDS_TABLE, changes.cycles)
    with sized_for(history_df):
        recompute_units(draft, history_df, changes)
    record_data_freshness(draft, appended_df, in_addition=True)
    copy_dimension(draft, source)


def _update_payment_checks(draft: Draft, batch: DataFrame) -> None:
    appended_df = draft.append(LANDED_PAYMENTS_TABLE, batch, by_cycle=True)
    changes = draft.changes(appended_df, UNIT_KEYS, [PAYMENT_CHECKS_TABLE])
    rollup_df = format_rollup(
        compute_ledger_checks(
            changes.select_from(draft.read(LANDED_PAYMENTS_TABLE, changes.cycles))
        )
    )
    checks_df = rollup_df.drop(
        "check_name", "duplicate_rows", "zeroed_amount", "zero_out_applied"
    )
    draft.upsert(PAYMENT_CHECKS_TABLE, checks_df, changes)


@command
def refresh_stream(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the reconciliation results and audit facts as feed files arrive, and return the stored results.

    Account dimension changes are loaded with each micro-batch and again at the end of the run.
    """
    warehouse = Warehouse(spark, dest)
    records_df = stage_records(stream_feeds(spark, source, CYCLE_FEEDS, max_files))
    run_stream(
        records_df,
        warehouse,
        "verdicts",
        partial(_update_reconciliation, source=source),
        every,
    )
    draft = warehouse.draft()
    if copy_dimension(draft, source):
        draft.publish()
    return warehouse.read(RECONCILIATION_TABLE)


@command
def stream_payment_check(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each unit's payment check as payments and remittances arrive in any order."""
    warehouse = Warehouse(spark, dest)
    records_df = stage_records(stream_feeds(spark, source, PAYMENT.feeds, max_files))
    projected_df = records_df.drop("record_date", "category", "generated_at")
    run_stream(
        projected_df, warehouse, PAYMENT_CHECKS_TABLE, _update_payment_checks, every
    )
    return warehouse.read(PAYMENT_CHECKS_TABLE)
