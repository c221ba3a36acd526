"""Build report packs: all analyst reports for one cycle, derived only from the marts and published together.

A pack consists of that cycle's partition of the ``pack_<report>`` tables and of the CSV exports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout.jobs.refresh import write_marts
from tieout.model import CHECK_NAMES, CYCLE_COLUMN
from tieout.operators.frames import union_by_name
from tieout.plans.marts import (
    EXPORT_TABLE,
    RECONCILIATION_TABLE,
    load_mart_from_release,
)
from tieout.plans.staging import stage_all_feeds
from tieout.reports import cycles, exports, queues
from tieout.runtime.commands import command
from tieout.runtime.settings import sized_for
from tieout.runtime.threads import map_concurrently
from tieout.sources.csv_files import read_csv
from tieout.sources.feeds import read_feeds
from tieout.sources.warehouse import Release, Warehouse

KPIS_TABLE = "pack_cycle_kpis"
DELTAS_TABLE = "pack_cycle_deltas"
FAILED_CHECKS_TABLE = "pack_failed_checks"
OPEN_DIFFERENCES_TABLE = "pack_top_open_differences"
QUEUES = "pack_queues"
CYCLE_ACCOUNTS_TABLE = "pack_cycle_accounts"
EXPORT_REPORT_TABLE = "pack_export_report"


def write_packs(warehouse: Warehouse, target_cycles: Sequence[str]) -> None:
    """Publish the report packs for ``target_cycles``, reading only those cycles and their predecessors."""
    with warehouse.publishing() as draft:
        all_cycles = sorted(draft.cycles(RECONCILIATION_TABLE))
        is_target_cycle = col(CYCLE_COLUMN).isin(list(target_cycles))
        previous_cycles = [
            previous
            for previous, cycle in zip(all_cycles, all_cycles[1:])
            if cycle in target_cycles
        ]
        kpis = cycles.summarise_verdicts(
            draft.read(RECONCILIATION_TABLE, [*target_cycles, *previous_cycles]),
            CYCLE_COLUMN,
        )
        export_df = load_mart_from_release(draft, EXPORT_TABLE, is_target_cycle)
        is_export_stored = EXPORT_TABLE in draft
        report_builders = {
            KPIS_TABLE: lambda: kpis.filter(is_target_cycle),
            DELTAS_TABLE: lambda: cycles.deltas_of(kpis).filter(is_target_cycle),
            FAILED_CHECKS_TABLE: lambda: cycles.count_failed_checks(export_df),
            OPEN_DIFFERENCES_TABLE: lambda: cycles.largest_differences(export_df),
            QUEUES: lambda: queues.routed(export_df),
            CYCLE_ACCOUNTS_TABLE: lambda: queues.listed_accounts(export_df),
            EXPORT_REPORT_TABLE: lambda: exports.format_for_display(export_df),
        }

        def write_report(name: str) -> None:
            if name == exports.CSV_EXPORTS:
                exports.write_cycle_files(draft, export_df, is_export_stored)
            else:
                draft.replace(
                    name,
                    report_builders[name](),
                    by_cycle=True,
                    clustered=is_export_stored,
                )
            draft.keep_other_cycles(name, target_cycles)

        with sized_for(draft.read(RECONCILIATION_TABLE, target_cycles)):
            map_concurrently(
                warehouse.spark, write_report, [exports.CSV_EXPORTS, *report_builders]
            )


def summarise_packs(release: Release) -> DataFrame:
    """Return one summary row per stored pack, read back from its tables and CSV files."""
    failure_exprs = {
        f"{check}_failed": f"IF(check_name = '{check}', failed_units, 0)"
        for check in CHECK_NAMES
    }
    queue_exprs = {
        f"{queue}_queue": f"int(queue = '{queue}')" for queue in queues.QUEUES
    }
    csv_paths = release.locations(exports.CSV_EXPORTS, release.cycles(KPIS_TABLE))
    export_df = load_mart_from_release(release, EXPORT_TABLE)
    csv_df = (
        read_csv(release.warehouse.spark, csv_paths, export_df.schema)
        if csv_paths
        else export_df.limit(0)
    )
    top_difference_exprs = [
        "account_id AS top_account_id",
        "computed_rc_difference AS top_difference",
    ]
    metrics = union_by_name(
        [
            release.read(KPIS_TABLE).select(
                CYCLE_COLUMN, "accounts", "match_rate_pct", "open_rc"
            ),
            release.read(DELTAS_TABLE).select(
                CYCLE_COLUMN, "previous_batch_id", "match_rate_delta"
            ),
            release.read(FAILED_CHECKS_TABLE)
            .selectExpr(CYCLE_COLUMN, *failure_exprs.values())
            .toDF(CYCLE_COLUMN, *failure_exprs),
            release.read(QUEUES)
            .selectExpr(CYCLE_COLUMN, *queue_exprs.values())
            .toDF(CYCLE_COLUMN, *queue_exprs),
            csv_df.selectExpr(CYCLE_COLUMN, "1 AS csv_rows"),
            release.read(OPEN_DIFFERENCES_TABLE)
            .filter("place = 1")
            .selectExpr(CYCLE_COLUMN, *top_difference_exprs),
        ]
    )
    count_columns = [*failure_exprs, *queue_exprs, "csv_rows"]
    agg_exprs = [
        f"coalesce(sum({name}), 0)" if name in count_columns else f"max({name})"
        for name in metrics.columns[1:]
    ]
    return (
        metrics.groupBy(CYCLE_COLUMN).agg(*map(expr, agg_exprs)).toDF(*metrics.columns)
    )


@command
def cycle_report_pack(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Rebuild one cycle's report pack (the latest by default) and summarise all stored packs.

    Missing packs are backfilled first. ``source`` is either a warehouse with marts, where the packs are also
    written, or raw feeds, from which the marts are first built at ``dest`` without a quality gate.
    """
    warehouse = Warehouse(spark, source)
    if RECONCILIATION_TABLE not in warehouse.current():
        warehouse = Warehouse(spark, dest)
        with warehouse.publishing() as draft:
            write_marts(draft, *stage_all_feeds(read_feeds(spark, source)))
    release = warehouse.current()
    all_cycles = release.cycles(RECONCILIATION_TABLE)
    if batch_id is not None and batch_id not in all_cycles:
        raise ValueError(f"cycle {batch_id} has no verdicts")
    if KPIS_TABLE not in release or all_cycles - release.cycles(KPIS_TABLE):
        write_packs(warehouse, sorted(all_cycles - release.cycles(KPIS_TABLE)))
    if all_cycles:
        write_packs(warehouse, [batch_id or max(all_cycles)])
    return summarise_packs(warehouse.current())
