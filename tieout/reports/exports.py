"""Sort the analyst export, format it for display and publish it as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tieout.functions.money import format_dollars
from tieout.model import CHECK_NAMES, CYCLE_COLUMN
from tieout.operators.skew import running_total
from tieout.plans.marts import EXPORT_TABLE, cycle_predicate, load_mart
from tieout.reports.queues import EXCEPTIONS_FIRST
from tieout.runtime.commands import command
from tieout.runtime.files import Folder
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import target_task_count
from tieout.sources.csv_files import csv_writer, read_csv
from tieout.sources.warehouse import Draft, Warehouse

CSV_EXPORTS = "csv_exports"
# Spark pads part numbers to five digits, so more part files than this would not sort correctly by name.
MAX_PARTS = 100_000

# Display labels and icons for statuses and check results.
STATUS_LABELS = {"GREEN": "🟢 GREEN", "RED": "🔴 RED"}
PASSED, FAILED = "✅", "❌"


def sort_for_export(
    export_df: DataFrame, cycle_col: str = CYCLE_COLUMN, is_materialized: bool = False
) -> DataFrame:
    """Sort by cycle, then status (RED before GREEN), then account.

    The input must be materialized first because range partitioning reads it twice: to sample and to shuffle.
    """
    materialized_df = export_df if is_materialized else materialize(export_df)
    sort_cols = [col(cycle_col), *map(expr, EXCEPTIONS_FIRST)]
    num_partitions = min(
        target_task_count(materialized_df, materialized_df.count()), MAX_PARTS
    )
    return materialized_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_cycle_files(
    draft: Draft, export_df: DataFrame, is_materialized: bool = False
) -> list[str]:
    """Write one ``recon_export_<cycle>`` CSV directory per cycle, register them in the draft and return their paths.

    All cycles share one range-partitioned write, so a large cycle spans several files, ordered by file name.
    """
    output_folder = Folder(export_df.sparkSession, draft.new_folder(CSV_EXPORTS))
    sorted_df = sort_for_export(
        export_df.withColumn("cycle", col(CYCLE_COLUMN)), "cycle", is_materialized
    )
    csv_writer(sorted_df).partitionBy("cycle").save(output_folder.path)
    cycles = [
        name.removeprefix("cycle=")
        for name in output_folder.names()
        if name.startswith("cycle=")
    ]
    for cycle in cycles:
        output_folder.rename(
            f"cycle={cycle}", f"{CYCLE_COLUMN}={cycle}/{EXPORT_TABLE}_{cycle}"
        )
    draft.divide(
        CSV_EXPORTS,
        [f"{CYCLE_COLUMN}={cycle}/{EXPORT_TABLE}_{cycle}" for cycle in cycles],
    )
    return draft.locations(CSV_EXPORTS)


def read_cycle_files(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read CSV exports and add a per-cycle ``line_number`` that follows the row order in the files."""
    export_df = read_csv(spark, paths, schema).selectExpr(
        "*",
        "_metadata.file_name AS file_name",
        "monotonically_increasing_id() AS position",
    )
    numbered_df = running_total(
        export_df, [CYCLE_COLUMN], ["file_name", "position"], "line_number"
    )
    return numbered_df.select(*schema.names, "line_number")


@command
def cycle_export(
    spark: SparkSession, source: str, batch_id: str | None = None
) -> DataFrame:
    """Return the export for one or all cycles, sorted with each cycle's exceptions first."""
    return sort_for_export(
        load_mart(spark, source, EXPORT_TABLE, cycle_predicate(batch_id))
    )


@command
def export_cycle_csv(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish the CSV export for one or all cycles, replacing the previous version, and read it back."""
    export_df = load_mart(spark, source, EXPORT_TABLE, cycle_predicate(batch_id))
    with Warehouse(spark, dest).publishing() as draft:
        paths = write_cycle_files(draft, export_df)
        if batch_id is not None:
            draft.keep_other_cycles(CSV_EXPORTS, [batch_id])
    if not paths:
        return export_df.limit(0).withColumn("line_number", expr("bigint(NULL)"))
    return read_cycle_files(spark, paths, export_df.schema)


@command
def export_report(
    spark: SparkSession, source: str, batch_id: str | None = None
) -> DataFrame:
    """Format the export for display, with pass/fail icons and dollar amounts."""
    return format_for_display(
        load_mart(spark, source, EXPORT_TABLE, cycle_predicate(batch_id))
    )


def format_for_display(export_df: DataFrame) -> DataFrame:
    def format_check_result(check: str) -> Column:
        return expr(
            f"CASE {check}_check_passed WHEN true THEN '{PASSED}' WHEN false THEN '{FAILED}' END"
        )

    status_cases = " ".join(
        f"WHEN '{status}' THEN '{label}'" for status, label in STATUS_LABELS.items()
    )
    return export_df.select(
        CYCLE_COLUMN,
        "account_id",
        "customer_name",
        expr(f"CASE status {status_cases} END AS status_display"),
        *[format_check_result(check).alias(f"{check}_mark") for check in CHECK_NAMES],
        format_dollars("remit_amount").alias("remit"),
        format_dollars("computed_rc_difference").alias("rc_computed"),
        format_dollars("reported_rc_difference").alias("rc_reported"),
        "notes",
        "sox_adjustment_note",
        "approval_status",
    )
