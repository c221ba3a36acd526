"""The star schema: an account dimension, three audit facts, the reconciliation fact and the analyst export.

Each command here builds and writes one mart without running data-quality checks. The jobs in
:mod:`tieout.jobs` build, validate and publish all six together.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from tieout.functions.ids import recon_id
from tieout.functions.money import AMOUNT_TYPE, TOTAL_TYPE, dollars
from tieout.functions.notes import CLEAN_PASS_NOTE
from tieout.model import (
    ACCOUNTS,
    ADJUSTMENT,
    CHARGE,
    CHECK_NAMES,
    CYCLE_COLUMN,
    LEDGER_FEEDS,
    LEDGERS,
    PAYMENT,
    PAYMENTS,
    EXTRACT_TIME_COLUMN,
    TOLERANCE,
    UNIT_KEYS,
    Ledger,
)
from tieout.operators.frames import union_by_name
from tieout.operators.groups import apply_per_group, get_partition_keys
from tieout.plans.ledgers import CHECK_KEYS, repair_records
from tieout.plans.staging import read_accounts, read_records, stage_all_feeds
from tieout.plans.verdicts import (
    RECONCILIATION_COLUMNS,
    evaluate_units,
    reconcile,
    widen_checks,
)
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import sized_for
from tieout.runtime.threads import map_concurrently
from tieout.sources.feeds import read_feeds
from tieout.sources.warehouse import (
    Draft,
    MissingTableError,
    Release,
    get_current_release,
    publish_table,
)

DIMENSION_TABLE = "dim_account"
RECONCILIATION_TABLE = "fct_reconciliation"
EXPORT_TABLE = "recon_export"
AUDIT_FACT_TABLES = tuple(ledger.fact for ledger in LEDGERS)
FACT_TABLES = (*AUDIT_FACT_TABLES, RECONCILIATION_TABLE)
MART_TABLES = (DIMENSION_TABLE, *FACT_TABLES, EXPORT_TABLE)
# Source records for the marts. Only written when the staging layer is also published.
STAGED_RECORDS_TABLE = "staged_records"
# Metadata key for the timestamp of the latest payments extract in the marts, in Unix seconds.
DATA_FRESHNESS_KEY = "data at"

LINE_ATTRIBUTES = ("record_date", "category")
EXPORT_COLUMNS = (
    "recon_id",
    "account_id",
    "customer_name",
    "batch_id",
    "remit_date",
    "status",
    "status_color",
    *[f"{check}_check_passed" for check in CHECK_NAMES],
    "needs_manual_review",
    "remit_amount",
    "payment_adjusted_sum",
    "cust_charge_amount",
    "charge_adjusted_sum",
    "adjustments_amount",
    "adjustment_adjusted_sum",
    "computed_rc_difference",
    "reported_rc_difference",
    "total_zeroed_rows",
    "total_zeroed_amount",
    "notes",
    "sox_adjustment_note",
    "approval_status",
)


@dataclass
class MaterializedRepair:
    """Repaired ``entries`` materialized to disk, so each fact is cheap to derive and clustered by cycle.

    Each file contains a single check, so file statistics let a fact skip the other checks' files.
    """

    entries: DataFrame
    audited: bool = False

    @cached_property
    def units(self) -> DataFrame:
        """Checks for each unit with a summary, materialized if the data-quality rules also read them.

        Summary rows already contain the unit's sums, so the only detail lines needed are the zeroed ones.
        """
        required_entries = self.entries.filter(
            "(is_summary OR is_zeroed) AND account_id IS NOT NULL"
        )
        units = apply_per_group(
            required_entries,
            UNIT_KEYS,
            lambda df, _: widen_checks(df, get_partition_keys(df, UNIT_KEYS)),
            section=CYCLE_COLUMN,
        )
        return materialize(units) if self.audited else units

    def fact(self, name: str) -> DataFrame:
        if name == RECONCILIATION_TABLE:
            return evaluate_units(self.units).selectExpr(*RECONCILIATION_COLUMNS)
        return build_audit_fact(
            build_audit_lines(self.entries), LEDGERS[AUDIT_FACT_TABLES.index(name)]
        )

    def check_results(self) -> DataFrame:
        """Return each non-null detail check result and its residual, using the rollup's column names."""
        stack_args = ", ".join(
            f"'{ledger.name}', {ledger.name}_check_passed, {ledger.name}_residual"
            for ledger in LEDGERS
        )
        unpivot_sql = f"stack({len(LEDGERS)}, {stack_args}) AS (check_name, check_passed, residual_after_dedupe)"
        return self.units.selectExpr(*UNIT_KEYS, unpivot_sql).filter(
            "check_passed IS NOT NULL"
        )


def materialize_repair(records: DataFrame, audited: bool = False) -> MaterializedRepair:
    """Repair all records once and materialize only the columns the fact tables need.

    Each check runs in separate tasks, which avoids sorting rows by check before the write.
    """

    def repair_check_records(check: str) -> DataFrame:
        return repair_records(
            records.filter(f"check_name = '{check}'"), *LINE_ATTRIBUTES
        )

    repaired = union_by_name(
        map_concurrently(records.sparkSession, repair_check_records, CHECK_NAMES)
    ).selectExpr(
        *CHECK_KEYS,
        "is_summary",
        "is_duplicate",
        "is_zeroed",
        "amount - adjusted_amount AS removed",
        *[
            f"IF(is_summary, NULL, {name}) AS {name}"
            for name in ("record_id", "amount", *LINE_ATTRIBUTES)
        ],
        *[
            f"IF(is_summary, {name}, NULL) AS {name}"
            for name in ("target_amount", "excess_amount", "stated_date")
        ],
    )
    materialized = materialize(repaired)
    derived_columns = (
        "amount - removed AS adjusted_amount",
        "excess_amount + coalesce(target_amount, 0) AS raw_detail_sum",
    )
    return MaterializedRepair(materialized.selectExpr("*", *derived_columns), audited)


def record_data_freshness(
    draft: Draft, records: DataFrame, in_addition: bool = False
) -> None:
    """Record the latest payments extract time. For incremental loads, ``in_addition`` keeps a later existing value."""
    [latest_extract_time] = (
        records.filter(f"feed = '{PAYMENTS.name}'")
        .selectExpr(f"unix_seconds(max({EXTRACT_TIME_COLUMN}))")
        .first()
    )
    timestamps = [
        latest_extract_time,
        draft.marks.get(DATA_FRESHNESS_KEY) if in_addition else None,
    ]
    draft.marks[DATA_FRESHNESS_KEY] = max(
        (timestamp for timestamp in timestamps if timestamp is not None), default=None
    )


def build_audit_lines(repaired: DataFrame) -> DataFrame:
    """Select repaired detail lines with their ``ledger``, date, category, and original and adjusted amounts.

    The attributes are passed through the repair, which avoids a join and fan-out on duplicate IDs.
    """
    return repaired.filter("NOT is_summary").select(
        expr("check_name AS ledger"),
        "record_id",
        *UNIT_KEYS,
        *LINE_ATTRIBUTES,
        dollars("amount", "original_amount", AMOUNT_TYPE),
        dollars("adjusted_amount", as_type=AMOUNT_TYPE),
        "is_duplicate",
        "is_zeroed",
    )


def _feed_column_mapping(ledger: Ledger) -> dict[str, str]:
    return {
        "record_id": ledger.detail.id,
        "record_date": ledger.detail.date,
        "category": ledger.detail.category,
    }


def build_audit_fact(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter the output of :func:`build_audit_lines` to one ledger and restore its feed's column names."""
    return (
        lines.filter(f"ledger = '{ledger.name}'")
        .drop("ledger")
        .withColumnsRenamed(_feed_column_mapping(ledger))
    )


def _fact_to_audit_lines(fact: DataFrame, ledger: Ledger) -> DataFrame:
    reverse_mapping = {
        feed_column: common_column
        for common_column, feed_column in _feed_column_mapping(ledger).items()
    }
    return fact.withColumnsRenamed(reverse_mapping).selectExpr(
        f"'{ledger.name}' AS ledger", "*"
    )


def build_analyst_export(
    results: DataFrame, accounts: DataFrame, clustered: bool = False
) -> DataFrame:
    """Verdicts with customer names and readable notes. Units of unknown accounts drop out.

    An account has one verdict per cycle, so the join has no hot key. Only a GREEN unit is called a
    clean pass: a RED one with nothing to say has a null amount, and keeps its empty notes.

    Verdicts are shuffled without their id and with their totals in cents. A ``clustered`` export has
    few cycles in each task, so it can be stored by cycle as it lies.
    """
    total_columns = [
        name
        for name, dtype in results.dtypes
        if dtype == TOTAL_TYPE and name in EXPORT_COLUMNS
    ]
    compact_results = results.drop("recon_id").withColumns(
        {name: expr(f"bigint({name} * 100)") for name in total_columns}
    )
    enriched = compact_results.join(
        accounts.select(ACCOUNTS.id, "customer_name"), ACCOUNTS.id
    )
    if clustered:
        enriched = enriched.hint("rebalance", CYCLE_COLUMN)
    display_columns = {
        "recon_id": recon_id(),
        **{name: dollars(name) for name in total_columns},
        "status_color": lower("status"),
        "notes": expr(
            f"IF(status = 'GREEN' AND notes = '', '{CLEAN_PASS_NOTE}', notes)"
        ),
    }
    return enriched.withColumns(display_columns).selectExpr(*EXPORT_COLUMNS)


def cycle_predicate(batch_id: str | None) -> Column | None:
    """Return a filter predicate for one cycle, or ``None`` to include all cycles."""
    return None if batch_id is None else col(CYCLE_COLUMN) == batch_id


def load_mart(
    spark: SparkSession, source: str, name: str, unit_predicate: Column | None = None
) -> DataFrame:
    """Read a published mart from ``source``, falling back to computing it from the feeds there.

    ``unit_predicate`` filters on account and cycle. Only matching units are read or repaired.
    """
    return load_mart_from_release(
        get_current_release(spark, source), name, unit_predicate
    )


def load_mart_from_release(
    release: Release, name: str, unit_predicate: Column | None = None
) -> DataFrame:
    """Load a mart as of a specific release. See :func:`load_mart`."""
    if name in release:
        return _filter_units(release.read(name), unit_predicate)
    if name == EXPORT_TABLE and RECONCILIATION_TABLE in release:
        return build_analyst_export(
            load_mart_from_release(release, RECONCILIATION_TABLE, unit_predicate),
            load_mart_from_release(release, DIMENSION_TABLE),
        )
    source = release.warehouse.root.path
    try:
        return build_mart(release.warehouse.spark, source, name, unit_predicate)
    except MissingTableError as error:
        raise MissingTableError(
            f"the warehouse {source} has no {name}; run {name} or refresh_full"
        ) from error


def _filter_units(df: DataFrame, unit_predicate: Column | None) -> DataFrame:
    return df if unit_predicate is None else df.filter(unit_predicate)


def load_audit_lines(
    spark: SparkSession,
    source: str,
    of_units: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read published audit lines from ``source``, falling back to :func:`build_audit_lines` on its repaired feeds.

    ``of_units`` is a filter applied before any repair. It must keep or drop whole units.
    """
    release = get_current_release(spark, source)
    if all(fact in release for fact in AUDIT_FACT_TABLES):
        return of_units(
            union_by_name(
                _fact_to_audit_lines(release.read(ledger.fact), ledger)
                for ledger in LEDGERS
            )
        )
    return build_audit_lines(
        repair_records(
            of_units(read_records(spark, source, LEDGER_FEEDS)), *LINE_ATTRIBUTES
        )
    )


def build_mart(
    spark: SparkSession, source: str, name: str, unit_predicate: Column | None = None
) -> DataFrame:
    """Build a mart from only the feeds it requires, optionally filtered by ``unit_predicate``."""
    if name == DIMENSION_TABLE:
        return read_accounts(spark, source)
    if name == RECONCILIATION_TABLE:
        return reconcile(_filter_units(read_records(spark, source), unit_predicate))
    if name == EXPORT_TABLE:
        records, accounts = stage_all_feeds(read_feeds(spark, source))
        return build_analyst_export(
            reconcile(_filter_units(records, unit_predicate)), accounts
        )
    ledger = LEDGERS[AUDIT_FACT_TABLES.index(name)]
    return _build_fact_from_records(
        _filter_units(read_records(spark, source, ledger.feeds), unit_predicate), ledger
    )


def _build_fact_from_records(records: DataFrame, ledger: Ledger) -> DataFrame:
    return build_audit_fact(
        build_audit_lines(repair_records(records, *LINE_ATTRIBUTES)), ledger
    )


def _publish_audit_fact(
    spark: SparkSession, source: str, dest: str | None, ledger: Ledger
) -> DataFrame:
    records = read_records(spark, source, ledger.feeds)
    with sized_for(records):
        return publish_table(
            _build_fact_from_records(records, ledger),
            dest,
            ledger.fact,
            by_cycle=True,
            clustered=True,
        )


@command
def dim_account(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Write the account dimension: the current state of every account, including unbilled accounts."""
    return publish_table(
        build_mart(spark, source, DIMENSION_TABLE), dest, DIMENSION_TABLE
    )


@command
def fct_payments(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write every payment with its date, method and amounts before and after repair."""
    return _publish_audit_fact(spark, source, dest, PAYMENT)


@command
def fct_utility_charges(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write every charge with its date, type and amounts before and after repair."""
    return _publish_audit_fact(spark, source, dest, CHARGE)


@command
def fct_adjustments(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write every adjustment line with its date, reason and amounts before and after repair."""
    return _publish_audit_fact(spark, source, dest, ADJUSTMENT)


@command
def fct_reconciliation(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Write the reconciliation result per account and cycle: four checks, status, notes and review routing."""
    return publish_table(
        reconcile(read_records(spark, source), tolerance),
        dest,
        RECONCILIATION_TABLE,
        by_cycle=True,
    )


@command
def recon_export(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write the analyst export: reconciliation results with customer names, status colors and display notes."""
    return publish_table(
        build_mart(spark, source, EXPORT_TABLE), dest, EXPORT_TABLE, by_cycle=True
    )
