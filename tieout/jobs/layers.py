"""Expose every layer of the data model as named SQL relations, in the current or a later session.

Publishing creates one release with the staged records and the six marts. :func:`register_layers` registers
its 18 relations as temporary views, pinning the session to that release. Temporary views do not belong
to a database, so the layer is used as a name prefix: ``staging__stg_payments``,
``intermediate__int_recon_rollup``, ``marts__fct_reconciliation``.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tieout.functions.money import total
from tieout.jobs.refresh import build_marts, mart_writer
from tieout.model import CYCLE_COLUMN, CYCLE_FEEDS, LEDGERS, EXTRACT_TIME_COLUMN, Ledger
from tieout.operators.frames import literal_table, sql_text, union_by_name
from tieout.plans.ledgers import ROLLUP_TABLE, ledger_rollup, zeroed_ledger
from tieout.plans.marts import (
    DIMENSION_TABLE,
    EXPORT_TABLE,
    MART_TABLES,
    STAGED_RECORDS_TABLE,
    RECONCILIATION_TABLE,
    record_data_freshness,
)
from tieout.plans.staging import stage_all_feeds, staging_name, build_staging_relations
from tieout.quality.feed_health import extract_sizes
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import sized_for
from tieout.runtime.threads import map_concurrently, run_concurrently
from tieout.sources.feeds import read_feeds
from tieout.sources.warehouse import (
    MissingTableError,
    Release,
    Warehouse,
    get_current_release,
)


@dataclass(frozen=True)
class PublishedRelation:
    """A relation in the data model: either a ``view`` (computed on read) or a ``table`` (materialized)."""

    relation: str
    layer: str
    kind: str

    @property
    def name(self) -> str:
        return f"{self.layer}__{self.relation}"


def register_layers(
    spark: SparkSession, warehouse: str, database: str | None = None
) -> list[PublishedRelation]:
    """Register the latest release at ``warehouse`` as temporary views, without reading feeds or rebuilding.

    If ``database`` is given, the marts are also registered as its tables, e.g. ``marts.fct_reconciliation``,
    for tools that share the catalog. The catalog is updated one table at a time, so only the temporary
    views are guaranteed to reflect a single release.
    """
    release = get_current_release(spark, warehouse)
    if not all(name in release for name in (STAGED_RECORDS_TABLE, *MART_TABLES)):
        raise MissingTableError(
            f"{warehouse} has no published layers; run publish_layers"
        )
    records = release.read(STAGED_RECORDS_TABLE)
    marts = {mart: release.read(mart) for mart in MART_TABLES}

    def build_ledger_views(
        build_view: Callable[[DataFrame, Ledger], DataFrame],
    ) -> list[DataFrame]:
        return map_concurrently(
            spark, lambda ledger: build_view(records, ledger), LEDGERS
        )

    zeroed_dfs, rollup_dfs = map_concurrently(
        spark, build_ledger_views, (zeroed_ledger, ledger_rollup)
    )
    ledger_views = {
        f"int_{ledger.name}s_zeroed": df for ledger, df in zip(LEDGERS, zeroed_dfs)
    }
    layers = {
        ("staging", "view"): build_staging_relations(records, marts[DIMENSION_TABLE]),
        ("intermediate", "view"): {
            **ledger_views,
            ROLLUP_TABLE: union_by_name(rollup_dfs),
        },
        ("marts", "table"): marts,
    }
    relations = {
        PublishedRelation(name, *layer): df
        for layer, dfs_by_name in layers.items()
        for name, df in dfs_by_name.items()
    }
    for relation, df in relations.items():
        df.createOrReplaceTempView(relation.name)
    if database:
        _register_external_tables(release, marts, database)
    return list(relations)


def _register_external_tables(
    release: Release, marts: dict[str, DataFrame], database: str
) -> None:
    """Create external tables over the release's directories. No data is copied, and dropping a table keeps its files."""
    spark = release.warehouse.spark
    catalog_dir = f"{release.warehouse.root.path}/_catalog"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_text(catalog_dir)}"
    )
    for table in (f"`{database}`.{mart}" for mart in marts):
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} was not published by this job, and replacing it would delete its data"
            )
    for mart, df in marts.items():
        table = f"`{database}`.{mart}"
        is_partitioned = mart != DIMENSION_TABLE
        location = (
            f"{catalog_dir}/{mart}" if is_partitioned else release.locations(mart)[0]
        )
        partition_clause = f"PARTITIONED BY ({CYCLE_COLUMN})" if is_partitioned else ""
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet {partition_clause} LOCATION {sql_text(location)}"
        )
        partitions = [
            f"PARTITION ({CYCLE_COLUMN} = {sql_text(cycle)}) LOCATION {sql_text(*release.locations(mart, [cycle]))}"
            for cycle in release.cycles(mart)
        ]
        if partitions:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")


def store_layers(warehouse: Warehouse, source: str) -> None:
    """Publish the staged records and the six marts in one release, without a quality gate.

    The marts are built from the persisted records, so each row is cast only once. No layer exposes extract
    timestamps, so they are read once per extract rather than once per row.
    """
    feeds = read_feeds(warehouse.spark, source)
    records, accounts = stage_all_feeds(feeds)
    with sized_for(records), warehouse.publishing() as draft:
        staged, extracts = run_concurrently(
            warehouse.spark,
            lambda: draft.replace(
                STAGED_RECORDS_TABLE, records.drop(EXTRACT_TIME_COLUMN)
            ),
            lambda: materialize(
                extract_sizes({feed: feeds[feed] for feed in CYCLE_FEEDS})
            ),
        )
        record_data_freshness(
            draft, extracts.selectExpr("feed", f"at AS {EXTRACT_TIME_COLUMN}")
        )
        build_marts(staged, accounts, mart_writer(draft), audit=False)


@command
def publish_layers(
    spark: SparkSession, source: str, dest: str | None = None, database: str = "marts"
) -> DataFrame:
    """Publish all layers without a quality gate and return each relation's row and column counts.

    Staging and intermediate relations are exposed as views, and the marts are stored as tables.
    """

    def get_relation_stats(relation: PublishedRelation) -> dict:
        df = spark.table(relation.name)
        return {
            **asdict(relation),
            "row_count": df.count(),
            "column_count": len(df.columns),
        }

    warehouse = Warehouse(spark, dest)
    store_layers(warehouse, source)
    return literal_table(
        spark,
        map_concurrently(
            spark,
            get_relation_stats,
            register_layers(spark, warehouse.root.path, database),
        ),
    )


def _trace_ledger_lineage(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """Union a ledger's rows from every layer, with each relation populating its own lineage columns."""
    queries = [
        f"1 AS staged_rows, {ledger.detail.money} AS staged_amount FROM staging__{staging_name(ledger.detail)}",
        f"adjusted_amount AS repaired_amount FROM intermediate__int_{ledger.name}s_zeroed",
        f"1 AS fact_rows, adjusted_amount AS fact_amount FROM marts__{ledger.fact}",
        f"adjusted_detail_sum AS checked_amount FROM intermediate__{ROLLUP_TABLE} WHERE check_name = '{ledger.name}'",
        f"{ledger.name}_adjusted_sum AS verdict_amount FROM marts__{RECONCILIATION_TABLE}",
        f"{ledger.name}_adjusted_sum AS exported_amount FROM marts__{EXPORT_TABLE}",
    ]
    return union_by_name(
        spark.sql(f"SELECT '{ledger.name}' AS ledger, {CYCLE_COLUMN}, {query}")
        for query in queries
    )


@command
def trace_published_layers(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Trace each ledger's row counts and amounts from staging to export, as seen by a downstream reader.

    ``source`` is either a warehouse with published layers or raw feeds, which are first published to ``dest``.
    The views are registered in a separate session, so the caller's session is unaffected.
    """
    warehouse = Warehouse(spark, source)
    if STAGED_RECORDS_TABLE not in warehouse.current():
        warehouse = Warehouse(spark, dest)
        store_layers(warehouse, source)
    reader_session = spark.newSession()
    register_layers(reader_session, warehouse.root.path)
    lineage = union_by_name(
        _trace_ledger_lineage(reader_session, ledger) for ledger in LEDGERS
    )
    agg_exprs = [
        count(name).alias(name) if name.endswith("_rows") else total(name, name)
        for name in lineage.columns[2:]
    ]
    return lineage.groupBy("ledger", CYCLE_COLUMN).agg(*agg_exprs)
