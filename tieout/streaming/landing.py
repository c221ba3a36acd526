"""Ingest streaming feed records into typed, deduplicated history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.money import total
from tieout.model import CYCLE_COLUMN, CYCLE_FEEDS, UNIT_KEYS, Feed
from tieout.operators.frames import union_by_name
from tieout.plans.staging import stage_records, select_staged_feed
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.runtime.threads import map_concurrently
from tieout.sources.feeds import stream_feeds
from tieout.sources.warehouse import Draft, Warehouse, collect_cycles
from tieout.streaming.runner import run_stream


def history_table_name(feed: Feed) -> str:
    return f"history_{feed.name}"


def _append_new_records(draft: Draft, batch: DataFrame) -> None:
    """Append new records, deduplicating by id against the affected cycle partitions.

    A duplicate always has the same cycle as its original, so this detects arbitrarily late duplicates
    without keeping every id in streaming state.
    """
    incoming_df = materialize(
        batch.distinct(), partition_by=["feed"], session=draft.warehouse.spark
    )
    affected_cycles = collect_cycles(incoming_df)

    def append_feed(feed: Feed) -> None:
        table = history_table_name(feed)
        feed_df = select_staged_feed(incoming_df, feed)
        if table in draft:
            feed_df = feed_df.join(draft.read(table, affected_cycles), feed.id, "anti")
        draft.append(table, feed_df, by_cycle=True)

    map_concurrently(incoming_df.sparkSession, append_feed, CYCLE_FEEDS)


@command
def stream_land_feeds(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the cycle feeds into deduplicated history tables and return totals per feed and cycle."""
    warehouse = Warehouse(spark, dest)
    records_df = stage_records(stream_feeds(spark, source, CYCLE_FEEDS, max_files))
    run_stream(
        records_df.drop("generated_at"),
        warehouse,
        "history",
        _append_new_records,
        every,
    )
    release = warehouse.current()
    history_df = union_by_name(
        release.read(history_table_name(feed)).selectExpr(
            f"'{feed.name}' AS feed", *UNIT_KEYS, f"{feed.money} AS amount"
        )
        for feed in CYCLE_FEEDS
    )
    return history_df.groupBy("feed", CYCLE_COLUMN).agg(
        expr("count(*) AS stored_rows"),
        expr("count(DISTINCT account_id) AS accounts"),
        total("amount", "total_amount"),
    )
