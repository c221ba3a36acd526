"""Archive the feed history as CSV and Parquet, and profile the CSV copy to check that it round-trips without loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tieout.functions.money import parse_cents_sql
from tieout.model import FEEDS, Feed
from tieout.operators.frames import literal_table, union_by_name
from tieout.runtime.commands import command
from tieout.runtime.files import Folder
from tieout.runtime.threads import map_concurrently
from tieout.sources.csv_files import csv_writer, read_csv
from tieout.sources.feeds import RawFeeds, feed_path, read_feeds
from tieout.sources.warehouse import Warehouse

ARCHIVE_NAME = "feed_archive"


def write_feeds(spark: SparkSession, feeds: RawFeeds, folder: str) -> None:
    """Write ``<feed>.csv`` and ``<feed>.parquet`` to a new folder, which can then be used as a feed source."""

    def write_feed(feed: Feed) -> None:
        csv_writer(feeds[feed]).save(f"{folder}/{feed.name}.csv")
        feeds[feed].write.parquet(feed_path(folder, feed))

    map_concurrently(spark, write_feed, feeds)


def read_csv_feeds(spark: SparkSession, folder: str) -> RawFeeds:
    """Read each feed's CSV copy from ``folder`` using its raw schema. Feeds without a CSV copy are skipped."""
    file_names = set(Folder(spark, folder).names())
    available_feeds = [feed for feed in FEEDS if f"{feed.name}.csv" in file_names]
    return {
        feed: read_csv(spark, f"{folder}/{feed.name}.csv", feed.raw_schema)
        for feed in available_feeds
    }


def profile_columns(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """Compute row, null and distinct counts for each feed column, plus a ``total`` of string lengths or cents.

    Each feed is scanned once. Value counts for all columns use map-side aggregation and share a single shuffle.
    """
    feed_columns = [(feed, name) for feed in feeds for name in feed.columns]

    def build_stack_args(feed: Feed, name: str) -> str:
        text_sql, cents_sql = (
            ("string(NULL)", name) if name == feed.money else (name, "bigint(NULL)")
        )
        return f"{feed_columns.index((feed, name))}L, {text_sql}, {cents_sql}"

    def unpivot_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        parsed_df = (
            raw_df.withColumn(feed.money, expr(parse_cents_sql(feed.money)))
            if feed.money
            else raw_df
        )
        stack_args = ", ".join(build_stack_args(feed, name) for name in feed.columns)
        return parsed_df.selectExpr(
            f"stack({len(feed.columns)}, {stack_args}) AS (slot, text, cents)"
        )

    value_counts_df = (
        union_by_name(unpivot_feed(feed, raw_df) for feed, raw_df in feeds.items())
        .groupBy("slot", "text", "cents")
        .count()
    )
    metrics_df = value_counts_df.groupBy("slot").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(text IS NULL AND cents IS NULL, count, 0)) AS null_count"),
        expr("count(text) + count(cents) AS distinct_count"),
        expr("sum(coalesce(char_length(text), cents) * count) AS total"),
    )
    schema_columns_df = literal_table(
        spark,
        [
            {"slot": slot, "feed": feed.name, "column_name": name}
            for slot, (feed, name) in enumerate(feed_columns)
        ],
    )
    # The metrics are small enough to broadcast: at most one row per schema column.
    return (
        schema_columns_df.join(broadcast(metrics_df), "slot", "left")
        .drop("slot")
        .fillna(0)
    )


@command
def feeds_csv_round_trip(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Archive the feeds as CSV and Parquet, replacing the previous archive, then read the CSV back and profile it."""
    with Warehouse(spark, dest).publishing() as draft:
        folder = draft.new_folder(ARCHIVE_NAME)
        write_feeds(spark, read_feeds(spark, source), folder)
    return profile_columns(spark, read_csv_feeds(spark, folder))
