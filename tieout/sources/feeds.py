"""Read the raw feeds from a feed folder, or from the history tables of a warehouse.

A feed folder contains one Parquet file or directory per feed, named ``<feed>.parquet``.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, raise_error, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tieout.model import FEEDS, Feed
from tieout.operators.frames import literal_table, union_by_name
from tieout.runtime.files import Folder
from tieout.runtime.threads import map_concurrently
from tieout.sources.warehouse import MissingTableError, get_current_release

RawFeeds = Mapping[Feed, DataFrame]

# SQL literals that mark a column as missing from a file. They are outside the range of valid feed values.
MISSING_COLUMN_SENTINELS = {
    StringType(): "'\U0010ffff absent'",
    DoubleType(): "-1.0E308D",
}


class FeedError(Exception):
    """Raised when a feed does not match its definition."""


class MissingFeedError(FeedError):
    """Raised when a feed has no files."""


def feed_path(folder: str, feed: Feed) -> str:
    return f"{folder}/{feed.name}.parquet"


def has_feed(spark: SparkSession, source: str, feed: Feed) -> bool:
    return (
        feed.name in get_current_release(spark, source)
        or Folder(spark, feed_path(source, feed)).exists()
    )


def read_feeds(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> RawFeeds:
    """Read the raw feeds in full, validating their files against the declared schemas.

    Spark would otherwise read a missing column as nulls, silently turning every reconciliation result RED.
    """
    release = get_current_release(spark, source)
    file_feeds = [feed for feed in feeds if feed.name not in release]
    if release.number and (
        missing_feeds := [
            feed.name for feed in file_feeds if not has_feed(spark, source, feed)
        ]
    ):
        raise MissingTableError(
            f"the warehouse {source} has no history of {', '.join(missing_feeds)}; run load_raw_feeds"
        )
    validated_dfs = dict(
        zip(
            file_feeds,
            map_concurrently(
                spark, lambda feed: _read_validated(spark, source, feed), file_feeds
            ),
        )
    )
    return {
        feed: validated_dfs[feed] if feed in validated_dfs else release.read(feed.name)
        for feed in feeds
    }


def read_feed(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    return read_feeds(spark, source, [feed])[feed]


def _read_validated(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    try:
        raw_df = spark.read.parquet(feed_path(folder, feed))
    except AnalysisException as error:
        raise MissingFeedError(
            f"feed {feed.name} cannot be read ({error.getCondition()})"
        ) from error
    actual_types = dict(raw_df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in feed.raw_schema
    }
    mismatches = [
        f"{feed.name}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise FeedError("; ".join(mismatches))
    if Folder(spark, feed_path(folder, feed)).is_directory():
        _validate_file_schemas(spark, folder, feed)
    return (
        raw_df if tuple(actual_types) == feed.columns else raw_df.select(*feed.columns)
    )


def _validate_file_schemas(spark: SparkSession, folder: str, feed: Feed) -> None:
    """Check all files for missing columns, as Spark infers the schema from only one. Statistics prune valid files."""
    raw_df = spark.read.schema(_schema_with_sentinels(feed)).parquet(
        feed_path(folder, feed)
    )
    (error_message,) = (
        raw_df.filter(_missing_column_predicate(feed))
        .select(F.min(_missing_column_message(feed)))
        .first()
    )
    if error_message:
        raise FeedError(error_message)


def _schema_with_sentinels(feed: Feed) -> StructType:
    """Return the feed's schema with missing columns defaulting to ``MISSING_COLUMN_SENTINELS`` instead of null."""
    fields = [(field.name, field.dataType) for field in feed.raw_schema]
    return StructType(
        [
            StructField(
                name,
                dtype,
                metadata={"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[dtype]},
            )
            for name, dtype in fields
        ]
    )


def _missing_column_predicate(feed: Feed) -> Column:
    return expr(
        " OR ".join(
            f"{field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]}"
            for field in feed.raw_schema
        )
    )


def _missing_column_message(feed: Feed) -> Column:
    name_exprs = (
        f"IF({field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]}, '{feed.name}.{field.name}', NULL)"
        for field in feed.raw_schema
    )
    return expr(
        f"_metadata.file_name || ' lacks ' || concat_ws(', ', {', '.join(name_exprs)})"
    )


def stream_feeds(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed],
    max_files: int | None = None,
) -> RawFeeds:
    """Read the feeds as file streams. New files may arrive in a feed's directory at any time.

    A file that is missing a declared column fails the stream before its micro-batch commits.
    """

    def read_stream(feed: Feed) -> DataFrame:
        with suppress(MissingFeedError):
            _read_validated(spark, folder, feed)
        reader = spark.readStream.schema(_schema_with_sentinels(feed))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Use a glob so the path can match either a single file or a directory.
        raw_df = reader.parquet(f"{folder}/{{{feed.name}.parquet}}")
        validated_df = raw_df.filter(
            when(
                _missing_column_predicate(feed),
                raise_error(_missing_column_message(feed)),
            ).otherwise(True)
        )
        return validated_df.select(
            *(col(name).alias(name, metadata={}) for name in feed.columns)
        )

    return {feed: read_stream(feed) for feed in feeds}


def select_record_ids(feeds: RawFeeds) -> DataFrame:
    """Return the ``feed`` name and ``record_id`` of every row in the feeds."""
    return union_by_name(
        raw_df.selectExpr(f"'{feed.name}' AS feed", f"{feed.id} AS record_id")
        for feed, raw_df in feeds.items()
    )


def fill_missing_feeds(per_feed_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per ``feed``, with nulls for feeds that have no row in ``per_feed_df``."""
    feed_names_df = literal_table(
        per_feed_df.sparkSession, [{"feed": feed.name} for feed in feeds]
    )
    return feed_names_df.join(broadcast(per_feed_df), "feed", "left")
