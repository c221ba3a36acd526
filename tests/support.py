"""Helpers for comparing results and configuring the Spark session."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.books import TABLE_SCHEMAS
from tieout.model import CYCLE_FEEDS
from tieout.runtime.settings import BROADCAST_ROWS, TASK_ROWS
from tieout.specs import get_spec_query


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to 9 decimal places to ignore floating-point error."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def connect_duckdb(
    source: str, feed_view: str = "SELECT * FROM {rows}"
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view per table in ``source``. ``feed_view`` may filter the cycle feeds."""
    connection = duckdb.connect()
    cycle_feeds = {feed.name for feed in CYCLE_FEEDS}
    for name in TABLE_SCHEMAS:
        view_sql = feed_view if name in cycle_feeds else "SELECT * FROM {rows}"
        connection.execute(
            f"CREATE VIEW {name} AS "
            + view_sql.format(rows=f"'{source}/{name}.parquet'")
        )
    return connection


def get_expected_rows(
    source: str, query_name: str, feed_view: str = "SELECT * FROM {rows}"
) -> Counter:
    return to_multiset(
        connect_duckdb(source, feed_view).execute(get_spec_query(query_name)).fetchall()
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_size_thresholds(
    spark: SparkSession, task_rows: int, broadcast_rows: int = 1000
):
    """Lower the row thresholds so that small datasets exercise the hot-key code paths."""
    return settings(
        spark, {TASK_ROWS.name: task_rows, BROADCAST_ROWS.name: broadcast_rows}
    )


def get_parquet_mtimes(directory: Path) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {str(file): file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
