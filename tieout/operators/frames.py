"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame from literal rows, such as feed names, without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
