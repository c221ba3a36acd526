"""Exact joins and running totals for skewed data, where one key may hold a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    ntile,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tieout.runtime.scratch import materialize
from tieout.runtime.settings import (
    BROADCAST_ROWS,
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
    target_task_count,
)

SAMPLES_PER_HOT_KEY = 100
SAMPLES_PER_SLICE = 50
MAX_SLICES = 10_000
ROW_ID_COLUMN = "_serial"


@dataclass(frozen=True)
class SkewProfile:
    """The predicate from :func:`detect_hot_keys` and estimated non-hot row counts, keyed by section hash."""

    hot: Column | None
    sections: dict[int, int]

    @property
    def ordinary_rows(self) -> int:
        return sum(self.sections.values())


def estimate_skew(
    rows: DataFrame, keys: Sequence[str], section: str | None = None
) -> SkewProfile:
    """Estimate skew from a sample of the key columns. ``section`` optionally names a low-cardinality key."""
    rows_per_task = TASK_ROWS.of(rows)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / rows_per_task)
    key_hash = xxhash64(*keys)
    pushdown_keys = [
        name
        for name, dtype in rows.dtypes
        if name in keys and dtype in ("string", "int", "bigint")
    ]
    grouping_cols = xxhash64(section or lit(0)).alias("section"), struct(
        key_hash, *pushdown_keys
    ).alias("key")
    counts_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(*grouping_cols)
        .rollup("section", "key")
        .count()
    )
    sample_counts = counts_df.filter(
        f"section IS NOT NULL AND (key IS NULL OR count > {rows_per_task * fraction})"
    ).collect()
    section_counts = {
        section_hash: size for section_hash, key, size in sample_counts if key is None
    }
    sample_size = sum(section_counts.values())
    hot_keys = []
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(rows),
        target_task_count(rows, round(sample_size / fraction)),
    )
    for section_hash, key, size in sample_counts:
        if key is not None and 2 * num_partitions * size >= sample_size:
            hot_keys.append(key)
            section_counts[section_hash] -= size
    non_hot_counts = {
        section_hash: round(size / fraction)
        for section_hash, size in sorted(section_counts.items())
        if size
    }
    return SkewProfile(
        _hot_key_predicate(hot_keys, key_hash, pushdown_keys) if hot_keys else None,
        non_hot_counts,
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys too large for one task, or None if there are no such keys.

    A key is hot if it would fill half of an average shuffle partition and has more than
    ``spark.tieout.taskRows`` rows, so there are at most two hot keys per partition at any data volume.
    Sizes are estimated from a sample of the key columns. Misclassifying a key affects only performance,
    since both execution paths are exact. The predicate never evaluates to null.
    """
    return estimate_skew(rows, keys).hot


def _hot_key_predicate(
    hot_keys: Sequence[Row], key_hash: Column, pushdown_keys: Sequence[str]
) -> Column:
    # The hash filter is sufficient, but plain column filters can be pushed down to skip Parquet row groups.
    pushdown_filters = [
        _null_safe_isin(name, [key[name] for key in hot_keys]) for name in pushdown_keys
    ]
    return reduce(and_, pushdown_filters, key_hash.isin([key[0] for key in hot_keys]))


def _null_safe_isin(name: str, values: list) -> Column:
    column = col(name)
    matches_non_null = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | column.isNull() if None in values else matches_non_null


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``rows`` to a narrow, materialized lookup table with unique keys, using null-safe equality.

    The lookup table is counted, and broadcast if it has at most ``spark.tieout.broadcastRows`` rows.
    Otherwise hot keys use a broadcast join against just their lookup rows, and the remaining keys use
    a shuffle join. The join keys must have the same types on both sides.
    """
    if lookup_df.count() <= BROADCAST_ROWS.of(rows):
        return _null_safe_join(rows, broadcast(lookup_df), keys, how)
    is_hot = detect_hot_keys(rows, keys)
    if is_hot is None:
        return _null_safe_join(rows, lookup_df, keys, how)
    shuffle_joined_df = _null_safe_join(rows.filter(~is_hot), lookup_df, keys, how)
    return shuffle_joined_df.unionByName(
        _null_safe_join(
            rows.filter(is_hot), broadcast(lookup_df.filter(is_hot)), keys, how
        )
    )


def materialize_with_row_id(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, adding a ``ROW_ID_COLUMN`` that is stable across retries.

    A DataFrame that already has this column is returned unchanged.
    """
    return (
        rows
        if ROW_ID_COLUMN in rows.columns
        else materialize(rows.withColumn(ROW_ID_COLUMN, monotonically_increasing_id()))
    )


def windowed_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: str = "1",
) -> DataFrame:
    """Compute :func:`running_total` with a window function, for groups known to fit in one task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(expr, order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn(
        name, when(expr(value).isNotNull(), F.sum(expr(value)).over(running_window))
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: str = "1",
) -> DataFrame:
    """Add column ``name`` with the per-group running total of ``value``, for groups of any size.

    ``order`` (ascending, nulls first) and ``value`` are SQL expressions; the default value produces
    row numbers starting at 1. Rows with a null value are excluded from the sum and get a null total.

    Large groups are range-partitioned into slices of roughly equal size. Each slice is summed in its
    own task, then offset by the group's total from preceding slices. Row IDs break ties, so even a
    large number of identical rows is spread across slices.
    """
    materialized_df = materialize_with_row_id(rows)
    non_null_df = materialized_df.filter(f"({value}) IS NOT NULL")
    size, max_group_size = (
        non_null_df.groupBy(*keys)
        .count()
        .selectExpr("sum(count)", "max(count)")
        .fillna(0)
        .first()
    )
    num_tasks = target_task_count(rows, size)
    if max_group_size <= TASK_ROWS.of(rows):
        totals_df = windowed_running_total(
            non_null_df.repartition(num_tasks, *keys), keys, order, name, value
        )
    else:
        num_slices = min(num_tasks, MAX_SLICES)
        sliced_df = _with_slice_id(
            non_null_df,
            [*map(col, keys), *map(expr, order), col(ROW_ID_COLUMN)],
            num_slices,
            size,
        )
        totals_df = _running_total_by_slice(
            sliced_df, num_slices, keys, order, name, value
        )
    return totals_df.unionByName(
        materialized_df.filter(f"({value}) IS NULL"), allowMissingColumns=True
    ).drop(ROW_ID_COLUMN)


def _with_slice_id(
    rows: DataFrame, order: Sequence[Column], num_slices: int, size: int
) -> DataFrame:
    """Add a ``_slice`` ID that is non-decreasing in ``order``, by binary search over sampled range boundaries."""
    sort_key = struct(
        *[column.alias(f"field_{index}") for index, column in enumerate(order)]
    )
    sliced_df = rows.withColumns({"_place": sort_key, "_slice": lit(0)})
    sample_df = sliced_df.select("_place").sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / size), seed=0
    )
    tiles_df = sample_df.withColumn(
        "_tile", ntile(num_slices).over(Window.orderBy("_place"))
    ).filter("_tile > 1")
    boundaries = [
        boundary
        for _, boundary in sorted(
            tiles_df.groupBy("_tile").agg(to_json(F.min("_place"))).collect()
        )
    ]
    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(sliced_df.schema["_place"].dataType)
    )
    # Use one projection per step so that the search stays within Spark's codegen.
    for bit in reversed(range(len(boundaries).bit_length())):
        reaches_boundary = get(boundary_array, expr(f"_slice + {2**bit - 1}")) <= col(
            "_place"
        )
        sliced_df = sliced_df.withColumn(
            "_slice", when(reaches_boundary, 2**bit).otherwise(0) + col("_slice")
        )
    return sliced_df.drop("_place")


def _running_total_by_slice(
    sliced_df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(expr(f"sum({value}) AS _sum"))
        .select(*slice_keys, F.sum("_sum").over(preceding_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    # Force one task per slice. Otherwise Spark would coalesce slices whose similar rows compress well.
    local_totals_df = windowed_running_total(
        sliced_df.repartitionById(num_slices, "_slice"), slice_keys, order, name, value
    )
    total = expr(f"{name} + coalesce(_carried, 0)").cast(
        local_totals_df.schema[name].dataType
    )
    # Only groups that span a slice boundary have an offset, so at most MAX_SLICES rows are broadcast.
    result_df = _null_safe_join(
        local_totals_df, broadcast(offsets_df), slice_keys, "left"
    ).withColumn(name, total)
    return result_df.drop("_slice", "_carried")
