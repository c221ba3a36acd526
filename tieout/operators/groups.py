"""Apply the same per-group transformation to both regular and skewed groups.

Transformations use two primitives: ``totals``, which adds group aggregates to each row, and
``running``, which adds an ordered running total. :func:`apply_per_group` runs them as window
functions after a single shuffle for regular groups, and without moving a whole group to one
partition for hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from tieout.operators.skew import (
    ROW_ID_COLUMN,
    SkewProfile,
    join_lookup,
    materialize_with_row_id,
    running_total,
    estimate_skew,
    windowed_running_total,
)
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import min_task_count

# Spark compares an eight-byte prefix of the first sort key before comparing full rows. IDs such as
# ACCT-000042 share a prefix, so a hash of the keys is used as the first sort key instead.
_SORT_PREFIX_COLUMN = "_sort_prefix"
_TASK_COLUMN = "_task"


@dataclass(frozen=True)
class GroupStrategy:
    """An execution strategy for per-group aggregates and running totals.

    ``totals(rows, keys, then_by=(), **aggregates)`` adds named SQL aggregates of each row's group. If this
    requires a sort, it also sorts by ``then_by`` so that a later step can reuse the ordering.
    ``running(rows, keys, order, name, value)`` adds a running total; see :func:`running_total`.
    """

    totals: Callable[..., DataFrame]
    running: Callable[..., DataFrame]


def get_partition_keys(rows: DataFrame, keys: Sequence[str]) -> Sequence[str]:
    """Return the grouping keys that avoid another shuffle when ``rows`` is partitioned by ``section``."""
    return [_TASK_COLUMN, *keys] if _TASK_COLUMN in rows.columns else keys


def _get_window_keys(rows: DataFrame, keys: Sequence[str]) -> Sequence[str]:
    return (
        [_SORT_PREFIX_COLUMN, *get_partition_keys(rows, keys)]
        if _SORT_PREFIX_COLUMN in rows.columns
        else keys
    )


def _windowed_group_running_total(
    rows: DataFrame, keys: Sequence[str], *summing
) -> DataFrame:
    return windowed_running_total(rows, _get_window_keys(rows, keys), *summing)


def _windowed_totals(
    rows: DataFrame, keys: Sequence[str], then_by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    unbounded_frame = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = unbounded_frame.partitionBy(*_get_window_keys(rows, keys)).orderBy(
        *then_by
    )
    return rows.withColumns(
        {name: expr(sql).over(group_window) for name, sql in aggregates.items()}
    )


def _joined_totals(
    rows: DataFrame, keys: Sequence[str], then_by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    materialized_df = materialize_with_row_id(rows)
    totals_df = materialized_df.groupBy(*keys).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )
    return join_lookup(materialized_df, materialize(totals_df), keys)


_WINDOW_STRATEGY = GroupStrategy(_windowed_totals, _windowed_group_running_total)
_SKEW_STRATEGY = GroupStrategy(_joined_totals, running_total)


def _assign_task_by_section(
    profile: SkewProfile, section: str, keys: Sequence[str], num_tasks: int
) -> Column:
    """Allocate each section a range of task IDs proportional to its size, and hash its groups into that range."""
    task_shares = [
        num_tasks * row_count / profile.ordinary_rows
        for row_count in profile.sections.values()
    ]
    hashes_sql = ", ".join(f"{section_hash}L" for section_hash in profile.sections)

    def lookup_by_section(values: Sequence[float]) -> Column:
        section_map = expr(
            f"map_from_arrays(array({hashes_sql}), array({', '.join(f'{value}D' for value in values)}))"
        )
        return try_element_at(section_map, xxhash64(section))

    hash_fraction = pmod(xxhash64(*keys), lit(2**24)) / 2**24
    task_position = (
        lookup_by_section([0, *accumulate(task_shares[:-1])])
        + lookup_by_section(task_shares) * hash_fraction
    )
    # A section missing from the sample is small enough for one task.
    return pmod(coalesce(floor(task_position), xxhash64(section)), lit(num_tasks)).cast(
        "int"
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    section: str | None = None,
) -> DataFrame:
    """Apply ``transform(rows, strategy)``, which must process each group of ``keys`` independently.

    For regular groups, every window and aggregation in ``transform`` whose keys include ``keys`` reuses
    a single shuffle. A scan of the key columns detects hot keys and sizes that shuffle, so the number
    of tasks grows with the input rather than the size of each task.

    ``section`` optionally names a low-cardinality key. Each task then holds as few of its values as
    possible, so the result can be written partitioned by that key without another shuffle.
    """
    profile = estimate_skew(rows, keys, section)
    is_hot = profile.hot
    num_tasks = min_task_count(rows, profile.ordinary_rows)
    regular_df = rows if is_hot is None else rows.filter(~is_hot)
    if section and num_tasks > 1:
        assigned_df = regular_df.withColumn(
            _TASK_COLUMN, _assign_task_by_section(profile, section, keys, num_tasks)
        )
        shuffled_df = assigned_df.repartitionById(num_tasks, _TASK_COLUMN)
    else:
        shuffled_df = regular_df.repartition(num_tasks, *keys)
    result_df = transform(
        shuffled_df.withColumn(_SORT_PREFIX_COLUMN, xxhash64(*keys)), _WINDOW_STRATEGY
    ).drop(_SORT_PREFIX_COLUMN, _TASK_COLUMN)
    return (
        result_df
        if is_hot is None
        else result_df.unionByName(
            transform(rows.filter(is_hot), _SKEW_STRATEGY).drop(ROW_ID_COLUMN)
        )
    )
