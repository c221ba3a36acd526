"""Fill a budget greedily: scan each group's items in order and select each one that fits the remaining budget."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup, running_total
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import TASK_ROWS


def greedy_fill(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``taken_items`` and ``taken_size`` for each group with at least one selected item.

    ``items`` must have the key columns, a ``place`` sort key that is unique within the group, a positive
    bigint ``size``, and the group's bigint ``budget``.

    A group small enough for one task is processed sequentially. Larger groups go through distributed passes
    until the remainder is small enough. Each pass at least halves the budget and drops items that exceed it.
    """
    partial_results = []
    while True:
        items = materialize(
            items.filter("size <= budget").select(*keys, "place", "size", "budget")
        )
        large_groups = (
            items.groupBy(*keys)
            .count()
            .filter(col("count") > TASK_ROWS.of(items))
            .select(*keys)
        )
        if large_groups.isEmpty():
            break
        large_groups = materialize(large_groups)
        partial_results.append(
            _fill_sequentially(join_lookup(items, large_groups, keys, "anti"), keys)
        )
        pass_result = materialize(
            _halve_budget(join_lookup(items, large_groups, keys, "semi"), keys)
        )
        partial_results.append(
            pass_result.filter("is_taken").selectExpr(
                *keys, "1L AS taken_items", "size AS taken_size"
            )
        )
        items = pass_result.filter("place > stop.place").withColumn(
            "budget", expr("budget - stop.spent")
        )
    grouped = union_by_name(
        [*partial_results, _fill_sequentially(items, keys)]
    ).groupBy(*keys)
    return grouped.agg(
        expr("sum(taken_items) AS taken_items"), expr("sum(taken_size) AS taken_size")
    )


def _fill_sequentially(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    ordered_sizes = items.groupBy(*keys, "budget").agg(
        expr("sort_array(collect_list(struct(place, size))).size AS sizes")
    )
    fill_sql = """aggregate(sizes, struct(0L AS taken_items, 0L AS taken_size), (so_far, size) ->
        IF(so_far.taken_size + size <= budget,
           struct(so_far.taken_items + 1 AS taken_items, so_far.taken_size + size AS taken_size),
           so_far))"""
    return ordered_sizes.selectExpr(*keys, f"{fill_sql} AS walk").select(
        *keys, "walk.*"
    )


def _halve_budget(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the selected items up to ``stop``, the first item at which at least half of the budget is spent.

    Up to that point, every small item (at most half the budget) fits. The amount spent before any item is
    therefore the running total of the small items, and the first large item that fits is the ``stop``.
    A group that never spends half its budget has a null ``stop`` and needs no further passes.
    """
    classified = items.selectExpr("*", "size <= budget - size AS is_small")
    with_totals = running_total(
        classified, keys, ["place"], "small_total", "IF(is_small, size, 0)"
    )
    with_spent = materialize(
        with_totals.selectExpr("*", "small_total + IF(is_small, 0, size) AS spent")
    )
    stop_candidates = with_spent.filter(
        "spent <= budget AND spent >= budget - spent"
    ).groupBy(*keys)
    with_stop = join_lookup(
        with_spent,
        materialize(stop_candidates.agg(expr("min(struct(place, spent)) AS stop"))),
        keys,
    )
    is_taken = "IF(is_small, stop IS NULL OR place <= stop.place, place <=> stop.place)"
    return with_stop.withColumn("is_taken", expr(is_taken))
