"""Zero out duplicate detail lines and reconcile the detail to a control total.

Within a reconciliation unit, a line is a *duplicate* if a line with a smaller ID has the same amount.
The unit's *excess* is the sum of its lines minus its target. Duplicates with the same sign as the
excess are zeroed while their running total stays within the excess: all second occurrences in ID
order, then all third occurrences, and so on. The repair stops at the first duplicate too large to
zero. It never removes a line, changes a first occurrence, or makes the excess grow or change sign.

:func:`zero_out` and :func:`tie_out` apply this to any pair of tables. The underlying steps operate on
*entries*: the union of detail lines and summary rows, with the unit's keys, ``is_summary``,
``record_id`` and ``amount`` (an integer or a decimal). The union replaces a join between detail and
summary, so the whole computation needs a single shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tieout.operators.frames import union_by_name
from tieout.operators.groups import GroupStrategy, apply_per_group

REPAIR_COLUMNS = (
    "is_duplicate",
    "is_zeroed",
    "adjusted_amount",
    "target_amount",
    "raw_detail_sum",
    "excess_amount",
)

# Lines whose removal would move their unit toward its target. No other line can be zeroed.
REDUCES_EXCESS_SQL = (
    "((amount > 0 AND excess_amount > 0) OR (amount < 0 AND excess_amount < 0))"
)
# Entries that determine whether a unit ties out. Matches no detail lines in an already balanced unit.
AFFECTS_REPAIR_SQL = f"is_summary OR {REDUCES_EXCESS_SQL}"


def stated(column: str) -> str:
    """Return a SQL aggregate that selects ``column`` from the summary row with the highest ID."""
    return f"max_by({column}, IF(is_summary, record_id, NULL))"


def number_occurrences(
    entries: DataFrame, keys: Sequence[str], groups: GroupStrategy
) -> DataFrame:
    """Add ``occurrence``, each line's row number per unit and amount in ID order, and ``is_duplicate``."""
    ranked_df = groups.running(
        entries,
        [*keys, "amount"],
        ["record_id"],
        "occurrence",
        "IF(is_summary, NULL, 1)",
    )
    return ranked_df.selectExpr("*", "coalesce(occurrence > 1, false) AS is_duplicate")


def measure_excess(
    entries: DataFrame, keys: Sequence[str], groups: GroupStrategy, **other_totals: str
) -> DataFrame:
    """Add each unit's target, detail sum and excess. The excess treats a missing target as 0."""
    aggregates = {
        "target_amount": stated("amount"),
        "raw_detail_sum": "sum(IF(is_summary, NULL, amount))",
    }
    totals_df = groups.totals(
        entries, keys, then_by=["amount", "record_id"], **aggregates, **other_totals
    )
    return totals_df.selectExpr(
        "*", "raw_detail_sum - coalesce(target_amount, 0) AS excess_amount"
    )


def add_duplicate_running_total(
    ranked_df: DataFrame, keys: Sequence[str], groups: GroupStrategy, among: str
) -> DataFrame:
    """Add ``running_total`` to the duplicates that match the SQL predicate ``among``, in repair order."""
    amount_sql = f"IF(is_duplicate AND ({among}), amount, NULL)"
    return groups.running(
        ranked_df, keys, ["occurrence", "record_id"], "running_total", amount_sql
    )


def repair(
    entries: DataFrame,
    keys: Sequence[str],
    groups: GroupStrategy,
    only: str = "true",
    **other_totals,
) -> DataFrame:
    """Add ``REPAIR_COLUMNS`` to the entries. Candidates for zeroing also get a ``running_total``.

    ``only`` is a SQL filter applied after the unit totals are computed. It must keep either all or none
    of a unit's lines that match ``REDUCES_EXCESS_SQL``. ``other_totals`` are additional SQL aggregates
    over the whole unit, computed in the same pass as its sum.
    """
    return zero_duplicates(
        measure_excess(entries, keys, groups, **other_totals).filter(only), keys, groups
    )


def zero_duplicates(
    excess_df: DataFrame, keys: Sequence[str], groups: GroupStrategy
) -> DataFrame:
    """Apply the zero-out repair to entries that already have their unit's ``excess_amount``."""
    return _zero_ranked_duplicates(
        number_occurrences(excess_df, keys, groups), keys, groups
    )


def _zero_ranked_duplicates(
    ranked_df: DataFrame, keys: Sequence[str], groups: GroupStrategy
) -> DataFrame:
    within_excess_sql = "coalesce(abs(running_total) <= abs(excess_amount), false)"
    return add_duplicate_running_total(
        ranked_df, keys, groups, REDUCES_EXCESS_SQL
    ).selectExpr(
        "*",
        f"{within_excess_sql} AS is_zeroed",
        f"IF({within_excess_sql}, 0, amount) AS adjusted_amount",
    )


def tie_out_measures(tolerance: int | Decimal, among: str = "true") -> dict[str, str]:
    """Return the SQL aggregates that reconcile a unit, over its repaired entries that match ``among``.

    The residual and check result are null if the target is missing or null. Line counts and duplicate
    metrics need every entry; the other measures need only entries that match ``AFFECTS_REPAIR_SQL``.
    """

    def build_sum_sql(condition: str) -> str:
        return f"coalesce(sum(IF({among} AND {condition}, amount, NULL)), 0)"

    def build_count_sql(condition: str) -> str:
        return f"count_if({among} AND {condition})"

    target_sql = f"max(IF({among}, target_amount, NULL))"
    raw_sum_sql = f"coalesce(max(IF({among}, raw_detail_sum, NULL)), 0)"
    adjusted_sum_sql = f"({raw_sum_sql} - {build_sum_sql('is_zeroed')})"
    return {
        "has_summary": f"bool_or({among} AND is_summary)",
        "target_amount": target_sql,
        "raw_detail_sum": raw_sum_sql,
        "adjusted_detail_sum": adjusted_sum_sql,
        "detail_rows": build_count_sql("NOT is_summary"),
        "duplicate_rows": build_count_sql("is_duplicate"),
        "duplicate_amount": build_sum_sql("is_duplicate"),
        "zeroed_rows": build_count_sql("is_zeroed"),
        "zeroed_amount": build_sum_sql("is_zeroed"),
        "zero_out_applied": f"{build_count_sql('is_zeroed')} > 0",
        "check_passed": f"abs({adjusted_sum_sql} - {target_sql}) <= {tolerance}",
        "residual_after_dedupe": f"abs({adjusted_sum_sql} - {target_sql})",
    }


def aggregate_unit_totals(
    repaired_df: DataFrame, keys: Sequence[str], tolerance: int | Decimal
) -> DataFrame:
    """Return one row of :func:`tie_out_measures` per unit, including units without a summary row."""
    measures = [
        expr(f"{sql} AS {name}") for name, sql in tie_out_measures(tolerance).items()
    ]
    return repaired_df.groupBy(*keys).agg(*measures)


def compute_repaired_totals(
    entries: DataFrame,
    keys: Sequence[str],
    groups: GroupStrategy,
    tolerance: int | Decimal,
    only: str = "true",
) -> DataFrame:
    """Compute repaired unit totals for callers that don't need line-level output.

    Equivalent to :func:`repair` followed by :func:`aggregate_unit_totals`. First occurrences are not needed
    once summed and counted, so if a unit has a summary row to hold its totals, only that row and the
    duplicates are sorted into repair order. ``only`` works as in :func:`repair` and may also reference
    ``has_summary``.
    """
    aggregates = {
        "line_count": "sum(IF(is_summary, 0, 1))",
        "has_summary": "max(is_summary)",
    }
    excess_df = measure_excess(entries, keys, groups, **aggregates).filter(only)
    pruned_df = number_occurrences(excess_df, keys, groups).filter(
        "is_summary OR is_duplicate OR NOT has_summary"
    )
    measures = tie_out_measures(tolerance) | {
        "detail_rows": "coalesce(max(line_count), 0)"
    }
    grouped_by_unit = _zero_ranked_duplicates(pruned_df, keys, groups).groupBy(*keys)
    return grouped_by_unit.agg(
        *[expr(f"{sql} AS {name}") for name, sql in measures.items()]
    )


@dataclass(frozen=True)
class Side:
    """The detail or summary input of a tie-out.

    ``amount`` names an integer or decimal column. ``order`` names the column that orders a unit's
    detail lines or selects its latest summary row, and must have the same type on both sides.
    It is optional for a summary with one row per unit.
    """

    rows: DataFrame
    amount: str
    order: str | None = None


def _build_entries(
    detail: Side, summary: Side, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    if detail.order is None:
        raise ValueError(
            "the detail needs an order, or the repair would not be repeatable"
        )

    def build_entry_columns(side: Side, is_summary: bool) -> list[Column]:
        # Wrap the order in a struct so that max_by does not skip a summary row whose order is null.
        order_col = col(side.order) if side.order else lit(None)
        return [
            lit(is_summary).alias("is_summary"),
            col(side.amount).alias("amount"),
            struct(order_col.alias("id")).alias("record_id"),
        ]

    detail_df = detail.rows.select(*keys, *build_entry_columns(detail, False), *carry)
    entries = union_by_name(
        [
            detail_df,
            summary.rows.dropna(subset=list(keys)).select(
                *keys, *build_entry_columns(summary, True)
            ),
        ]
    )
    if entries.schema["amount"].dataType.typeName() not in (
        "short",
        "integer",
        "long",
        "decimal",
    ):
        raise TypeError(
            "amounts must be integers or decimals, so that they compare and add exactly"
        )
    return entries


def zero_out(
    detail: Side, summary: Side, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return every detail line with its original and adjusted amounts, plus the columns in ``carry``.

    Units without a summary row, including all units with a null key, are repaired toward a target of 0.
    """
    entries = _build_entries(detail, summary, keys, carry)
    repaired_df = apply_per_group(
        entries, keys, lambda rows, groups: repair(rows, keys, groups)
    ).filter("NOT is_summary")
    renamed_df = repaired_df.withColumns(
        {"record_id": col("record_id.id"), "original_amount": col("amount")}
    )
    return renamed_df.select(
        "record_id", *keys, "original_amount", *REPAIR_COLUMNS, *carry
    )


def tie_out(
    detail: Side, summary: Side, keys: Sequence[str], tolerance: int | Decimal = 0
) -> DataFrame:
    """Return one row per summary unit, reporting whether its repaired detail matches within ``tolerance``.

    The tolerance uses the same denomination as the amounts. A unit without lines has a detail sum of 0.
    """

    def compute_totals(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        return compute_repaired_totals(
            rows, keys, groups, tolerance, only="has_summary"
        )

    return apply_per_group(
        _build_entries(detail, summary, keys), keys, compute_totals
    ).drop("has_summary")
