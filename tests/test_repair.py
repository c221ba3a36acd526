"""Test the generic duplicate repair and tie-out against worked examples and a pure Python reference implementation."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, get_physical_plan, override_size_thresholds
from tieout import Side, tie_out, zero_out

NO_SUMMARY = "no summary"

# Each case is (amounts in ID order, target total, expected duplicate IDs, expected zeroed IDs, expected residual).
REPAIR_CASES = {
    "payment posted twice": (["341.50", "467.99", "341.50"], "809.49", [3], [3], "0"),
    "honest repeat": ([50, 50], 100, [2], [], "0"),
    "one copy too many": ([50, 50, 50], 100, [2, 3], [2], "0"),
    "credit posted twice": ([30, -20, -20], 10, [3], [3], "0"),
    "large duplicate blocks a small one": ([100, 100, 30, 30], 230, [2, 4], [], "30"),
    "small duplicate comes first": ([30, 30, 100, 100], 230, [2, 4], [2], "0"),
    "second copies go before third": ([10, 10, 10, 25, 25], 45, [2, 3, 5], [2, 5], "0"),
    "duplicate and shortfall": ([100, 100], 120, [2], [], "80"),
    "partial repair": ([40, 40, 70], 100, [2], [2], "10"),
    "at the tolerance": (["100.01"], 100, [], [], "0.01"),
    "past the tolerance": (["100.02"], 100, [], [], "0.02"),
    "repair would overshoot by a cent": ([50, 50], "50.01", [2], [], "49.99"),
    "both signs repeated": ([50, 50, -20, -20], 30, [2, 4], [], "30"),
    "no lines and nothing due": ([], 0, [], [], "0"),
    "no lines but something due": ([], 12, [], [], "12"),
    "no summary": ([50, 50], NO_SUMMARY, [2], [2], None),
    "zero amounts": ([0, 0, 10], 5, [2], [], "5"),
    "null amounts": ([None, None, 10], 10, [2], [], "0"),
    "null target": ([10], None, [], [], None),
}


def money(value) -> Decimal | None:
    return None if value is None else Decimal(value)


@pytest.fixture(scope="module")
def worked(spark):
    lines = [
        (name, line_id, money(amount))
        for name, case in REPAIR_CASES.items()
        for line_id, amount in enumerate(case[0], 1)
    ]
    totals = [
        (name, money(case[1]))
        for name, case in REPAIR_CASES.items()
        if case[1] != NO_SUMMARY
    ]
    detail = Side(
        spark.createDataFrame(lines[::-1], "unit string, n int, paid decimal(12,2)"),
        "paid",
        order="n",
    )
    summary = Side(
        spark.createDataFrame(totals, "unit string, due decimal(12,2)"), "due"
    )
    checks_df = tie_out(detail, summary, ["unit"], Decimal("0.01"))
    return zero_out(detail, summary, ["unit"]).collect(), {
        check.unit: check for check in checks_df.collect()
    }


@pytest.mark.parametrize("name", REPAIR_CASES)
def test_worked_example(worked, name):
    amounts, target, duplicate_ids, zeroed_ids, residual = REPAIR_CASES[name]
    lines = sorted(
        (line for line in worked[0] if line.unit == name),
        key=lambda line: line.record_id,
    )
    assert [line.original_amount for line in lines] == list(map(money, amounts))
    assert [line.record_id for line in lines if line.is_duplicate] == duplicate_ids
    assert [line.record_id for line in lines if line.is_zeroed] == zeroed_ids
    assert all(
        line.adjusted_amount == (0 if line.is_zeroed else line.original_amount)
        for line in lines
    )
    if target == NO_SUMMARY:
        assert name not in worked[1]
    else:
        assert worked[1][name].residual_after_dedupe == money(residual)
        assert worked[1][name].check_passed == (
            None if residual is None else money(residual) <= Decimal("0.01")
        )


def compute_reference_repair(lines: list[tuple], target: int | None) -> list[tuple]:
    """Repair one unit's ``(id, amount)`` lines and return ``(id, amount, is_duplicate, is_zeroed)`` tuples."""
    amount_counts, numbered_lines = Counter(), []
    for line_id, amount in sorted(lines, key=lambda line: line[0]):
        amount_counts[amount] += 1
        numbered_lines.append((amount_counts[amount], line_id, amount))
    excess = sum(amount or 0 for _, amount in lines) - (target or 0)
    remaining_excess, result = abs(excess), []
    for occurrence, line_id, amount in sorted(
        numbered_lines, key=lambda line: line[:2]
    ):
        is_candidate = occurrence > 1 and (amount or 0) * excess > 0
        remaining_excess -= abs(amount) if is_candidate else 0
        result.append(
            (line_id, amount, occurrence > 1, is_candidate and remaining_excess >= 0)
        )
    return result


@pytest.mark.parametrize(
    "task_rows", [10**6, 40], ids=["whole units", "hot units spread"]
)
def test_repair_matches_reference_on_random_ledgers(spark, task_rows):
    rng = random.Random(5)
    ids = iter(rng.sample(range(10**6), 10**4))
    lines, totals, expected = [], [], []
    for unit in [None, *range(150)]:
        unit_lines = []
        for _ in range(300 if unit in (None, 0, 1) else rng.randint(0, 8)):
            line = (
                f"L-{next(ids)}",
                rng.choice([5, 5, 5, 7, 12, 40, -5, -5, -9, 0, None]),
            )
            unit_lines += [line] * rng.choice([1, 1, 1, 1, 2, 3])
        total = sum(amount or 0 for _, amount in unit_lines)
        gaps = {0: [500], 1: [-300]}.get(unit, [0, 5, 7, 12, 17, -5, -14, 60])
        summary_versions = [
            (unit, f"S-{next(ids)}", total - rng.choice(gaps))
            for _ in range(rng.choice([1, 1, 2]))
        ]
        lines += [(unit, *line) for line in unit_lines]
        totals += summary_versions
        target = None if unit is None else max(summary_versions)[2]
        expected += [
            (unit, *line) for line in compute_reference_repair(unit_lines, target)
        ]
    rng.shuffle(lines)

    schema = "unit int, id string, cents bigint"
    detail, summary = (
        Side(spark.createDataFrame(rows, schema), "cents", order="id")
        for rows in (lines, totals)
    )
    with override_size_thresholds(spark, task_rows):
        repaired_df = zero_out(detail, summary, ["unit"])
    assert ("BroadcastHashJoin" in get_physical_plan(repaired_df)) == (task_rows == 40)
    assert to_multiset(
        repaired_df.select(
            "unit", "record_id", "original_amount", "is_duplicate", "is_zeroed"
        )
    ) == to_multiset(expected)


AMOUNTS = st.lists(st.sampled_from([None, 0, 1, 3, 10, -1, -4]), max_size=12)


@given(
    units=st.lists(st.tuples(AMOUNTS, st.integers(-20, 40)), min_size=30, max_size=30),
    order=st.randoms(),
)
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_repair_preserves_rows_and_never_increases_gap_or_flips_its_sign(
    spark, units, order
):
    lines = [
        (unit, line_id, amount)
        for unit, (amounts, _) in enumerate(units)
        for line_id, amount in enumerate(amounts)
    ]
    order.shuffle(lines)
    detail = Side(
        spark.createDataFrame(lines, "unit int, n int, cents int"), "cents", order="n"
    )
    targets = [(unit, target) for unit, (_, target) in enumerate(units)]
    repaired = zero_out(
        detail,
        Side(spark.createDataFrame(targets, "unit int, due int"), "due"),
        ["unit"],
    ).collect()

    assert to_multiset(
        (line.unit, line.record_id, line.original_amount) for line in repaired
    ) == to_multiset(lines)
    for unit, (amounts, target) in enumerate(units):
        zeroed = [line for line in repaired if line.unit == unit and line.is_zeroed]
        assert all(
            amounts.index(line.original_amount) < line.record_id for line in zeroed
        )
        gap_before = sum(filter(None, amounts)) - target
        gap_after = gap_before - sum(line.original_amount for line in zeroed)
        assert abs(gap_after) <= abs(gap_before) and gap_after * gap_before >= 0


def test_passes_through_extra_columns(spark):
    detail_df = spark.createDataFrame(
        [(1, 1, 5, "a"), (1, 2, 5, "b")], "`bill no` int, n int, cents int, memo string"
    )
    summary_df = spark.createDataFrame([(1, 5)], "`bill no` int, cents int")
    repaired_df = zero_out(
        Side(detail_df, "cents", order="n"),
        Side(summary_df, "cents"),
        ["bill no"],
        carry=["memo"],
    )
    assert to_multiset(repaired_df.select("memo", "adjusted_amount")) == to_multiset(
        [("a", 5), ("b", 0)]
    )


def test_rejects_float_amounts_and_missing_order_column(spark):
    df = spark.range(1).selectExpr("id", "0.1D AS amount")
    with pytest.raises(TypeError, match="integers or decimals"):
        zero_out(Side(df, "amount", order="id"), Side(df, "amount"), ["id"])
    with pytest.raises(ValueError, match="needs an order"):
        zero_out(Side(df, "id"), Side(df, "id"), ["id"])
