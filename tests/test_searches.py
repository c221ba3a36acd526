"""Test the search operators against brute force, using sizes and settings that force their distributed code paths."""

import random
import time
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, connect_duckdb, override_size_thresholds
from tieout.investigations.what_if import repair_subset_search
from tieout.operators.components import connected_components
from tieout.operators.gaps import find_sequence_gaps
from tieout.operators.greedy import greedy_fill
from tieout.operators.subsets import find_exact_subsets, find_subset
from tieout.specs import with_spec_ctes


def test_sequence_gaps_within_and_across_blocks(spark):
    rng = random.Random(3)
    sequences = {
        "dense": [n for n in range(4000, 8300) if rng.random() > 0.01] * 2,
        "edges": [4095, 4096, 8191, 8193, 12287, 16384],
        "sparse": rng.sample(range(10**15), 60),
        "single": [7],
    }
    expected = [
        (key, lower + 1, upper - 1, upper - lower - 1)
        for key, values in sequences.items()
        for lower, upper in zip(sorted(values), sorted(values)[1:])
        if upper - lower > 1
    ]
    rows = [(key, n) for key, values in sequences.items() for n in [*values, None]]
    with override_size_thresholds(spark, 5):
        assert to_multiset(
            find_sequence_gaps(
                spark.createDataFrame(rows, "key string, n bigint"), ["key"], "n"
            )
        ) == to_multiset(expected)


def test_connected_components_of_long_and_interleaved_chains(spark):
    rng = random.Random(4)
    names = [f"n{node_id}" for node_id in rng.sample(range(10**6), 3010)]
    edges = [(n, n + 2) for n in range(2000)] + [
        (n, n + rng.randint(1, 9)) for n in range(2005, 3000, 2)
    ] * 2
    labels = {node: names[node] for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges + edges[::-1]:
            labels[a] = labels[b] = min(labels[a], labels[b])

    edges_df = spark.createDataFrame(
        [(names[a], names[b], a) for a, b in edges],
        "a string, b string, position bigint",
    )
    assert to_multiset(connected_components(edges_df, block_width=16)) == to_multiset(
        (names[node], root) for node, root in labels.items()
    )


def test_greedy_fill_of_small_and_oversized_groups(spark):
    rng = random.Random(6)
    groups = {
        f"small {n}": (rng.randint(1, 60), [rng.randint(1, 30) for _ in range(6)])
        for n in range(40)
    }
    groups["long"] = (200, [rng.randint(1, 250) for _ in range(400)])
    groups["every other one blocks"] = (
        1000,
        [size for n in range(200) for size in (1, 1000 - n)],
    )
    groups["all fit"] = (10**6, [3] * 100)
    expected = []
    for name, (budget, sizes) in groups.items():
        selected = []
        for size in sizes:
            if sum(selected) + size <= budget:
                selected.append(size)
        expected += [(name, len(selected), sum(selected))] if selected else []

    rows = [
        (name, position, size, budget)
        for name, (budget, sizes) in groups.items()
        for position, size in enumerate(sizes)
    ]
    items_df = spark.createDataFrame(
        rows, "name string, place int, size bigint, budget bigint"
    )
    with override_size_thresholds(spark, 30):
        assert to_multiset(greedy_fill(items_df, ["name"])) == to_multiset(expected)


def has_subset_sum(values, target) -> bool:
    sums = {0}
    for value in sorted(values):
        sums |= {
            total + value for total in sums if value < 0 or total + value <= target
        }
    return target in sums


AMOUNTS = (
    st.integers(-30, 60) | st.integers(-(10**5), 10**5) | st.integers(-(10**12), 10**12)
).filter(bool)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(AMOUNTS, st.integers(1, 4), st.integers(0, 4)), min_size=1, max_size=7
    ),
    st.integers(0, 1),
)
def test_finds_subset_whenever_one_exists(value_specs, target_offset):
    values = [value for value, copies, _ in value_specs for _ in range(copies)]
    target = (
        sum(
            value * min(copies, num_selected)
            for value, copies, num_selected in value_specs
        )
        + target_offset
        or 1
    )
    subset = find_subset(Counter(values), target)
    assert bool(subset) == has_subset_sum(values, target)
    assert subset <= Counter(values) and sum(subset.elements()) in (0, target)


def test_subset_search_performance_on_solvable_and_unsolvable_inputs():
    rng = random.Random(2)
    start_time = time.process_time()
    mostly_multiples_of_five = Counter(
        [7, -900_000, *(5 * rng.randint(100, 6000) for _ in range(5000))]
    )
    narrow_range = Counter(rng.randint(10_000, 11_000) for _ in range(5000))
    cases = [
        (mostly_multiples_of_five, 30_000_003, False),
        (mostly_multiples_of_five, 30_000_002, True),
        (narrow_range, 69_000, False),
        (narrow_range, 65_990, True),
    ]
    for value_counts, target, is_solvable in cases:
        subset = find_subset(value_counts, target)
        assert subset <= value_counts and sum(subset.elements()) == target * is_solvable
    assert time.process_time() - start_time < 30


def test_subset_search_performance_with_large_target_and_many_large_values():
    rng = random.Random(5)
    start_time = time.process_time()
    value_counts = Counter(
        [20_000_000, *(rng.randint(25_000, 130_000) for _ in range(30_000))]
    )
    subset = find_subset(value_counts, 20_000_037)
    assert subset <= value_counts and sum(subset.elements()) == 20_000_037
    assert time.process_time() - start_time < 20


def test_finds_subsets_of_any_size_regardless_of_size_thresholds(spark):
    rng = random.Random(8)
    groups = {-1: ([3**n for n in range(12)], sum(3**n for n in range(0, 12, 2)))}
    groups[-2] = ([25] * 200, 25 * 150)
    for name in range(80):
        values = [
            rng.choice([rng.randint(1, 9000), -rng.randint(1, 900), 2500])
            for _ in range(rng.choice([3, 5, 14]))
        ]
        groups[name] = (
            values,
            sum(rng.sample(values, rng.randint(1, len(values))))
            + rng.choice([0, 0, 0, 1]),
        )
    rows = [
        (name, item, value, target)
        for name, (values, target) in groups.items()
        for item, value in enumerate(values)
    ]
    items_df = spark.createDataFrame(
        rows, "name int, item int, value bigint, goal bigint"
    )

    subset_rows = find_exact_subsets(items_df, ["name"]).collect()
    subsets = defaultdict(set)
    with override_size_thresholds(spark, 8, broadcast_rows=10):
        assert to_multiset(find_exact_subsets(items_df, ["name"])) == to_multiset(
            subset_rows
        )
    for row in subset_rows:
        subsets[row.name].add(row.item)
    assert subsets.keys() == {
        name for name, group in groups.items() if has_subset_sum(*group)
    }
    assert all(
        sum(groups[name][0][item] for item in subset) == groups[name][1]
        for name, subset in subsets.items()
    )
    assert (subsets[-1], subsets[-2]) == (set(range(0, 12, 2)), set(range(50, 200)))


def test_repair_proposals_sum_to_gap_for_every_solvable_check(spark, odd_source):
    failed_checks_sql = """
        SELECT gaps.account_id, gaps.batch_id, check_name, gap, list((record_id, amount)) FILTER (adjusted_amount <> 0)
        FROM failed_gaps AS gaps LEFT JOIN repaired_lines AS line
            ON (gaps.account_id, gaps.batch_id, check_name) = (line.account_id, line.batch_id, ledger)
        GROUP BY ALL
    """
    failed_checks = {
        row[:3]: row[3:]
        for row in connect_duckdb(odd_source)
        .execute(with_spec_ctes(failed_checks_sql))
        .fetchall()
    }
    proposals = defaultdict(list)
    for row in repair_subset_search(spark, odd_source).collect():
        proposals[row[:3]].append(row)

    assert proposals.keys() == failed_checks.keys()
    for check_key, (gap, lines) in failed_checks.items():
        proposed_lines = [
            (row.record_id, row.amount) for row in proposals[check_key] if row.record_id
        ]
        size = len(proposed_lines)
        assert {(row.gap, row.set_size) for row in proposals[check_key]} == {
            (gap, size)
        }
        assert to_multiset(proposed_lines) <= to_multiset(lines or [])
        assert size > 0 or not has_subset_sum(
            [amount for _, amount in lines or []], gap
        )
        assert size == 0 or sum(amount for _, amount in proposed_lines) == gap
