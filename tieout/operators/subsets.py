"""Solve the exact subset-sum problem per group, with no limit on subset size.

Spark counts each group's values before the search and selects the items afterward, so a task sees only
distinct values and their counts. The search uses dynamic programming over reachable sums and skips ranges
in which every sum is already reachable. For large groups, a greedy pass usually gets close enough for a
few dozen values to cover the remainder, which costs little more than a sort. Otherwise all values are
searched. The worst-case cost is the number of values times the range of their sums, and is exponential
only when sums rarely coincide, as with dozens of unrelated twelve-digit values.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import gcd

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline_outer

from tieout.operators.skew import join_lookup, running_total
from tieout.runtime.scratch import materialize
from tieout.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Reachable sums are stored in bitset blocks of this many consecutive sums, to suit both dense and sparse sets.
BLOCK_SIZE = 2**14
FULL_BLOCK_MASK = (1 << BLOCK_SIZE) - 1
# Chosen for its many divisors, including those common in round amounts.
MODULUS = 138_600
# How many weights to reserve for an exact search after a greedy pass. Failure falls back to the full search.
CORE_SIZES = (32, 64, 128, 256)


def find_exact_subsets(items_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a subset of items that sums to the goal, with its ``set_size``, for each group that has one.

    ``items_df`` must be materialized and contain the keys, a non-zero bigint ``value``, an ``item`` that is
    unique within the group, and the group's non-zero ``goal``. The selection depends only on the group: it
    prefers a single item, then a pair, then a greedy largest-first selection with small corrections. Ties
    between equal values go to the highest ``item``.
    """

    @arrow_udf("array<struct<value: bigint, spared: bigint, set_size: bigint>>")
    def select_subsets(count_maps: pa.Array, targets: pa.Array) -> pa.Array:
        def solve_group(value_counts: dict[int, int], target: int) -> list[tuple]:
            subset = find_subset(value_counts, target)
            return [
                (value, value_counts[value] - count, subset.total())
                for value, count in subset.items()
            ]

        subsets = [
            solve_group(dict(count_map.as_py()), target.as_py())
            for count_map, target in zip(count_maps, targets)
        ]
        return pa.array(
            subsets,
            pa.list_(
                pa.struct(dict.fromkeys(("value", "spared", "set_size"), pa.int64()))
            ),
        )

    value_counts_df = items_df.groupBy(*keys, "goal", "value").count()
    groups_df = value_counts_df.groupBy(*keys, "goal").agg(
        expr("map_from_entries(collect_list(struct(value, count))) AS stock")
    )
    # Use inline_outer: inline would add a filter for empty arrays, making Spark evaluate the UDF twice.
    exploded_df = groups_df.select(
        *keys, select_subsets("stock", "goal").alias("picks")
    ).select(*keys, inline_outer("picks"))
    selected_df = materialize(exploded_df.filter("value IS NOT NULL"))
    ranked_df = running_total(
        join_lookup(items_df, selected_df, [*keys, "value"], "inner"),
        [*keys, "value"],
        ["item"],
        "place",
    )
    return ranked_df.filter("place > spared").select(*items_df.columns, "set_size")


def find_subset(value_counts: Mapping[int, int], target: int) -> Counter:
    """Return a multiset drawn from ``value_counts`` that sums to ``target``, or an empty Counter if none exists."""
    if target in value_counts:
        return Counter([target])
    for value in sorted(value_counts, key=lambda value: (abs(value), value)):
        if value_counts.get(target - value, 0) > (target == 2 * value):
            return Counter([value, target - value])

    bundles = sorted(
        (abs(value * count), value, count)
        for value in value_counts
        for count in _binary_split_counts(value_counts[value])
    )
    weights = [value * count for _, value, count in bundles]
    if not _passes_modular_check(weights, target):
        return Counter()
    subset = Counter()
    for _, value, count in (
        bundles[index] for index in next(_iter_solutions(weights, target), ())
    ):
        subset[value] += count
    return subset


def _iter_solutions(weights: Sequence[int], target: int) -> Iterator[set[int]]:
    """Yield sets of indices whose weights sum to ``target``.

    ``weights`` must be sorted by ascending absolute value. The final search covers all weights.
    """
    # Start from a greedy selection. Negating its weights lets the search treat removals as additions.
    selected, remainder = _select_greedily(weights, range(len(weights)), target)
    corrections = [
        -weight if index in selected else weight for index, weight in enumerate(weights)
    ]
    for power in range((len(weights) - 1).bit_length() + 1):
        toggled = _meet_in_the_middle(
            corrections, range(min(2**power, len(weights))), remainder
        )
        if toggled is not None:
            yield selected ^ toggled
        if 2**power == CORE_SIZES[-1] < len(weights) // 2:
            for core_size in CORE_SIZES:
                yield from _solve_with_core(weights, core_size, target)


def _select_greedily(
    weights: Sequence[int], indices: Sequence[int], target: int
) -> tuple[set[int], int]:
    """Greedily select weights without overshooting ``target``, returning their indices and the remainder."""
    selected = set()
    for index in reversed(indices):
        if weights[index] * target > 0 and abs(weights[index]) <= abs(target):
            selected.add(index)
            target -= weights[index]
    return selected, target


def _solve_with_core(
    weights: Sequence[int], core_size: int, target: int
) -> Iterator[set[int]]:
    """Yield solutions by reserving a core of smaller weights for exact search and selecting the rest greedily.

    The greedy pass aims for a remainder of about half the core's total, where its subset sums are densest.
    This may require starting with a weight of the opposite sign, such as one large refund among payments.
    """
    core_indices = range(0, len(weights) // 2, len(weights) // 2 // core_size)[
        :core_size
    ]
    core_weights = [weights[index] for index in core_indices]
    other_indices = [
        index for index in range(len(weights)) if index not in core_indices
    ]
    core_midpoint = sum(core_weights) // 2
    opposite_sign_index = next(
        (index for index in other_indices if weights[index] * core_midpoint < 0), None
    )
    for preselected in (
        [[]] if opposite_sign_index is None else [[], [opposite_sign_index]]
    ):
        greedy_target = (
            target - core_midpoint - sum(weights[index] for index in preselected)
        )
        selected, remainder = _select_greedily(
            weights,
            [index for index in other_indices if index not in preselected],
            greedy_target,
        )
        core_solution = _meet_in_the_middle(
            core_weights, range(core_size), core_midpoint + remainder
        )
        if core_solution is not None:
            yield {
                *preselected,
                *selected,
                *(core_indices[index] for index in core_solution),
            }


def _binary_split_counts(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder, whose subset sums cover 0 through ``count``."""
    powers = [2**n for n in range(count.bit_length() - 1)]
    return [*powers, count - sum(powers)]


def _passes_modular_check(weights: Sequence[int], target: int) -> bool:
    """Return False if divisibility rules out ``target``, which covers nearly all infeasible large inputs."""
    divisor = gcd(*weights)
    residues = 1
    full_mask = (1 << MODULUS) - 1
    if target % divisor:
        return False
    for weight in weights:
        shifted = residues << weight // divisor % MODULUS
        residues |= shifted & full_mask | shifted >> MODULUS
        if residues >> target // divisor % MODULUS & 1:
            return True
    return False


def _meet_in_the_middle(
    weights: Sequence[int], indices: range, target: int
) -> set[int] | None:
    """Return indices whose weights sum to ``target``, or None if there is no solution.

    The first half of ``indices`` is searched forward from 0, and the second backward from ``target``.
    """
    if target == 0:
        return set()
    if len(indices) == 1:
        return set(indices) if weights[indices[0]] == target else None
    left_indices = indices[: len(indices) // 2]
    right_indices = indices[len(indices) // 2 :]
    candidate_weights = weights[indices.start : indices.stop]
    forward_sums = _reachable_sums(0, candidate_weights, len(left_indices), target)
    backward_sums = _reachable_sums(
        target,
        [-weight for weight in reversed(candidate_weights)],
        len(right_indices),
        0,
    )
    for block in sorted(
        forward_sums.keys() & backward_sums.keys(),
        key=lambda block: (abs(block), block),
    ):
        if overlap := forward_sums[block] & backward_sums[block]:
            left_sum = block * BLOCK_SIZE + (overlap & -overlap).bit_length() - 1
            return _meet_in_the_middle(
                weights, left_indices, left_sum
            ) | _meet_in_the_middle(weights, right_indices, target - left_sum)
    return None


def _reachable_sums(
    start: int, weights: Sequence[int], num_steps: int, target: int
) -> dict[int, int]:
    """Return the sums reachable from ``start`` using the first ``num_steps`` weights, as bitmasks by block.

    Blocks from which the remaining weights cannot reach ``target`` are pruned.
    """
    sums, divisor = {start // BLOCK_SIZE: 1 << start % BLOCK_SIZE}, gcd(
        *weights[:num_steps]
    )
    full_blocks, unfilled_blocks = set(), None
    lower_bound, upper_bound = target - sum(
        weight for weight in weights if weight > 0
    ), target - sum(weight for weight in weights if weight < 0)
    for weight in weights[:num_steps]:
        lower_bound, upper_bound = lower_bound + max(weight, 0), upper_bound + min(
            weight, 0
        )
        feasible_blocks, (block_shift, bit_shift) = range(
            lower_bound // BLOCK_SIZE, upper_bound // BLOCK_SIZE + 1
        ), divmod(weight, BLOCK_SIZE)
        # While sums are sparse, visit only the blocks they shift into. Once dense, visit only unfilled blocks.
        if unfilled_blocks is None and len(feasible_blocks) <= 2 * len(sums):
            unfilled_blocks = set(feasible_blocks)
        if unfilled_blocks is None:
            candidate_blocks = {
                block + block_shift + carry for block in sums for carry in (0, 1)
            } - full_blocks
        else:
            candidate_blocks = unfilled_blocks = {
                block
                for block in unfilled_blocks - full_blocks
                if block in feasible_blocks
            }
        shifted_masks = [
            (
                block,
                sums.get(block - block_shift, 0) << bit_shift & FULL_BLOCK_MASK
                | sums.get(block - block_shift - 1, 0) >> BLOCK_SIZE - bit_shift,
            )
            for block in candidate_blocks
            if block in feasible_blocks
        ]
        if unfilled_blocks is None:
            sums = {
                block: mask for block, mask in sums.items() if block in feasible_blocks
            }
        for block, mask in shifted_masks:
            previous_mask = sums.get(block, 0)
            if mask and (merged_mask := previous_mask | mask) != previous_mask:
                sums[block] = merged_mask
                if merged_mask.bit_count() == len(
                    range((start - block * BLOCK_SIZE) % divisor, BLOCK_SIZE, divisor)
                ):
                    full_blocks.add(block)
    return {
        block: mask
        for block, mask in sums.items()
        if lower_bound // BLOCK_SIZE <= block <= upper_bound // BLOCK_SIZE
    }
