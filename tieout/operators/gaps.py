"""Find gaps in an integer sequence without sorting the whole sequence in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, shiftright, sort_array

from tieout.operators.skew import running_total

BLOCK_BITS = 12


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return ``first_missing``, ``last_missing`` and ``missing_count`` for each gap between existing values.

    Values are bucketed into blocks of 4,096, and each block is reduced to its min, max and internal gaps.
    The blocks are then ranked, and the bounds of adjacent blocks are compared to find gaps between them.
    """
    non_null = df.filter(col(sequence_column).isNotNull())
    blocks = non_null.groupBy(
        *keys, shiftright(sequence_column, BLOCK_BITS).alias("block")
    ).agg(sort_array(collect_set(sequence_column)).alias("numbers"))
    block_summaries = blocks.selectExpr(
        *keys,
        "block",
        "array_min(numbers) AS lowest",
        "array_max(numbers) AS highest",
        """filter(
            transform(numbers, (n, i) -> struct(n AS below, get(numbers, i + 1) AS above)),
            step -> step.above - step.below > 1
        ) AS holes""",
    )
    # A gap within a block is keyed by its lower bound, and a gap between blocks by the rank of the upper block.
    boundaries = running_total(block_summaries, keys, ["block"], "rank").selectExpr(
        *keys,
        """inline(concat(
            transform(holes, hole -> struct(false AS is_seam, hole.below AS name, hole.below, hole.above)),
            array(struct(true AS is_seam, rank AS name, NULL AS below, lowest AS above),
                  struct(true AS is_seam, rank + 1 AS name, highest AS below, NULL AS above))
        ))""",
    )
    gaps = boundaries.groupBy(*keys, "is_seam", "name").agg(
        expr("max(below) AS below"), expr("max(above) AS above")
    )
    return gaps.filter("above - below > 1").selectExpr(
        *keys,
        "below + 1 AS first_missing",
        "above - 1 AS last_missing",
        "above - below - 1 AS missing_count",
    )
