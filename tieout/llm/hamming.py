"""Multi-index hashing: find all pairs of 64-bit fingerprints within a given Hamming radius.

The bits are split into segments, each with its own radius, such that ``sum(segment radius + 1)`` equals
``radius + 1``. By the pigeonhole principle, two fingerprints within the radius are also within the radius
of at least one segment, so probing each segment's table with a small Hamming ball finds every pair. See
Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, posexplode

from tieout.llm.expressions import nested_literal
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 256
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` fingerprint bits starting at bit ``shift``, searched within ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the Hamming ball around zero: every ``width``-bit mask with at most ``radius`` bits set."""
        bits = [1 << i for i in range(self.width)]
        return [
            sum(flipped_bits)
            for n_flips in range(self.radius + 1)
            for flipped_bits in combinations(bits, n_flips)
        ]

    def cost(self, n_fingerprints: int) -> float:
        n_probes = sum(comb(self.width, n_flips) for n_flips in range(self.radius + 1))
        return n_probes * (PROBE_COST + n_fingerprints / 2**self.width)


def split_into_segments(radius: int, n_segments: int) -> list[Segment]:
    """Return ``n_segments`` segments that together find every match within ``radius``. Unused segments have radius -1."""

    def split_evenly(total: int) -> list[int]:
        return [
            total // n_segments + (i < total % n_segments) for i in range(n_segments)
        ]

    widths = split_evenly(FINGERPRINT_BITS)
    return [
        Segment(sum(widths[:i]), widths[i], share - 1)
        for i, share in enumerate(split_evenly(radius + 1))
    ]


def find_hamming_neighbours(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return an adjacency list of ``node`` and ``neighbours`` containing every pair within ``radius`` at least once.

    ``fingerprints`` must be materialized and unique on the bigint ``fingerprint`` column. Larger inputs use
    fewer, wider segments, which does not affect the result. A skewed bucket is salted into tiles of about
    ``tile_rows`` rows. Each tile is a separate join key, and the bucket's probes are replicated to all of them.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    n_fingerprints = fingerprints.count()
    layouts = [
        split_into_segments(radius, n_segments)
        for n_segments in range(1, radius // 2 + 2)
    ]
    segments = min(
        layouts,
        key=lambda layout: sum(segment.cost(n_fingerprints) for segment in layout),
    )
    masks = nested_literal(
        [_to_signed_int64((2**s.width - 1) << s.shift) for s in segments],
        "array<bigint>",
    )
    flip_masks = nested_literal(
        [[_to_signed_int64(flip << s.shift) for flip in s.ball()] for s in segments],
        "array<array<bigint>>",
    )

    bucket_keys = ["segment", "key"]
    masks_df = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "mask")
    )
    bucketed_df = masks_df.selectExpr(
        "fingerprint", "segment", "fingerprint & mask AS key"
    )
    tile_counts_df = bucketed_df.groupBy(*bucket_keys).agg(
        expr(f"int(ceil(count(*) / {tile_rows})) AS tiles")
    )
    skewed_buckets_df = materialize(tile_counts_df.filter("tiles > 1"))

    tile_id = expr("pmod(hash(fingerprint), coalesce(tiles, 1))").alias("tile")
    by_tile = join_lookup(bucketed_df, skewed_buckets_df, bucket_keys).groupBy(
        *bucket_keys, tile_id
    )
    index_df = by_tile.agg(collect_list("fingerprint").alias("held"))
    # Each pair only needs to be probed from its smaller key.
    flips_df = bucketed_df.withColumn(
        "flip", explode(flip_masks[col("segment")])
    ).filter("key ^ flip >= key")
    probes_df = join_lookup(
        flips_df.selectExpr("fingerprint", "segment", "key ^ flip AS key"),
        skewed_buckets_df,
        bucket_keys,
    ).selectExpr(
        "fingerprint AS node",
        *bucket_keys,
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile",
    )
    candidates_df = probes_df.join(index_df, [*bucket_keys, "tile"])
    is_neighbour_sql = f"other -> bit_count(node ^ other) <= {radius} AND other <> node"
    return candidates_df.filter(f"exists(held, {is_neighbour_sql})").selectExpr(
        "node", f"filter(held, {is_neighbour_sql}) AS neighbours"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits
