"""A blocked Bloom filter built with a Spark aggregation and probed with a broadcast join.

Each key maps to one 512-bit block (a cache line) and sets one bit in each of the block's eight words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tieout.llm.documents import make_temp_column_name
from tieout.runtime.scratch import materialize

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


@dataclass(frozen=True)
class BloomFilterSize:
    """Bloom filter sizing. The default of 16 bits per key gives a false positive rate of about 0.1%.

    ``max_bytes`` caps the broadcast size. Hitting the cap adds false positives but never false negatives.
    """

    bits_per_key: int = 16
    max_bytes: int = 64 * 2**20

    def blocks_for(self, num_keys: int) -> int:
        return max(
            1, min(num_keys * self.bits_per_key, 8 * self.max_bytes) // BLOCK_BITS
        )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A sparse filter of ``n_blocks`` blocks. ``blocks`` holds the ``number`` and ``words`` of the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key_column: str, size: BloomFilterSize = BloomFilterSize()
    ) -> "BlockedBloomFilter":
        """Build a filter from ``key_column`` of a materialized DataFrame."""
        n_blocks = size.blocks_for(df.count())
        words = array(*(bit_or(expr(mask)) for mask in _bit_masks_sql("hash"))).alias(
            "words"
        )
        hashes = df.select(xxhash64(key_column).alias("hash"))
        return cls(
            materialize(
                hashes.groupBy(pmod("hash", lit(n_blocks)).alias("number")).agg(words)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false only if the row's key is definitely not in the filter."""
        hash_column = make_temp_column_name()
        block_column = make_temp_column_name()
        words_column = make_temp_column_name()
        blocks = broadcast(self.blocks.toDF(block_column, words_column))
        join_condition = pmod(hash_column, lit(self.n_blocks)) == col(block_column)
        all_bits_set = " AND ".join(
            f"{words_column}[{i}] & {mask} <> 0"
            for i, mask in enumerate(_bit_masks_sql(hash_column))
        )
        joined = df.withColumn(hash_column, xxhash64(key_column)).join(
            blocks, join_condition, "left"
        )
        return joined.withColumn(
            output_column, expr(f"coalesce({all_bits_set}, false)")
        ).drop(hash_column, block_column, words_column)


def _bit_masks_sql(hash_column: str) -> list[str]:
    """Return SQL for the key's bit mask in each word. Rehashing makes the bits independent of the block index."""
    return [
        f"shiftleft(1L, int(shiftright(xxhash64({hash_column}), {6 * i}) & 63))"
        for i in range(BLOCK_WORDS)
    ]
