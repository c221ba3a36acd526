"""Near-duplicate detection using SimHash.

Text is scanned once to compute fingerprints. Fingerprints are deduplicated before the neighbour search, so
exact duplicates add no search cost, and edges are contracted within the task that finds them.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from tieout.llm.components import find_component_roots
from tieout.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    make_temp_column_name,
    join_decision,
)
from tieout.llm.expressions import null_to_empty
from tieout.llm.hamming import find_hamming_neighbours
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a bigint fingerprint with each bit set if it is set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than ``shingle_words`` words
    forms a single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> int:
    words = text_bytes.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    A connected component's id is its smallest ``doc_id``, or null if all of its ids are null.

    Null and empty texts have fingerprint 0 and are matched like any other. Text is never truncated, duplicate
    rows count as separate copies, empty input returns no rows, and extra columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    return join_lookup(
        members, materialize(components.filter("size > 1")), ["root"]
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` component, choosing the smallest ``doc_id``."""
    doc_counts = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root", *DOC_KEY_COLUMNS)
        .count()
    )
    first_doc = F.min(struct(col("doc_id").isNull(), *DOC_KEY_COLUMNS, "count")).alias(
        "first"
    )
    representatives = (
        doc_counts.groupBy("root").agg(first_doc).select("root", "first.*")
    )
    representative_keys = materialize(
        representatives.selectExpr(
            *DOC_KEY_COLUMNS, "IF(count > 1, root, NULL) AS repeated_in"
        )
    )

    dedup_key_col = make_temp_column_name()
    deduplicated = join_decision(
        docs,
        representative_keys.filter("repeated_in IS NULL"),
        "repeated_in",
        dedup_key_col,
    )
    duplicate_keys = representative_keys.filter("repeated_in IS NOT NULL")
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_decision(
            docs, duplicate_keys, "repeated_in", dedup_key_col
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates([dedup_key_col])
        )
    return deduplicated.drop(dedup_key_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, ``fingerprint`` and ``root`` (the smallest fingerprint in its component)."""
    fingerprints = materialize(
        docs.select(
            *doc_key_exprs(),
            simhash(null_to_empty("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    roots = find_component_roots(
        find_hamming_neighbours(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return join_lookup(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
