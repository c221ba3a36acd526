import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_word, generate_text
from tests.support import to_multiset, settings, override_size_thresholds
from tieout.llm.components import find_component_roots
from tieout.llm.hamming import split_into_segments, find_hamming_neighbours
from tieout.llm.queries import simhash_components
from tieout.llm.simhash import drop_near_duplicates, find_near_duplicates
from tieout.runtime.scratch import materialize

UINT64_MASK = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return sum(
        (2 * column.count("1") > len(shingles)) << 63 - bit
        for bit, column in enumerate(bit_columns)
    )


def compute_reference_roots(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = compute_reference_roots(
        (a, b)
        for a, b in combinations({simhash for _, simhash in fingerprints}, 2)
        if (a ^ b).bit_count() <= 4
    )
    component_ids = {}
    for doc_id, simhash in sorted(row for row in fingerprints if row[0] is not None):
        component_ids.setdefault(roots.get(simhash, simhash), doc_id)
    return [
        (doc_id, simhash, component_ids.get(roots.get(simhash, simhash)))
        for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    original = generate_text(0, 400)
    near_duplicates = [(100 + n, replace_word(original, 9 * n)) for n in range(40)]
    return [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *((200 + n, generate_text(1)) for n in range(30)),
        (None, generate_text(1)),
        (300, generate_text(1).upper()),
    ]


def test_components_match_brute_force(spark, rows):
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in actual
    ) == to_multiset(compute_reference_components(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 10


def test_deduplication_keeps_one_row_per_component(spark, rows):
    docs_df = documents(spark, rows)
    with override_size_thresholds(spark, 20, broadcast_rows=5):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        actual = [
            (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
        ]
    assert to_multiset(actual) == to_multiset(
        {
            (doc_id, simhash)
            for doc_id, simhash, component_id in compute_reference_components(rows)
            if doc_id == component_id
        }
    )


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_finds_all_pairs_within_radius_in_skewed_buckets(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << n for n in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(500)
    ]
    values = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_values = [value - 2**63 for value in values]
    fingerprints_df = materialize(
        spark.createDataFrame(
            [(value,) for value in signed_values], "fingerprint bigint"
        )
    )
    adjacency_rows = find_hamming_neighbours(
        fingerprints_df, radius, tile_rows=8
    ).collect()
    expected = {
        frozenset((a, b))
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    }
    assert {
        frozenset((node, neighbour))
        for node, neighbours in adjacency_rows
        for neighbour in neighbours
    } == expected


def test_segments_cover_all_bits_and_satisfy_pigeonhole_bound():
    for radius in range(12):
        for segment_count in range(1, 7):
            segments = split_into_segments(radius, segment_count)
            assert sum(segment.width for segment in segments) == 64
            assert sum(segment.radius + 1 for segment in segments) == radius + 1


def test_finds_roots_of_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 150)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
    ]
    random.Random(1).shuffle(edges)
    adjacency_df = spark.createDataFrame(
        [(a, [b]) for a, b in edges], "node bigint, neighbours array<bigint>"
    )
    with override_size_thresholds(spark, 10), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}
    ):
        actual = dict(find_component_roots(adjacency_df).collect())
    assert actual == {
        node: root
        for node, root in compute_reference_roots(edges).items()
        if node != root
    }


def test_empty_table(spark):
    assert (
        find_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_supplied_documents_match_brute_force(spark, medium_source, supplied):
    expected = compute_reference_components(supplied("documents", "doc_id", "text"))
    actual_df = simhash_components(spark, medium_source).drop("component_size")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in expected
    )
