"""The benchmark items here are made up for the tests."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_word,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tieout.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tieout.llm.queries import benchmark_leaks
from tieout.llm.window_index import (
    WINDOW_BATCH_SIZE,
    WindowIndex,
    bigram_hashes,
    window_size,
)

BENCHMARK_ITEMS = [
    (length, generate_text(500 + length, length))
    for length in (3, 9, 17, 33, 47, 63, 128, 400)
]


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def matches(spark, rows, items, search=SearchConfig()) -> dict:
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), search
    ).collect()
    assert len(results) == len(rows)
    return {
        doc_id: list(map(tuple, doc_matches))
        for doc_id, doc_matches in results
        if doc_matches
    }


@pytest.mark.parametrize("radius", [0, 2, 7, 11])
def test_index_returns_exactly_the_windows_within_hamming_radius(radius):
    def compute_fingerprints(words: list[bytes], size: int) -> np.ndarray:
        bits = bigram_hashes(words)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        return (
            2 * np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
            > size
        )

    passages = [text.encode().split() for _, text in BENCHMARK_ITEMS[:-1]]
    edited_texts = [
        replace_word(text, pos)
        for length, text in BENCHMARK_ITEMS[:-1]
        for pos in (0, length // 2, length)
    ]
    words = (
        " ".join([generate_text(0, WINDOW_BATCH_SIZE - 300), *edited_texts])
        .encode()
        .split()
    )
    expected = set()
    for passage_idx, passage in enumerate(passages):
        size = window_size(len(passage) - 1)
        for offset in (0, len(passage) - 1 - size):
            distances = (
                compute_fingerprints(words, size)
                != compute_fingerprints(passage, size)[offset]
            ).sum(axis=1)
            expected |= {
                (start, start + size, passage_idx, offset)
                for start in np.flatnonzero(distances <= radius)
            }
    assert set(WindowIndex(passages, radius).candidates(words)) == expected != set()


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(block_passages=5)])
def test_detects_all_verbatim_and_reformatted_items(spark, search):
    rows = [
        (
            length,
            f"{generate_text(length, 20)}\n{text.upper().replace(' ', ', ')}! {generate_text(1)}",
        )
        for length, text in BENCHMARK_ITEMS
    ]
    rows += [(1000, BENCHMARK_ITEMS[3][1].replace(" ", "”\u00a0—"))]
    rows += [
        (
            1001,
            f"{generate_text(2, 70_000)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}",
        )
    ]
    item_words = BENCHMARK_ITEMS[4][1].split()
    rows += [
        (1002, " ".join(item_words[:22])),
        (1003, " ".join(item_words[25:])),
        *EDGE_CASE_ROWS,
    ]
    expected = {length: [(length, 1.0, 20)] for length, _ in BENCHMARK_ITEMS}
    expected |= {1000: [(33, 1.0, 0)], 1001: [(9, 1.0, 70_000), (17, 1.0, 70_009)]}
    edge_case_items = [
        BENCHMARK_ITEMS[2],
        (1, None),
        (2, ""),
        (4, "One"),
        (None, generate_text(77)),
    ]
    assert (
        matches(spark, rows, [*BENCHMARK_ITEMS, *edge_case_items], search) == expected
    )


def test_detects_lightly_edited_items_with_high_recall(spark):
    items = [(n, generate_text(700 + n, 25 + n % 40)) for n in range(100)]
    replacements = ["changed", "", "two more"]
    rows = [
        (
            n,
            f"{generate_text(n)} {replace_word(text, 12, replacements[n % 3])} {generate_text(-n)}",
        )
        for n, text in items
    ]
    matches_by_doc = matches(spark, rows, items)
    assert len(matches_by_doc) >= 90
    assert all(
        item_id == doc_id and 0.5 <= similarity < 1
        for doc_id, [(item_id, similarity, _)] in matches_by_doc.items()
    )


def test_short_passages_detect_every_item_excerpt(spark):
    item_id, text = BENCHMARK_ITEMS[5]
    words = text.split()
    rows = [
        (
            start,
            " ".join(
                [generate_text(start), *words[start : start + 24], generate_text(99)]
            ),
        )
        for start in range(len(words) - 23)
    ]
    matches_by_doc = matches(
        spark, [*rows, *EDGE_CASE_ROWS], BENCHMARK_ITEMS, SearchConfig(passage_words=16)
    )
    assert {doc_id: match[:2] for doc_id, [match] in matches_by_doc.items()} == {
        doc_id: (item_id, 1.0) for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    "setting", [{"passage_words": 2}, {"passage_words": 256}, {"block_passages": 0}]
)
def test_rejects_invalid_search_config(setting):
    with pytest.raises(ValueError):
        SearchConfig(**setting)


def test_shared_instructions_are_downweighted(spark):
    instructions = generate_text(0, 50)
    items = [(n, f"{instructions} {generate_text(800 + n, 10)}") for n in range(200)]
    matches_by_doc = matches(
        spark, [(1, f"{instructions} {generate_text(1, 10)}"), (2, items[7][1])], items
    )
    assert matches_by_doc == {2: [(7, 1.0, 0)]}


def test_passage_with_only_shared_instructions_is_not_flagged(spark):
    instructions = generate_text(0, 200)
    items = [(n, f"{instructions} {generate_text(800 + n, 60)}") for n in range(50)]
    matches_by_doc = matches(
        spark, [(1, f"{instructions} {generate_text(1, 60)}"), (2, items[7][1])], items
    )
    assert {doc_id: match[:2] for doc_id, [match] in matches_by_doc.items()} == {
        2: (7, 1.0)
    }


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(block_passages=8)])
def test_drop_contaminated_preserves_clean_rows(spark, search):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((9009, f"{generate_text(1)} {text}") for _, text in BENCHMARK_ITEMS),
        ],
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS), search)
    ) == to_multiset(documents(spark, EDGE_CASE_ROWS))


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert matches(spark, [], BENCHMARK_ITEMS) == {}


def test_detects_sample_data_leaks_with_few_false_positives(
    spark, medium_source, supplied
):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = [normalize(text) for (text,) in supplied("benchmark", "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in supplied("documents", "doc_id", "text")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_rows = (
        benchmark_leaks(spark, medium_source).filter("contaminated").collect()
    )
    assert (
        {row.doc_id for row in flagged_rows if row.similarity == 1}
        == expected_ids
        != set()
    )
    assert len(flagged_rows) <= 1.1 * len(expected_ids)
