import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    replace_word,
    generate_text,
)
from tests.support import to_multiset
from tieout.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tieout.llm.licenses import WORD_PATTERN, scan_licenses
from tieout.llm.queries import BASE_TEMPLATES, license_labels


def words(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def places(text: str | None, templates) -> list[tuple[int, str]]:
    tokens = words(text)
    phrases = [(words(template.text), template.label) for template in templates]
    return sorted(
        (start, label)
        for phrase, label in phrases
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    )


def test_exact_phrase_search_matches_brute_force(spark):
    templates = [*MENTION_TEMPLATES, LicenseTemplate("echo", "la la la la")]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "CC_BY-NC cc by nc, cc by ncé, cc by"),
        (2, "under the mit and the mit license; under the mit\n\nLICENSE"),
        (3, "la la la la la la"),
        *[(None, f"{generate_text(4, 30_000)} Apache License, Version 2.0")] * 2,
        (9009, "All rights reserved."),
    ]
    results = scan_licenses(documents(spark, rows), templates).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            *((match.start, match.label) for match in row.matches),
        )
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(words(text)), *places(text, templates)) for doc_id, text in rows
    )


def test_merges_edited_notices_across_diagonals_but_not_scattered_fragments(spark):
    notice_words = words(NOTICE_TEMPLATES[0].text)
    edited_text = replace_word(
        " ".join(
            [
                *notice_words[:15],
                "or",
                "other",
                "legal",
                "entity",
                *notice_words[15:35],
                *notice_words[38:],
            ]
        ),
        50,
    )
    scattered_text = f" {generate_text(1, 40)} ".join(
        " ".join(notice_words[start : start + 10])
        for start in range(0, len(notice_words), 10)
    )
    texts = [
        f"{generate_text(2, 25)} {edited_text} {generate_text(3)}",
        scattered_text,
        " ".join(notice_words[:20]),
        " ".join(notice_words * 2),
    ]
    matches_by_doc = dict(
        scan_licenses(documents(spark, list(enumerate(texts))))
        .select("doc_id", "matches")
        .collect()
    )
    [match] = matches_by_doc[0]
    assert (match.label, match.start, match.end) == (
        "mit",
        25,
        25 + len(notice_words) + 1,
    )
    assert match.score == pytest.approx(
        (len(notice_words) - 4) / (len(notice_words) + 1)
    )
    assert matches_by_doc[1] == matches_by_doc[2] == []
    assert [(match.start, match.score) for match in matches_by_doc[3]] == [
        (0, 1),
        (len(notice_words), 1),
    ]


def test_each_notice_matches_only_its_own_label(spark):
    rows = [(doc_id, template.text) for doc_id, template in enumerate(NOTICE_TEMPLATES)]
    rows.append(
        (len(NOTICE_TEMPLATES), NOTICE_TEMPLATES[-1].text.replace("GNU", "GNU Lesser"))
    )
    results = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [{match.label for match in row.matches} for row in results] == [
        *({t.label} for t in NOTICE_TEMPLATES),
        {"lgpl"},
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])


def test_sample_data_labels_match_brute_force(spark, medium_source, supplied):
    def compute_expected_row(text: str) -> tuple:
        base_matches = places(text, BASE_TEMPLATES)
        all_matches = places(text, MENTION_TEMPLATES)
        starts = [start for start, _ in base_matches]
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        )
        return (
            len(words(text)),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
            *labels,
            bool(all_matches),
        )

    labels_df = license_labels(spark, medium_source)
    assert_no_python_udfs(labels_df)
    assert to_multiset(labels_df) == to_multiset(
        (doc_id, *compute_expected_row(text))
        for doc_id, text in supplied("documents", "doc_id", "text")
    )
