"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, override_size_thresholds
from tieout.llm.identifiers import PII_KINDS, find_mentions
from tieout.llm.pii import BootstrapConfig, find_pii
from tieout.llm.queries import personal_data_spans


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: max(map(int, ip.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda card: 13 <= len(extract_digits(card)) <= 19
        and passes_luhn(extract_digits(card)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 9 <= len(extract_digits(phone)) <= 15,
    ),
}


def find_reference_strict_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_bootstrapped_pii(spark, texts: list[str], **options) -> set[tuple]:
    results = find_pii(documents(spark, list(enumerate(texts))), **options).collect()
    return {
        (s.kind, texts[doc_id][s.start : s.end])
        for doc_id, spans in results
        for s in spans
        if not s.is_strict
    }


TEXT_FRAGMENTS = [
    *"@.+- (é٣",
    "a",
    "b.c",
    "@d.e",
    "1",
    "0255",
    "256",
    ".1.2",
    "4111 1111",
    "-1111-1111",
    "+1 555",
    "5550199",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert [
        (m.kind, m.start, m.end) for m in find_mentions(text) if m.kind in PII_KINDS
    ] == find_reference_strict_spans(text)


def test_adversarial_input_runs_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1 ", "a.", "a-", "@a.b ", ":"):
        find_mentions(fragment * 100_000 + "@")
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (
                None,
                f"😀 {generate_text(1, 30_000)} 10.0.0.1 kim@example.com 4111 1111 1111 1111",
            )
        ]
        * 2,
    ]
    results = find_pii(documents(spark, rows)).collect()
    actual = [
        (doc_id, *sorted((span.kind, span.start, span.end) for span in spans))
        for doc_id, spans in results
    ]
    assert to_multiset(actual) == to_multiset(
        (
            doc_id,
            *sorted(find_reference_strict_spans(text if "@" in (text or "") else "")),
        )
        for doc_id, text in rows
    )
    assert find_pii(documents(spark, [])).count() == 0


def test_bootstrap_learns_new_patterns_from_discovered_values(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(30)]
    texts = [f"Please call +1 202 555 {n:04d}." for n in range(100)]
    texts += [f"Please call {number}." for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "(202) 555-0999"]]
    texts += ["Please call kim@intranet.", "Order 555-7777 has shipped."]
    first_hop = {("phone", number) for number in local_numbers}
    assert (
        collect_bootstrapped_pii(spark, texts, bootstrap=BootstrapConfig(max_hops=1))
        == first_hop
    )
    with override_size_thresholds(spark, 50, broadcast_rows=1):
        assert collect_bootstrapped_pii(spark, texts) == first_hop | {
            ("phone", "(202) 555-0999")
        }


def test_bootstrap_ignores_ambiguous_contexts_duplicates_and_invalid_values(spark):
    texts = (
        [f"see user{n}@example.com" for n in range(20)]
        + [f"see 10.0.0.{n}" for n in range(20)]
        + ["see kim@home"]
    )
    texts += ["write kim@example.com"] * 50 + ["write lee@home"]
    texts += [f"host 10.1.0.{n}" for n in range(20)] + [
        "host 10.1.0.999",
        "host 2001:db8::1",
    ]
    assert collect_bootstrapped_pii(spark, texts) == {("ip", "2001:db8::1")}


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    customer_numbers = [f"KD-{n:05d}" for n in range(14)]
    seeds_df = spark.createDataFrame(
        [*(("customer", n) for n in customer_numbers[:10]), (None, None)],
        "kind string, value string",
    )
    texts = (
        [f"customer number {number}" for number in customer_numbers]
        + ["part number AB-12345 fits"]
        + customer_numbers[:1]
    )
    texts += [f"part number ZX-{n:05d} fits" for n in range(20)]
    assert collect_bootstrapped_pii(spark, texts, seeds=seeds_df) == {
        ("customer", number) for number in customer_numbers
    }


def test_sample_data_spans_match_reference_regexes(spark, medium_source, supplied):
    results_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, medium_source).collect()
    }
    for doc_id, text in supplied("documents", "doc_id", "text"):
        spans = find_reference_strict_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert results_by_doc[doc_id][1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
