import re
from collections import Counter

import duckdb
from pyspark.sql.functions import length, raise_error, repeat, sha2, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
)
from tests.support import to_multiset
from tieout.llm.quality import (
    STANDARD_RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from tieout.llm.queries import BASE_SIGNALS, quality_verdicts
from tieout.llm.statements import QUALITY_VERDICTS_SQL

SAMPLE_LINES = [generate_text(seed, 30) for seed in range(4)]
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": generate_text(2, 40) + " one two three" * 14,
    "repeated_lines": "\n".join(f"{line}\nMenu\nMenu" for line in SAMPLE_LINES),
    "many_symbols": generate_text(3).replace(" ", " | "),
    "few_letters": " ".join(str(number**3) for number in range(100)),
    "shouting": generate_text(4).upper(),
    "odd_word_length": " ".join(
        generate_text(seed, 8).replace(" ", "") for seed in range(60)
    ),
}


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (20, "a a a a"),
        (21, "a b c a b"),
        (22, "x\n \n \nx\nx \n"),
    ]
    result_df = evaluate_quality(documents(spark, rows), report=BASE_SIGNALS)
    assert to_multiset(result_df.select("doc_id", *BASE_SIGNALS)) == to_multiset(
        (doc_id, *counts(text)) for doc_id, text in rows
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # Use enough distinct trigrams to cause collisions in the 32-bit hash used for the initial comparison.
    text = " ".join(map(str, range(300_000)))
    assert (
        evaluate_quality(documents(spark, [(1, text)]), (), ["n_repeat_words"])
        .first()
        .n_repeat_words
        == 0
    )


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    docs = documents(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            (50, generate_text(50, 50)),
            (50, generate_text(50, 50)),
            (51, None),
        ],
    )
    expected = [
        *(
            (doc_id, False, rule_name)
            for doc_id, rule_name in enumerate(LOW_QUALITY_TEXTS)
        ),
        *[(50, True, None)] * 2,
    ]
    assert to_multiset(evaluate_quality(docs)) == to_multiset(
        [*expected, (51, False, "too_short")]
    )
    assert to_multiset(drop_low_quality(docs, STANDARD_RULES[::-1])) == to_multiset(
        docs.filter("doc_id = 50")
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    costly_rule = QualityRule(
        "costly", lambda s: length(sha2(repeat(s.text, 2000), 512)) > 0
    )
    noop_rule = QualityRule("idle", lambda s: s["n_words"] < 0)
    cheap_rule = QualityRule("cheap", lambda s: s["n_words"] % 2 == 0)
    docs = documents(spark, [(n, generate_text(n, 100 + n)) for n in range(100)])
    profiles = profile_rules(docs, [noop_rule, costly_rule, cheap_rule])
    assert [(p.rule.name, p.rejection_rate) for p in profiles] == [
        ("cheap", 0.5),
        ("costly", 1),
        ("idle", 0),
    ]


def test_rule_evaluation_short_circuits_on_first_rejection(spark):
    min_length_rule = QualityRule("short", lambda s: s["n_words"] < 50)
    raising_rule = QualityRule(
        "trap",
        lambda s: when(s["n_words"] < 5, raise_error("reached")).otherwise(False),
    )
    docs = documents(spark, [(1, "few words"), (2, generate_text(2))])
    assert [
        row.doc_id
        for row in drop_low_quality(
            docs, [min_length_rule, raising_rule], sample_rows=0
        ).collect()
    ] == [2]


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(documents(spark, [])).count()
        == drop_low_quality(documents(spark, [])).count()
        == 0
    )


def test_sample_data_verdicts_match_brute_force_and_labels(
    spark, medium_source, supplied
):
    verdicts_df = quality_verdicts(spark, medium_source)
    assert_no_python_udfs(verdicts_df)
    verdicts_by_doc = {row.doc_id: row for row in verdicts_df.collect()}
    for doc_id, text in supplied("documents", "doc_id", "text"):
        expected = counts(text)
        assert verdicts_by_doc[doc_id][1:7] == (
            *expected,
            expected[0] < 50 or 2 * expected[4] > expected[0],
        )
    for doc_id, quality in supplied("labels", "doc_id", "quality"):
        assert verdicts_by_doc[doc_id].kept == (
            quality == 1 and not verdicts_by_doc[doc_id].base_failed
        )


def test_quality_verdicts_match_reference_sql(spark, tmp_path, supplied):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *supplied("documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS SELECT doc_id, text FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    assert to_multiset(quality_verdicts(spark, str(tmp_path))) == to_multiset(
        conn.execute(QUALITY_VERDICTS_SQL).fetchall()
    )
