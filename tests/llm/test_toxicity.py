"""The insults here are made up for the tests."""

import random
import zlib

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_word,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.queries import toxicity_scores
from tieout.llm.toxicity import TrainingConfig, fit_toxicity_model
from tieout.llm.toxicity_features import FEATURE_NAMES, Lexicon, normalize_words


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def extract_features(text: str) -> dict:
    return dict(
        zip(FEATURE_NAMES, Lexicon({"zorq": 0.8, "zorqy ": 0.3}).features(text))
    )


def test_normalizes_and_counts_obfuscations():
    assert normalize_words("1 st0p, id1ot i.d.i.o.t LOOOSER! e-mail 2024") == (
        ["1", "stop", "idiot", "idiot", "loser", "e", "mail", "2024"],
        7,
    )


def test_feature_extraction():
    features = extract_features("YOU zorqy id1ot, go!")
    assert [
        features[name] for name in ("words", "insults", "strong_terms", "top_weight")
    ] == [4, 1, 2, 0.8]
    assert {
        features[name]
        for name in ("capitals_rate", "exclamation_rate", "obfuscation_rate")
    } == {0.25}
    assert (
        features["second_person_proximity"]
        > 100 * extract_features(f"you {'and ' * 50} zorqy")["second_person_proximity"]
    )
    assert set(extract_features("").values()) == {0}


def test_learns_unknown_insults_and_scores_edge_cases(spark):
    def generate_toxic_text(seed: int) -> str:
        return replace_word(
            replace_word(generate_text(seed), 5, f"zorq{generate_text(seed, 1)}"),
            50,
            f"zorq{generate_text(-seed, 1)}",
        )

    rng = random.Random(0)
    ground_truth = [(n, int(rng.random() < 0.2)) for n in range(1, 400)]
    rows = [
        (n, generate_toxic_text(n) if toxic else generate_text(n))
        for n, toxic in ground_truth
    ]
    near_duplicates = [
        (1000 + n, replace_word(generate_toxic_text(1000), 60 + n % 50))
        for n in range(200)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 0),
        (9009, 0),
        (9009, 0),
        (123_456, 1),
    ]
    labels_df = labels(
        spark,
        [
            *ground_truth,
            *((doc_id, 1) for doc_id, _ in near_duplicates),
            *edge_case_labels,
        ],
    )
    model = fit_toxicity_model(
        documents(spark, [*rows, *near_duplicates, *EDGE_CASE_ROWS]),
        labels_df,
        TrainingConfig(trees=3),
    )

    eval_rows = [
        (-1, generate_toxic_text(5000)),
        (-2, generate_text(5001)),
        (-3, generate_text(1000)),
        *EDGE_CASE_ROWS,
    ]
    scores = model.score(documents(spark, eval_rows)).collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(eval_rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores_by_id[-1] > 0.9 and max(scores_by_id[-2], scores_by_id[-3]) < 0.1
    assert scores_by_id[9001] == scores_by_id[9002] < 0.1


@pytest.mark.parametrize("known, score", [([], 0.0), ([(9004, 1)], 1.0)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(docs_df, labels(spark, known))
    assert {row.score for row in model.score(docs_df).collect()} == {score}
    assert model.score(documents(spark, [])).count() == 0


def test_trains_on_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "you idiot"), (2, generate_text(2)), (3, None)])
    scores = dict(
        fit_toxicity_model(
            docs_df, labels(spark, [(1, 1), (2, 0)]), TrainingConfig(trees=2)
        )
        .score(docs_df)
        .collect()
    )
    assert 0 <= scores[2] < 0.1 < 0.9 < scores[1] <= 1 and 0 <= scores[3] <= 1


def test_held_out_accuracy_on_supplied_documents(spark, medium_source, supplied):
    scores = {
        row.doc_id: row for row in toxicity_scores(spark, medium_source).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out = [
        (scores[doc_id], toxic)
        for doc_id, toxic in supplied("labels", "doc_id", "toxic")
    ]
    held_out = [(row, toxic) for row, toxic in held_out if row.held_out]
    true_positives = sum(row.predicted * toxic for row, toxic in held_out)
    assert (
        2 * true_positives / sum(row.predicted + toxic for row, toxic in held_out) > 0.6
    )
    assert (
        sum((row.score - toxic) ** 2 for row, toxic in held_out) / len(held_out) < 0.06
    )
    clean_scores, toxic_scores = (
        [row.score for row, label in held_out if label == target_label]
        for target_label in (0, 1)
    )
    assert sum(
        toxic_score > clean_score
        for toxic_score in toxic_scores
        for clean_score in clean_scores
    ) > 0.85 * len(toxic_scores) * len(clean_scores)
