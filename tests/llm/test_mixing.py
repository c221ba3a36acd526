import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, documents
from tests.support import to_multiset
from tieout.llm.domains import MAX_DOMAINS, fit_domain_model
from tieout.llm.mixing import MixtureConfig, resample_to_mixture, plan_mixture
from tieout.llm.queries import (
    LANGUAGE_MIXTURE,
    OTHER_LANGUAGES,
    fit_language_classifier,
    mixture_rates,
)

LABELLED_SCHEMA = "doc_id bigint, text string, domain string"


def generate_mixed_domain_text(
    seed: int, num_words: int, **domain_weights: float
) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{domain}{rng.randrange(30)}"
        for domain in rng.choices(
            list(domain_weights), domain_weights.values(), k=num_words
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on domains with heavily overlapping vocabularies, so that domain membership is soft."""
    domains = ["code", "news", "web"] * 40
    rows = [
        (
            n,
            generate_mixed_domain_text(
                n, 200, **dict.fromkeys(domains, 1) | {domain: 2}
            ),
            domain,
        )
        for n, domain in enumerate(domains)
    ]
    return fit_domain_model(
        spark.createDataFrame(
            [*rows, (500, None, "web"), (None, "web1", None)], LABELLED_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    weights_per_doc = [
        {"code": rng.random() ** 6, "news": rng.random() ** 4, "web": rng.random() ** 2}
        for _ in range(600)
    ]
    return [
        (n, generate_mixed_domain_text(n, rng.randint(5, 80), **weights))
        for n, weights in enumerate(weights_per_doc)
    ]


def compute_expected_token_totals(plan: list) -> np.ndarray:
    return sum(
        row.rate * row.repeats * row.n_tokens * np.array(row.posterior) for row in plan
    )


def test_expected_totals_match_targets_with_soft_membership(spark, model, rows):
    plan = plan_mixture(
        documents(spark, rows),
        model,
        MixtureConfig({"code": 4, "news": 3, "web": 3, "absent": 5}),
    ).collect()
    total_tokens = sum(len(text.split()) for _, text in rows)
    assert compute_expected_token_totals(plan) / total_tokens == pytest.approx(
        [0.4, 0.3, 0.3], abs=2e-5
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    assert all(sum(row.posterior) == pytest.approx(1) for row in plan)
    assert sum(max(row.posterior) < 0.9 for row in plan) > 100


def test_infeasible_targets_yield_least_squares_optimum(spark, model, rows):
    plan = plan_mixture(
        documents(spark, rows),
        model,
        MixtureConfig({"code": 1}, budget=0.5, max_rate=1),
    ).collect()
    token_counts = np.array([row.n_tokens for row in plan])
    domain_tokens = np.array([row.posterior for row in plan]).T * token_counts
    targets, scales, rates = (
        np.array([token_counts.sum() / 2, 0, 0]),
        domain_tokens.sum(axis=1),
        np.full(len(plan), 0.5),
    )
    for _ in range(20_000):
        rates = np.clip(
            rates
            - (domain_tokens @ rates - targets) / scales @ domain_tokens / token_counts,
            0,
            1,
        )
    loss, optimal_loss = (
        ((totals - targets) ** 2 / scales).sum()
        for totals in (compute_expected_token_totals(plan), domain_tokens @ rates)
    )
    assert loss == pytest.approx(optimal_loss, rel=1e-3)


def test_resampling_follows_plan_including_edge_case_rows(spark, model, rows):
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    mixture = MixtureConfig({"code": 1, "news": 1, "web": 1}, budget=2)
    plan = plan_mixture(docs, model, mixture).collect()
    assert sum(row.repeats for row in plan) == len(rows) + len(EDGE_CASE_ROWS)
    assert {
        (row.n_tokens, row.rate) for row in plan if row.doc_id in (9001, 9002, 9003)
    } == {(0, 2)}
    resampled_df = resample_to_mixture(docs.repartition(5), model, mixture)
    assert resampled_df.columns == docs.columns
    assert to_multiset(resampled_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in plan for _ in range(row.copies * row.repeats)
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_domain_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = documents(spark, EDGE_CASE_ROWS[:5])
    assert to_multiset(
        resample_to_mixture(docs, empty_model, MixtureConfig({"web": 1}))
    ) == to_multiset(docs)
    assert (
        resample_to_mixture(
            documents(spark, []), model, MixtureConfig({"web": 1})
        ).count()
        == 0
    )


def test_groups_non_target_languages_into_one_domain(spark):
    target_rows = [
        (n, generate_mixed_domain_text(n, 100, en=1), "en") for n in range(300)
    ]
    other_rows = [
        (-n, generate_mixed_domain_text(n, 100, foreign=1), f"x{n}")
        for n in range(1, 2 * MAX_DOMAINS)
    ]
    docs = spark.createDataFrame(
        [*target_rows, *other_rows, (300, None, None)],
        "doc_id bigint, text string, lang string",
    )
    model = fit_language_classifier(docs)
    assert model.domains == ["en", OTHER_LANGUAGES]
    assert {
        row.lang
        for row in resample_to_mixture(docs, model, LANGUAGE_MIXTURE).collect()
        if row.text
    } == {"en"}


def test_sample_data_language_shares_match_target_weights(
    spark, medium_source, supplied
):
    rates_df = mixture_rates(spark, medium_source)
    assert_no_python_udfs(rates_df)
    lang_by_doc = dict(supplied("documents", "doc_id", "lang"))
    tokens_by_lang = Counter()
    plan = rates_df.collect()
    for row in plan:
        tokens_by_lang[lang_by_doc[row.doc_id]] += row.rate * row.n_tokens
    shares = {
        lang: count / tokens_by_lang.total() for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(LANGUAGE_MIXTURE.weights, abs=0.005)
    assert sum(row.domain == lang_by_doc[row.doc_id] for row in plan) > 0.98 * len(
        lang_by_doc
    )
