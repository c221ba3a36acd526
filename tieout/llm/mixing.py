"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r t p[d]``
tokens to domain ``d``. The rates are fitted by projected gradient descent on the squared distance between
these totals and the targets, with each domain weighted by the inverse of its available tokens. With this
scaling, a step size of 1 never overshoots on any corpus.

Each step is one aggregation over a narrow table and collects only one number per domain to the driver.
Nothing is grouped by source or domain, so a dominant one cannot cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    zip_with,
)

from tieout.llm.documents import DOC_KEY_COLUMNS, make_temp_column_name, join_decision
from tieout.llm.domains import DomainModel
from tieout.llm.expressions import nested_literal, deterministic_uniform
from tieout.runtime.scratch import materialize

STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimizer settings.

    ``weights`` are the relative domain shares; unlisted domains have weight 0. ``budget`` is the
    output size as a multiple of the corpus token count, and ``max_rate`` caps each document's
    sampling rate. Fitting stops when every domain is within ``tolerance`` (a fraction of the budget)
    of its target, when the loss stops improving, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if min([self.budget, self.max_rate, *self.weights.values()]) < 0:
            raise ValueError("weights, budget and max_rate cannot be negative")


def plan_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return ``repeats``, ``n_tokens``, ``posterior``, fitted ``rate`` and ``copies`` per distinct document.

    ``copies`` is the rate stochastically rounded using a hash of the document, so its expected value is
    the rate. Duplicate rows all count towards the totals and share the same result.

    Infeasible targets are approximated as closely as possible. Weights of domains unknown to the model
    are redistributed among the others; if all are unknown, every rate is 1. Null or empty text has no
    tokens and keeps the initial rate (the budget, capped at ``max_rate``). Text is never truncated,
    empty input returns no rows, and extra columns are ignored.
    """
    scored = materialize(model.posteriors(docs))
    weights = [config.weights.get(domain, 0.0) for domain in model.domains]
    with_rates = (
        _fit_sampling_rates(scored, weights, config)
        if any(weights)
        else scored.withColumn("rate", lit(1.0))
    )
    # Round away floating-point noise from Spark's nondeterministic summation order.
    rounded = with_rates.withColumn("rate", F.round("rate", 9))
    return rounded.withColumn(
        "copies",
        floor(
            col("rate") + deterministic_uniform(lit(config.seed), *DOC_KEY_COLUMNS)
        ).cast("int"),
    )


def resample_to_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Replicate each row by its ``copies`` count from :func:`plan_mixture`, preserving all columns."""
    copy_counts = materialize(
        plan_mixture(docs, model, config).select(*DOC_KEY_COLUMNS, "copies")
    ).filter("copies > 0")
    copies_col = make_temp_column_name()
    copy_index_col = make_temp_column_name()
    replicated = join_decision(docs, copy_counts, "copies", copies_col).withColumn(
        copy_index_col, explode(sequence(lit(1), copies_col))
    )
    return replicated.drop(copies_col, copy_index_col)


@dataclass(frozen=True)
class _Rates:
    """Sampling rates stored as a checkpoint plus subsequent gradient steps, which any task can replay."""

    table: DataFrame
    max_rate: float
    steps: tuple[list[float], ...] = ()

    def then(self, step: list[float]) -> "_Rates":
        return _Rates(self.table, self.max_rate, (*self.steps, step))

    def column(self) -> Column:
        def apply_gradient_step(rate: Column, step: Column) -> Column:
            delta = aggregate(
                zip_with("posterior", step, lambda p, s: p * s),
                lit(0.0),
                lambda acc, x: acc + x,
            )
            return least(greatest(rate - delta, lit(0.0)), lit(float(self.max_rate)))

        updated_rate = aggregate(
            nested_literal(list(self.steps), "array<array<double>>"),
            col("rate"),
            apply_gradient_step,
        )
        return when(col("n_tokens") > 0, updated_rate).otherwise(col("rate"))

    def rows(self) -> DataFrame:
        return self.table.withColumn("rate", self.column())


def _fit_sampling_rates(
    scored: DataFrame, weights: Sequence[float], config: MixtureConfig
) -> DataFrame:
    token_count = expr("repeats * n_tokens")

    def sum_tokens_by_domain(rate: Column) -> list[Column]:
        return [
            coalesce(F.sum(token_count * rate * col("posterior")[i]), lit(0.0))
            for i in range(len(weights))
        ]

    available_tokens = scored.select(*sum_tokens_by_domain(lit(1.0))).first()
    token_budget = config.budget * sum(available_tokens)
    targets = [token_budget * weight / sum(weights) for weight in weights]
    scales = [max(available, 1.0) for available in available_tokens]

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum((a - b) ** 2 / scale for a, b, scale in zip(left, right, scales))

    initial_rate = float(min(config.budget, config.max_rate))
    rates = _Rates(scored.withColumn("rate", lit(initial_rate)), config.max_rate)
    totals = [initial_rate * available for available in available_tokens]
    step_size = 1.0
    for _ in range(config.max_steps):
        residuals = [total - target for total, target in zip(totals, targets)]
        if max(map(abs, residuals)) <= config.tolerance * token_budget:
            break
        if len(rates.steps) == STEPS_PER_CHECKPOINT:
            rates = _Rates(materialize(rates.rows()), config.max_rate)
        candidate_rates = rates.then(
            [step_size * residual / scale for residual, scale in zip(residuals, scales)]
        )
        rate_pairs = rates.table.withColumns(
            {"old": rates.column(), "new": candidate_rates.column()}
        )
        squared_step_norm, *candidate_totals = rate_pairs.select(
            F.sum(token_count * (rate_pairs.new - rate_pairs.old) ** 2),
            *sum_tokens_by_domain(rate_pairs.new)
        ).first()
        improvement = squared_distance(totals, targets) - squared_distance(
            candidate_totals, targets
        )
        if improvement > config.tolerance * squared_distance(totals, targets):
            # Barzilai-Borwein step size: the inverse of the curvature along the last step.
            step_size = squared_step_norm / squared_distance(candidate_totals, totals)
            rates, totals = candidate_rates, candidate_totals
        elif step_size > 1:
            step_size = max(1.0, step_size / 8)
        else:
            break
    return rates.rows()
