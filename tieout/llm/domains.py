"""A naive Bayes classifier that says how much a document belongs to each domain, in built-in expressions only."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    when,
    xxhash64,
    zip_with,
)

from tieout.llm.documents import DOC_KEY_COLUMNS, doc_key_exprs
from tieout.llm.expressions import (
    nested_literal,
    null_to_empty,
    deterministic_uniform,
    extract_words,
)
from tieout.runtime.scratch import materialize

# Words are hashed into buckets, so the broadcast model has at most BUCKETS x MAX_DOMAINS numbers.
NUM_HASH_BUCKETS = 2**16
MAX_DOMAINS = 64
ROWS_PER_DOMAIN = 3000
SMOOTHING = 0.05


@dataclass(frozen=True)
class DomainModel:
    """``likelihoods`` has a ``bucket`` and, in the order of ``domains``, its ``log_likelihoods``."""

    domains: list[str]
    log_priors: list[float]
    likelihoods: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """For every distinct document: its ``repeats``, ``n_tokens`` (words) and ``posterior`` over the domains.

        Words are not independent, so their evidence is divided by the root of their number. That keeps
        short and mixed texts between domains. A null or empty text gets the prior.
        """
        split = docs.select(
            *doc_key_exprs(), extract_words(null_to_empty("text")).alias("words")
        )
        words = split.selectExpr(
            *DOC_KEY_COLUMNS, "posexplode_outer(words) AS (at, word)"
        ).withColumn("bucket", _word_hash_bucket())
        sums = [
            coalesce(F.sum(col("log_likelihoods")[n]), lit(0.0))
            for n in range(len(self.domains))
        ]
        summed = (
            words.join(broadcast(self.likelihoods), "bucket", "left")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                expr("count_if(coalesce(at, 0) = 0) AS repeats"),
                count("word").alias("all_words"),
                array(*sums).cast("array<double>").alias("evidence"),
            )
            .withColumn("n_tokens", expr("all_words DIV repeats"))
        )
        damping = expr("repeats * sqrt(greatest(n_tokens, 1))")
        priors = nested_literal(self.log_priors, "array<double>")
        logits = zip_with(
            "evidence", priors, lambda evidence, prior: evidence / damping + prior
        )
        softmax = "transform(logits, own -> 1 / aggregate(logits, 0D, (total, other) -> total + exp(other - own)))"
        scored = summed.withColumn("logits", logits)
        return scored.selectExpr(
            *DOC_KEY_COLUMNS, "repeats", "n_tokens", f"{softmax} AS posterior"
        )


def fit_domain_model(
    labelled: DataFrame, rows_per_domain: int = ROWS_PER_DOMAIN
) -> DomainModel:
    """Learn from a table of ``doc_id``, ``text`` and ``domain``, of which about ``rows_per_domain`` each are read.

    Rows with a null domain teach nothing. A table without other rows gives a model without domains.
    """
    rows = labelled.selectExpr("doc_id", "text", "string(domain) AS domain").filter(
        "domain IS NOT NULL"
    )
    sizes = dict(rows.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1))
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    domains = list(sizes)

    number = array_position(nested_literal(domains, "array<string>"), col("domain")) - 1
    fractions = nested_literal(
        [rows_per_domain / size for size in sizes.values()], "array<double>"
    )
    sample = rows.withColumn("number", number).filter(
        deterministic_uniform("doc_id", "text") < get(fractions, col("number"))
    )
    words = sample.select(
        "number", explode(extract_words(null_to_empty("text"))).alias("word")
    )
    per_domain = array(
        *(count_if(col("number") == n) for n in range(len(domains)))
    ).cast("array<bigint>")
    counts = materialize(
        words.groupBy(_word_hash_bucket().alias("bucket")).agg(
            per_domain.alias("counts")
        )
    )

    totals = dict(
        counts.selectExpr("posexplode(counts)").groupBy("pos").sum("col").collect()
    )
    lengths = nested_literal(
        [totals.get(n) or 1 for n in range(len(domains))], "array<bigint>"
    )
    # Each domain lends the same share to unseen words, so that those favour no domain for being small.
    smoothed = zip_with(
        "counts",
        lengths,
        lambda seen, of: F.log(
            (1 - SMOOTHING) * seen / of + SMOOTHING / NUM_HASH_BUCKETS
        ),
    )
    likelihoods = counts.select("bucket", smoothed.alias("log_likelihoods"))
    return DomainModel(domains, [log(size) for size in sizes.values()], likelihoods)


def _word_hash_bucket() -> Column:
    return when(
        col("word").isNotNull(), xxhash64("word").bitwiseAND(NUM_HASH_BUCKETS - 1)
    )
