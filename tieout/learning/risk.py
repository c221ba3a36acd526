"""Predict from an account's history whether a given cycle will need manual review."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tieout.learning.training import DECIMALS, fit_and_reload, is_held_out
from tieout.model import ACCOUNTS, CYCLE_COLUMN, UNIT_KEYS
from tieout.plans.marts import DIMENSION_TABLE, RECONCILIATION_TABLE, load_mart
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import Draft, Warehouse

CATEGORICAL_FEATURES = ("state", "service_type")
# Fallback probability used when there are no earlier cycles to train on.
DEFAULT_RISK = 0.5


def _prior_cycles_window(num_cycles: int | str = "UNBOUNDED") -> str:
    return f"OVER (PARTITION BY account_id ORDER BY batch_id ROWS BETWEEN {num_cycles} PRECEDING AND 1 PRECEDING)"


# Rates are smoothed with a prior of five event-free cycles; ``novelty`` is the weight of that prior.
HISTORY_FEATURES = {
    "novelty": f"5 / (count(*) {_prior_cycles_window()} + 5)",
    "review_rate": f"count_if(needs_manual_review) {_prior_cycles_window()} / (count(*) {_prior_cycles_window()} + 5)",
    "repair_rate": f"count_if(total_zeroed_rows > 0) {_prior_cycles_window()} / (count(*) {_prior_cycles_window()} + 5)",
    "misreport_rate": f"count_if(NOT rc_check_passed) {_prior_cycles_window()} / (count(*) {_prior_cycles_window()} + 5)",
    "recent_reviews": f"double(count_if(needs_manual_review) {_prior_cycles_window(3)})",
}


def with_history_features(verdicts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each unit's ``needed_review`` label with account attributes and features from prior cycles only."""
    history_exprs = [f"{sql} AS {name}" for name, sql in HISTORY_FEATURES.items()]
    units = verdicts.selectExpr(
        "recon_id",
        *UNIT_KEYS,
        "needs_manual_review IS TRUE AS needed_review",
        *history_exprs,
    )
    return units.join(
        accounts.select(ACCOUNTS.id, *CATEGORICAL_FEATURES), ACCOUNTS.id, "left"
    )


def score_risk(
    train_units: DataFrame, test_units: DataFrame, draft: Draft
) -> DataFrame:
    """Add ``risk`` to ``test_units`` using a logistic regression fitted on ``train_units``."""
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCol="attributes",
            numFeatures=256,
        ),
        VectorAssembler(
            inputCols=[*HISTORY_FEATURES, "attributes"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=20, tol=1e-4),
    ]
    train_df = train_units.selectExpr(
        *HISTORY_FEATURES, *CATEGORICAL_FEATURES, "double(needed_review) AS label"
    )
    model = fit_and_reload(Pipeline(stages=stages), train_df, draft, "risk_model")
    if model is None:
        return test_units.withColumn("risk", lit(DEFAULT_RISK))
    risk = F.round(vector_to_array("probability")[1], DECIMALS)
    return model.transform(test_units).select(*test_units.columns, risk.alias("risk"))


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve and the expected and actual number of reviews.

    Scores are binned to four decimal places, so the unpartitioned window processes at most 10,001 rows.
    """
    score_bins = scored.groupBy(expr("round(risk, 4) AS level")).agg(
        expr("count_if(needed_review) AS hits"),
        expr("count_if(NOT needed_review) AS misses"),
        expr("sum(risk) AS risk"),
    )
    return score_bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY level) - misses / 2 AS outranked"
    ).selectExpr(
        "sum(hits + misses) AS units",
        "sum(hits) AS reviews",
        "sum(risk) AS expected_reviews",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )


@command
def learn_review_risk(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Score units in the four latest cycles for manual review risk. Store the model and its ranking metrics."""
    units = materialize(
        with_history_features(
            load_mart(spark, source, RECONCILIATION_TABLE),
            load_mart(spark, source, DIMENSION_TABLE),
        )
    )
    held_out = is_held_out(units)
    with Warehouse(spark, dest).publishing() as draft:
        scored = score_risk(units.filter(~held_out), units.filter(held_out), draft)
        draft.replace("risk_quality", compute_ranking_metrics(scored))
    return scored.select("recon_id", CYCLE_COLUMN, "needed_review", "risk")
