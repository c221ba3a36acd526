"""Cluster accounts by their distribution of reconciliation outcomes, to help target root-cause fixes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.learning.training import SEED, repartition_deterministically
from tieout.operators.skew import join_lookup
from tieout.reports.workbench import classify_outcome
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import publish_table

OUTCOME_SHARE_COLUMNS = {
    f"{outcome}_share": outcome for outcome in ("repaired", "review", "misreport")
}
# K-means occasionally produces an empty cluster, in which case it is restarted with a different seed.
NUM_RESTARTS = 20


def compute_outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Return each account's number of ``units`` and the share with each outcome in ``OUTCOME_SHARE_COLUMNS``."""
    share_exprs = [
        expr(f"count_if(outcome = '{outcome}') / count(*) AS {name}")
        for name, outcome in OUTCOME_SHARE_COLUMNS.items()
    ]
    return outcomes.groupBy("account_id").agg(expr("count(*) AS units"), *share_exprs)


def cluster_points(points: DataFrame, segments: int) -> DataFrame:
    """Assign a ``segment`` to each distinct outcome-share vector, weighted by ``accounts``. No segment is empty."""
    if points.count() <= segments:
        return points.selectExpr(
            "*",
            f"row_number() OVER (ORDER BY {', '.join(OUTCOME_SHARE_COLUMNS)}) - 1L AS segment",
        )
    assembler = VectorAssembler(
        inputCols=list(OUTCOME_SHARE_COLUMNS), outputCol="features"
    )
    train_df = assembler.transform(repartition_deterministically(points))
    for seed in range(SEED, SEED + NUM_RESTARTS):
        model = KMeans(k=segments, weightCol="accounts", seed=seed, tol=2e-3).fit(
            train_df
        )
        assignments = model.transform(assembler.transform(points))
        if assignments.select("prediction").distinct().count() == segments:
            return assignments.selectExpr(
                *points.columns, "bigint(prediction) AS segment"
            )
    raise RuntimeError(
        f"the accounts don't divide into {segments} segments; ask for fewer"
    )


@command
def account_behaviour_segments(
    spark: SparkSession, source: str, dest: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment accounts by their shares of repaired, reviewed and misreported cycles. Store the centroids.

    Accounts with identical shares are aggregated into one weighted point to keep k-means iterations cheap.
    """
    account_shares = materialize(
        compute_outcome_shares(classify_outcome(spark, source))
    )
    points = cluster_points(
        materialize(
            account_shares.groupBy(*OUTCOME_SHARE_COLUMNS).agg(
                expr("count(*) AS accounts")
            )
        ),
        segments,
    )
    centroid_exprs = [
        expr(f"sum({share} * accounts) / sum(accounts) AS {share}")
        for share in OUTCOME_SHARE_COLUMNS
    ]
    publish_table(
        points.groupBy("segment").agg(
            expr("sum(accounts) AS accounts"), *centroid_exprs
        ),
        dest,
        "behaviour_segments",
    )
    return join_lookup(
        account_shares, points.drop("accounts"), list(OUTCOME_SHARE_COLUMNS)
    )
