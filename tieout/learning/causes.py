"""Train a classifier on analysts' diagnoses to predict a root cause for every unit."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, get, lit

from tieout.learning.training import (
    DECIMALS,
    SEED,
    fit_and_reload,
    is_held_out,
    repartition_deterministically,
)
from tieout.model import LEDGERS, TOLERANCE, UNIT_KEYS
from tieout.operators.groups import GroupStrategy, apply_per_group
from tieout.plans.ledgers import repair_ledgers
from tieout.plans.staging import read_records
from tieout.plans.verdicts import (
    build_reconciliation_entries,
    reconcile_repaired_entries,
)
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import sized_for
from tieout.sources.warehouse import Draft, Warehouse

# Each predicate yields one feature per ledger: whether any of the unit's lines match it.
LINE_FLAG_PREDICATES = {
    "repeats_left": "is_duplicate AND NOT is_zeroed",
    "unpriced": "NOT is_summary AND amount IS NULL",
}
# Labels are noisy, so every leaf of the tree must cover at least this fraction of the training examples.
MIN_LEAF_FRACTION = 0.005


def _build_feature_exprs() -> dict[str, str]:
    """Return SQL expressions that encode a unit's check results as low-cardinality integer features.

    Discretization lets units with the same features and label be aggregated into one weighted example,
    so the training set stays bounded as the data grows.
    """
    unpaid_ratio = "try_divide(remit_amount - payment_adjusted_sum, remit_amount)"
    feature_exprs = {
        "rc_misreported": "NOT rc_check_passed",
        "rc_gap": f"abs(computed_rc_difference) > {TOLERANCE}",
        "unpaid_tenths": f"ceil(10 * least(greatest({unpaid_ratio}, 0), 1))",
    }
    for ledger in LEDGERS:
        check, summary_column = ledger.name, ledger.summary.money
        feature_exprs[f"{check}_failed"] = f"NOT {check}_check_passed"
        feature_exprs[f"{check}_over"] = (
            f"{check}_adjusted_sum - {summary_column} > {TOLERANCE}"
        )
        feature_exprs[f"{check}_repairs"] = f"least({check}_zeroed_rows, 2)"
        feature_exprs.update(
            {f"{check}_{flag}": f"{check}_{flag}" for flag in LINE_FLAG_PREDICATES}
        )
    return feature_exprs


FEATURE_EXPRS = _build_feature_exprs()


def build_unit_features(records: DataFrame) -> DataFrame:
    """Compute ``FEATURE_EXPRS`` for every unit that has a verdict.

    Exact duplicates are dropped first, because a redelivered row says nothing about how the unit was posted.
    """
    flag_exprs = [
        expr(
            f"bool_or(check_name = '{ledger.name}' AND {predicate}) AS {ledger.name}_{flag}"
        )
        for ledger in LEDGERS
        for flag, predicate in LINE_FLAG_PREDICATES.items()
    ]

    def reconcile_with_flags(entries: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return reconcile_repaired_entries(
            repair_ledgers(entries.distinct(), strategy), extra=flag_exprs
        )

    feature_exprs = [
        f"coalesce(int({sql}), 0) AS {name}" for name, sql in FEATURE_EXPRS.items()
    ]
    return apply_per_group(
        build_reconciliation_entries(records), UNIT_KEYS, reconcile_with_flags
    ).selectExpr("recon_id", *UNIT_KEYS, *feature_exprs)


def read_diagnoses(spark: SparkSession, source: str) -> DataFrame:
    """Read the distinct labels assigned to each unit."""
    reader = spark.read.schema("account_id string, batch_id string, scenario string")
    return reader.parquet(f"{source}/scenarios.parquet").dropna().distinct()


def predict_causes(units: DataFrame, labels: DataFrame, draft: Draft) -> DataFrame:
    """Add ``predicted_scenario`` and ``confidence`` from a decision tree trained on labelled, non-holdout units."""
    train_df = (
        units.filter("NOT held_out")
        .join(labels, list(UNIT_KEYS))
        .groupBy(*FEATURE_EXPRS, "scenario")
        .count()
    )
    stages = [
        StringIndexer(
            inputCol="scenario",
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(FEATURE_EXPRS), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="count",
            maxDepth=12,
            minWeightFractionPerNode=MIN_LEAF_FRACTION,
            seed=SEED,
        ),
    ]
    model = fit_and_reload(
        Pipeline(stages=stages),
        repartition_deterministically(materialize(train_df)),
        draft,
        "cause_model",
    )
    if model is None:
        return units.selectExpr(
            "*", "string(NULL) AS predicted_scenario", "double(NULL) AS confidence"
        )
    class_names = lit(list(model.stages[0].labelsArray[0]))
    return model.transform(units).select(
        *units.columns,
        get(class_names, col("prediction").cast("int")).alias("predicted_scenario"),
        F.round(array_max(vector_to_array("probability")), DECIMALS).alias(
            "confidence"
        ),
    )


def compute_accuracy_by_label(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the number of holdout ``examples`` for each label and the model's accuracy on them."""
    test_df = predictions.filter("held_out").join(labels, list(UNIT_KEYS))
    return test_df.groupBy("scenario").agg(
        expr("count(*) AS examples"),
        expr("count_if(predicted_scenario = scenario) / count(*) AS accuracy"),
    )


@command
def learn_exception_cause(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Predict a root cause for every unit. Store the model and its accuracy on the four latest cycles."""
    units = materialize(build_unit_features(read_records(spark, source)))
    labels = read_diagnoses(spark, source)
    with sized_for(units), Warehouse(spark, dest).publishing() as draft:
        predictions = predict_causes(
            units.withColumn("held_out", is_held_out(units)), labels, draft
        )
        draft.replace("cause_accuracy", compute_accuracy_by_label(predictions, labels))
    return predictions.select(
        "recon_id", "held_out", "predicted_scenario", "confidence"
    )
