"""Forecast each account's charge total to detect bills that reconcile but are implausible.

A bill is modelled as the account's baseline level times an annual seasonality and a trend, both specific to
its service type. The model is linear on a log scale, so it fits in one pass and estimates the median bill.
"""

from math import log, pi

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.ids import extract_cycle_number
from tieout.functions.money import AMOUNT_TYPE, dollars
from tieout.learning.training import SERVICE_TYPES, fit_and_reload, is_held_out
from tieout.model import ACCOUNTS, CUST_CHARGES, CYCLE_DAYS, UNIT_KEYS
from tieout.plans.staging import read_accounts, read_records
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import Draft, Warehouse

MAX_BILL_AMOUNT = 1e10
_BILL_COLUMNS = (*UNIT_KEYS, "actual_amount", "previous_amount")
_ACCOUNT_HISTORY_WINDOW = "PARTITION BY account_id ORDER BY batch_id"
_CALENDAR_FEATURES = {
    "trend": "years",
    "sine": f"sin({2 * pi}D * years)",
    "cosine": f"cos({2 * pi}D * years)",
}


def _historical_mean_sql(expr: str) -> str:
    """Return SQL for the mean of ``expr`` over the account's earlier positive bills (null if there are none)."""
    return f"avg(IF(label IS NULL, NULL, {expr})) OVER ({_ACCOUNT_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def build_bill_features(charge_totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each unit's bill, its log as ``label`` (if positive), and features that use only earlier bills."""
    bill_amounts = charge_totals.groupBy(*UNIT_KEYS).agg(
        dollars("max_by(cents, record_id)", "actual_amount", AMOUNT_TYPE)
    )
    bills = (
        bill_amounts.dropna()
        .join(accounts.select(ACCOUNTS.id, ACCOUNTS.category), ACCOUNTS.id, "left")
        .withColumn("label", F.expr("ln(IF(actual_amount > 0, actual_amount, NULL))"))
        .withColumn("years", extract_cycle_number() * (CYCLE_DAYS / 365.25))
    )
    # The level already includes past seasonality, so centre each calendar feature on its historical mean.
    centred = bills.selectExpr(
        "*",
        f"lag(actual_amount) OVER ({_ACCOUNT_HISTORY_WINDOW}) AS previous_amount",
        f"{_historical_mean_sql('label')} AS level",
        *[
            f"{sql} - coalesce({_historical_mean_sql(sql)}, 0) AS {name}"
            for name, sql in _CALENDAR_FEATURES.items()
        ],
    )
    terms = {
        "is_new": "double(level IS NULL)",
        **{name: name for name in _CALENDAR_FEATURES},
    }
    interaction_exprs = [
        f"IF({ACCOUNTS.category} = '{service_type}', {term}, 0) AS {name}_{index}"
        for index, service_type in enumerate(SERVICE_TYPES)
        for name, term in terms.items()
    ]
    main_effect_exprs = [f"{term} AS {name}" for name, term in terms.items()]
    return centred.selectExpr(
        *_BILL_COLUMNS,
        "label",
        "coalesce(level, 0) AS level",
        *main_effect_exprs,
        *interaction_exprs,
    )


def predict_bill_amounts(
    historical_bills: DataFrame, current_bills: DataFrame, draft: Draft
) -> DataFrame:
    """Predict ``expected_amount`` for ``current_bills``, falling back to the previous amount without training data."""
    train_df = historical_bills.filter("label IS NOT NULL").drop(*_BILL_COLUMNS)
    stages = [
        VectorAssembler(inputCols=train_df.drop("label").columns, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-4),
    ]
    model = fit_and_reload(Pipeline(stages=stages), train_df, draft, "charge_model")
    if model is None:
        return current_bills.selectExpr(
            *_BILL_COLUMNS, "double(coalesce(previous_amount, 0)) AS expected_amount"
        )
    expected_amount_expr = (
        f"round(exp(least(prediction, {log(MAX_BILL_AMOUNT)}D)), 2) AS expected_amount"
    )
    return model.transform(current_bills).selectExpr(
        *_BILL_COLUMNS, expected_amount_expr
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and of a naive previous-amount baseline on the same bills."""
    forecast_columns = {
        "model_error": "expected_amount",
        "repeat_error": "previous_amount",
    }
    return forecasts.filter("previous_amount IS NOT NULL").selectExpr(
        "count(*) AS bills",
        *[
            f"percentile_approx(abs(double({column} - actual_amount)), 0.5) AS {metric}"
            for metric, column in forecast_columns.items()
        ],
    )


@command
def forecast_account_charges(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Forecast the amount of each bill in the latest cycle. Store the model and its error metrics."""
    bills = materialize(
        build_bill_features(
            read_records(spark, source, [CUST_CHARGES]), read_accounts(spark, source)
        )
    )
    is_latest_cycle = is_held_out(bills, cycles=1)
    with Warehouse(spark, dest).publishing() as draft:
        forecasts = predict_bill_amounts(
            bills.filter(~is_latest_cycle), bills.filter(is_latest_cycle), draft
        )
        draft.replace("charge_forecast_errors", compute_forecast_errors(forecasts))
    return forecasts
