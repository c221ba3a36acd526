"""Detect anomalies among GREEN units, which reconcile but may still deviate from their account's other cycles.

The reconciliation checks only test a unit's internal consistency. This module computes posting features
per unit and compares each with a baseline from the account's other cycles and its service type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout.learning.training import SERVICE_TYPES
from tieout.model import ACCOUNTS, CYCLE_COLUMN, DETAIL_FEEDS, LEDGERS, UNIT_KEYS
from tieout.operators.skew import join_lookup, running_total
from tieout.plans.marts import RECONCILIATION_TABLE, load_mart
from tieout.plans.staging import read_accounts, read_records
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize
from tieout.sources.warehouse import publish_table

# Aggregates over a unit's detail lines. Each is compared on a signed log scale.
FEATURE_EXPRS = {
    **{
        f"{ledger.name}_total": f"sum(IF(check_name = '{ledger.name}', cents, 0)) / 100"
        for ledger in LEDGERS
    },
    **{
        f"{ledger.name}_lines": f"count_if(check_name = '{ledger.name}')"
        for ledger in LEDGERS
    },
    "largest_line": "max(abs(cents)) / 100",
    "reversals": "sum(IF(check_name <> 'adjustment' AND cents < 0, -cents, 0)) / 100",
    "date_span": "datediff(max(record_date), min(record_date))",
}
# Lower bound on a feature's spread, so that a near-constant feature cannot dominate the score.
MIN_SPREAD = 0.5


def build_posting_features(
    detail_lines: DataFrame, verdicts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the features of every GREEN unit, using its account's service type as ``peer_group``."""
    log_scaled_exprs = [
        expr(f"asinh({sql}) AS {name}") for name, sql in FEATURE_EXPRS.items()
    ]
    features = detail_lines.groupBy(*UNIT_KEYS).agg(*log_scaled_exprs)
    service_type = col(ACCOUNTS.category)
    peer_groups = accounts.filter(service_type.isin(*SERVICE_TYPES)).select(
        ACCOUNTS.id, service_type.alias("peer_group")
    )
    green_units = verdicts.filter("status = 'GREEN'").select("recon_id", *UNIT_KEYS)
    joined = green_units.join(features, list(UNIT_KEYS), "left").join(
        peer_groups, ACCOUNTS.id, "left"
    )
    return joined.fillna({"peer_group": "other", **dict.fromkeys(FEATURE_EXPRS, 0.0)})


def compute_leave_one_out_deviations(units: DataFrame) -> DataFrame:
    """Replace each feature with its deviation from the mean of the account's *other* units.

    The peer group mean counts as one extra observation, so a new account is compared with its peers.
    """
    peer_means = materialize(
        units.groupBy("peer_group").agg(
            *[expr(f"avg({name}) AS peer_{name}") for name in FEATURE_EXPRS]
        )
    )
    account_window = "OVER (PARTITION BY account_id)"
    return join_lookup(units, peer_means, ["peer_group"]).selectExpr(
        "recon_id",
        *UNIT_KEYS,
        "peer_group",
        *[
            f"{name} - (sum({name}) {account_window} - {name} + peer_{name}) / count(*) {account_window} AS {name}"
            for name in FEATURE_EXPRS
        ],
    )


@command
def unit_anomaly_scores(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Compute an anomaly score for every GREEN unit and rank it within its cycle. Store the fitted spreads.

    ``score`` is the root mean square of the feature deviations, each scaled by its mean absolute value in
    the peer group. The standard deviation is avoided because outliers would inflate it and mask themselves.
    ``main_signal`` is the feature with the largest scaled deviation, and ``main_deviation`` is its signed value.
    """
    detail_lines = read_records(spark, source, DETAIL_FEEDS)
    accounts = read_accounts(spark, source)
    deviations = materialize(
        compute_leave_one_out_deviations(
            materialize(
                build_posting_features(
                    detail_lines,
                    load_mart(spark, source, RECONCILIATION_TABLE),
                    accounts,
                )
            )
        )
    )
    spreads = deviations.groupBy("peer_group").agg(
        *[
            expr(f"greatest(avg(abs({name})), {MIN_SPREAD}D) AS spread_{name}")
            for name in FEATURE_EXPRS
        ]
    )
    scaled_exprs = {name: f"round({name} / spread_{name}, 4)" for name in FEATURE_EXPRS}
    deviation_structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS signal, {name} AS deviation)"
        for name in FEATURE_EXPRS
    )
    scored = (
        join_lookup(
            deviations, publish_table(spreads, dest, "posting_spreads"), ["peer_group"]
        )
        .selectExpr(
            "recon_id",
            *UNIT_KEYS,
            *[f"{sql} AS {name}" for name, sql in scaled_exprs.items()],
        )
        .selectExpr(
            "recon_id",
            *UNIT_KEYS,
            f"round(sqrt(({' + '.join(f'{name} * {name}' for name in FEATURE_EXPRS)}) / {len(FEATURE_EXPRS)}), 4) AS score",
            f"greatest({deviation_structs}) AS main",
        )
    )
    return running_total(
        scored, [CYCLE_COLUMN], ["-score", "account_id"], "place"
    ).selectExpr(
        "recon_id",
        *UNIT_KEYS,
        "place",
        "score",
        "main.signal AS main_signal",
        "main.deviation AS main_deviation",
    )
