"""Find offsetting failed checks, which suggest lines posted to the wrong account or in the wrong cycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.ids import extract_id_number
from tieout.functions.money import dollars
from tieout.model import CYCLE_COLUMN, LEDGER_FEEDS, PAYMENT, UNIT_KEYS
from tieout.operators.components import connected_components
from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.plans.ledgers import compute_ledger_gaps
from tieout.plans.staging import read_records
from tieout.runtime.commands import command
from tieout.runtime.scratch import materialize


def find_offsetting_pairs(checks_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair one ledger's failed checks that have offsetting gaps, the same cycle and nearby account numbers.

    Account numbers are bucketed into bands just wide enough that any match is in the same or an adjacent
    band. The band is part of the join key, so a common gap amount does not cause a many-to-many join explosion.
    """
    failed_df = checks_df.filter("NOT check_passed")
    gaps_df = materialize(
        failed_df.select(
            *UNIT_KEYS, "gap", extract_id_number("account_id").alias("number")
        )
    )
    band_width = 2 * max_distance + 1
    shortfalls_df = gaps_df.filter("gap < 0").selectExpr(
        CYCLE_COLUMN,
        "-gap AS cents",
        f"explode(sequence((number - {max_distance}) DIV {band_width}, (number + {max_distance}) DIV {band_width})) AS band",
        "account_id AS short_account_id",
        "number AS short_number",
    )
    overages_df = gaps_df.filter("gap > 0").selectExpr(
        CYCLE_COLUMN,
        "gap AS cents",
        f"number DIV {band_width} AS band",
        "account_id AS over_account_id",
        "number AS over_number",
    )
    return shortfalls_df.join(overages_df, [CYCLE_COLUMN, "cents", "band"]).filter(
        f"abs(short_number - over_number) <= {max_distance}"
    )


def _find_misposting_pairs(
    spark: SparkSession, source: str, max_distance: int
) -> DataFrame:
    return find_offsetting_pairs(
        compute_ledger_gaps(read_records(spark, source, PAYMENT.feeds)), max_distance
    )


@command
def misposted_payments(
    spark: SparkSession, source: str, max_distance: int = 10
) -> DataFrame:
    """Find payments that may be posted to the wrong account, based on offsetting gaps on nearby account numbers."""
    unique_match_conditions = [
        f"count(*) OVER (PARTITION BY {CYCLE_COLUMN}, {side}_account_id) = 1"
        for side in ("short", "over")
    ]
    return _find_misposting_pairs(spark, source, max_distance).select(
        CYCLE_COLUMN,
        "short_account_id",
        "over_account_id",
        dollars("cents", "amount"),
        expr(f"{' AND '.join(unique_match_conditions)} AS is_unambiguous"),
    )


@command
def linked_account_groups(
    spark: SparkSession, source: str, max_distance: int = 10
) -> DataFrame:
    """Group accounts into connected components of suspected mispostings, so each case can be assigned to one analyst."""
    edges_df = materialize(
        _find_misposting_pairs(spark, source, max_distance).selectExpr(
            "short_account_id AS a",
            "over_account_id AS b",
            "short_number AS position",
            "cents",
        )
    )
    # Count each edge on its shortfall account to avoid joining the edges to their components.
    nodes_df = union_by_name(
        [connected_components(edges_df), edges_df.selectExpr("a AS node", "cents")]
    )
    members_df = materialize(
        nodes_df.groupBy("node").agg(
            expr("max(component) AS group_id"),
            expr("count(cents) AS links"),
            expr("sum(cents) AS cents"),
        )
    )
    group_totals_df = members_df.groupBy("group_id").agg(
        expr("count(*) AS group_accounts"),
        expr("sum(links) AS group_links"),
        dollars("sum(cents)", "group_amount"),
    )
    return join_lookup(
        members_df.selectExpr("node AS account_id", "group_id"),
        materialize(group_totals_df),
        ["group_id"],
    )


@command
def timing_differences(spark: SparkSession, source: str) -> DataFrame:
    """Find failed checks that are offset in the account's next cycle, suggesting a line posted in the wrong cycle."""
    cycle_window = f"OVER (PARTITION BY account_id, check_name ORDER BY {CYCLE_COLUMN})"
    gaps_df = compute_ledger_gaps(read_records(spark, source, LEDGER_FEEDS)).selectExpr(
        *UNIT_KEYS, "check_name", "IF(check_passed, NULL, gap) AS gap"
    )
    paired_df = gaps_df.selectExpr(
        "*",
        f"lead({CYCLE_COLUMN}) {cycle_window} AS next_batch_id",
        f"lead(gap) {cycle_window} AS next_gap",
    )
    return paired_df.filter("gap + next_gap = 0").select(
        "account_id", "check_name", CYCLE_COLUMN, "next_batch_id", dollars("gap")
    )
