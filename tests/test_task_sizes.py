"""Test that task count, rather than task size, scales with row count, and that jobs avoid unnecessary shuffles."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

from tests.support import to_multiset, get_physical_plan, settings
from tieout.cli import discover_commands
from tieout.learning.causes import build_unit_features
from tieout.model import (
    ACCOUNTS,
    CYCLE_COLUMN,
    CYCLE_FEEDS,
    PAYMENT,
    EXTRACT_TIME_COLUMN,
)
from tieout.operators.groups import apply_per_group
from tieout.plans.ledgers import ledger_rollup, zeroed_ledger
from tieout.plans.staging import read_records
from tieout.runtime.scratch import materialize
from tieout.runtime.settings import (
    INITIAL_PARTITIONS,
    JOB_DEFAULTS,
    PARTITION_ROWS,
    sized_for,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write a synthetic dataset of 150 accounts, each with one row per cycle feed for each of two cycles."""
    source_dir = tmp_path_factory.mktemp("even")
    account_ids = [f"ACCT-{number:06d}" for number in range(150)]
    for feed in (ACCOUNTS, *CYCLE_FEEDS):
        common_fields = {
            feed.money: 10.0,
            feed.date: "2026-01-15",
            EXTRACT_TIME_COLUMN: "2026-01-16T02:00:00+00:00",
        }
        rows = [
            {
                feed.id: f"{cycle}-{account_id}",
                "account_id": account_id,
                CYCLE_COLUMN: cycle,
                **common_fields,
            }
            for cycle in (["B0001"] if feed == ACCOUNTS else ["B0001", "B0002"])
            for account_id in account_ids
        ]
        table = pa.table(
            {name: [row.get(name, "other") for row in rows] for name in feed.columns}
        )
        pq.write_table(table, source_dir / f"{feed.name}.parquet")
    return str(source_dir)


def test_partitions_are_balanced_and_clustered_by_section_column(spark):
    df = spark.range(6000).selectExpr("id", "IF(id < 4000, NULL, id % 4) AS cycle")
    with settings(spark, {PARTITION_ROWS.name: 300, "spark.tieout.taskRows": 100}):
        partitioned_df = apply_per_group(
            df, ["id", "cycle"], lambda group_df, _: group_df, section="cycle"
        )
        assert to_multiset(partitioned_df) == to_multiset(df)
        partition_stats = (
            partitioned_df.groupBy(spark_partition_id())
            .agg(count("*"), count_distinct(struct("cycle")))
            .collect()
        )
    assert all(
        row_count < 400 and cycle_count <= 2
        for _, row_count, cycle_count in partition_stats
    )


def test_job_defaults_respect_user_conf_and_are_unset_on_exit(spark):
    user_conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {PARTITION_ROWS.name: 10, user_conf_key: "64m"}), sized_for(
        spark.range(1000)
    ):
        assert (spark.conf.get(user_conf_key), spark.conf.get(INITIAL_PARTITIONS)) == (
            "64m",
            "100",
        )
    assert all(
        spark.conf.get(name, None) is None
        for name in (*JOB_DEFAULTS, INITIAL_PARTITIONS)
    )


@pytest.mark.parametrize(
    ("name", "shuffled_rows"),
    [
        ("detail_totals", 1800),
        ("pivot_checks", 1800),
        ("recon_rollup", 1800),
        ("summary_conflicts", 1200),
        ("tie_out_whole_accounts", 1350),
        ("fct_payments", 600),
        ("fct_utility_charges", 600),
    ],
)
def test_shuffle_partitions_scale_with_row_count(spark, source, name, shuffled_rows):
    assert (
        get_max_stage_tasks(
            spark, lambda: discover_commands()[name](spark, source), shuffled_rows // 30
        )
        >= 30
    )


def get_max_stage_tasks(spark, build_query, partition_rows: int) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(
            spark, {PARTITION_ROWS.name: partition_rows, "spark.tieout.taskRows": 100}
        ):
            build_query().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_feature_extraction_tasks_scale_with_row_count(spark, source):
    assert (
        get_max_stage_tasks(
            spark, lambda: build_unit_features(read_records(spark, source)), 70
        )
        >= 30
    )


@pytest.mark.parametrize(
    ("name", "options", "rebalanced_tables"),
    [
        ("cycle_report_pack", {}, 1),
        ("refresh_stream", {}, 1),
    ],
)
def test_fact_tables_are_written_without_extra_shuffle(
    spark, source, dest, monkeypatch, name, options, rebalanced_tables
):
    dataframe_cls, hints = type(spark.range(0)), []
    original_hint = dataframe_cls.hint
    monkeypatch.setattr(
        dataframe_cls,
        "hint",
        lambda df, hint_name, *args: hints.append(hint_name)
        or original_hint(df, hint_name, *args),
    )
    discover_commands()[name](spark, source, dest, **options)
    assert hints.count("rebalance") == rebalanced_tables


def test_ledger_and_rollup_reuse_shuffle_exchange(spark, source):
    records_df = materialize(read_records(spark, source))
    lines_df = zeroed_ledger(records_df, PAYMENT).select(
        CYCLE_COLUMN, "adjusted_amount"
    )
    union_df = lines_df.union(
        ledger_rollup(records_df, PAYMENT).select(CYCLE_COLUMN, "adjusted_detail_sum")
    )
    assert to_multiset(union_df) == to_multiset([("B0001", 10), ("B0002", 10)] * 300)
    assert "ReusedExchange" in get_physical_plan(union_df)
