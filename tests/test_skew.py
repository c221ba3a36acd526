"""Test that hot keys are detected and distributed across tasks without changing results."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, pandas_udf, spark_partition_id

from tests.support import to_multiset, settings, override_size_thresholds
from tieout.operators.groups import apply_per_group
from tieout.operators.skew import detect_hot_keys, join_lookup, running_total

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_dominant_keys_are_hot(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert to_multiset(
        df.where(detect_hot_keys(df, ["key"])).distinct()
    ) == to_multiset([(-1,), (None,)])
    assert detect_hot_keys(df.where("key >= 0"), ["key"]) is None


def test_uniformly_distributed_keys_are_not_hot(spark):
    with override_size_thresholds(spark, 10):
        assert (
            detect_hot_keys(spark.range(5000).selectExpr("id % 100 AS key"), ["key"])
            is None
        )


@pytest.mark.parametrize("task_rows", [10**6, 10], ids=["one window", "sliced"])
def test_running_total(spark, task_rows):
    rng = random.Random(2)
    names = [None, "", 'q"uote', "é", "🏠", *map(str, range(400))]
    rows = [
        (key, name, rng.choice([None, -3, 1, 8]))
        for key in ("big", None)
        for name in names
    ]
    rows += [(f"small {n}", "x", n) for n in range(100)]
    rng.shuffle(rows)
    totals_by_key, expected = Counter(), []
    for key, name, value in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or "")
    ):
        totals_by_key[key] += value or 0
        expected.append(
            (key, name, value, None if value is None else totals_by_key[key])
        )

    df = spark.createDataFrame(rows, "key string, name string, value int")
    with override_size_thresholds(spark, task_rows):
        assert to_multiset(
            running_total(df, ["key"], ["name"], "total", "value")
        ) == to_multiset(expected)


def test_row_numbering_distributes_identical_rows_across_tasks(spark):
    def add_row_numbers(df, group_ops):
        return group_ops.running(
            group_ops.totals(df, ["key"], size="count(*)"), ["key"], ["name"], "place"
        )

    duplicates_df = spark.range(6000, numPartitions=1).selectExpr(
        "'only' AS key", "'same' AS name"
    )
    with override_size_thresholds(spark, 100):
        numbered_df = apply_per_group(duplicates_df, ["key"], add_row_numbers)
        assert to_multiset(numbered_df.select("size", "place")) == to_multiset(
            (6000, row_number) for row_number in range(1, 6001)
        )
        assert get_max_partition_share(numbered_df) < 0.3


def test_row_numbering_is_correct_after_task_retries(spark):
    @pandas_udf("bigint")
    def flaky_identity(values: pd.Series) -> pd.Series:
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("a failure made up for the test")
        return values

    duplicates_df = spark.range(2000, numPartitions=4).select(
        lit("only").alias("key"), (flaky_identity("id") % 2).alias("n")
    )
    with override_size_thresholds(spark, 100):
        numbered_df = running_total(duplicates_df, ["key"], ["n"], "place")
    assert to_multiset(numbered_df.select("n", flaky_identity("place"))) == to_multiset(
        (index // 1000, index + 1) for index in range(2000)
    )


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold(spark, how):
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS found"
    )
    expected_df = skewed_df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1, **NO_COALESCE_CONF}
    with override_size_thresholds(spark, 100, broadcast_rows=10), settings(
        spark, no_broadcast_conf
    ):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(expected_df)
        assert get_max_partition_share(joined_df) < 0.25
