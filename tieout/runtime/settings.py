"""Session settings for task and partition sizing. They select between equivalent plans and never affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return this setting's value in the DataFrame's session."""
        return int(rows.sparkSession.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# A group of up to this many rows may always be handled by a single task.
TASK_ROWS = Setting("spark.tieout.taskRows", 400_000)
# A narrow lookup table of up to this many rows is broadcast.
BROADCAST_ROWS = Setting("spark.tieout.broadcastRows", 250_000)
# Approximate row limit per shuffle partition. Larger inputs get more partitions.
PARTITION_ROWS = Setting("spark.tieout.partitionRows", 500_000)

# Billing rows take ten to twenty times their compressed size in memory, so Spark's default partition sizes would spill.
JOB_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def target_task_count(rows: DataFrame, count: int) -> int:
    """Return the shuffle partition count, adjusted to avoid tiny or oversized tasks for ``count`` rows."""
    min_rows_per_task = TASK_ROWS.of(rows) // 40 + 1
    return max(
        min(SHUFFLE_PARTITIONS.of(rows), count // min_rows_per_task + 1),
        ceil(count / PARTITION_ROWS.of(rows)),
    )


def min_task_count(rows: DataFrame, count: int) -> int:
    """Return the minimum task count for ``count`` rows, rounded up to full waves to load the cores evenly."""
    tasks_per_wave = min(
        target_task_count(rows, count),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return tasks_per_wave * max(
        1, ceil(count / PARTITION_ROWS.of(rows) / tasks_per_wave)
    )


@contextmanager
def sized_for(rows: DataFrame, count: int | None = None) -> Iterator[None]:
    """Temporarily configure the session so that task count, rather than task size, scales with ``rows``.

    Defaults apply only to settings that are not already set, and are unset on exit. Triggers a count of
    ``rows`` unless ``count`` is given.
    """
    conf = rows.sparkSession.conf
    num_tasks = target_task_count(rows, rows.count() if count is None else count)
    defaults = JOB_DEFAULTS | (
        {INITIAL_PARTITIONS: str(num_tasks)}
        if num_tasks > SHUFFLE_PARTITIONS.of(rows)
        else {}
    )
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            conf.unset(key)
