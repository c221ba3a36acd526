"""Shared training utilities: a time-based holdout split, deterministic partitioning, and model persistence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.model import ACCEPTED_CATEGORIES, ACCOUNTS, CYCLE_COLUMN
from tieout.sources.warehouse import Draft, collect_cycles

HELD_OUT_CYCLES = 4
SEED = 7
# Output precision, coarse enough to hide floating-point noise from nondeterministic summation order.
DECIMALS = 6
TRAINING_ROWS_PER_TASK = 200_000
SERVICE_TYPES = ACCEPTED_CATEGORIES[ACCOUNTS]


def is_held_out(units: DataFrame, cycles: int = HELD_OUT_CYCLES) -> Column:
    """Return a predicate matching rows in the latest ``cycles`` cycles, which must be excluded from training."""
    return col(CYCLE_COLUMN).isin(collect_cycles(units)[::-1][:cycles])


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Partition and sort by all columns so that seeded sampling is reproducible across runs and clusters."""
    num_partitions = df.count() // TRAINING_ROWS_PER_TASK + 1
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def fit_and_reload(
    estimator: Estimator, train_df: DataFrame, draft: Draft, name: str
) -> Model | None:
    """Fit a model, save it to the draft as ``name`` and return the reloaded copy, or None if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    path = draft.new_folder(name)
    model.save(path)
    return type(model).load(path)
