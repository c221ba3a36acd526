"""Materialize intermediate tables on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.runtime.files import TemporaryFolder, read_parquet

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one uses the temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the enclosing scope or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    scoped_folders = _scratch_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


def resolve_output_folder(spark: SparkSession, dest: str | None) -> str:
    """Return ``dest`` if given, otherwise a new scratch folder for a dry run."""
    return str(dest).rstrip("/") if dest else create_scratch_folder(spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they don't accumulate in long-running jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back, in ``session`` if given."""
    spark = session or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return read_parquet(spark, rows.schema, path)
