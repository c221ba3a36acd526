"""Parquet I/O helpers and Hadoop file system operations that Spark doesn't expose."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def parquet_writer(
    df: DataFrame, partition_by: Sequence[str] = (), clustered: bool = False
) -> DataFrameWriter:
    """Return a Parquet writer for ``df``.

    Partitioned output is rebalanced first, so tasks don't each write a small file to every partition and
    a very large partition is still written in parallel. Set ``clustered`` if ``df`` already has this distribution.
    """
    if not partition_by:
        return df.write.format("parquet")
    clustered_df = df if clustered else df.hint("rebalance", *partition_by)
    return clustered_df.write.partitionBy(*partition_by).format("parquet")


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet in the column order of ``schema``. By default, Spark puts partition columns last."""
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    return df.selectExpr(*[f"`{name}`" for name in schema.names])


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, relative_path: str = ""):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority that other libraries require."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._at(relative_path))

    def is_directory(self) -> bool:
        return self._fs.isDirectory(self._at())

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(relative_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(relative_path))
        )

    def size(self, relative_path: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._fs.getContentSummary(self._at(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{relative_path}.{uuid4().hex}.pending"
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, old_path: str, new_path: str) -> None:
        """Rename a path within the folder. Raise ``FileExistsError`` if the destination exists."""
        self._fs.mkdirs(self._at(new_path).getParent())
        if self.exists(new_path) or not self._fs.rename(
            self._at(old_path), self._at(new_path)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit, or earlier by :meth:`discard`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tieout-{uuid4().hex}")
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._at())
        self._fs.delete(self._at(), True)
