"""Round-trip-safe CSV I/O: quotes are doubled, nulls are written as empty fields and empty strings as ``""``."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# A quoted line break makes a file unsplittable, so files are kept small enough for one task each.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by :func:`csv_writer`, failing fast on a header mismatch or malformed record."""
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    # Spark reads any field equal to nullValue as null, which by default includes "". Use a random sentinel
    # that appears in no file, so only unquoted empty fields become null.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, nullValue=uuid4().hex)
        .csv(paths)
    )
