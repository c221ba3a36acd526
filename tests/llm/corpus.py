"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouä"]
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """words grams gram hash text_hash fingerprint root count score label features margin matches mentions spans
    kept verdict rate copies posterior host path rule listed passed part room reach turns start end utf8 origin _serial
    odd.name""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "İSTANBUL ΟΔΟΣ \u212aelvin\u00a0no-break \x00 😀 e\u0301 \x1c\x85"),
    (9006, generate_text(9006, 40_000)),
    (9007, "x" * 100_000),
    (9008, "again " * 20_000),
    (9009, generate_text(9009)),
    (9009, generate_text(9009)),
    (9009, generate_text(9010)),
    (None, generate_text(9011)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
