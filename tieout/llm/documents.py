"""Join per-document decisions computed on narrow tables back to the full documents.

A ``doc_id`` may be null or duplicated, so the document key is the id together with a hash of the
text. Rows with the same key are duplicates of one document.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tieout.llm.expressions import null_to_empty
from tieout.operators.skew import join_lookup

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` from a table of documents."""
    return [col("doc_id"), xxhash64(null_to_empty("text")).alias("text_hash")]


def make_temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_decision(
    docs: DataFrame,
    decisions: DataFrame,
    decision_col: str,
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join the documents to ``decisions``, adding its ``decision_col`` as ``output_col``.

    ``decisions`` must be materialized and unique on ``DOC_KEY_COLUMNS``. If it is small enough to
    broadcast, no text is shuffled.
    """
    join_keys = [make_temp_column_name() for _ in DOC_KEY_COLUMNS]
    lookup_df = decisions.select(*DOC_KEY_COLUMNS, decision_col).toDF(
        *join_keys, output_col
    )
    return join_lookup(
        docs.withColumns(dict(zip(join_keys, doc_key_exprs()))),
        lookup_df,
        join_keys,
        how,
    ).drop(*join_keys)
