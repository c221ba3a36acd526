"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Its output is
materialized as Parquet in the shared scratch directory and read back by the next stage, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the input schema.

Every stage processes texts of any length without truncation and returns no rows for empty input. Columns that
a stage doesn't reference may be null and may have any name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.decontamination import drop_contaminated
from tieout.llm.mixing import resample_to_mixture
from tieout.llm.quality import drop_low_quality
from tieout.llm.queries import (
    LANGUAGE_MIXTURE,
    fit_language_classifier,
    read_table,
    write_and_digest_token_shards,
)
from tieout.llm.simhash import drop_near_duplicates
from tieout.runtime.scratch import materialize
from tieout.runtime.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped as too short. Rules depend only on the text, so duplicate rows are
    either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are reduced to one.
    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Documents with null or empty text are kept, and null or empty benchmark items never match. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language reaches its target share of tokens.

    Documents with a null ``lang`` are excluded from classifier training but are still classified. Null and
    empty texts are sampled at the overall rate. Sampling uses a hash of id and text, so duplicate rows get
    the same outcome.
    """
    return resample_to_mixture(docs, fit_language_classifier(docs), LANGUAGE_MIXTURE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the token shards and return a per-document report computed from the written files.

    A null or empty text is encoded as just the end-of-document token. Null ids sort last, and rows with
    duplicate ids are all written.
    """
    return write_and_digest_token_shards(docs, dest)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix_to_targets),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, dest: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Shards are written to ``dest``, or to scratch space for a trial run."""
    *selection_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, dest)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("dest", help="a new folder for the token shards")
    args = parser.parse_args()
    report_df = run(build_session("corpus pipeline"), args.source, args.dest)
    report_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
