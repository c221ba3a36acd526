"""End-to-end corpus pipeline tests. All data, including low-quality text, duplicates and benchmark items, is synthetic."""

from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_word, generate_text
from tests.support import to_multiset
from tieout.llm.tokens import read_token_shards
from tieout.runtime.scratch import materialize

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n)) for n in range(60)]
BAD_DOCS = [
    (100, generate_text(100).replace(" ", "### ")),
    (200, generate_text(200, 3000)),
    (201, generate_text(200, 3000)),
    (202, replace_word(generate_text(200, 3000), 2999)),
    (300, f"{generate_text(300)} {BENCHMARK_ITEM}"),
]


def write_tables(spark, output_dir: Path, rows: list[tuple]) -> str:
    lang_col = expr("get(array('en', 'en', 'en', 'de', 'fr', 'es'), int(doc_id % 7))")
    documents(spark, rows).withColumn("lang", lang_col).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path, dest):
    source = write_tables(spark, tmp_path, [*CLEAN_DOCS, *BAD_DOCS, *EDGE_CASE_ROWS])
    docs = spark.read.parquet(f"{source}/documents.parquet")
    dropped_by_stage = []
    for _, stage in STAGES[:-1]:
        output_df = materialize(stage(spark, docs, source))
        assert output_df.dtypes == docs.dtypes and not to_multiset(
            output_df
        ) - to_multiset(docs)
        dropped_by_stage.append(
            to_multiset(docs.select("doc_id")) - to_multiset(output_df.select("doc_id"))
        )
        docs = output_df
    low_quality_ids = [100, 9001, 9002, 9003, 9004, 9005, 9007, 9008, None]
    assert dropped_by_stage[:3] == [
        to_multiset(zip(doc_ids))
        for doc_ids in (low_quality_ids, [201, 202, 9009], [300])
    ]
    assert 0 < dropped_by_stage[3].total() < len(CLEAN_DOCS)

    report = run(spark, source, dest).orderBy("start").collect()
    assert to_multiset((row.doc_id,) for row in report) == to_multiset(
        docs.select("doc_id")
    )
    assert [row.start for row in report] == [
        0,
        *accumulate(row.n_tokens for row in report[:-1]),
    ]
    assert read_token_shards(spark, dest).count() == len(report)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert run(spark, write_tables(spark, tmp_path, rows)).count() == 0
