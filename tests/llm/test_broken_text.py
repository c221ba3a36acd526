"""Tests for invalid UTF-8, which Parquet does not reject. The malformed text is synthetic."""

from pyspark.sql.functions import lit

from tests.llm.corpus import documents, generate_text
from tieout.llm.decontamination import drop_contaminated
from tieout.llm.pii import find_pii
from tieout.llm.queries import write_and_digest_token_shards


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    valid_suffix = f" kim@example.com {generate_text(1, 30)}"
    malformed_df = documents(spark, [(1, None)]).withColumn(
        "text", lit(b"\xff" + valid_suffix.encode()).cast("string")
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(1, 30))], "item_id bigint, text string"
    )
    assert [span[:3] for span in find_pii(malformed_df).first().spans] == [
        (2, 17, "email")
    ]
    assert drop_contaminated(malformed_df, benchmark_df).count() == 0
    replaced_df = documents(spark, [(1, f"\ufffd{valid_suffix}")])
    assert (
        write_and_digest_token_shards(malformed_df).first()
        == write_and_digest_token_shards(replaced_df).first()
    )
