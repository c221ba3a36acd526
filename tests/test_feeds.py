"""Tests that every file in a feed is checked for the declared columns, not just the one used for schema inference."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.books import build_valid_book, write_rows
from tests.support import to_multiset
from tieout.model import PAYMENTS
from tieout.sources.feeds import FeedError, read_feed, stream_feeds
from tieout.sources.warehouse import Warehouse
from tieout.streaming.runner import run_stream


def write_feed_file(
    source_dir: Path, file_name: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    path = source_dir / "payments.parquet" / file_name
    write_rows(path, PAYMENTS.name, rows)
    pq.write_table(pq.read_table(path).drop_columns(list(without)), path)


@pytest.fixture
def payments(tmp_path) -> list[dict]:
    rows = build_valid_book().tables[PAYMENTS.name]
    write_feed_file(tmp_path, "a.parquet", rows)
    return rows


@pytest.mark.parametrize("column", [PAYMENTS.money, "account_id"])
def test_missing_column_in_later_file_raises_with_file_name(
    spark, tmp_path, payments, column
):
    write_feed_file(tmp_path, "b.parquet", payments, without=(column,))
    with pytest.raises(FeedError, match=f"^b.parquet lacks payments.{column}$"):
        read_feed(spark, str(tmp_path), PAYMENTS)


def test_all_null_column_is_not_treated_as_missing(spark, tmp_path, payments, dest):
    write_feed_file(
        tmp_path,
        "b.parquet",
        [{**row, PAYMENTS.money: None, "account_id": None} for row in payments],
    )
    static_df = read_feed(spark, str(tmp_path), PAYMENTS)
    warehouse = Warehouse(spark, dest)
    stream_df = stream_feeds(spark, str(tmp_path), [PAYMENTS])[PAYMENTS]
    run_stream(
        stream_df,
        warehouse,
        "copy",
        lambda draft, batch_df: draft.replace("copy", batch_df),
    )
    assert static_df.count() == 2 * len(payments)
    assert stream_df.schema == static_df.schema and to_multiset(
        warehouse.read("copy")
    ) == to_multiset(static_df)


def test_open_stream_fails_on_file_with_missing_column(spark, tmp_path, payments, dest):
    stream_df = stream_feeds(spark, str(tmp_path), [PAYMENTS])[PAYMENTS]
    warehouse = Warehouse(spark, dest)
    write_feed_file(tmp_path, "b.parquet", payments, without=(PAYMENTS.money,))
    with pytest.raises(
        StreamingQueryException, match="b.parquet lacks payments.payment_amount"
    ):
        run_stream(
            stream_df,
            warehouse,
            "copy",
            lambda draft, batch_df: draft.replace("copy", batch_df),
        )
    assert warehouse.current().number == 0
