"""Feeds are loaded and typed strictly. The unreadable values are made up for the test."""

from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.books import Book, build_valid_book
from tests.support import to_multiset, settings
from tieout.functions.money import (
    parse_cents_sql,
    format_dollars,
    dollars,
    dollars_to_cents,
)
from tieout.model import PAYMENTS, REMITS
from tieout.plans.staging import extract_to_feed, stg_payments
from tieout.sources.feeds import FeedError, read_feeds


def test_parse_cents_rounds_half_away_from_zero(spark):
    expected_cents = {
        0.29: 29,
        1.005: 101,
        -0.125: -13,
        0.004: 0,
        9_999_999_999.99: 999_999_999_999,
        -0.0: 0,
        None: None,
    }
    df = spark.createDataFrame(
        [(amount,) for amount in expected_cents], "amount double"
    )
    assert to_multiset(
        df.selectExpr("amount", parse_cents_sql("amount"))
    ) == to_multiset(expected_cents.items())


def test_format_dollars(spark):
    expected_strings = {
        123450: "$1,234.50",
        -75: "$-0.75",
        0: "$0.00",
        999_999_999_999: "$9,999,999,999.99",
        None: None,
    }
    df = spark.createDataFrame(
        [(cents,) for cents in expected_strings], "cents bigint"
    ).select("*", dollars("cents", "amount"))
    assert to_multiset(df.select("cents", format_dollars("amount"))) == to_multiset(
        expected_strings.items()
    )


def test_dollars_to_cents_requires_whole_cents():
    assert dollars_to_cents(Decimal("10.50")) == 1050
    with pytest.raises(ValueError, match="whole number of cents"):
        dollars_to_cents("0.005")


@pytest.mark.parametrize(
    "amount, day, problem",
    [
        (1e10, "2026-01-10", "payment_amount is not an amount"),
        (float("nan"), "2026-01-10", "payment_amount is not an amount"),
        (1, "2026-02-30", "payment_date is not a date"),
        (1, "2026", "payment_date is not a date"),
        (1, "2026      ", "payment_date is not a date"),
        (1, "2026-1-5 x", "payment_date is not a date"),
    ],
)
def test_invalid_cast_fails_job_with_ansi_mode_disabled(
    spark, tmp_path, amount, day, problem
):
    book = Book()
    book.post(PAYMENTS, 1, amount, day=day)
    with settings(spark, {"spark.sql.ansi.enabled": False}), pytest.raises(
        Exception, match=problem
    ):
        stg_payments(spark, book.write(tmp_path)).collect()


def test_missing_feed_raises_feed_error(spark, tmp_path):
    with pytest.raises(FeedError, match="feed remits cannot be read"):
        read_feeds(spark, str(tmp_path), [REMITS])


def test_schema_mismatch_raises_feed_error(spark, tmp_path):
    source = build_valid_book().write(tmp_path)
    pq.write_table(
        pa.table({"remit_id": ["RMT-000001"], "remit_amount": ["12.50"]}),
        tmp_path / "remits.parquet",
    )
    with pytest.raises(
        FeedError,
        match="batch_id should be string but is missing.*should be double but is string",
    ):
        read_feeds(spark, source)


def test_extract_to_feed_converts_cents_and_adds_timestamp(spark):
    extract_df = spark.createDataFrame([(-5,), (123456,), (None,)], "cents bigint")
    generated_at = datetime(2028, 1, 6, 2, tzinfo=timezone.utc)
    feed_df = extract_to_feed(extract_df, {"cents": "amount"}, generated_at).selectExpr(
        "amount", "unix_seconds(generated_at)"
    )
    assert to_multiset(feed_df) == to_multiset(
        (amount, generated_at.timestamp())
        for amount in (Decimal("-0.05"), Decimal("1234.56"), None)
    )
    with pytest.raises(ValueError, match="time zone"):
        extract_to_feed(extract_df, {"cents": "amount"}, datetime(2028, 1, 6))
