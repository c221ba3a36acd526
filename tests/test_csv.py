"""CSV output is standard, ordered and lossless. The awkward and malformed texts are made up for the test."""

import csv
from itertools import product
from pathlib import Path

import pytest

from tests.books import EDGE_CASE_TEXTS, TIES, Book
from tests.support import to_multiset, override_size_thresholds
from tieout.jobs.archive import feeds_csv_round_trip, read_csv_feeds, write_feeds
from tieout.model import ACCOUNTS, FEEDS, REMITS
from tieout.plans.marts import EXPORT_COLUMNS
from tieout.reports.exports import CSV_EXPORTS, cycle_export, export_cycle_csv
from tieout.sources.csv_files import csv_writer, read_csv
from tieout.sources.feeds import read_feeds
from tieout.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    book = Book()
    for account_number, name in enumerate(EDGE_CASE_TEXTS):
        book.enrol(account_number, name)
        for cycle in ("B0001", "B0002"):
            book.unit(
                account_number,
                [10],
                [10],
                stated=(9_999_999_999.99 if account_number % 3 else TIES, TIES, TIES),
                cycle=cycle,
            )
    book.post(REMITS, None, None, day=None, copies=2)
    return book.write(tmp_path_factory.mktemp("csv"))


def test_feeds_round_trip_in_csv_and_parquet_skipping_missing_feeds(
    spark, source, dest
):
    feeds = read_feeds(spark, source, [ACCOUNTS, REMITS])
    write_feeds(spark, feeds, dest)
    expected = {feed: to_multiset(df) for feed, df in feeds.items()}
    for reloaded_feeds in (
        read_csv_feeds(spark, dest),
        read_feeds(spark, dest, list(feeds)),
    ):
        assert {
            feed: to_multiset(df) for feed, df in reloaded_feeds.items()
        } == expected


def test_special_characters_round_trip(spark, dest):
    characters = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\t",
        "#",
        "\0",
        "\x1a",
        "\ufeff",
        "\u2028",
        "🏠",
    ]
    texts = {"".join(parts) for parts in product(characters, repeat=3)}
    df = spark.createDataFrame(
        [("id", text, text) for text in [None, *texts]], "id string, a string, b string"
    )
    csv_writer(df).save(dest)
    assert to_multiset(read_csv(spark, dest, df.schema)) == to_multiset(df)


def test_profiles_columns_of_empty_feeds(spark, tmp_path):
    profile_df = feeds_csv_round_trip(spark, Book().write(tmp_path))
    assert to_multiset(profile_df) == to_multiset(
        (feed.name, column, 0, 0, 0, 0) for feed in FEEDS for column in feed.columns
    )


@pytest.mark.parametrize(
    "record", ["RMT-1,ACCT-1,B0001,2026-01-01,n/a,now", "RMT-1,ACCT-1"]
)
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "remits.csv").write_text(",".join(REMITS.columns) + f"\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_feeds(spark, str(tmp_path))[REMITS].collect()


def test_export_is_sorted_by_batch_status_and_account(spark, source):
    sort_keys = [
        (row.batch_id, row.status == "GREEN", row.account_id)
        for row in cycle_export(spark, source).collect()
    ]
    assert len(sort_keys) == 2 * len(EDGE_CASE_TEXTS) and sort_keys == sorted(sort_keys)


def test_cycle_exports_are_sorted_across_files_and_replace_previous_exports(
    spark, source, tmp_path
):
    def get_published_dirs() -> dict[str, Path]:
        directories = map(
            Path, Warehouse(spark, str(tmp_path)).current().locations(CSV_EXPORTS)
        )
        return {directory.name: directory for directory in directories}

    with override_size_thresholds(spark, 5):
        export_df = export_cycle_csv(spark, source, str(tmp_path))
    ordered_rows = (
        export_df.filter("batch_id = 'B0001'").orderBy("line_number").collect()
    )

    files = sorted(get_published_dirs()["recon_export_B0001"].glob("*.csv"))
    csv_rows = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            csv_rows += [
                (row["status"], row["account_id"], row["customer_name"])
                for row in reader
            ]
            assert tuple(reader.fieldnames) == EXPORT_COLUMNS
    assert len(files) > 1
    assert csv_rows == sorted(csv_rows, key=lambda row: (row[0] == "GREEN", row[1]))
    assert csv_rows == [
        (row.status, row.account_id, row.customer_name or "") for row in ordered_rows
    ]
    assert {row.customer_name for row in ordered_rows} == set(EDGE_CASE_TEXTS)

    previous_dirs = get_published_dirs()
    assert export_cycle_csv(
        spark, source, str(tmp_path), batch_id="B0002"
    ).count() == len(EDGE_CASE_TEXTS)
    is_unchanged = {
        name: directory == previous_dirs[name]
        for name, directory in get_published_dirs().items()
    }
    assert is_unchanged == {"recon_export_B0001": True, "recon_export_B0002": False}
