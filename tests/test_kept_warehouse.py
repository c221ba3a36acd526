"""Tests for a warehouse that persists across runs: incremental loads, lagging feeds and downstream reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.books import SECOND, TIES, Book, make_account_id, build_valid_book
from tests.support import to_multiset, get_expected_rows
from tieout.jobs.layers import publish_layers, register_layers, store_layers
from tieout.jobs.packs import cycle_report_pack
from tieout.jobs.settlement import CORRECTING_ENTRIES_TABLE, settle_repairs
from tieout.model import ACCOUNTS, FEEDS
from tieout.plans.marts import MART_TABLES, fct_reconciliation, recon_export
from tieout.reports.exports import cycle_export, export_report
from tieout.sources.warehouse import Draft, Warehouse
from tieout.streaming.reconciliation import refresh_stream


class IncrementalFeedWriter:
    """Write rows added to a book since the last write as new CSV files in an append-only landing directory."""

    def __init__(self, book: Book, base_dir: Path):
        self.book = book
        self.folder = base_dir / "landing"
        self.number = 0
        self.sent = {feed: len(book.tables[feed.name]) for feed in FEEDS}
        self.folder.mkdir(parents=True)

    def land(self) -> str:
        self.number += 1
        for feed in FEEDS:
            new_rows = self.book.tables[feed.name][self.sent[feed] :]
            if new_rows:
                lines = [
                    ",".join(str(row[column]) for column in feed.columns)
                    for row in new_rows
                ]
                (self.folder / f"{feed.name}_{self.number:05d}.csv").write_text(
                    "\n".join(lines)
                )
        accounts = self.book.tables[ACCOUNTS.name]
        accounts[:] = {row[ACCOUNTS.id]: row for row in accounts}.values()
        self.sent = {feed: len(self.book.tables[feed.name]) for feed in FEEDS}
        return str(self.folder.parent)


def run_with_publish_failure(job, *args) -> None:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda draft: 1 / 0)
        job(*args)


def test_new_session_reads_consistent_snapshot(spark, tmp_path, dest):
    book = build_valid_book()
    warehouse = Warehouse(spark, dest)
    reader_session = spark.newSession()
    store_layers(warehouse, book.write(tmp_path / "feeds"))
    relations = register_layers(reader_session, dest)
    book.unit(1, [1], [1], cycle="B0003")
    store_layers(warehouse, book.write(tmp_path / "feeds"))

    assert len(relations) == 18
    for relation in relations:
        df = reader_session.sql(f"SELECT * FROM {relation.name}")
        assert all(dest in file for file in df.inputFiles())
        if "batch_id" in df.columns:
            assert {row.batch_id for row in df.collect()} == {"B0001", "B0002"}


def test_report_pack_rerun_overwrites_only_requested_cycle(spark, tmp_path, dest):
    source = build_valid_book().write(tmp_path / "feeds")
    warehouse = Warehouse(spark, dest)
    packs = to_multiset(cycle_report_pack(spark, source, dest))
    before = warehouse.current()
    assert (
        to_multiset(cycle_report_pack(spark, dest, batch_id="B0001"))
        == packs
        == get_expected_rows(source, "cycle_report_pack")
    )
    after = warehouse.current()
    for table_name in set(after.tables) - set(MART_TABLES):
        assert after.locations(table_name, ["B0002"]) == before.locations(
            table_name, ["B0002"]
        )
        assert not set(after.locations(table_name, ["B0001"])) & set(
            before.locations(table_name)
        )


def test_settlement_is_idempotent(spark, tmp_path, dest):
    book = build_valid_book()
    book.unit(4, [9, 9], [9], stated=(9, TIES, TIES))
    book.decide(2, "APPROVED", SECOND)
    book.decide(4, "REJECTED", SECOND)
    source = book.write(tmp_path / "feeds")
    for _ in range(2):
        decided_df = settle_repairs(spark, source, dest).filter(
            "approval_status IN ('APPROVED', 'REJECTED')"
        )
    assert to_multiset(decided_df.drop("recon_id", "batch_id")) == to_multiset(
        [
            ("APPROVED", "GREEN", "GREEN", False, 1, -50),
            ("REJECTED", "GREEN", "RED", True, 0, 0),
        ]
    )
    entries_df = (
        Warehouse(spark, dest)
        .read(CORRECTING_ENTRIES_TABLE)
        .select("ledger", "account_id", "amount", "approver")
    )
    assert to_multiset(entries_df) == to_multiset(
        [("payment", make_account_id(2), -50, "manager_00")]
    )
