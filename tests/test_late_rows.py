"""Tests for late-arriving and restated rows: incremental merges, verdict history and stale approvals."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from tests.books import (
    ABSENT,
    FIRST,
    SECOND,
    THIRD,
    TIES,
    make_account_id,
    build_valid_book,
)
from tests.support import to_multiset, connect_duckdb, override_size_thresholds
from tieout.jobs.approvals import (
    APPROVAL_QUEUE_TABLE,
    UNUSED_DECISIONS_TABLE,
    merge_approvals,
)
from tieout.jobs.history import (
    build_check_snapshots,
    build_line_snapshots,
    verdict_history,
)
from tieout.model import EXPORT_RC, PAYMENTS, REMITS, EXTRACT_TIME_COLUMN
from tieout.plans.marts import RECONCILIATION_TABLE
from tieout.plans.staging import read_records
from tieout.plans.verdicts import build_reconciliation_entries
from tieout.sources.warehouse import Warehouse
from tieout.specs import with_spec_ctes


def build_late_arriving_book():
    """Build a book whose third extract reverts a repair, restates a remit, completes a unit and starts a new cycle."""
    book = build_valid_book()
    book.unit(4, [5], [5], reported=ABSENT, cycle="B0002", at=SECOND)
    book.post(PAYMENTS, None, 9, cycle="B0002", at=SECOND)
    late_kwargs = {"cycle": "B0002", "at": THIRD}
    book.post(PAYMENTS, 2, -50, **late_kwargs)
    book.post(REMITS, 3, 30, **late_kwargs)
    book.post(EXPORT_RC, 3, 10, **late_kwargs)
    book.post(EXPORT_RC, 4, 0, **late_kwargs)
    book.post(PAYMENTS, None, 9, **late_kwargs)
    book.unit(1, [1], [1], cycle="B0003", at=THIRD)
    return book


def compute_reference_history(source: str) -> list[tuple]:
    """Run a full reconciliation as of each extract time and record a new version whenever a unit's state changes."""
    extract_times = (
        connect_duckdb(source)
        .execute(
            with_spec_ctes("SELECT DISTINCT generated_at FROM feed_records ORDER BY 1")
        )
        .fetchall()
    )
    state_sql = with_spec_ctes(
        f"SELECT recon_id, status, needs_manual_review, total_zeroed_rows FROM {RECONCILIATION_TABLE}"
    )
    versions = defaultdict(list)
    for (extract_time,) in sorted(extract_times):
        as_of = f"{extract_time.isoformat()}+00:00"
        connection = connect_duckdb(
            source, f"SELECT * FROM {{rows}} WHERE generated_at <= '{as_of}'"
        )
        for recon_id, *state in connection.execute(state_sql).fetchall():
            if not versions[recon_id] or versions[recon_id][-1][0] != state:
                versions[recon_id].append(
                    (
                        state,
                        datetime.fromisoformat(as_of).astimezone().replace(tzinfo=None),
                    )
                )
    return [
        (
            recon_id,
            version,
            *state,
            valid_from,
            changes[version][1] if version < len(changes) else None,
        )
        for recon_id, changes in versions.items()
        for version, (state, valid_from) in enumerate(changes, 1)
    ]


def test_verdict_history_matches_extract_replay(spark, odd_source):
    expected = compute_reference_history(odd_source)
    assert any(version > 2 for _, version, *_ in expected)
    assert to_multiset(verdict_history(spark, odd_source)) == to_multiset(expected)


def test_verdict_history_handles_hot_key(spark, tmp_path):
    book = build_late_arriving_book()
    book.unit(9, [5] * 60, stated=(200, TIES, TIES))
    book.post(PAYMENTS, 9, 5, at=SECOND, copies=30)
    book.post(PAYMENTS, 9, -251, at=THIRD)
    source = book.write(tmp_path)
    with override_size_thresholds(spark, 20):
        assert to_multiset(verdict_history(spark, source)) == to_multiset(
            compute_reference_history(source)
        )


def test_line_snapshots_do_not_replicate_every_line_per_extract(spark, tmp_path):
    book, rng = build_valid_book(), random.Random(5)
    extract_times = [f"2026-04-01T02:{minute:02d}:00+00:00" for minute in range(50)]
    total_paid = 80
    for extract_time in extract_times:
        total_paid += sum(
            book.post(PAYMENTS, 1, rng.choice([5, 7, 20]), at=extract_time)[
                "payment_amount"
            ]
            for _ in range(40)
        )
        book.post(
            REMITS, 1, total_paid - rng.choice([0, 5, 12, 32, 37]), at=extract_time
        )
        # These line IDs are not ordered by extract time, so a late-arriving line can turn an original into a duplicate.
        book.post(PAYMENTS, 2, rng.choice([3, 4, -4, -6]), at=rng.choice(extract_times))
    source = book.write(tmp_path)
    entries_df = build_reconciliation_entries(
        read_records(spark, source), EXTRACT_TIME_COLUMN
    ).filter(f"account_id = '{make_account_id(1)}'")
    assert (
        build_line_snapshots(entries_df, build_check_snapshots(entries_df)).count()
        < 40 * len(extract_times) / 2
    )
    assert to_multiset(verdict_history(spark, source)) == to_multiset(
        compute_reference_history(source)
    )


def test_merge_handles_incremental_out_of_order_and_duplicate_decisions(
    spark, tmp_path, dest
):
    book = build_valid_book()
    warehouse = Warehouse(spark, dest)

    def merge_and_get_statuses(dir_name: str) -> dict:
        queue_df = merge_approvals(spark, book.write(tmp_path / dir_name), dest).filter(
            "batch_id = 'B0001'"
        )
        return {row.recon_id: row.approval_status for row in queue_df.collect()}

    book.decide(2, "APPROVED", SECOND)
    book.decide(2, "rejected", THIRD)
    book.decide(1, "REJECTED", THIRD)
    assert merge_and_get_statuses("first") == {
        f"{make_account_id(2)}|B0001": "APPROVED"
    }
    assert to_multiset(
        warehouse.read(UNUSED_DECISIONS_TABLE).select("reason")
    ) == to_multiset([("invalid",), ("no_repair",)])

    book.tables["approvals"] = book.tables["approvals"][1:2]
    book.decide(2, "REJECTED", FIRST)
    book.post(PAYMENTS, 1, 80, at=SECOND)
    book.post(PAYMENTS, 2, 0, at=THIRD)
    assert merge_and_get_statuses("second") == {
        f"{make_account_id(1)}|B0001": "REJECTED",
        f"{make_account_id(2)}|B0001": "STALE",
    }
    assert (
        warehouse.read(APPROVAL_QUEUE_TABLE)
        .filter("approval_status = 'STALE'")
        .first()
        .decision
        == "APPROVED"
    )
    assert to_multiset(
        warehouse.read(UNUSED_DECISIONS_TABLE).select("reason")
    ) == to_multiset([("invalid",)])
