"""Builders for small feed datasets used in tests. All names, accounts and amounts are synthetic."""

from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.model import (
    ACCOUNTS,
    CYCLE_FEEDS,
    EXPORT_RC,
    FEEDS,
    LEDGERS,
    PAYMENTS,
    REMITS,
    Feed,
)

TABLE_SCHEMAS = {
    **{
        feed.name: pa.schema(
            [
                (name, pa.float64() if name == feed.money else pa.string())
                for name in feed.columns
            ]
        )
        for feed in FEEDS
    },
    "landing_lines": pa.schema(
        {
            "line_id": "int64",
            "feed": "string",
            "file_name": "string",
            "line_text": "string",
        }
    ),
    "scenarios": pa.schema(
        dict.fromkeys(("account_id", "batch_id", "scenario", "note"), "string")
    ),
    "approvals": pa.schema(
        {
            "approval_id": "int64",
            **dict.fromkeys(
                ("account_id", "batch_id", "approver", "decision"), "string"
            ),
            "decided_at": pa.timestamp("us", "UTC"),
            "remark": "string",
        }
    ),
    "orders": pa.schema({"o_orderkey": "int64", "o_totalprice": "double"}),
    "lineitem": pa.schema(
        {"l_orderkey": "int64", "l_linenumber": "int32", "l_extendedprice": "double"}
    ),
}

FIRST, SECOND, THIRD = (
    f"2026-{month}-16T02:00:00+00:00" for month in ("01", "02", "03")
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " padded ",
    '""',
    'say "when", then',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "\n",
    "#not a comment",
    "null",
    "水電 🏠 é",
    "tab\there",
    "long " * 2000,
)

# Sentinels for a summary that equals the sum of its detail rows (TIES) and for a missing summary (ABSENT).
TIES = object()
ABSENT = object()


def make_account_id(account_number: int) -> str:
    return f"ACCT-{account_number:06d}"


class Book:
    """In-memory test dataset that holds rows per table and assigns ids in insertion order."""

    def __init__(self):
        self.tables = {name: [] for name in TABLE_SCHEMAS}
        self._last_id = 8_000_000

    @classmethod
    def read(cls, input_dir: Path) -> "Book":
        book = cls()
        for name, schema in TABLE_SCHEMAS.items():
            book.tables[name] = pq.read_table(
                input_dir / f"{name}.parquet", columns=schema.names
            ).to_pylist()
        return book

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.tables.items():
            write_rows(output_dir / f"{name}.parquet", name, rows)
        return str(output_dir)

    def row(self, table: str, *values) -> dict:
        self.tables[table].append(dict(zip(TABLE_SCHEMAS[table].names, values)))
        return self.tables[table][-1]

    def enrol(self, account_number: int, name: str | None = "Made Up") -> None:
        self.row(
            ACCOUNTS.name,
            make_account_id(account_number),
            name,
            "Power",
            "Nowhere",
            "QA",
            "2020-01-01",
        )

    def post(
        self,
        feed: Feed,
        account_number: int | None,
        amount,
        cycle="B0001",
        at=FIRST,
        day="2026-01-10",
        copies=1,
    ) -> dict:
        self._last_id += 1
        rows = self.tables[feed.name]
        prefix = rows[0][feed.id].partition("-")[0] if rows else feed.name[:3].upper()
        row = {
            feed.id: f"{prefix}-{self._last_id}",
            "batch_id": cycle,
            feed.money: amount,
            "generated_at": at,
        }
        row.update(
            {
                "account_id": (
                    None if account_number is None else make_account_id(account_number)
                ),
                feed.date: day,
                feed.category: "Card",
            }
        )
        row.pop(None, None)
        rows.extend([row] * copies)
        return row

    def unit(
        self,
        account_number,
        payments=(),
        charges=(),
        adjustments=(),
        stated=(TIES, TIES, TIES),
        reported=TIES,
        **post_kwargs,
    ):
        """Add detail and summary rows for one account and cycle. Unspecified totals default to values that reconcile."""
        totals = []
        for ledger, amounts, total in zip(
            LEDGERS, (payments, charges, adjustments), stated
        ):
            for amount in amounts:
                self.post(ledger.detail, account_number, amount, **post_kwargs)
            total = round(sum(filter(None, amounts)), 2) if total is TIES else total
            if total is not ABSENT:
                self.post(ledger.summary, account_number, total, **post_kwargs)
            totals.append(0 if total in (None, ABSENT) else total)
        if reported is not ABSENT:
            remit_total, charge_total, adjustment_total = totals
            self.post(
                EXPORT_RC,
                account_number,
                (
                    round(charge_total + adjustment_total - remit_total, 2)
                    if reported is TIES
                    else reported
                ),
                **post_kwargs,
            )

    def land(self, feed: str, line_text: str | None) -> None:
        self._last_id += 1
        self.row(
            "landing_lines",
            9_000_000_000 + self._last_id,
            feed,
            f"{feed}.csv",
            line_text,
        )

    def decide(
        self,
        account_number: int,
        decision: str | None,
        at: str | None,
        approver: str | None = "manager_00",
    ) -> None:
        self._last_id += 1
        decided_at = at and datetime.fromisoformat(at).astimezone(timezone.utc)
        self.row(
            "approvals",
            self._last_id,
            make_account_id(account_number),
            "B0001",
            approver,
            decision,
            decided_at,
            None,
        )


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]), path)


def build_valid_book() -> Book:
    """Build two cycles that pass every data quality rule, each with a clean, a repairable and a failing unit."""
    book = Book()
    for account_number in (1, 2, 3):
        book.enrol(account_number)
    for cycle, generated_at in (("B0001", FIRST), ("B0002", SECOND)):
        book.unit(1, [80], [60, 20], cycle=cycle, at=generated_at)
        book.unit(
            2, [50, 50], [50], stated=(50, TIES, TIES), cycle=cycle, at=generated_at
        )
        book.unit(
            3, [30], [45], [-5], stated=(40, TIES, TIES), cycle=cycle, at=generated_at
        )
    return book


def add_edge_case_rows(book: Book) -> Book:
    """Add rare but valid edge-case rows, using dedicated accounts."""
    base_account = 700_000
    for offset, name in enumerate(EDGE_CASE_TEXTS):
        book.enrol(base_account + offset, name)
        book.unit(base_account + offset, [10], [10], cycle="B10000")
    max_amount = 9_999_999_999.99
    book.unit(
        base_account,
        [max_amount] * 3,
        [-max_amount] * 2,
        stated=(max_amount, -max_amount, -max_amount),
        reported=max_amount,
    )
    book.unit(
        base_account + 1,
        [None, None],
        [0, 0, 10],
        [20, -20, 20, -20, -20],
        stated=(5, 5, -0.0),
    )
    book.unit(
        base_account + 2,
        [100, 100, 30, 30],
        [10, 10, 10, 25, 25],
        stated=(230, 45, None),
    )
    book.unit(
        base_account + 3, [20, 20], [], [-20, -20], stated=(20, 12, -20), reported=None
    )
    book.unit(base_account + 4, [50, 50], stated=(ABSENT, TIES, TIES))
    book.unit(base_account + 5, [7, 7], [7], stated=(7, TIES, TIES), day=None)
    book.post(REMITS, base_account + 5, None, at=SECOND)
    book.post(REMITS, base_account + 5, 7, at=THIRD, copies=2)
    book.unit(base_account + 6, [], [5], stated=(35, TIES, TIES))
    book.post(PAYMENTS, base_account + 6, 5, copies=40)
    book.post(PAYMENTS, base_account + 6, 5, cycle="B0002", at=SECOND, copies=2)
    for offset in range(60):
        book.unit(
            base_account + 100 + 7 * offset,
            [50 + 7.77 * (-1) ** offset],
            stated=(50, TIES, TIES),
        )
    for feed in CYCLE_FEEDS:
        book.post(feed, None, 12.5, copies=2)
        book.post(feed, base_account, 3, cycle="B0003")["account_id"] = " no number"
    for decision, decided_at in (
        ("REJECTED", SECOND),
        ("APPROVED", SECOND),
        ("approved", THIRD),
        ("REJECTED", None),
    ):
        book.decide(base_account + 3, decision, decided_at)
        book.decide(base_account + 5, decision, decided_at)
    for order_key, total in ((-1, 0.125), (-2, float("nan")), (-3, None), (-4, 0.0)):
        book.row("orders", order_key, total)
    for order_key in (-1, -2, -9):
        for line_number, price in (
            (None, 0.13),
            (2, 0.125),
            (2, float("inf")),
            (1, -0.375),
            (1, -0.375),
            (3, 0.76),
        ):
            book.row("lineitem", order_key, line_number, price)
    return book
