"""Definitions of the billing system's feeds and the reconciliation checks between them.

A *cycle* is one ``batch_id`` and a *unit* is one account in one cycle. A *ledger* pairs a detail
feed, which has one row per posted line, with the summary feed that reports each unit's total.
*R-C* is charges plus adjustments minus remit, so a positive value is money owed.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

CYCLE_COLUMN = "batch_id"
UNIT_KEYS = ("account_id", CYCLE_COLUMN)
EXTRACT_TIME_COLUMN = "generated_at"
CYCLE_DAYS = 30

# The maximum difference, in dollars, that still passes a check.
TOLERANCE = Decimal("0.01")


@dataclass(frozen=True)
class Feed:
    """An extract from the billing system. The first column is the id column."""

    name: str
    columns: tuple[str, ...]
    money: str | None = None
    date: str | None = None
    category: str | None = None

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def raw_schema(self) -> StructType:
        """The schema of the raw extract: the amount column is a double and all other columns are strings."""
        return StructType(
            [
                StructField(name, DoubleType() if name == self.money else StringType())
                for name in self.columns
            ]
        )


def _cycle_feed(
    name: str,
    id_column: str,
    amount_column: str,
    date_column: str | None = None,
    category_column: str | None = None,
) -> Feed:
    columns = (
        id_column,
        *UNIT_KEYS,
        date_column,
        category_column,
        amount_column,
        EXTRACT_TIME_COLUMN,
    )
    return Feed(
        name,
        tuple(column for column in columns if column),
        amount_column,
        date_column,
        category_column,
    )


ACCOUNTS = Feed(
    "accounts",
    ("account_id", "customer_name", "service_type", "city", "state", "enrolled_date"),
    date="enrolled_date",
    category="service_type",
)
PAYMENTS = _cycle_feed(
    "payments", "payment_id", "payment_amount", "payment_date", "payment_method"
)
REMITS = _cycle_feed("remits", "remit_id", "remit_amount", "remit_date")
UTILITY_CHARGES = _cycle_feed(
    "utility_charges", "charge_id", "charge_amount", "charge_date", "charge_type"
)
CUST_CHARGES = _cycle_feed("cust_charges", "cust_charge_id", "cust_charge_amount")
ADJUSTMENT_AMTS = _cycle_feed(
    "adjustment_amts", "adjustment_id", "adjustment_amt", "adj_date", "reason_code"
)
ADJUSTMENTS = _cycle_feed("adjustments", "adjustments_id", "adjustments_amount")
EXPORT_RC = _cycle_feed(
    "export_rc", "export_id", "reported_rc_difference", "export_date"
)

# Accepted values for each feed's category column.
ACCEPTED_CATEGORIES = {
    ACCOUNTS: ("Power", "Heat", "Water", "Power+Heat"),
    PAYMENTS: ("Debit", "Card", "Cheque", "Kiosk"),
    UTILITY_CHARGES: ("Usage", "Network", "Standing", "Levy", "Tax"),
    ADJUSTMENT_AMTS: (
        "FEE_REFUND",
        "READ_FIX",
        "COURTESY",
        "BOUNCE_FEE",
        "PLAN_SETTLE",
        "CLOSE_OUT",
    ),
}


@dataclass(frozen=True)
class Ledger:
    """A detail feed, the summary feed it must reconcile with, and the name of its audit fact table."""

    name: str
    detail: Feed
    summary: Feed
    fact: str

    @property
    def feeds(self) -> tuple[Feed, Feed]:
        return self.detail, self.summary


PAYMENT = Ledger("payment", PAYMENTS, REMITS, "fct_payments")
CHARGE = Ledger("charge", UTILITY_CHARGES, CUST_CHARGES, "fct_utility_charges")
ADJUSTMENT = Ledger("adjustment", ADJUSTMENT_AMTS, ADJUSTMENTS, "fct_adjustments")
LEDGERS = (PAYMENT, CHARGE, ADJUSTMENT)

# The fourth check has no detail feed: it compares the R-C computed from the three summaries with the reported R-C.
RC_CHECK = "rc"
SUMMARY_FEED_BY_CHECK = {
    **{ledger.name: ledger.summary for ledger in LEDGERS},
    RC_CHECK: EXPORT_RC,
}
CHECK_NAMES = tuple(SUMMARY_FEED_BY_CHECK)
CHECK_NAME_BY_FEED = {
    **{feed: ledger.name for ledger in LEDGERS for feed in ledger.feeds},
    EXPORT_RC: RC_CHECK,
}

DETAIL_FEEDS = tuple(ledger.detail for ledger in LEDGERS)
SUMMARY_FEEDS = tuple(SUMMARY_FEED_BY_CHECK.values())
LEDGER_FEEDS = tuple(feed for ledger in LEDGERS for feed in ledger.feeds)
CYCLE_FEEDS = (*LEDGER_FEEDS, EXPORT_RC)
FEEDS = (ACCOUNTS, *CYCLE_FEEDS)
