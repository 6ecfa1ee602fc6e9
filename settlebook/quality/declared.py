"""Column test definitions for the raw tables and models."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from settlebook.domain import ADDON_TYPES, CHARGE_STATUSES, EVENT_TYPES, FLOW_DIRECTIONS

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on a single column. Nulls pass every test kind except `not_null`."""

    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def suspects(self) -> Column:
        """Return a predicate matching failing rows, or all non-null rows for a uniqueness test."""
        value = col(self.column)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == ACCEPTED_VALUES:
            return ~value.isin(*self.accepted)
        return value.isNotNull()


def primary_key_tests(column: str) -> list[ColumnTest]:
    """Build the uniqueness and not-null tests for a primary key column."""
    return [ColumnTest(column, UNIQUE), ColumnTest(column, NOT_NULL)]


def not_null_tests(*columns: str) -> list[ColumnTest]:
    """Build a not-null test for each column."""
    return [ColumnTest(column, NOT_NULL) for column in columns]


def accepted_values_tests(column: str, accepted: tuple[str, ...]) -> list[ColumnTest]:
    """Build a test that each non-null value exactly matches one of the accepted values."""
    return [ColumnTest(column, ACCEPTED_VALUES, accepted)]


_JOURNAL_TESTS = (
    primary_key_tests("journalentry_id")
    + not_null_tests("dbtenant_id", "addon_type")
    + accepted_values_tests("addon_type", ADDON_TYPES)
)

RAW_TESTS = {
    "raw_charges": (
        primary_key_tests("charge_id")
        + not_null_tests("charge_amount", "charge_status", "created_at")
        + accepted_values_tests("charge_status", CHARGE_STATUSES)
    ),
    "raw_activity": (
        primary_key_tests("balance_transaction_id")
        + not_null_tests("event_at", "event_type")
        + accepted_values_tests("event_type", EVENT_TYPES)
        + accepted_values_tests("flow_direction", FLOW_DIRECTIONS)
    ),
    "raw_journal_entries": _JOURNAL_TESTS,
}

MODEL_TESTS = {
    "stage_charges": (
        primary_key_tests("charge_id")
        + not_null_tests("charged_at")
        + accepted_values_tests("charge_status", CHARGE_STATUSES)
    ),
    "stage_activity": primary_key_tests("balance_transaction_id")
    + not_null_tests("event_at"),
    "stage_journal": _JOURNAL_TESTS,
    "charges_enriched": primary_key_tests("charge_id"),
    "activity_classified": primary_key_tests("balance_transaction_id"),
    "ledger_events": primary_key_tests("balance_transaction_id")
    + not_null_tests("event_at"),
    "charge_pnl": primary_key_tests("charge_id"),
}


def get_raw_tests_by_kind(table_name: str, kind: str) -> list[ColumnTest]:
    """Return a raw table's tests of the given kind."""
    return [test for test in RAW_TESTS[table_name] if test.kind == kind]


def get_primary_key(table_name: str) -> str:
    """Return the name of a raw table's declared primary key column."""
    return get_raw_tests_by_kind(table_name, UNIQUE)[0].column
