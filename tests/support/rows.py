"""Builders for synthetic input rows, with defaults so tests only specify the relevant fields."""

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from settlebook.sources.raw import table_path
from settlebook.sources.schemas import INPUT_SCHEMAS

_TABLE_ALIASES = {
    "charges": "raw_charges",
    "activity": "raw_activity",
    "journal": "raw_journal_entries",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def _row(defaults: dict, overrides: dict) -> dict:
    """Merge overrides into the defaults, parsing strings in `*_at` columns as timestamps."""
    assert overrides.keys() <= defaults.keys(), overrides.keys() - defaults.keys()
    return {
        name: at(value) if name.endswith("_at") and isinstance(value, str) else value
        for name, value in (defaults | overrides).items()
    }


def charge(charge_id: str, amount: float | None = 100.0, **overrides) -> dict:
    """Build a charge row, defaulting to a succeeded charge in March 2025."""
    defaults = {
        "charge_id": charge_id,
        "platform_customer_id": "account",
        "tenant_customer_id": "payer",
        "charge_amount": amount,
        "charge_status": "succeeded",
        "created_at": "2025-03-10 12:00",
        "journalentry_id": None,
        "expected_transfer_amount": 70.0,
        "loaded_at": "2025-03-10 12:30",
    }
    return _row(defaults, overrides)


def event(
    charge_id: str | None,
    subtype: str | None = "charge",
    amount: float | None = 100.0,
    **overrides,
) -> dict:
    """Build an activity row, defaulting to a USD event in March 2025 with a unique transaction ID."""
    defaults = {
        "balance_transaction_id": uuid.uuid4().hex,
        "charge_id": charge_id,
        "event_at": "2025-03-11 09:00",
        "event_type": "charge" if subtype == "charge" else "fee",
        "event_subtype": subtype,
        "amount": amount,
        "flow_direction": "inflow" if subtype == "charge" else "outflow",
        "currency": "USD",
        "amount_original_currency": amount,
        "loaded_at": "2025-03-11 14:30",
    }
    return _row(defaults, overrides)


def transfer(charge_id: str | None, amount: float | None = 70.0, **overrides) -> dict:
    """Build a transfer event for the payout to the tenant."""
    return event(charge_id, "connect_transfer", amount, **overrides)


def entry(
    charge_id: str | None,
    tenant: str | None = "north",
    addon: str | None = "payments",
    **overrides,
) -> dict:
    """Build a journal entry row with a unique ID."""
    defaults = {
        "journalentry_id": uuid.uuid4().hex,
        "charge_id": charge_id,
        "dbtenant_id": tenant,
        "addon_type": addon,
    }
    return _row(defaults, overrides)


def make_change_event(
    change_id: int, changed_at: str | datetime, row: dict, change_type: str = "update"
) -> dict:
    """Build a CDC event for a charge or journal entry, with `row` as its new state."""
    return _row(
        row
        | {
            "change_id": change_id,
            "changed_at": changed_at,
            "change_type": change_type,
        },
        {},
    )


def export(feed: str, *records: str, file_name: str = "export.csv") -> list[dict]:
    """Build the `export_lines` rows for a CSV file with a header and the given records."""
    return [
        {
            "line_id": uuid.uuid4().int >> 65,
            "feed": feed,
            "file_name": f"{feed}_{file_name}",
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(["any,header,will,do", *records], start=1)
    ]


def write_input_tables(data_dir: str, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given table, create missing tables empty, and return `data_dir`."""
    rows_by_table = {
        _TABLE_ALIASES.get(name, name): rows for name, rows in tables.items()
    }
    assert rows_by_table.keys() <= INPUT_SCHEMAS.keys(), rows_by_table.keys()
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = Path(table_path(data_dir, name))
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = pa.Table.from_pylist(
                list(rows_by_table.get(name, ())), to_arrow_schema(schema)
            )
            # Spark ignores hidden files, so a running stream never reads a partially written file.
            pq.write_table(rows, table_dir / ".landing")
            (table_dir / ".landing").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return data_dir


def write_input_tables_in_parts(
    data_dir: str, tables: dict[str, list[dict]], part_count: int
) -> str:
    """Write each table as `part_count` files using `write_input_tables`."""
    for part in range(part_count):
        write_input_tables(
            data_dir, **{name: rows[part::part_count] for name, rows in tables.items()}
        )
    return data_dir
