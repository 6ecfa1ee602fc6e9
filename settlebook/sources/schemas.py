"""Declared schemas for the input tables and marts. Schemas of external data are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DoubleType()
RATE = DoubleType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
BOOLEAN = BooleanType()


def _schema(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CHARGES_SCHEMA = _schema(
    charge_id=TEXT,
    platform_customer_id=TEXT,
    tenant_customer_id=TEXT,
    charge_amount=MONEY,
    charge_status=TEXT,
    created_at=TIMESTAMP,
    journalentry_id=TEXT,
    expected_transfer_amount=MONEY,
)
ACTIVITY_SCHEMA = _schema(
    balance_transaction_id=TEXT,
    charge_id=TEXT,
    event_at=TIMESTAMP,
    event_type=TEXT,
    event_subtype=TEXT,
    amount=MONEY,
    flow_direction=TEXT,
    currency=TEXT,
    amount_original_currency=MONEY,
)
JOURNAL_SCHEMA = _schema(
    journalentry_id=TEXT, charge_id=TEXT, dbtenant_id=TEXT, addon_type=TEXT
)

FEED_SCHEMAS = {
    "charges": CHARGES_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "journal": JOURNAL_SCHEMA,
}

INPUT_SCHEMAS = {
    "raw_charges": _schema(*CHARGES_SCHEMA, loaded_at=TIMESTAMP),
    "raw_activity": _schema(*ACTIVITY_SCHEMA, loaded_at=TIMESTAMP),
    "raw_journal_entries": JOURNAL_SCHEMA,
    "charge_changes": _schema(
        *_schema(change_id=LONG), *CHARGES_SCHEMA, changed_at=TIMESTAMP
    ),
    "journal_changes": _schema(
        *_schema(change_id=LONG, change_type=TEXT),
        *JOURNAL_SCHEMA,
        changed_at=TIMESTAMP
    ),
    "export_lines": _schema(
        line_id=LONG, feed=TEXT, file_name=TEXT, line_no=LONG, line=TEXT
    ),
}

# Event-time column for each feed. The journal has none.
FEED_TIME_COLUMNS = {"raw_charges": "created_at", "raw_activity": "event_at"}

# Double columns in the marts that hold rates rather than monetary amounts.
RATE_COLUMNS = ("net_take_rate", "net_take_rate_settled")

MART_SCHEMAS = {
    "ledger_events": _schema(
        balance_transaction_id=TEXT,
        charge_id=TEXT,
        event_at=TIMESTAMP,
        charged_at=TIMESTAMP,
        event_month=TIMESTAMP,
        charge_month=TIMESTAMP,
        days_since_charge=LONG,
        event_type=TEXT,
        event_subtype=TEXT,
        flow_direction=TEXT,
        revenue_category=TEXT,
        amount=MONEY,
        net_amount=MONEY,
        amount_original_currency=MONEY,
        has_original_currency_amount=BOOLEAN,
        dbtenant_ids=TEXT,
        addon_types=TEXT,
        charge_amount=MONEY,
        expected_transfer_amount=MONEY,
        charge_status=TEXT,
        is_currency_conversion_failed=BOOLEAN,
        has_multiple_addon_types=BOOLEAN,
        is_orphan_activity=BOOLEAN,
    ),
    "charge_pnl": _schema(
        charge_id=TEXT,
        charged_at=TIMESTAMP,
        charge_month=TIMESTAMP,
        dbtenant_ids=TEXT,
        addon_types=TEXT,
        charge_status=TEXT,
        gross_charge_amount=MONEY,
        expected_transfer_amount=MONEY,
        connect_transfer_amount=MONEY,
        processing_fee_amount=MONEY,
        interchange_fee_amount=MONEY,
        dispute_fee_amount=MONEY,
        refund_amount=MONEY,
        reversal_amount=MONEY,
        net_revenue=MONEY,
        net_take_rate=RATE,
        is_settled=BOOLEAN,
        days_to_first_transfer=LONG,
        event_count=LONG,
        is_original_currency_amount_missing=BOOLEAN,
        has_multiple_addon_types=BOOLEAN,
    ),
    "revenue_monthly": _schema(
        recognized_month=TIMESTAMP,
        addon_type=TEXT,
        charge_count=LONG,
        settled_charge_count=LONG,
        gross_charges=MONEY,
        gross_charges_settled=MONEY,
        connect_transfers_out=MONEY,
        processing_fees=MONEY,
        interchange_fees=MONEY,
        dispute_fees=MONEY,
        refunds=MONEY,
        reversals=MONEY,
        net_revenue_settled=MONEY,
        net_revenue_in_flight=MONEY,
        net_take_rate_settled=RATE,
    ),
    "quality_alerts": _schema(
        alert_type=TEXT,
        severity=TEXT,
        balance_transaction_id=TEXT,
        charge_id=TEXT,
        event_at=TIMESTAMP,
        event_subtype=TEXT,
        amount=MONEY,
        addon_types=TEXT,
        dbtenant_ids=TEXT,
        description=TEXT,
    ),
}
