"""Tests for the revenue model's business rules, using small inputs and hand-computed results."""

import pytest

from settlebook.models.alerts import build_alerts, quality_alerts
from settlebook.models.enrichment import charges_enriched
from settlebook.models.ledger import build_ledger
from settlebook.models.monthly import build_monthly, revenue_monthly
from settlebook.models.pnl import build_pnl
from settlebook.models.staging import stage_activity, convert_events_to_utc
from settlebook.sources.raw import read_raw
from settlebook.sources.schemas import MART_SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, charge, entry, event, write_input_tables, transfer

MARCH, APRIL = at("2025-03-01"), at("2025-04-01")
MART_BUILDERS = dict(
    zip(MART_SCHEMAS, (build_ledger, build_pnl, build_monthly, build_alerts))
)


@pytest.fixture
def raw(spark, data_dir):
    """Return a function that writes input rows and reads them back as the raw tables."""
    return lambda **tables: read_raw(spark, write_input_tables(data_dir, **tables))


@pytest.mark.parametrize("mart", MART_SCHEMAS)
def test_marts_match_declared_schemas(spark, empty_dir, mart):
    mart_df = MART_BUILDERS[mart](read_raw(spark, empty_dir))
    assert mart_df.schema.simpleString() == MART_SCHEMAS[mart].simpleString()


def test_only_captures_are_inflows_regardless_of_source_flow_direction(raw):
    subtypes = ["charge", "reversal", "interchange", "Charge", None]
    events = [event("a", subtype, 2.0, flow_direction="inflow") for subtype in subtypes]
    ledger_df = build_ledger(raw(activity=[*events, event("a", "refund", None)]))
    assert_same_rows(
        collect_rows(ledger_df, "flow_direction", "revenue_category", "net_amount"),
        [
            ("inflow", "gross_charge", 2.0),
            ("outflow", "reversal", -2.0),
            ("outflow", "interchange_fee", -2.0),
            ("outflow", "other", -2.0),
            ("outflow", "other", -2.0),
            ("outflow", "refund", None),
        ],
    )


def test_conversion_flag_is_null_only_when_currency_and_amount_are_null(
    spark, data_dir
):
    cases = [
        ("USD", None, False),
        ("CAD", 1.0, False),
        (None, 1.0, False),
        ("CAD", None, True),
        ("usd", None, True),
        (None, None, None),
    ]
    events = [
        event("a", currency=code, amount_original_currency=amt)
        for code, amt, _ in cases
    ]
    stage_activity(spark, write_input_tables(data_dir, activity=events))
    columns = ("currency", "amount_original_currency", "is_currency_conversion_failed")
    assert_same_rows(collect_rows(spark.table("staging_activity"), *columns), cases)


def test_enrichment_distinguishes_missing_journal_entries_from_null_values(
    spark, data_dir
):
    journal = [
        entry("addons", addon="screening"),
        entry("addons"),
        entry("addons"),
        entry("tenants", "north"),
        entry("tenants", "South"),
        entry("nulls", None, None),
    ]
    charges = [
        charge(charge_id) for charge_id in ("addons", "tenants", "nulls", "none")
    ]
    enriched_df = charges_enriched(
        spark, write_input_tables(data_dir, charges=charges, journal=journal)
    )
    assert_same_rows(
        collect_rows(enriched_df, *enriched_df.columns[-5:]),
        [
            ("north", "payments,screening", 3, True, False),
            ("South,north", "payments", 2, False, False),
            ("", "", 1, False, False),
            (None, None, None, False, True),
        ],
    )


def test_events_are_orphans_unless_their_charge_succeeded(raw):
    charges = [charge("paid"), charge("returned", charge_status="refunded")]
    ids = ["paid", "returned", "PAID", "unknown", None]
    ledger_df = build_ledger(
        raw(charges=charges, activity=[event(charge_id) for charge_id in ids])
    )
    assert_same_rows(
        collect_rows(
            ledger_df, "charge_id", "is_orphan_activity", "has_multiple_addon_types"
        ),
        [("paid", False, False), *[(charge_id, True, None) for charge_id in ids[1:]]],
    )


def test_utc_conversion_of_event_timestamps_is_opt_in(raw):
    tables = raw(
        charges=[charge("a", created_at="2025-04-01 02:00")],
        activity=[event("a", event_at="2025-03-31 21:00")],
    )
    columns = ("event_month", "days_since_charge")
    assert collect_rows(build_ledger(tables), *columns) == [(MARCH, -1)]
    assert collect_rows(build_ledger(convert_events_to_utc(tables)), *columns) == [
        (APRIL, 0)
    ]


def test_net_revenue_is_charge_amount_minus_six_outflow_types(raw):
    costs = {
        "processing_fee": 3.2,
        "interchange": 1.1,
        "dispute_fee": 5.0,
        "refund": 4.0,
    }
    activity = [event("a", subtype, amount) for subtype, amount in costs.items()] + [
        event("a", "charge", 999.0),
        event("a", "reversal", 0.7),
        event("a", "adjustment", 50.0),
        transfer("a", 40.0, event_at="2025-03-20 00:00"),
        transfer("a", 30.0, event_at="2025-03-12 08:00"),
    ]
    pnl_df = build_pnl(
        raw(charges=[charge("a"), charge("without events")], activity=activity)
    )
    columns = ("net_revenue", "net_take_rate", "days_to_first_transfer", "event_count")
    assert collect_rows(pnl_df, *columns) == [(16.0, 0.16, 2, 9)]


def test_any_transfer_settles_charge_and_take_rate_requires_positive_gross(raw):
    amounts = {
        "zero": (0.0, 0.0),
        "negative": (-5.0, 1.0),
        "null": (None, 1.0),
        "x": (9.0, None),
    }
    pnl_df = build_pnl(
        raw(
            charges=[
                charge(charge_id, gross) for charge_id, (gross, _) in amounts.items()
            ],
            activity=[
                transfer(charge_id, amount)
                for charge_id, (_, amount) in amounts.items()
            ],
        )
    )
    assert_same_rows(
        collect_rows(pnl_df, "is_settled", "net_revenue", "net_take_rate"),
        [(True, 0.0, None), (True, -6.0, None), (True, None, None), (True, None, None)],
    )


def test_duplicate_charges_fan_out_events(raw):
    charges = [
        charge("a"),
        charge("a", 90.0),
        charge("a", created_at="2025-03-20 00:00"),
    ]
    tables = raw(charges=charges, activity=[transfer("a", 10.0)])
    assert_same_rows(
        collect_rows(
            build_pnl(tables),
            "gross_charge_amount",
            "connect_transfer_amount",
            "event_count",
        ),
        [(100.0, 20.0, 2), (100.0, 10.0, 1)],
    )
    assert collect_rows(
        build_monthly(tables), "charge_count", "settled_charge_count"
    ) == [(1, 2)]


def test_late_costs_count_in_charge_month_and_unsettled_charges_are_projected(raw):
    monthly_df = build_monthly(
        raw(
            charges=[
                charge("settled"),
                charge("waiting", 95.0),
                charge(
                    "no estimate",
                    created_at="2025-04-02",
                    expected_transfer_amount=None,
                ),
            ],
            activity=[
                transfer("settled"),
                event("settled", "processing_fee", 5.0, event_at="2025-05-02"),
                event("waiting", "refund"),
                event("no estimate"),
            ],
        )
    )
    assert_same_rows(
        collect_rows(
            monthly_df, "recognized_month", "gross_charges", *monthly_df.columns[-3:]
        ),
        [(MARCH, 195.0, 25.0, 25.0, 0.25), (APRIL, 100.0, 0.0, None, None)],
    )


def test_all_orphan_amounts_are_costs_but_only_dispute_fees_and_refunds_are_itemized(
    raw,
):
    amounts = {
        "charge": 1.0,
        "connect_transfer": 2.0,
        "dispute_fee": 4.0,
        "refund": 8.0,
    }
    monthly_df = build_monthly(
        raw(activity=[event(None, *item) for item in amounts.items()])
    )
    assert collect_rows(monthly_df) == [
        (
            MARCH,
            "unattributed",
            0,
            0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            4.0,
            8.0,
            0.0,
            -15.0,
            0.0,
            None,
        )
    ]


def test_row_raises_all_applicable_alerts(raw):
    alerts_df = build_alerts(
        raw(
            charges=[
                charge("fine"),
                charge("shared"),
                charge("silent"),
                charge("silent too"),
            ],
            journal=[
                entry("fine"),
                *(
                    entry(name, addon=addon)
                    for name in ("shared", "silent too")
                    for addon in "xy"
                ),
            ],
            activity=[
                transfer("fine"),
                event("shared"),
                event("lost", currency="EUR", amount_original_currency=None),
            ],
        )
    )
    assert_same_rows(
        collect_rows(alerts_df, "charge_id", "alert_type", "severity"),
        [
            ("lost", "orphan_activity", "warning"),
            ("lost", "currency_conversion_failed", "warning"),
            ("silent", "missing_journal_entry", "warning"),
            ("shared", "multi_addon_charge", "info"),
            ("shared", "pending_settlement", "info"),
        ],
    )


def nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def test_monthly_revenue_is_sorted_by_month_and_addon_with_nulls_last(spark, messy_dir):
    rows = collect_rows(
        revenue_monthly(spark, messy_dir), "recognized_month", "addon_type"
    )
    assert rows[-1][0] is None
    assert rows == sorted(rows, key=nulls_last)


def test_alerts_are_sorted_with_warnings_first(spark, messy_dir):
    rows = collect_rows(
        quality_alerts(spark, messy_dir), "severity", "alert_type", "event_at"
    )
    assert rows == sorted(rows, key=lambda row: (row[0] != "warning", nulls_last(row)))
