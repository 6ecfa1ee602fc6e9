"""Tests for data quality checks and audits against hand-computed expected results."""

from datetime import date

import pytest

from settlebook.audits.attribution import journal_link_audit, recover_missing_tenant
from settlebook.audits.charges import (
    charges_without_activity,
    gross_reconciliation,
    transfer_variance,
)
from settlebook.audits.marts import repeated_row_impact, timezone_cutoff_shift
from settlebook.audits.postings import flow_direction_audit
from settlebook.models import alerts
from settlebook.plans.load import csv_file_summary, load_activity_csv
from settlebook.quality.failures import (
    accepted_value_failures,
    null_value_failures,
    quarantine_failing_rows,
)
from settlebook.quality.integrity import referential_integrity
from settlebook.quality.suites import declared_test_report
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    at,
    charge,
    entry,
    event,
    export,
    write_input_tables,
    transfer,
)

MARCH, APRIL = at("2025-03-01"), at("2025-04-01")


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    charges = [
        charge("sound"),
        *[charge("twice", None)] * 2,
        charge("b", charge_status="Failed", created_at=None),
        charge("B", charge_status="Failed"),
        charge("blank", charge_status=""),
    ]
    return write_input_tables(str(tmp_path_factory.mktemp("faulty")), charges=charges)


def test_null_failures_are_listed_per_record_and_exclude_empty_strings(
    spark, faulty_dir
):
    assert_same_rows(
        collect_rows(null_value_failures(spark, faulty_dir)),
        [
            ("raw_charges", "charge_amount", "twice", 2),
            ("raw_charges", "created_at", "b", 1),
        ],
    )


def test_accepted_value_failures_use_min_record_id_as_example(spark, faulty_dir):
    failures_df = accepted_value_failures(spark, faulty_dir)
    assert_same_rows(
        collect_rows(failures_df, "bad_value", "row_count", "example_id"),
        [("Failed", 2, "B"), ("", 1, "blank")],
    )


def test_quarantined_row_lists_all_failed_tests_in_sorted_order(spark, faulty_dir):
    assert_same_rows(
        collect_rows(
            quarantine_failing_rows(spark, faulty_dir), "record_id", "failed_tests"
        ),
        [
            *[("twice", "charge_amount:not_null,charge_id:unique")] * 2,
            ("b", "charge_status:accepted_values,created_at:not_null"),
            *[
                (record_id, "charge_status:accepted_values")
                for record_id in ("B", "blank")
            ],
        ],
    )


def test_report_flags_duplicate_key_in_every_affected_table(spark, faulty_dir):
    uniqueness_failures_df = declared_test_report(spark, faulty_dir).filter(
        "test = 'unique' AND status = 'fail'"
    )
    expected = [
        (table, 1) for table in ("raw_charges", "stage_charges", "charges_enriched")
    ]
    assert_same_rows(
        collect_rows(uniqueness_failures_df, "table_name", "failures"), expected
    )


def test_csv_load_accounts_for_every_line(spark, data_dir):
    # Synthetic lines; the last one is intentionally malformed.
    valid_line = "t1,,2025-03-11 09:00:00,fee,refund,-0.5,outflow,USD,"
    write_input_tables(
        data_dir,
        export_lines=export(
            "activity", valid_line, valid_line, "", valid_line.replace("-0.5", "N/A")
        ),
    )
    count_columns = ("line_count", "empty_count", "accepted_count", "rejected_count")
    assert collect_rows(csv_file_summary(spark, data_dir), *count_columns) == [
        (5, 1, 2, 1)
    ]
    assert (
        collect_rows(load_activity_csv(spark, data_dir), "charge_id", "amount")
        == [(None, -0.5)] * 2
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (alerts.alert_orphan, ["failed", None]),
        (alerts.alert_currency, ["failed", "twice", "twice"]),
        (alerts.alert_missing_journal, ["silent", "twice", "twice"]),
        (alerts.alert_multi_addon, ["mixed"]),
        (alerts.alert_pending, ["twice"]),
    ],
)
def test_each_alert_type_can_be_queried_separately(spark, data_dir, job, expected):
    failed_fx_fields = {"currency": "CAD", "amount_original_currency": None}
    succeeded_charges = map(charge, ["mixed", "silent", "twice", "twice"])
    unconverted_events = [
        event(charge_id, **failed_fx_fields) for charge_id in ("failed", "twice")
    ]
    write_input_tables(
        data_dir,
        charges=[charge("failed", charge_status="failed"), *succeeded_charges],
        activity=[event(None), transfer("mixed"), *unconverted_events],
        journal=[entry("mixed"), entry("mixed", addon="screening")],
    )
    assert_same_rows(
        collect_rows(job(spark, data_dir), "charge_id"),
        [(charge_id,) for charge_id in expected],
    )


def test_null_and_dangling_references_are_counted_separately(spark, data_dir):
    write_input_tables(
        data_dir,
        charges=[
            *[charge("a", journalentry_id="e")] * 2,
            charge("b", charge_status="failed"),
        ],
        activity=map(event, ["a", "A", "A", None]),
        journal=[entry("b", journalentry_id="e"), entry(None)],
    )
    assert_same_rows(
        collect_rows(referential_integrity(spark, data_dir)),
        [
            ("activity_to_charge", 4, 1, 2, 1),
            ("charge_to_activity", 3, 0, 1, 1),
            ("journal_to_charge", 2, 1, 0, 0),
            ("charge_to_journal", 3, 0, 2, 1),
            ("charge_to_entry", 3, 1, 0, 0),
        ],
    )


def test_each_invalid_journal_key_is_reported_once(spark, data_dir):
    entry_ids = [None, None, "gone", "loose", "foreign", "own"]
    charge_id_by_entry = {"loose": None, "foreign": "b", "own": "a"}
    write_input_tables(
        data_dir,
        charges=[charge("a", journalentry_id=entry_id) for entry_id in entry_ids],
        journal=[
            entry(charge_id, journalentry_id=entry_id)
            for entry_id, charge_id in charge_id_by_entry.items()
        ],
    )
    assert_same_rows(
        collect_rows(journal_link_audit(spark, data_dir)),
        [
            ("a", None, "no_key", None, 1),
            ("a", "gone", "missing_entry", None, 1),
            ("a", "loose", "entry_without_charge", None, 1),
            ("a", "foreign", "other_charge", "b", 1),
        ],
    )


def test_tenant_recovery_breaks_ties_by_min_tenant_and_ignores_duplicate_entries(
    spark, data_dir
):
    write_input_tables(
        data_dir,
        charges=[
            *map(charge, ["a", "b", "lost"]),
            charge("stray", platform_customer_id=None),
        ],
        journal=[
            entry("a", "south"),
            entry("a", "south"),
            entry("b", "north"),
            entry("b", None),
        ],
    )
    assert_same_rows(
        collect_rows(recover_missing_tenant(spark, data_dir)),
        [("lost", "account", "north", 1, 0.5), ("stray", None, None, 0, None)],
    )


def test_charge_without_activity_is_aged_from_earliest_created_at(spark, data_dir):
    charges = [
        charge("a", 5.0, created_at="2025-03-31 23:59"),
        charge("a", 9.0, created_at="2025-04-09"),
        charge("undated", None, created_at=None),
        charge("heard"),
    ]
    write_input_tables(
        data_dir, charges=charges, activity=[event("heard", None), event("A")]
    )
    assert_same_rows(
        collect_rows(charges_without_activity(spark, data_dir, date(2025, 4, 1))),
        [("a", at("2025-03-31 23:59"), 9.0, 1), ("undated", None, None, None)],
    )


def test_reconciliation_matches_split_captures_and_flags_one_cent_difference(
    spark, data_dir
):
    partial_capture = event("split", amount=0.1)
    amounts = {"split": 0.3, "blank": None, "over": 100.0, "under": 100.0, "no": 100.0}
    write_input_tables(
        data_dir,
        charges=[charge(*pair) for pair in amounts.items()],
        activity=[
            *[
                partial_capture,
                partial_capture | {"loaded_at": APRIL},
                event("split", amount=0.2),
            ],
            *[
                event("blank"),
                event("over", amount=100.01),
                event("under", amount=None),
            ],
            transfer("no"),
        ],
    )
    assert_same_rows(
        collect_rows(
            gross_reconciliation(spark, data_dir),
            "charge_id",
            "difference",
            "break_type",
        ),
        [
            ("blank", None, "no_gross"),
            ("over", 0.01, "over"),
            ("under", -100.0, "under"),
            ("no", -100.0, "no_charge_event"),
        ],
    )


def test_transfer_variances_cancel_in_total_but_not_in_absolute_terms(spark, data_dir):
    transfer_amounts = {"exact": 70.0, "high": 73.0, "low": 67.0, "unknown": None}
    write_input_tables(
        data_dir,
        charges=[
            *map(charge, transfer_amounts),
            charge("unestimated", expected_transfer_amount=None),
        ],
        activity=[transfer(*pair) for pair in transfer_amounts.items()] * 2
        + [transfer("unestimated")],
    )
    expected = [("account", 3, 1, 210.0, 210.0, 0.0, 2.0, 3.0)]
    assert collect_rows(transfer_variance(spark, data_dir)) == expected


def test_duplicate_rows_affect_net_revenue_but_not_gross(spark, data_dir):
    payout = transfer("a", 10.0)
    write_input_tables(
        data_dir,
        charges=[charge("a")] * 2,
        activity=[payout, payout | {"amount": 20.0}],
    )
    assert collect_rows(repeated_row_impact(spark, data_dir)) == [
        (MARCH, 100, 100, 40, 80, -40)
    ]


def test_events_at_or_after_7pm_shift_to_next_day_in_utc(spark, data_dir):
    event_times = ["2025-03-31 18:59:59", "2025-03-31 19:00", None]
    activity = [
        event("a", "refund", 5.0, event_at=event_at) for event_at in event_times
    ]
    write_input_tables(
        data_dir, charges=[charge("a", created_at=APRIL)], activity=activity
    )
    assert_same_rows(
        collect_rows(timezone_cutoff_shift(spark, data_dir)),
        [(MARCH, 2, 1, -10.0, -5.0, 2, 1), (APRIL, 0, 1, 0.0, -5.0, 0, 0)],
    )


def test_misstatement_is_double_amount_for_wrong_direction_and_amount_for_null(
    spark, data_dir
):
    directions = ["outflow", "inflow", None]
    write_input_tables(
        data_dir,
        activity=[
            event("a", "refund", 5.0, flow_direction=direction)
            for direction in directions
        ],
    )
    audit_df = flow_direction_audit(spark, data_dir)
    assert_same_rows(
        collect_rows(audit_df, "source_flow", "is_mismatch", "misstatement"),
        [("outflow", False, 0.0), ("inflow", True, 10.0), (None, True, 5.0)],
    )
