"""Tests for declarative data quality checks, quarantine, tie-outs and source monitoring."""

from datetime import timedelta

import pytest

from settlebook.models.marts import build_marts
from settlebook.models.pnl import charge_pnl
from settlebook.quality.declared import accepted_values_tests, primary_key_tests
from settlebook.quality.failures import quarantine
from settlebook.quality.feeds import daily_volume_anomalies
from settlebook.quality.freshness import source_freshness
from settlebook.quality.profile import approx_heavy_keys
from settlebook.quality.suites import check_raw_tables, run_tests
from settlebook.quality.tie_outs import mart_tie_outs
from settlebook.sources.raw import RawTables, read_raw
from tests.support.compare import (
    assert_same_frames,
    assert_same_rows,
    collect_rows,
    get_spec_rows,
)
from tests.support.rows import at, charge, event, write_input_tables, transfer


def test_failures_count_rows_for_not_null_and_distinct_values_otherwise(spark):
    values = ["a", "a", "a", "b", "b", "c", None, None]
    df = spark.createDataFrame(
        [(value, "x") for value in values], "id string, kind string"
    )
    tests = (
        primary_key_tests("id")
        + accepted_values_tests("id", ("b", "c"))
        + accepted_values_tests("kind", ("x",))
    )
    assert collect_rows(run_tests(df, tests)) == [
        ("id", "unique", 2, "fail"),
        ("id", "not_null", 2, "fail"),
        ("id", "accepted_values", 1, "fail"),
        ("kind", "accepted_values", 0, "pass"),
    ]


def test_quarantine_preserves_all_rows_and_passes_only_valid_ones(
    spark, messy_dir, warehouse
):
    raw = read_raw(spark, messy_dir)
    quarantine(raw, warehouse)
    checked_tables = quarantine(raw, warehouse)
    for raw_df, checked_df in zip(raw, checked_tables):
        assert_same_frames(checked_df.select(*raw_df.columns), raw_df)
    valid_tables = RawTables(
        *(df.filter("verdict = 'passed'") for df in checked_tables)
    )
    assert not any(df.isEmpty() for df in valid_tables)
    assert set(collect_rows(check_raw_tables(valid_tables), "status")) == {("pass",)}


def test_tie_outs_detect_mismatches_after_single_mart_rebuild(
    spark, data_dir, warehouse
):
    write_input_tables(data_dir, charges=[charge("a")], activity=[event("a")])
    build_marts(read_raw(spark, data_dir), warehouse)
    charge_pnl(
        spark, write_input_tables(data_dir, activity=[transfer("a")]), warehouse.root
    )
    failures_df = mart_tie_outs(spark, data_dir, warehouse.root).filter(
        "status = 'fail'"
    )
    assert_same_rows(
        collect_rows(failures_df, "figure", "source_value", "derived_value"),
        [
            ("attributed_events", 1.0, 2.0),
            ("connect_transfer_amount", 0.0, 70.0),
            ("net_revenue_settled", 30.0, 0.0),
            ("pending_settlement", 0.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("age", "status"),
    [(-1, "pass"), (24, "pass"), (24.5, "warn"), (48, "warn"), (49, "error")],
)
def test_freshness_thresholds_are_exclusive_and_no_timestamp_is_stale(
    spark, data_dir, age, status
):
    created_at = at("2025-03-10 12:00")
    write_input_tables(
        data_dir,
        charges=[charge("a", created_at=created_at)],
        activity=[event("a", event_at=None)],
    )
    report = source_freshness(spark, data_dir, as_of=created_at + timedelta(hours=age))
    assert collect_rows(report, "age_hours", "status") == [
        (age, status),
        (None, "error"),
    ]


def test_missing_day_in_steady_feed_is_volume_anomaly(spark, data_dir):
    days = [at("2025-01-01") + timedelta(days=n) for n in range(33) if n != 30]
    write_input_tables(data_dir, charges=[charge("a", created_at=day) for day in days])
    anomalies_df = daily_volume_anomalies(spark, data_dir).filter("is_anomaly")
    assert collect_rows(anomalies_df, "activity_date", "row_count") == [
        (at("2025-01-31").date(), 0)
    ]


@pytest.mark.parametrize("scale", ["messy", "sf0.1"])
def test_heavy_keys_are_complete_and_within_tolerance(
    default_spark, sample_root, messy_dir, scale
):
    data_dir = messy_dir if scale == "messy" else str(sample_root / scale)
    approx = {
        row[:2]: row[2:]
        for row in collect_rows(approx_heavy_keys(default_spark, data_dir))
    }
    exact = {row[:2]: row[2:] for row in get_spec_rows("key_counts", data_dir)}
    assert {
        key for key, (count, total) in exact.items() if count * 200 >= total
    } <= approx.keys()
    for key, (estimate, total) in approx.items():
        assert exact[key][1] == total and exact[key][0] >= 0.004 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total
