"""Tests of report approximations against exact values and rules against hand-computed results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from settlebook.functions.dates import month_number_of
from settlebook.jobs import find_jobs
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.models.marts import build_marts
from settlebook.models.pnl import build_pnl
from settlebook.reports.allocation import addon_revenue_allocation
from settlebook.reports.payers import approx_distinct_payers, failed_charge_recovery
from settlebook.reports.revenue import approx_take_rate_quantiles, charge_pnl_report
from settlebook.reports.tenants import tenant_revenue_movement
from settlebook.sources.raw import read_raw, read_table
from settlebook.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_spec, assert_same_rows, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.rows import at, charge, entry, event, write_input_tables, transfer


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def built_dir(spark, messy_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_marts(read_raw(spark, messy_dir), warehouse)
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    ["alert_summary", "revenue_growth", "charge_pnl_report", "top_tenants_monthly"],
)
def test_reports_on_stored_marts_need_no_raw_events(
    spark, messy_dir, built_dir, data_dir, name
):
    write_input_tables(data_dir, **(generate_messy_tables(seed=1) | {"activity": []}))
    assert_matches_spec(find_jobs()[name](spark, data_dir, built_dir), name, messy_dir)


def test_approx_distinct_payers_are_close_to_exact_counts(spark, any_dir):
    charges_df = filter_succeeded_charges(read_table(spark, any_dir, "raw_charges"))
    payers_by_month = defaultdict(list)
    for ts, payer in collect_rows(
        charges_df.select("charged_at", "tenant_customer_id").dropna()
    ):
        payers_by_month[month_number_of(ts)].append(payer)

    estimates = collect_rows(approx_distinct_payers(spark, any_dir))
    assert sorted(month_number_of(row[0]) for row in estimates) == sorted(
        payers_by_month
    )
    for month_start, row_count, monthly_estimate, trailing_estimate in estimates:
        month = month_number_of(month_start)
        trailing_payers = {
            payer for lag in range(12) for payer in payers_by_month.get(month - lag, ())
        }
        assert row_count == len(payers_by_month[month])
        assert monthly_estimate == pytest.approx(
            len(set(payers_by_month[month])), rel=0.03
        )
        assert trailing_estimate == pytest.approx(len(trailing_payers), rel=0.03)


def test_approx_take_rate_quantiles_are_within_rank_tolerance(spark, any_dir):
    pnl_df = build_pnl(read_raw(spark, any_dir)).filter(
        "is_settled AND net_take_rate IS NOT NULL"
    )
    rates_by_addons = defaultdict(list)
    for addons, rate in collect_rows(pnl_df, "addon_types", "net_take_rate"):
        rates_by_addons[addons].append(rate)

    estimates = collect_rows(approx_take_rate_quantiles(spark, any_dir))
    assert len(estimates) == 7 * len(rates_by_addons) > 0
    for addons, pct, count, estimate in estimates:
        rates = rates_by_addons[addons]
        assert count == len(rates) and estimate in rates
        assert sum(rate < estimate for rate in rates) <= (pct / 100 + 0.005) * count + 1
        assert (
            sum(rate <= estimate for rate in rates) >= (pct / 100 - 0.005) * count - 1
        )


def test_charge_pnl_report_is_sorted_by_row_number(spark, any_dir):
    row_numbers = [
        n for (n,) in collect_rows(charge_pnl_report(spark, any_dir), "row_no")
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_allocation_assigns_signed_remainder_cents_to_first_addons(spark, data_dir):
    journal = [entry("a", addon=addon) for addon in ("y", "x,z", "x,z", "Z", None)]
    write_input_tables(
        data_dir,
        charges=[charge("a")],
        activity=[transfer("a", 100.02)],
        journal=journal,
    )
    allocation_df = addon_revenue_allocation(spark, data_dir)
    assert_same_rows(
        collect_rows(allocation_df, "addon_type", "allocated_gross", "allocated_net"),
        [("Z", 33.34, -0.01), ("x,z", 33.33, -0.01), ("y", 33.33, 0.0)],
    )


def test_recovery_is_strictly_after_failure_and_within_one_week(spark, data_dir):
    paid_at = at("2025-03-20")
    hours_before = {
        "same time": 0,
        "soon": 1.5,
        "just in time": 168,
        "too early": 168.001,
    }
    failures = [
        charge(
            charge_id,
            charge_status="failed",
            created_at=paid_at - timedelta(hours=hours),
        )
        for charge_id, hours in hours_before.items()
    ]
    successes = [
        charge(charge_id, created_at=paid_at) for charge_id in ("paid 2", "paid 1")
    ]
    recovery_df = failed_charge_recovery(
        spark, write_input_tables(data_dir, charges=failures + successes)
    )
    assert_same_rows(
        collect_rows(recovery_df, "charge_id", "recovered_by", "hours_to_recovery"),
        [
            ("same time", None, None),
            ("soon", "paid 1", 1.5),
            ("just in time", "paid 1", 168.0),
            ("too early", None, None),
        ],
    )


def test_recovery_matches_spec_for_hot_payer_key(spreading_spark, data_dir):
    charges = [
        charge(
            f"c{n}",
            charge_status="succeeded" if n % 37 == 0 else "failed",
            created_at=at("2025-01-01") + timedelta(hours=n // 2 * 12),
        )
        for n in range(600)
    ]
    recovery_df = failed_charge_recovery(
        spreading_spark, write_input_tables(data_dir, charges=charges)
    )
    assert_matches_spec(recovery_df, "failed_charge_recovery", data_dir)


def test_tenant_revenue_movement_classifies_all_movement_types(spark, data_dir):
    gross = {1: -5.0, 2: 10.0, 3: 10.0, 4: 30.0, 5: 20.0, 8: 40.0}
    write_input_tables(
        data_dir,
        charges=[charge(f"c{m}", gross[m], created_at=f"2025-0{m}-15") for m in gross],
        activity=[event(f"c{month}") for month in gross],
        journal=[entry(f"c{month}") for month in gross],
    )
    movements_df = tenant_revenue_movement(spark, data_dir).orderBy("charge_month")
    assert collect_rows(movements_df, "movement", "gross_change") == [
        ("new", 10.0),
        ("unchanged", 0.0),
        ("expanded", 20.0),
        ("contracted", -10.0),
        ("lost", -20.0),
        ("returned", 40.0),
    ]
