"""Tests comparing every job that has an exact result with its SQL spec in four scenarios."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from settlebook import close_2025
from settlebook.jobs import find_jobs
from tests.support.compare import assert_matches_spec, collect_rows
from tests.support.sessions import (
    ONE_FILE_PER_BATCH_CONF,
    FAST_CONF,
    SKEW_HANDLING_CONF,
    create_session,
)

# The specs for date-dependent jobs assume the 2025 accounting period.
JOBS = {name: getattr(close_2025, name, job) for name, job in find_jobs().items()}

# Incremental and streaming jobs, mapped to the batch job whose output they must match.
EQUIVALENT_JOBS = {
    "incremental_ledger_events": "ledger_events",
    "stream_charge_pnl": "charge_pnl",
    "stream_quality_alerts": "quality_alerts",
    "stream_revenue_monthly": "revenue_monthly",
}
# Approximate, ML and iterative jobs, which are tested separately.
JOBS_WITHOUT_SPEC = (
    "addon_type_prediction",
    "approx_distinct_payers",
    "approx_heavy_keys",
    "approx_take_rate_quantiles",
    "customer_identity_clusters",
    "dispute_risk_scores",
    "ledger_anomaly_scores",
    "orphan_transfer_matches",
    "revenue_forecast",
    "revenue_forecast_backtest",
    "tenant_segments",
    "transfer_amount_prediction",
)
# Input directory fixture and Spark session config for each scenario.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "messy": ("messy_dir", FAST_CONF | ONE_FILE_PER_BATCH_CONF),
    "skewed": ("messy_dir", FAST_CONF | SKEW_HANDLING_CONF),
    "empty": ("empty_dir", FAST_CONF),
}


@pytest.fixture(
    scope="module", params=[name for name in JOBS if name not in JOBS_WITHOUT_SPEC]
)
def comparisons(request, default_spark, tmp_path_factory) -> dict[str, Future]:
    """Run one job's spec comparisons concurrently, since each mostly waits on Spark."""
    name, job = request.param, JOBS[request.param]
    base_dir = tmp_path_factory.mktemp(name)

    def compare_to_spec(scenario: str, data_dir: str, conf: dict[str, str]) -> None:
        catalog_options = {
            "out_dir": str(base_dir / scenario),
            "prefix": f"{name}_{scenario}_",
        }
        options = (
            catalog_options if "prefix" in inspect.signature(job).parameters else {}
        )
        result_df = job(create_session(default_spark, conf), data_dir, **options)
        assert_matches_spec(result_df, EQUIVALENT_JOBS.get(name, name), data_dir)

    with ThreadPoolExecutor(len(SCENARIOS)) as pool:
        return {
            scenario: pool.submit(
                compare_to_spec, scenario, request.getfixturevalue(fixture), conf
            )
            for scenario, (fixture, conf) in SCENARIOS.items()
        }


@pytest.mark.parametrize("condition", SCENARIOS)
def test_job_matches_spec(comparisons, condition):
    comparisons[condition].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SPEC)
def test_jobs_without_spec_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_rows(JOBS[name](spark, empty_dir)) == []
