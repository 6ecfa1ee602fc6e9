"""Tests for real-world input tables: partitioned directories and missing load timestamps."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from settlebook import close_2025
from settlebook.incremental.ledger import incremental_ledger_events
from settlebook.incremental.merges import upsert_activity
from settlebook.incremental.restatement import revenue_restatement
from settlebook.quality.failures import duplicate_key_failures
from settlebook.quality.feeds import late_arrival_profile
from settlebook.quality.profile import raw_column_profile
from settlebook.streaming import marts, monitors
from tests.support.compare import assert_matches_spec, collect_rows
from tests.support.rows import charge, event, write_input_tables

MART_BY_STREAM_JOB = {
    marts.stream_charge_pnl: "charge_pnl",
    marts.stream_revenue_monthly: "revenue_monthly",
    marts.stream_quality_alerts: "quality_alerts",
    monitors.stream_daily_cash_flow: "stream_daily_cash_flow",
    monitors.stream_load_monitor: "stream_load_monitor",
    close_2025.stream_overdue_settlements: "stream_overdue_settlements",
    duplicate_key_failures: "duplicate_key_failures",
    raw_column_profile: "raw_column_profile",
    incremental_ledger_events: "ledger_events",
}


@pytest.fixture(scope="module")
def partitioned_dir(messy_dir, tmp_path_factory) -> str:
    """Copy the messy tables, placing each file in its own `load_date` partition."""
    root = tmp_path_factory.mktemp("partitioned")
    for day, file in enumerate(sorted(Path(messy_dir).glob("*/*.parquet")), start=1):
        partition_dir = root / file.parent.name / f"load_date=2025-01-{day:02}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part [1].parquet").write_bytes(file.read_bytes())
    return str(root)


@pytest.fixture(scope="module")
def undated_dir(tmp_path_factory) -> str:
    """Write input tables in which every `loaded_at` is null."""
    tables = {
        "charges": [charge("a", loaded_at=None)],
        "activity": [event("a", loaded_at=None)],
    }
    return write_input_tables(str(tmp_path_factory.mktemp("undated")), **tables)


@pytest.mark.parametrize("job", MART_BY_STREAM_JOB, ids=lambda job: job.__name__)
def test_partitioned_and_unpartitioned_inputs_give_same_rows(
    spark, partitioned_dir, messy_dir, job
):
    assert_matches_spec(job(spark, partitioned_dir), MART_BY_STREAM_JOB[job], messy_dir)


@pytest.mark.parametrize("job", [monitors.stream_load_monitor, upsert_activity])
def test_schema_column_can_be_partition_column(spark, data_dir, tmp_path, job):
    write_input_tables(
        data_dir,
        activity=[
            event("a"),
            event("a", currency="CAD", amount_original_currency=None),
        ],
    )
    activity_table = pq.read_table(f"{data_dir}/raw_activity.parquet")
    pq.write_to_dataset(
        activity_table, tmp_path / "raw_activity.parquet", partition_cols=["currency"]
    )
    assert_matches_spec(job(spark, str(tmp_path)), job.__name__, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        late_arrival_profile,
        revenue_restatement,
        monitors.stream_load_monitor,
        close_2025.backfill_ledger_month,
        close_2025.feed_staleness_incidents,
    ],
)
def test_load_time_dependent_jobs_reject_null_loaded_at(spark, undated_dir, job):
    with pytest.raises(Exception, match="a loaded_at is null"):
        collect_rows(job(spark, undated_dir))


def test_incremental_ledger_processes_null_loaded_at_rows_last(spark, undated_dir):
    ledger = close_2025.incremental_ledger_events(spark, undated_dir)
    assert_matches_spec(ledger, "ledger_events", undated_dir)
