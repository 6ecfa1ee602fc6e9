"""Tests for streaming tables under incremental file arrival and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from settlebook.close_2025 import stream_overdue_settlements
from settlebook.sources import patched_table
from settlebook.sources.raw import stream_table
from settlebook.streaming.ingest import ingest_folder, stream_csv_ingest
from settlebook.streaming.marts import (
    stream_charge_pnl,
    stream_quality_alerts,
    stream_revenue_monthly,
)
from settlebook.streaming.monitors import (
    stream_daily_cash_flow,
    stream_load_monitor,
    monitor_cash_flow,
)
from tests.support.compare import assert_matches_spec, assert_same_rows, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    charge,
    entry,
    event,
    export,
    write_input_tables,
    write_input_tables_in_parts,
    transfer,
)
from tests.support.sessions import (
    ONE_FILE_PER_BATCH_CONF,
    FAST_CONF,
    create_session,
    stopped_at_commit,
)

# Maps each streaming job to its spec name and number of commits per micro-batch.
STREAMS = {
    stream_charge_pnl: ("charge_pnl", 3),
    stream_revenue_monthly: ("revenue_monthly", 4),
    stream_quality_alerts: ("quality_alerts", 5),
    stream_daily_cash_flow: ("stream_daily_cash_flow", 1),
    stream_load_monitor: ("stream_load_monitor", 1),
    stream_overdue_settlements: ("stream_overdue_settlements", 1),
}


def make_activity_line(transaction_id: str, amount: str) -> str:
    return f"{transaction_id},a,2025-03-11 09:00:00,fee,refund,{amount},outflow,USD,"


def read_rejected_rows(warehouse):
    activity_df = warehouse.spark.read.parquet(warehouse.path("live/activity"))
    return activity_df.filter("verdict = 'rejected'")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batch_replay_after_restart_is_idempotent(spark, messy_dir, warehouse, job):
    spec, commits_per_batch = STREAMS[job]
    session = create_session(spark, FAST_CONF | ONE_FILE_PER_BATCH_CONF)
    # Fail the second batch just before its last commit, then just after that commit on retry.
    with stopped_at_commit(2 * commits_per_batch):
        job(session, messy_dir, warehouse.root)
    with stopped_at_commit(1, after=True):
        job(session, messy_dir, warehouse.root)
    assert_matches_spec(job(session, messy_dir, warehouse.root), spec, messy_dir)


@pytest.mark.parametrize("job", [stream_charge_pnl, stream_revenue_monthly])
def test_stream_recovers_from_failure_during_compaction(
    spark, data_dir, warehouse, monkeypatch, job
):
    spec, commits_per_batch = STREAMS[job]
    monkeypatch.setattr(patched_table, "_MOST_LIVE_FOLDERS", 1)
    session = create_session(spark, FAST_CONF | ONE_FILE_PER_BATCH_CONF)
    write_input_tables_in_parts(data_dir, generate_messy_tables(seed=2), 3)
    with stopped_at_commit(2 * commits_per_batch + 1, after=True):
        job(session, data_dir, warehouse.root)
    assert_matches_spec(job(session, data_dir, warehouse.root), spec, data_dir)
    assert warehouse.patched(f"digests/{spec}/totals").superseded_folders()


def test_early_events_are_counted_when_their_charge_arrives(spark, data_dir, warehouse):
    def append_and_run(**new_rows) -> list[tuple]:
        pnl_df = stream_charge_pnl(
            spark, write_input_tables(data_dir, **new_rows), warehouse.root
        )
        return collect_rows(pnl_df, "net_revenue", "event_count")

    assert append_and_run(activity=[event("a", "processing_fee", 3.0)]) == []
    assert append_and_run(charges=[charge("a")]) == [(97.0, 1)]
    assert append_and_run(activity=[transfer("a", event_at="2020-01-01")]) == [
        (27.0, 2)
    ]


def test_transfer_moves_revenue_from_in_flight_to_settled(spark, data_dir, warehouse):
    def append_and_run(**new_rows) -> list[tuple]:
        monthly_df = stream_revenue_monthly(
            spark, write_input_tables(data_dir, **new_rows), warehouse.root
        )
        return collect_rows(
            monthly_df, "gross_charges", "net_revenue_settled", "net_revenue_in_flight"
        )

    charge_without_estimate = charge("a", expected_transfer_amount=None)
    assert append_and_run(charges=[charge_without_estimate], activity=[event("a")]) == [
        (100.0, 0.0, None)
    ]
    assert append_and_run(activity=[transfer("a", 75.0, event_at="2025-09-01")]) == [
        (100.0, 25.0, 0.0)
    ]


def test_alerts_clear_when_missing_rows_arrive(spark, data_dir, warehouse):
    def append_and_run(**new_rows) -> dict:
        alerts_df = stream_quality_alerts(
            spark, write_input_tables(data_dir, **new_rows), warehouse.root
        )
        return dict(collect_rows(alerts_df, "alert_type", "addon_types"))

    currency_alert = "currency_conversion_failed"
    pending_alert = "pending_settlement"
    unconverted_event = event("a", currency="CAD", amount_original_currency=None)
    assert append_and_run(activity=[unconverted_event]).keys() == {
        currency_alert,
        "orphan_activity",
    }
    assert append_and_run(charges=[charge("a")]).keys() == {
        currency_alert,
        "missing_journal_entry",
        pending_alert,
    }
    assert append_and_run(journal=[entry("a")]) == {
        currency_alert: "payments",
        pending_alert: "payments",
    }
    assert append_and_run(activity=[transfer("a")]) == {currency_alert: "payments"}


def test_late_arriving_transfer_dated_within_deadline_clears_overdue_charge(
    spark, data_dir, warehouse
):
    def append_and_run(**new_rows) -> list[tuple]:
        overdue_df = stream_overdue_settlements(
            spark, write_input_tables(data_dir, **new_rows), warehouse.root
        )
        return collect_rows(overdue_df, "settlement_state")

    assert append_and_run(charges=[charge("a", created_at="2025-03-10 12:00")]) == [
        ("missing",)
    ]
    assert append_and_run(activity=[transfer("a", event_at="2025-03-17 07:01")]) == [
        ("late",)
    ]
    assert append_and_run(activity=[transfer("a", event_at="2025-03-17 07:00")]) == []


def test_running_stream_picks_up_new_files(spark, data_dir, warehouse):
    refund = event("a", "refund", 5.0)
    write_input_tables(data_dir, activity=[refund])
    live_table = monitor_cash_flow(
        stream_table(spark, data_dir, "raw_activity"), warehouse, "0 seconds"
    )
    try:
        live_table.query.processAllAvailable()
        write_input_tables(data_dir, activity=[refund, event("a", "refund", 2.0)])
        live_table.query.processAllAvailable()
        assert collect_rows(live_table.read(), "event_count", "net_amount") == [
            (2, -7.0)
        ]
    finally:
        live_table.stop()


def test_ingest_deduplicates_redelivered_rows_regardless_of_formatting(
    warehouse, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    batches = [
        [
            make_activity_line("t1", "5.5"),
            make_activity_line("t2", "0"),
            "made-up corrupt line",
        ],
        [
            make_activity_line('"t1"', "5.50"),
            make_activity_line("t2", "-0"),
            make_activity_line("t1", "6"),
        ],
    ]
    for index, lines in enumerate(batches):
        path = input_dir / f"{index}.csv"
        path.write_text("\n".join(["header", *lines]))
        # Backdate the second file's modification time to well before the first file's.
        os.utime(path, (0, path.stat().st_mtime - index * 1e8))
        ingested_df = ingest_folder(warehouse.spark, str(input_dir), warehouse.root)
    records = collect_rows(ingested_df, "balance_transaction_id", "amount")
    assert_same_rows(records, [("t1", 5.5), ("t1", 6.0), ("t2", 0.0)])
    assert collect_rows(read_rejected_rows(warehouse), "line", "reason") == [
        ("made-up corrupt line", "shape")
    ]


def test_ingest_processes_only_newly_appended_archive_lines(spark, data_dir, warehouse):
    for transaction_id in ("t1", "t2"):
        lines = export(
            "activity",
            make_activity_line(transaction_id, "1"),
            make_activity_line(transaction_id, "N/A"),
        )
        ingested_df = stream_csv_ingest(
            spark, write_input_tables(data_dir, export_lines=lines), warehouse.root
        )
    assert ingested_df.count() == 2
    assert read_rejected_rows(warehouse).count() == 2


def test_ingest_keeps_all_rejected_lines_and_classifies_each_line_once(
    spark, data_dir, warehouse
):
    lines = [
        make_activity_line("\ufefft1", "1"),
        make_activity_line('\ufeff"t1"', "1"),
        "bad",
        "bad",
    ]
    write_input_tables(data_dir, export_lines=export("activity", *lines))
    ingested_df = stream_csv_ingest(spark, data_dir, warehouse.root)
    assert collect_rows(ingested_df, "balance_transaction_id") == [("\ufefft1",)]
    assert sorted(collect_rows(read_rejected_rows(warehouse), "line_no")) == [
        (3,),
        (4,),
        (5,),
    ]


def test_running_ingest_fails_when_rejected_rows_cannot_be_written(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text("header\nmade-up corrupt line")
    blocking_file = Path(warehouse.path("live/activity/verdict=rejected"))
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        ingest_folder(
            warehouse.spark, str(tmp_path / "in"), warehouse.root, interval="1 second"
        )
