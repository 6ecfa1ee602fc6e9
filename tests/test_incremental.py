"""Tests for incremental tables: late, replayed and out-of-order batches, and interrupted runs."""

from datetime import date
from pathlib import Path

import pytest

from settlebook import close_2025
from settlebook.incremental.arrivals import InputFileTracker
from settlebook.incremental.batches import split_into_batches
from settlebook.incremental.history import charge_status_history
from settlebook.incremental.ledger import (
    update_ledger,
    backfill_ledger_month,
    incremental_ledger_events,
    filter_loaded_before,
    open_ledger,
)
from settlebook.incremental.merges import (
    merge_charge_changes,
    merge_journal_changes,
    upsert_activity,
)
from settlebook.incremental.pnl import incremental_charge_pnl
from settlebook.incremental.restatement import revenue_restatement
from settlebook.models.ledger import build_ledger, ledger_events
from settlebook.sources.raw import RAW_TABLE_NAMES, read_raw
from tests.support.compare import (
    assert_matches_spec,
    assert_same_frames,
    assert_same_rows,
    collect_rows,
)
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    at,
    make_change_event,
    charge,
    entry,
    event,
    write_input_tables,
    transfer,
)
from tests.support.sessions import stopped_at_commit

INCREMENTAL_JOBS = {
    "merge_charge_changes": merge_charge_changes,
    "merge_journal_changes": merge_journal_changes,
    "upsert_activity": upsert_activity,
    "incremental_charge_pnl": incremental_charge_pnl,
    "ledger_events": close_2025.incremental_ledger_events,
}


@pytest.mark.parametrize("spec", INCREMENTAL_JOBS)
def test_rerun_after_failure_is_idempotent(spark, messy_dir, warehouse, spec):
    job = INCREMENTAL_JOBS[spec]
    with stopped_at_commit(2):
        job(spark, messy_dir, warehouse.root)
    for _ in range(2):
        assert_matches_spec(job(spark, messy_dir, warehouse.root), spec, messy_dir)


@pytest.mark.parametrize("spec", INCREMENTAL_JOBS)
def test_new_files_are_processed_regardless_of_load_time(
    spark, data_dir, warehouse, spec
):
    job = INCREMENTAL_JOBS[spec]
    tables = generate_messy_tables(seed=3)
    for part in range(2):
        write_input_tables(
            data_dir, **{name: rows[part::2] for name, rows in tables.items()}
        )
        assert_matches_spec(job(spark, data_dir, warehouse.root), spec, data_dir)
    paths_before = set(Path(warehouse.root).rglob("*"))
    assert_matches_spec(job(spark, data_dir, warehouse.root), spec, data_dir)
    assert set(Path(warehouse.root).rglob("*")) == paths_before


@pytest.mark.parametrize("job", [incremental_ledger_events, upsert_activity])
def test_keeps_rows_with_late_tied_or_null_load_times(spark, data_dir, warehouse, job):
    high_watermark = {"loaded_at": "2025-03-11 10:00"}
    write_input_tables(
        data_dir,
        charges=[charge("a", **high_watermark)],
        activity=[event("a", **high_watermark)],
    )
    job(spark, data_dir, warehouse.root)
    load_times = ["2025-03-11 09:30", "2025-03-11 10:00", "2025-03-11 10:30", None]
    write_input_tables(
        data_dir, activity=[event("a", loaded_at=time) for time in load_times]
    )
    assert job(spark, data_dir, warehouse.root).count() == 5


def test_refresh_settles_charges_with_and_without_change_events(
    spark, data_dir, warehouse
):
    change_event = make_change_event(1, "2025-05-01", charge("a"))
    write_input_tables(
        data_dir,
        charges=map(charge, "ab"),
        activity=map(event, "ab"),
        charge_changes=[change_event],
    )
    incremental_charge_pnl(spark, data_dir, warehouse.root)
    write_input_tables(data_dir, activity=map(transfer, "ab"))
    pnl = incremental_charge_pnl(spark, data_dir, warehouse.root)
    assert_same_rows(
        collect_rows(pnl, "charge_id", "net_revenue"), [("a", 30.0), ("b", 30.0)]
    )


@pytest.mark.parametrize("job", [incremental_ledger_events, incremental_charge_pnl])
def test_job_fails_when_processed_file_is_modified(spark, data_dir, warehouse, job):
    job(spark, write_input_tables(data_dir, activity=[event("a")]), warehouse.root)
    write_input_tables(data_dir, activity=[event("a"), event("b")])
    first_file, second_file = sorted(Path(data_dir).glob("raw_activity.parquet/*"))
    first_file.write_bytes(second_file.read_bytes())
    with pytest.raises(ValueError, match="changed or gone"):
        job(spark, data_dir, warehouse.root)


@pytest.mark.parametrize("spec", list(INCREMENTAL_JOBS)[:3])
def test_merge_result_is_independent_of_batch_boundaries(spark, messy_dir, spec):
    for batch_count in (1, 5):
        merged_df = INCREMENTAL_JOBS[spec](spark, messy_dir, batch_count=batch_count)
        assert_matches_spec(merged_df, spec, messy_dir)


def test_batches_cover_full_int64_range(spark):
    boundary_rows = [(None,), (-(2**63),), (-1,), (0,), (2**63 - 1,)]
    df = spark.createDataFrame(boundary_rows, "id long")
    batches = split_into_batches(df, df["id"], 3)
    assert [row for batch in batches for row in collect_rows(batch)] == boundary_rows


def test_out_of_order_change_does_not_undo_delete(spark, data_dir, warehouse):
    journal_entry = entry("a", journalentry_id="e")
    write_input_tables(
        data_dir,
        journal=[journal_entry],
        journal_changes=[make_change_event(1, "2025-05-02", journal_entry, "delete")],
    )
    merge_journal_changes(spark, data_dir, warehouse.root)
    write_input_tables(
        data_dir, journal_changes=[make_change_event(2, "2025-05-01", journal_entry)]
    )
    assert collect_rows(merge_journal_changes(spark, data_dir, warehouse.root)) == []
    write_input_tables(
        data_dir,
        journal_changes=[make_change_event(0, "2025-05-03", journal_entry, "insert")],
    )
    assert collect_rows(
        merge_journal_changes(spark, data_dir, warehouse.root), "charge_id"
    ) == [("a",)]


def test_status_history_merges_consecutive_duplicates_and_keeps_zero_length_periods(
    spark, data_dir
):
    may, june = at("2025-05-01"), at("2025-06-01")
    statuses = [
        (may, "pending"),
        (may, "failed"),
        (may, None),
        (june, None),
        (june, "pending"),
    ]
    change_events = [
        make_change_event(sequence, time, charge("a", charge_status=status))
        for sequence, (time, status) in enumerate(statuses)
    ]
    write_input_tables(
        data_dir,
        charges=[charge("a", charge_status="pending")],
        charge_changes=change_events * 2,
    )
    assert_same_rows(
        collect_rows(charge_status_history(spark, data_dir)),
        [
            ("a", 1, "pending", None, may, False),
            ("a", 2, "failed", may, may, False),
            ("a", 3, None, may, june, False),
            ("a", 4, "pending", june, None, True),
        ],
    )


def test_ledger_matches_full_rebuild_after_every_batch(spark, messy_dir, warehouse):
    raw = read_raw(spark, messy_dir)
    ledger = open_ledger(warehouse)
    tracker = InputFileTracker(ledger, messy_dir, RAW_TABLE_NAMES)
    for cutoff in map(at, ("2025-01-01", "2025-06-01", "2025-07-02")):
        update_ledger(ledger, tracker.next_delivery(cutoff))
        assert tracker.next_delivery(cutoff) is None
        assert_same_frames(
            ledger.read(), build_ledger(filter_loaded_before(raw, cutoff))
        )


def test_load_does_not_rewrite_existing_events_of_hot_charge(
    spark, data_dir, warehouse
):
    late_load = {"loaded_at": "2025-10-05"}
    activity = [
        *(event("busy") for _ in range(50)),
        event("late"),
        event("busy", **late_load),
    ]
    write_input_tables(
        data_dir,
        charges=[charge("busy"), charge("late", **late_load)],
        activity=activity,
    )
    ledger = incremental_ledger_events(
        spark, data_dir, warehouse.root, [at("2025-10-01")]
    )
    assert collect_rows(ledger.groupBy("is_orphan_activity").count()) == [(False, 52)]
    patches = spark.read.parquet(warehouse.path("current/ledger_events/*_patch_*/rows"))
    assert_same_rows(collect_rows(patches, "charge_id"), [("busy",), ("late",)])


def test_refresh_recomputes_only_old_and_new_charges_of_reassigned_entry(
    spark, data_dir, warehouse
):
    charge_ids = ("from", "to", "untouched")
    write_input_tables(
        data_dir,
        charges=[charge(charge_id) for charge_id in charge_ids],
        activity=[event(charge_id) for charge_id in charge_ids],
        journal=[entry("from", journalentry_id="e"), entry("untouched")],
        journal_changes=[
            make_change_event(1, "2025-05-01", entry("to", journalentry_id="e"))
        ],
    )
    incremental_charge_pnl(spark, data_dir, warehouse.root)
    patches = spark.read.parquet(warehouse.path("current/charge_pnl/*_patch_*/rows"))
    rewritten_rows = collect_rows(patches, "charge_id", "dbtenant_ids")
    assert_same_rows(rewritten_rows, [("from", None), ("to", "north")])


def test_backfill_leaves_other_month_partitions_untouched(spark, data_dir, warehouse):
    def make_events() -> list[dict]:
        return [
            event("a", event_at=time)
            for time in ("2025-05-31 23:59", "2025-06-01", None)
        ]

    def list_other_partition_files() -> set[Path]:
        return {
            p
            for p in Path(warehouse.root).rglob("*.parquet")
            if "=2025-06" not in str(p)
        }

    ledger_events(
        spark, write_input_tables(data_dir, activity=make_events()), warehouse.root
    )
    files_before = list_other_partition_files()
    write_input_tables(data_dir, activity=make_events())
    for _ in range(2):
        months = backfill_ledger_month(
            spark, data_dir, warehouse.root, month=date(2025, 6, 1)
        )
        counts = collect_rows(months, "event_count", "is_backfilled")
        assert_same_rows(counts, [(1, False), (2, True), (1, False)])
    assert list_other_partition_files() == files_before


def test_backfill_clears_partition_with_no_remaining_events(spark, tmp_path, warehouse):
    may_event, june_event = (
        event("a", event_at=time) for time in ("2025-05-20", "2025-06-20")
    )
    ledger_events(
        spark,
        write_input_tables(str(tmp_path / "before"), activity=[may_event, june_event]),
        warehouse.root,
    )
    corrected_dir = write_input_tables(str(tmp_path / "after"), activity=[may_event])
    months = backfill_ledger_month(
        spark, corrected_dir, warehouse.root, month=date(2025, 6, 1)
    )
    assert collect_rows(months, "event_month", "event_count") == [(at("2025-05-01"), 1)]


def test_event_is_orphaned_at_month_close_when_charge_arrives_late(spark, data_dir):
    write_input_tables(
        data_dir,
        charges=[charge("a", loaded_at="2025-04-06 00:00")],
        activity=[transfer("a", loaded_at="2025-04-05 23:59")],
        journal=[entry("a")],
    )
    columns = (
        "addon_type",
        "closed_net_settled",
        "current_net_settled",
        "restated_amount",
    )
    assert_same_rows(
        collect_rows(revenue_restatement(spark, data_dir), *columns),
        [("unattributed", -70.0, 0.0, 70.0), ("payments", 0.0, 30.0, 30.0)],
    )
