"""Maintain the event ledger through incremental loads or single-month backfills."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from settlebook.functions.dates import (
    month_from_number,
    month_number_of,
    timestamp_literal,
)
from settlebook.functions.events import load_time
from settlebook.functions.money import sum_money
from settlebook.incremental.arrivals import InputFileTracker, IncrementalBatch
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.ledger import build_ledger, in_month_files, write_ledger
from settlebook.operators.skew import prune_by_keys
from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import materialize, scratch_scope
from settlebook.sources.patched_table import PatchedTable
from settlebook.sources.raw import RAW_TABLE_NAMES, RawTables, read_raw
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse


def filter_loaded_before(raw: RawTables, cutoff: datetime) -> RawTables:
    """Filter charges and events to those loaded before `cutoff`; the journal is not filtered."""
    before_cutoff = load_time() < timestamp_literal(cutoff)
    return raw._replace(
        charges=raw.charges.filter(before_cutoff),
        activity=raw.activity.filter(before_cutoff),
    )


def open_ledger(warehouse: Warehouse) -> PatchedTable:
    """Open the incrementally maintained ledger table."""
    return warehouse.patched("current/ledger_events", "charge_id")


def update_ledger(ledger: PatchedTable, batch: IncrementalBatch) -> None:
    """Apply a batch of the three raw tables, committing its rows and metadata together.

    New events are appended. Existing events are rewritten only if the batch contains a succeeded
    row or a journal entry for their charge, so new events alone never trigger a rewrite.
    """
    new_raw = RawTables(*map(batch.new.get, RAW_TABLE_NAMES))
    if ledger.last_batch() is None:
        ledger.append(build_ledger(new_raw), receipt=batch.receipt)
        return

    existing_events = batch.earlier["raw_activity"]
    updated_ids = get_distinct_charge_ids(
        filter_succeeded_charges(new_raw.charges), new_raw.journal
    )
    with scratch_scope(ledger.spark):
        # Few charges arrive after their events. Matching on IDs avoids shuffling full event rows.
        affected_ids, late_ids = run_in_parallel(
            ledger.spark,
            lambda: materialize(get_distinct_charge_ids(new_raw.activity, updated_ids)),
            lambda: materialize(
                get_distinct_charge_ids(existing_events).join(
                    updated_ids, "charge_id", "semi"
                )
            ),
        )
        events = new_raw.activity.unionByName(prune_by_keys(existing_events, late_ids))
        all_raw = RawTables(*map(batch.so_far, RAW_TABLE_NAMES))
        ledger.replace(
            late_ids,
            _build_ledger_rows(events, affected_ids, all_raw),
            receipt=batch.receipt,
        )


def _build_ledger_rows(
    events: DataFrame, charge_ids: DataFrame, raw: RawTables
) -> DataFrame:
    """Build ledger rows for `events`, pruning charges and journal entries by `charge_ids`."""
    charges, journal = (
        prune_by_keys(df, charge_ids) for df in (raw.charges, raw.journal)
    )
    return build_ledger(RawTables(charges, events, journal))


def backfill_month(raw: RawTables, warehouse: Warehouse, month: date) -> None:
    """Rebuild one event-month partition of the ledger mart, leaving all other files untouched."""
    month_index = month_number_of(month)
    table = warehouse.mart_table("ledger_events")
    start = month_from_number(lit(month_index))
    end = month_from_number(lit(month_index + 1))
    events = raw.activity.filter((col("event_at") >= start) & (col("event_at") < end))
    if events.isEmpty():
        partition_value = str(datetime(month.year, month.month, 1))
        warehouse.empty_partition(
            table, MART_SCHEMAS["ledger_events"], "event_month", partition_value
        )
        return
    with scratch_scope(warehouse.spark):
        ledger = _build_ledger_rows(
            events, materialize(get_distinct_charge_ids(events)), raw
        )
        with in_month_files(ledger) as df:
            warehouse.replace_partitions(table, df, "event_month")


def incremental_ledger_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Apply new input files to the ledger, resolving orphan events whose charge has arrived.

    The result matches a full rebuild regardless of the new rows' load times, and a run without new
    files writes nothing. Use `cutoffs` to split a backlog into batches by load time. Inputs must be
    append-only: the job fails if a processed file was modified or deleted.
    """
    ledger = open_ledger(Warehouse.at(spark, out_dir))
    tracker = InputFileTracker(ledger, data_dir, RAW_TABLE_NAMES)
    tracker.require_only_additions()
    for cutoff in [*sorted(cutoffs), datetime.max]:
        if batch := tracker.next_delivery(cutoff):
            update_ledger(ledger, batch)
    return ledger.read()


def backfill_ledger_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date,
    first_built_at: datetime | None = None,
) -> DataFrame:
    """Backfill one month of the ledger mart with late-arriving rows and return totals per month.

    If the month no longer has events, its partition is emptied. If the ledger does not exist yet
    and `first_built_at` is given, it is first built as of that time.
    """
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    if first_built_at and not warehouse.edition("ledger_events"):
        write_ledger(build_ledger(filter_loaded_before(raw, first_built_at)), warehouse)
    backfill_month(raw, warehouse, month)
    return (
        warehouse.read_mart("ledger_events")
        .groupBy("event_month")
        .agg(
            count("*").alias("event_count"),
            count_if("is_orphan_activity").alias("orphan_count"),
            sum_money("net_amount").alias("net_amount"),
            col("event_month")
            .eqNullSafe(timestamp_literal(month.replace(day=1)))
            .alias("is_backfilled"),
        )
    )
