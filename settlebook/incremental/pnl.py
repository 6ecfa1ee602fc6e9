"""Incrementally refresh the charge P&L mart from the change feeds, or preview the changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from settlebook.functions.text import first_label, label_list
from settlebook.incremental.arrivals import InputFileTracker, IncrementalBatch
from settlebook.incremental.merges import latest_changes
from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.pnl import build_pnl, compute_event_totals, build_pnl_from_totals
from settlebook.operators.skew import skew_join, prune_by_keys
from settlebook.operators.unions import union_all
from settlebook.runtime.scratch import materialize, scratch_scope
from settlebook.sources.patched_table import PatchedTable
from settlebook.sources.raw import RAW_TABLE_NAMES, RawTables, read_raw, read_table
from settlebook.sources.schemas import CHARGES_SCHEMA, JOURNAL_SCHEMA
from settlebook.sources.warehouse import Warehouse

_KEY = ("charge_id", "charged_at")
_FEED_NAMES = ("charge_changes", "journal_changes")


class ChangeFeeds(NamedTuple):
    """All charge and journal entry changes not yet reflected in the raw tables."""

    charges: DataFrame
    journal: DataFrame


def read_change_feeds(spark: SparkSession, data_dir: str) -> ChangeFeeds:
    """Read the processor's charge changes and the document store's journal changes."""
    return ChangeFeeds(*(read_table(spark, data_dir, name) for name in _FEED_NAMES))


def get_affected_charge_ids(journal: DataFrame, feeds: ChangeFeeds) -> DataFrame:
    """Return charge IDs referenced by a change or previously linked to a changed journal entry."""
    changed_entry_ids = feeds.journal.select("journalentry_id").distinct()
    previous_entries = journal.join(changed_entry_ids, "journalentry_id", "left_semi")
    return get_distinct_charge_ids(*feeds, previous_entries)


class _PnlInputs(NamedTuple):
    """Inputs for computing the P&L rows of a subset of charges."""

    charges: DataFrame
    totals: DataFrame
    journal: DataFrame


def _get_pnl_inputs(raw: RawTables, charge_ids: DataFrame) -> _PnlInputs:
    # Spark pushes the semi-join below the aggregation if the ID set is small enough to broadcast.
    totals = compute_event_totals(raw.activity).join(
        charge_ids, "charge_id", "left_semi"
    )
    return _PnlInputs(
        prune_by_keys(raw.charges, charge_ids),
        totals,
        prune_by_keys(raw.journal, charge_ids),
    )


def _apply_changes(inputs: _PnlInputs, feeds: ChangeFeeds) -> _PnlInputs:
    """Apply the latest change to each charge and journal entry, dropping deleted entries."""

    def filter_unchanged(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
        return skew_join(df, changes.select(key).distinct(), key, "left_anti")

    charges = [
        filter_unchanged(inputs.charges, feeds.charges, "charge_id"),
        latest_changes(feeds.charges, "charge_id"),
    ]
    entries = [
        filter_unchanged(inputs.journal, feeds.journal, "journalentry_id"),
        latest_changes(feeds.journal, "journalentry_id").filter(
            col("change_type") != "delete"
        ),
    ]
    return inputs._replace(
        charges=union_all(df.select(*CHARGES_SCHEMA.names) for df in charges),
        journal=union_all(df.select(*JOURNAL_SCHEMA.names) for df in entries),
    )


def refresh_pnl(table: PatchedTable, batch: IncrementalBatch) -> None:
    """Recompute and replace the P&L rows of charges affected by new raw rows or changes."""
    raw = RawTables(*map(batch.so_far, RAW_TABLE_NAMES))
    feeds = ChangeFeeds(*map(batch.so_far, _FEED_NAMES))
    # An entry's previous charge ID can come from an earlier change or from the raw journal.
    link_cols = ("journalentry_id", "charge_id")
    links = raw.journal.select(*link_cols).unionByName(feeds.journal.select(*link_cols))
    changed_ids = get_affected_charge_ids(
        links, ChangeFeeds(*map(batch.new.get, _FEED_NAMES))
    )
    with scratch_scope(table.spark):
        affected_ids = materialize(
            get_distinct_charge_ids(changed_ids, *map(batch.new.get, RAW_TABLE_NAMES))
        )
        entry_ids = materialize(
            prune_by_keys(links, affected_ids).select("journalentry_id").distinct()
        )
        pruned_feeds = ChangeFeeds(
            prune_by_keys(feeds.charges, affected_ids),
            prune_by_keys(feeds.journal, entry_ids),
        )
        pnl = build_pnl_from_totals(
            *_apply_changes(_get_pnl_inputs(raw, affected_ids), pruned_feeds)
        )
        table.replace(affected_ids, pnl, receipt=batch.receipt)


def preview_refresh(raw: RawTables, feeds: ChangeFeeds) -> DataFrame:
    """Diff the affected charges' P&L before and after a refresh; no other rows can change."""
    inputs = _get_pnl_inputs(
        raw, materialize(get_affected_charge_ids(raw.journal, feeds))
    )
    inputs = inputs._replace(totals=materialize(inputs.totals))
    return compare_pnl(
        build_pnl_from_totals(*inputs),
        build_pnl_from_totals(*_apply_changes(inputs, feeds)),
    )


def compare_pnl(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two builds of the mart.

    `net_take_rate` is not compared because it is derived from the other columns.
    """

    def to_keyed_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(struct(*_KEY).alias("key"), struct(*df.columns).alias(side))

    old, new = col("before"), col("after")
    compare_cols = [
        name for name in before.columns if name not in (*_KEY, "net_take_rate")
    ]
    differences = label_list(
        {name: ~old[name].eqNullSafe(new[name]) for name in compare_cols}
    )
    change_kind = first_label(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "changed": col("differences") != "",
        }
    )
    return (
        to_keyed_struct(before, "before")
        .join(to_keyed_struct(after, "after"), "key", "full")
        .withColumn("differences", differences)
        .select(
            "key.*",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", col("differences")).alias("changed_columns"),
            old["net_revenue"].alias("net_revenue_before"),
            new["net_revenue"].alias("net_revenue_after"),
        )
        .dropna(subset="change_kind")
    )


def incremental_charge_pnl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply both change feeds to the charge P&L mart, recomputing only affected charges.

    The mart is built first if it does not exist. Status changes can add or remove charges, and a
    reassigned journal entry updates both its old and new charge. Reruns process new files from both
    the feeds and the raw tables, and write nothing if there are none. The job fails if a processed
    file was modified or deleted.
    """
    table = Warehouse.at(spark, out_dir).patched("current/charge_pnl", "charge_id")
    if table.last_batch() is None:
        initial_batch = InputFileTracker(
            table, data_dir, RAW_TABLE_NAMES
        ).next_delivery()
        table.append(
            build_pnl(RawTables(*initial_batch.new.values())),
            receipt=initial_batch.receipt,
        )
    tracker = InputFileTracker(table, data_dir, [*RAW_TABLE_NAMES, *_FEED_NAMES])
    tracker.require_only_additions()
    if batch := tracker.next_delivery():
        refresh_pnl(table, batch)
    return table.read()


def charge_pnl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which charges the change feeds would add, remove or change before publishing.

    Each row lists the changed columns and the net revenue before and after. This is a dry run, so
    no output is stored.
    """
    return preview_refresh(
        read_raw(spark, data_dir), read_change_feeds(spark, data_dir)
    )
