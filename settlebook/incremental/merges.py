"""Upsert change records and repeated loads into tables with one current row per key.

Each run reads only unprocessed files and keeps the latest of the incoming and existing rows for
each key. Merges are therefore idempotent and independent of arrival order and batch boundaries,
and an interrupted run can be resumed by rerunning it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.types import StructType

from settlebook.functions.dates import date_of
from settlebook.incremental.arrivals import InputFileTracker
from settlebook.incremental.batches import split_into_batches
from settlebook.operators.latest import filter_by_keys, latest_per_key
from settlebook.runtime.scratch import materialize, scratch_scope
from settlebook.sources.patched_table import PatchedTable, CommitMetadata, Transform
from settlebook.sources.schemas import (
    ACTIVITY_SCHEMA,
    CHARGES_SCHEMA,
    INPUT_SCHEMAS,
    JOURNAL_SCHEMA,
    TIMESTAMP,
)
from settlebook.sources.warehouse import Warehouse

# Order changes by timestamp. The ID is only a tiebreaker because it is not chronological.
CHANGE_ORDER = ("changed_at", "change_id")

_TRANSACTION = "balance_transaction_id"
# Common schema for raw rows and change records. Raw rows have a null change time, so any change
# record takes precedence.
_CHARGE_VERSION_SCHEMA = StructType([*INPUT_SCHEMAS["charge_changes"]]).add(
    "loaded_at", TIMESTAMP
)


def get_latest_loaded_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded raw row for each key."""
    return latest_per_key(rows, key, ["loaded_at"])


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change record for each key."""
    return latest_per_key(changes, key, CHANGE_ORDER)


def get_current_charges(charges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each charge's latest change record, falling back to its last-loaded raw row."""
    return _get_latest_charge_versions(
        _to_version_schema(charges).unionByName(_to_version_schema(changes))
    )


def _to_version_schema(rows: DataFrame) -> DataFrame:
    return rows.to(_CHARGE_VERSION_SCHEMA)


def _get_latest_charge_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, "charge_id", [*CHANGE_ORDER, "loaded_at"])


@dataclass(frozen=True)
class UpsertTable:
    """A table maintained by upserts, with one row per `key`.

    `as_versions` maps input rows to the table schema; `winners` deduplicates versions by key.
    """

    table: PatchedTable
    key: str
    as_versions: Transform
    winners: Transform

    def merge(
        self, rows: DataFrame, commit_metadata: CommitMetadata | None = None
    ) -> None:
        """Upsert one batch."""
        table = self.table
        versions = self.as_versions(rows)
        with scratch_scope(table.spark):
            if table.last_batch() is None:
                table.append(self.winners(versions), receipt=commit_metadata)
                return
            # Find the matching keys first to keep unaffected existing rows out of the shuffle.
            existing = table.read()
            incoming_keys = versions.select(self.key).distinct()
            matched_keys = materialize(
                filter_by_keys(existing.select(self.key), incoming_keys)
            )
            latest = self.winners(
                versions.unionByName(
                    materialize(filter_by_keys(existing, matched_keys))
                )
            )
            table.replace(matched_keys, latest, receipt=commit_metadata)

    def merge_new_files(
        self,
        data_dir: str,
        table_name: str,
        batcher: Callable[[DataFrame], Sequence[DataFrame]] = lambda rows: [rows],
    ) -> None:
        """Upsert an input table's new files in batches; only the last commit marks them processed."""
        if pending := InputFileTracker(
            self.table, data_dir, [table_name]
        ).next_delivery():
            *leading_batches, last_batch = batcher(pending.new[table_name])
            for batch in leading_batches:
                self.merge(batch)
            self.merge(last_batch, pending.receipt)


def _make_change_id_batcher(
    batch_count: int,
) -> Callable[[DataFrame], Sequence[DataFrame]]:
    return lambda changes: split_into_batches(changes, col("change_id"), batch_count)


def _with_last_change_id(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*columns, col("change_id").alias("last_change_id"))


def merge_charge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 3
) -> DataFrame:
    """Upsert the processor's change records into the current charges table.

    Each charge reflects its latest change record, or its last-loaded raw row if it has none. An
    older change never overwrites a newer one. Reruns with the same `out_dir` read only new files.
    """
    table = Warehouse.at(spark, out_dir).patched("current/charges", "charge_id")
    charges = UpsertTable(
        table, "charge_id", _to_version_schema, _get_latest_charge_versions
    )
    charges.merge_new_files(data_dir, "raw_charges")
    charges.merge_new_files(
        data_dir, "charge_changes", _make_change_id_batcher(batch_count)
    )
    return _with_last_change_id(table.read(), CHARGES_SCHEMA.names)


def merge_journal_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 3
) -> DataFrame:
    """Apply the document store's inserts, updates and deletes to the journal table.

    The latest change per entry wins. Deletes are kept as tombstones, so a late-arriving older change
    cannot restore a deleted entry. Reruns with the same `out_dir` read only new files.
    """
    key = "journalentry_id"
    schema = INPUT_SCHEMAS["journal_changes"]
    table = Warehouse.at(spark, out_dir).patched("current/journal", key)
    deduplicate = partial(latest_changes, key=key)
    entries = UpsertTable(table, key, lambda rows: rows.to(schema), deduplicate)
    entries.merge_new_files(data_dir, "raw_journal_entries")
    entries.merge_new_files(
        data_dir, "journal_changes", _make_change_id_batcher(batch_count)
    )
    active_entries = table.read().filter(~col("change_type").eqNullSafe("delete"))
    return _with_last_change_id(active_entries, JOURNAL_SCHEMA.names)


def upsert_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 3
) -> DataFrame:
    """Upsert activity, deduplicating repeated and corrected rows by balance transaction.

    The last-loaded row is kept in full, along with the transaction's first and last load times. A
    null load time sorts as the oldest. Reruns with the same `out_dir` read only new files,
    regardless of their load times.
    """

    def to_versions(activity: DataFrame) -> DataFrame:
        load_times = (
            col("loaded_at").alias(f"{prefix}_loaded_at")
            for prefix in ("first", "last")
        )
        return activity.select(*ACTIVITY_SCHEMA.names, *load_times)

    def deduplicate(versions: DataFrame) -> DataFrame:
        return latest_per_key(
            versions, _TRANSACTION, ["last_loaded_at"], first_loaded_at=F.min
        )

    def split_by_load_date(activity: DataFrame) -> list[DataFrame]:
        return split_into_batches(
            activity, unix_date(date_of("loaded_at")), batch_count
        )

    table = Warehouse.at(spark, out_dir).patched("current/activity", _TRANSACTION)
    transactions = UpsertTable(table, _TRANSACTION, to_versions, deduplicate)
    transactions.merge_new_files(data_dir, "raw_activity", split_by_load_date)
    return table.read()
