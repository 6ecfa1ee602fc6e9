"""Per-charge streaming state, persisted as Parquet alongside the stream's checkpoint."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame

from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.pnl import merge_event_totals
from settlebook.operators.skew import prune_by_keys, deterministic_salt
from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import materialize
from settlebook.sources.patched_table import PatchedTable
from settlebook.sources.warehouse import Warehouse


class Digest:
    """A job's append-only state tables, each with a `charge_id` column, as of one micro-batch.

    Replays are idempotent: a retried batch skips writes that are already committed and reads prior
    state only from lower batch IDs, so it is never double-counted. Compaction sorts old batches by
    charge ID to enable data skipping, and aggregates their `totals` to one row per charge.
    """

    def __init__(self, tables: Mapping[str, PatchedTable], batch: int) -> None:
        self._tables = tables
        self._batch = batch
        self._added = {name: table.added_by(batch) for name, table in tables.items()}

    @classmethod
    def extend(
        cls, warehouse: Warehouse, job: str, batch: int, **rows: DataFrame
    ) -> "Digest":
        """Append the batch's rows to each state table and return the state as of that batch."""
        tables = {
            name: warehouse.patched(
                f"digests/{job}/{name}", arrange=partial(_arrange, name)
            )
            for name in rows
        }
        append_tasks = [
            partial(tables[name].append, df, batch) for name, df in rows.items()
        ]
        run_in_parallel(warehouse.spark, *append_tasks)
        return cls(tables, batch)

    @property
    def has_past(self) -> bool:
        """Whether any batch came before this one."""
        return self._batch > 0

    @cached_property
    def touched(self) -> DataFrame:
        """The distinct charge IDs affected by this batch."""
        return materialize(get_distinct_charge_ids(*self._added.values()))

    def added(self, name: str) -> DataFrame:
        """Return the rows this batch appended to a state table."""
        return self._added[name]

    def earlier(self, name: str) -> DataFrame:
        """Return the affected charges' state from previous batches."""
        return self.narrow(self._tables[name].read(through=self._batch - 1))

    def so_far(self, name: str) -> DataFrame:
        """Return the affected charges' state up to and including this batch."""
        batch_df = self._added[name]
        return self.earlier(name).unionByName(batch_df) if self.has_past else batch_df

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prune unaffected charges before a join.

        Pruning is skipped for the first batch, which holds the backlog and affects most charges.
        """
        return prune_by_keys(rows, self.touched) if self.has_past else rows


def _arrange(name: str, rows: DataFrame) -> DataFrame:
    if name == "totals":
        return merge_event_totals(rows).orderBy("charge_id")
    return rows.orderBy("charge_id", deterministic_salt(rows.sparkSession))
