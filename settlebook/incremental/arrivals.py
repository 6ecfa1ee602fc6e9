"""Track which input files a target table has processed and which are new.

A high-water mark on load time is not enough, because a lagging feed can deliver rows behind it.
Instead, each batch is committed with metadata (`receipt`) that lists its files and how far each
has been processed.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlebook.functions.dates import timestamp_literal
from settlebook.operators.unions import union_all
from settlebook.sources.patched_table import PatchedTable
from settlebook.sources.raw import InputFile, list_files, read_files
from settlebook.sources.schemas import INPUT_SCHEMAS

# Per-file progress is a load-time watermark; these sentinels mean unprocessed and fully processed.
_NOTHING, _EVERYTHING = datetime.min, datetime.max


class IncrementalBatch(NamedTuple):
    """Processed (`earlier`) and `new` rows by table name, with commit metadata for the new rows."""

    earlier: dict[str, DataFrame]
    new: dict[str, DataFrame]
    receipt: dict[str, str]

    def so_far(self, table_name: str) -> DataFrame:
        """Return the union of a table's previously processed and new rows."""
        return self.earlier[table_name].unionByName(self.new[table_name])


class InputFileTracker:
    """Compares the current input files with those recorded in a target table's commit metadata."""

    def __init__(
        self, table: PatchedTable, data_dir: str, table_names: Sequence[str]
    ) -> None:
        self._table = table
        self._data_dir = data_dir
        self._names = table_names
        self._files = list_files(table.spark, data_dir, table_names)

    def require_only_additions(self) -> None:
        """Refuse to go on if an applied file has changed or gone, as its rows cannot be undone."""
        missing_files = self._table.receipts().keys() - {
            file.identity for file in self._files
        }
        if missing_files:
            raise ValueError(
                f"{len(missing_files)} applied input files have changed or gone, such as {min(missing_files)};"
                " build the table anew in another out_dir"
            )

    def next_delivery(self, cutoff: datetime = _EVERYTHING) -> IncrementalBatch | None:
        """Return a batch of unprocessed rows, optionally limited to those loaded before `cutoff`.

        Rows with a null `loaded_at` are included only when there is no `cutoff`. Tables without
        that column are read in full. Returns None if the target table exists and no file is pending.
        """
        commit_metadata = self._table.receipts()
        watermarks = {
            file: datetime.fromisoformat(
                commit_metadata.get(file.identity, _NOTHING.isoformat())
            )
            for file in self._files
        }
        cutoffs = {
            name: cutoff if _has_load_times(name) else _EVERYTHING
            for name in self._names
        }
        pending = {
            f: (ts, cutoffs[f.table])
            for f, ts in watermarks.items()
            if ts < cutoffs[f.table]
        }
        if not pending and self._table.last_batch() is not None:
            return None
        processed = {f: (_NOTHING, ts) for f, ts in watermarks.items() if ts > _NOTHING}
        return IncrementalBatch(
            {name: self._read(name, processed) for name in self._names},
            {name: self._read(name, pending) for name in self._names},
            {file.identity: end.isoformat() for file, (_, end) in pending.items()},
        )

    def _read(
        self,
        table_name: str,
        time_ranges: Mapping[InputFile, tuple[datetime, datetime]],
    ) -> DataFrame:
        """Read a table's files, filtering each to its given load-time range."""
        paths_by_range = defaultdict(list)
        for file, time_range in time_ranges.items():
            if file.table == table_name:
                paths_by_range[time_range].append(file.path)

        def read_range(start: datetime, end: datetime) -> DataFrame:
            df = read_files(
                self._table.spark,
                self._data_dir,
                table_name,
                paths_by_range[start, end],
            )
            loaded_at = col("loaded_at")
            if start > _NOTHING:
                df = df.filter(
                    loaded_at.isNull() | (loaded_at >= timestamp_literal(start))
                )
            return (
                df.filter(loaded_at < timestamp_literal(end))
                if end < _EVERYTHING
                else df
            )

        return union_all(
            read_range(*bounds)
            for bounds in list(paths_by_range) or [(_NOTHING, _EVERYTHING)]
        )


def _has_load_times(table_name: str) -> bool:
    return "loaded_at" in INPUT_SCHEMAS[table_name].names
