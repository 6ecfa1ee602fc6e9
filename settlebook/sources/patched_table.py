"""Merge-on-read upserts on plain Parquet. Write cost scales with batch size, not table size.

Each batch is written to a new folder containing its new rows, tombstones for the keys whose earlier
rows it deletes, and commit metadata describing its input (`receipt`). A folder becomes visible once
it is marked as committed and is then immutable. An interrupted write therefore leaves the table
unchanged, and a replayed batch can be detected by its batch ID or commit metadata. Concurrent
writers are not supported.

When too many folders accumulate, the newest are compacted. An older folder is rewritten only once
the newer ones add up to half its size, so small batches do not trigger a rewrite of a large base.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from settlebook.operators.skew import skew_join
from settlebook.runtime.files import (
    ManagedFolder,
    list_committed_folders,
    mark_finished,
    read_text,
    get_size_bytes,
    write_text,
)

CommitMetadata = Mapping[str, str]
Transform = Callable[[DataFrame], DataFrame]

_MOST_LIVE_FOLDERS = 12
_COMPACTION_THRESHOLD = 0.5
# Folder kinds: new rows only, new rows plus tombstones, or a full table snapshot.
_APPEND = "append"
_PATCH = "patch"
_SNAPSHOT = "snapshot"

# Folders written by this application, keyed by path. Only these are eligible for deletion.
_written: dict[str, ManagedFolder] = {}


class _CommittedFolder(NamedTuple):
    """A committed folder covering batch IDs `first` to `batch`, inclusive."""

    batch: int
    first: int
    kind: str
    path: str


class PatchedTable:
    """A table stored as a snapshot plus incremental batches. Key comparison is null-safe.

    A write without a batch ID uses the next one. Repeating the latest ID is a no-op, and an older
    ID raises an error. `key` is required only for replacing rows. `arrange` is a transform that
    aggregates or sorts the rows of snapshots and compacted folders before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        arrange: Transform | None = None,
    ) -> None:
        self.spark = spark
        self._path = path
        self._key = list(key)
        self._arrange = arrange or (lambda df: df)
        self._schema: StructType | None = None

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been committed."""
        return max((folder.batch for folder in self._folders()), default=None)

    def receipts(self) -> dict[str, str]:
        """Return the merged commit metadata of all batches. Later entries override earlier ones."""
        return self._receipts_of(self._live_folders())

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        receipt: CommitMetadata | None = None,
    ) -> None:
        """Append rows to the table."""
        self._commit(_APPEND, df, None, batch, receipt)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        self._commit(_PATCH, df, None, batch, None)

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame,
        batch: int | None = None,
        receipt: CommitMetadata | None = None,
    ) -> None:
        """Atomically delete the existing rows matching `keys` and insert `df`."""
        self._commit(_PATCH, df, keys, batch, receipt)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table's current state, or its state as of batch `through`."""
        folders = self._live_folders(through)
        if not folders:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        return self._surviving_rows(folders)

    def added_by(self, batch: int) -> DataFrame:
        """Return the rows inserted by `batch`, which should be the latest batch."""
        paths = [
            folder.path
            for folder in self._folders()
            if folder.first == folder.batch == batch
        ]
        return self._scan_rows(paths).drop("_batch")

    def compact(self) -> None:
        """Compact all batches into a single snapshot so that reads are a plain scan."""
        self._merge(self._live_folders())

    def superseded_folders(self) -> list[str]:
        """Return the paths of folders superseded by compaction.

        An application deletes the ones it wrote at its next compaction, which gives readers time to
        finish. Folders written by earlier applications are left for a retention policy to expire.
        """
        live_folders = self._live_folders()
        return [folder.path for folder in self._folders() if folder not in live_folders]

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        keys: DataFrame | None,
        batch: int | None,
        receipt: CommitMetadata | None,
    ) -> None:
        if kind == _PATCH and not self._key:
            raise ValueError(
                f"rows of {self._path} cannot be replaced without naming a key"
            )
        live_folders = self._live_folders()
        if not live_folders:
            self._write(
                _SNAPSHOT, batch or 0, batch or 0, self._arrange(df), None, receipt
            )
            return
        last_batch = live_folders[-1].batch
        batch = last_batch + 1 if batch is None else batch
        if batch < last_batch:
            raise ValueError(
                f"{self._path} is past batch {batch}; was its checkpoint lost?"
            )
        if batch > last_batch:
            if len(live_folders) > _MOST_LIVE_FOLDERS:
                self._merge(self._worth_merging(live_folders))
            self._write(kind, batch, batch, df, keys, receipt)

    def _worth_merging(
        self, folders: Sequence[_CommittedFolder]
    ) -> Sequence[_CommittedFolder]:
        """Select the folders to compact.

        Start with the two newest, then add each older folder while the selected folders total at
        least `_COMPACTION_THRESHOLD` times its size.
        """
        sizes = [get_size_bytes(self.spark, folder.path) for folder in folders]
        start = len(folders) - 2
        while (
            start > 0 and sum(sizes[start:]) >= _COMPACTION_THRESHOLD * sizes[start - 1]
        ):
            start -= 1
        return folders[start:]

    def _merge(self, folders: Sequence[_CommittedFolder]) -> None:
        """Compact consecutive folders into a single folder that supersedes them."""
        if len(folders) < 2:
            return
        for path in _written.keys() & self.superseded_folders():
            _written.pop(path).remove()
        kinds = {folder.kind for folder in folders}
        kind = next(kind for kind in (_SNAPSHOT, _PATCH, _APPEND) if kind in kinds)
        compacted_df = self._arrange(self._surviving_rows(folders))
        keys = (
            self._scan_withdrawn(folders).drop("_batch").distinct()
            if kind == _PATCH
            else None
        )
        metadata = self._receipts_of(folders)
        self._write(
            kind, folders[0].first, folders[-1].batch, compacted_df, keys, metadata
        )

    def _write(
        self,
        kind: str,
        first: int,
        batch: int,
        df: DataFrame,
        keys: DataFrame | None,
        receipt: CommitMetadata | None,
    ) -> None:
        """Write and commit a folder. A patch without `keys` uses the keys in `df` as tombstones."""
        folder = ManagedFolder(self.spark, self._path, f"{batch}_{kind}_{first}_")
        _written[folder.path] = folder
        batch_col = lit(batch).cast("long").alias("_batch")
        batch_df = df.select("*", batch_col)
        batch_df.write.parquet(f"{folder.path}/rows")
        self._schema = batch_df.schema
        if kind == _PATCH:
            tombstones_df = self._scan_rows([folder.path]) if keys is None else keys
            tombstones_df.select(*self._key, batch_col).write.parquet(
                f"{folder.path}/withdrawn"
            )
        if receipt:
            write_text(self.spark, f"{folder.path}/receipt.json", json.dumps(receipt))
        mark_finished(self.spark, folder.path)

    def _folders(self) -> list[_CommittedFolder]:
        """List committed folders oldest first, with each compacted folder after its inputs."""
        folders = []
        for name in list_committed_folders(self.spark, self._path):
            batch, kind, first, _ = name.split("_")
            folders.append(
                _CommittedFolder(int(batch), int(first), kind, f"{self._path}/{name}")
            )
        return sorted(folders, key=lambda folder: (folder.batch, -folder.first))

    def _live_folders(self, through: int | None = None) -> list[_CommittedFolder]:
        """Return the minimal set of folders covering all batches up to `through`, oldest first."""
        live_folders: list[_CommittedFolder] = []
        for folder in self._folders():
            if through is None or folder.batch <= through:
                live_folders = [
                    *(f for f in live_folders if f.batch < folder.first),
                    folder,
                ]
        return live_folders

    def _receipts_of(self, folders: Sequence[_CommittedFolder]) -> dict[str, str]:
        contents = (
            read_text(self.spark, f"{folder.path}/receipt.json") for folder in folders
        )
        return {
            key: value
            for text in contents
            for key, value in json.loads(text or "{}").items()
        }

    def _surviving_rows(self, folders: Sequence[_CommittedFolder]) -> DataFrame:
        df = self._scan_rows([folder.path for folder in folders])
        if all(folder.kind != _PATCH for folder in folders):
            return df.drop("_batch")
        tombstones_df = self._scan_withdrawn(folders)
        key_col = struct(*tombstones_df.drop("_batch").columns).alias("_key")
        last_delete_df = tombstones_df.groupBy(key_col).agg(
            F.max("_batch").alias("_withdrawn_in")
        )
        return (
            skew_join(df.select("*", key_col), last_delete_df, "_key", "left")
            .filter("_withdrawn_in IS NULL OR _withdrawn_in <= _batch")
            .select(*df.drop("_batch").columns)
        )

    def _scan_withdrawn(self, folders: Sequence[_CommittedFolder]) -> DataFrame:
        reader = self.spark.read
        if self._key:
            reader = reader.schema(
                StructType([self._schema[n] for n in (*self._key, "_batch")])
            )
        return reader.parquet(
            *(f"{f.path}/withdrawn" for f in folders if f.kind == _PATCH)
        )

    def _scan_rows(self, paths: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(f"{path}/rows" for path in paths))
        self._schema = df.schema
        return df
