"""Storage for job outputs: one folder per layer, with one subfolder per Parquet table.

Marts use blue-green publishing. Each mart has two slots, and readers use the one with the higher
version number. A rebuild overwrites the inactive slot, including any output of an older or failed
run, and writes the version marker last. A published mart is therefore never missing or partial,
and publishing needs no rename, which is not atomic on object stores.
"""

import dataclasses
import logging
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.runtime.files import list_folder_names, glob_paths, write_text
from settlebook.runtime.scratch import create_scratch_folder
from settlebook.sources.catalog_entries import point_view_to_slot, view_points_to_folder
from settlebook.sources.patched_table import PatchedTable, Transform
from settlebook.sources.raw import create_empty_df
from settlebook.sources.schemas import MART_SCHEMAS

logger = logging.getLogger(__name__)

# Override cluster defaults so an overwrite drops all old partitions and writes a _SUCCESS marker.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# IDs and timestamps repeat only in adjacent rows, so dictionary encoding just wastes memory.
_HIGH_CARDINALITY_COLUMNS = (
    "balance_transaction_id",
    "charge_id",
    "event_at",
    "charged_at",
)
_MART_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}
# Prefixes of empty marker files that record each slot's version and the databases with mart views.
_EDITION_MARKER = "_EDITION_"
_DATABASE_MARKER = "_SHOWN_IN_"


class MartVersion(NamedTuple):
    """A published version of a mart, identified by its run number and slot."""

    number: int
    slot: str


@dataclass(frozen=True)
class Warehouse:
    """Tables under `root`, addressed as `<layer>/<name>`. Mart versions start at `run_no`."""

    spark: SparkSession
    root: str
    run_no: int = 1

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Warehouse":
        """Return the warehouse at `out_dir`, or a temporary one in the scratch folder if unset."""
        return cls(
            spark,
            str(out_dir) if out_dir else create_scratch_folder(spark, "warehouse"),
        )

    def path(self, table: str) -> str:
        """Return the path of a table or layer."""
        return f"{self.root}/{table}"

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        df.write.options(**_FULL_OVERWRITE_OPTIONS, **options).parquet(
            self.path(table), mode="overwrite", partitionBy=partition_by
        )
        logger.info("stored %s", self.path(table))
        return self.read(table, df.schema)

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `df`, swapping them in once all are written."""
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), mode="overwrite", partitionBy=partition_by
        )

    def empty_partition(
        self, table: str, schema: StructType, column: str, value: str
    ) -> None:
        """Truncate the `column=value` partition if it exists."""
        for name in list_folder_names(self.spark, self.path(table)):
            if unquote(name) == f"{column}={value}":
                self.replace(
                    f"{table}/{name}", create_empty_df(self.spark, schema).drop(column)
                )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with its columns in schema order, even if it is partitioned."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .selectExpr(*schema.names)
        )

    def patched(
        self, table: str, *key: str, arrange: Transform | None = None
    ) -> PatchedTable:
        """Open a table as a `PatchedTable` for incremental updates."""
        return PatchedTable(self.spark, self.path(table), key, arrange)

    def edition(self, mart: str) -> MartVersion | None:
        """Return the mart's current version, or None if it has never been published."""
        markers = glob_paths(
            self.spark, self.path(f"marts/{mart}/*/{_EDITION_MARKER}*")
        )
        parts = (marker.split("/")[-2:] for marker in markers)
        versions = (
            MartVersion(int(name.removeprefix(_EDITION_MARKER)), slot)
            for slot, name in parts
        )
        return max(versions, default=None)

    def for_next_run(self) -> "Warehouse":
        """Return a copy of this warehouse that publishes all marts under the same new version."""
        run_numbers = [
            version.number for version in map(self.edition, MART_SCHEMAS) if version
        ]
        return dataclasses.replace(self, run_no=max(run_numbers, default=0) + 1)

    def mart_table(self, mart: str) -> str:
        """Return the name of the table holding the mart's current version."""
        version = self.edition(mart)
        if version is None:
            raise FileNotFoundError(f"{mart} has not been published in {self.root}")
        return f"marts/{mart}/{version.slot}"

    def read_mart(self, mart: str) -> DataFrame:
        """Read a mart's current version. The DataFrame remains valid through one rebuild."""
        return self.read(self.mart_table(mart), MART_SCHEMAS[mart])

    def publish_mart(
        self, mart: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a mart to its inactive slot, switch readers to that slot, and read it back."""
        current_version, active_slot = self.edition(mart) or MartVersion(0, "")
        table = f"marts/{mart}/{'b' if active_slot == 'a' else 'a'}"
        published_df = self.replace(table, df, partition_by, **_MART_OPTIONS)
        version_marker = f"{_EDITION_MARKER}{max(current_version + 1, self.run_no)}"
        write_text(self.spark, self.path(f"{table}/{version_marker}"))
        for database_marker in glob_paths(
            self.spark, self.path(f"marts/{_DATABASE_MARKER}*")
        ):
            database = database_marker.rpartition(_DATABASE_MARKER)[2]
            if view_points_to_folder(
                self.spark, f"`{database}`.{mart}", self.path(f"marts/{mart}")
            ):
                self._show_mart(mart, database)
        return published_df

    def show_marts(self, database: str) -> None:
        """Register a catalog view for each mart in `database`. Later publishes update the views."""
        write_text(self.spark, self.path(f"marts/{_DATABASE_MARKER}{database}"))
        for mart in MART_SCHEMAS:
            self._show_mart(mart, database)

    def _show_mart(self, mart: str, database: str) -> None:
        folder, _, slot = self.path(self.mart_table(mart)).rpartition("/")
        point_view_to_slot(
            self.spark, f"`{database}`.{mart}", folder, slot, MART_SCHEMAS[mart]
        )
