"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or folder.

A folder may be partitioned by any column, but only columns in the declared schema are read.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from settlebook.operators.unions import union_all
from settlebook.runtime.files import qualify_path
from settlebook.sources.schemas import INPUT_SCHEMAS

RAW_TABLE_NAMES = ("raw_charges", "raw_activity", "raw_journal_entries")
# Maximum files read from a table per micro-batch. A larger backlog spans multiple batches.
FILES_PER_BATCH_CONF = "spark.settlebook.stream.filesPerBatch"


class RawTables(NamedTuple):
    """The three source tables from which every mart is built."""

    charges: DataFrame
    activity: DataFrame
    journal: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by the table names used in reports."""
        return dict(zip(RAW_TABLE_NAMES, self))

    def examine(self, check: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        """Run `check(name, df)` on each table and union the results, prepending `table_name`."""
        return union_all(
            check(name, df).select(lit(name).alias("table_name"), "*")
            for name, df in self.by_name().items()
        )


class InputFile(NamedTuple):
    """A file in an input table. `identity` is a fingerprint that changes when it is rewritten."""

    table: str
    path: str
    identity: str


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return _select_declared_columns(df, name)


def list_files(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> list[InputFile]:
    """List the files currently in the given tables without opening them."""
    root = qualify_path(spark, data_dir).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in table_names])
    metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
    files = []
    for path, size, mtime in metadata_df.collect():
        relpath = path.removeprefix(root)
        files.append(
            InputFile(
                relpath.partition(".parquet")[0], path, f"{relpath} {size} {mtime}"
            )
        )
    return files


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read only the given files of an input table. Return an empty DataFrame if there are none."""
    if not paths:
        return create_empty_df(spark, INPUT_SCHEMAS[name])
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    base_path = table_path(data_dir, name)
    if paths[0] != qualify_path(spark, base_path):
        reader = reader.option("basePath", base_path)
    escaped_paths = (re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path) for path in paths)
    return _select_declared_columns(reader.parquet(*escaped_paths), name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    declared_columns = INPUT_SCHEMAS[name].names
    return df if df.columns == declared_columns else df.select(*declared_columns)


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the raw charges, activity and journal tables."""
    return RawTables(*(read_table(spark, data_dir, name) for name in RAW_TABLE_NAMES))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark skips old files."""
    files_per_batch = spark.conf.get(FILES_PER_BATCH_CONF, "10000")
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    schema = INPUT_SCHEMAS[name]
    path = table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    relpaths = [file.rpartition(f"/{name}.parquet")[2] for file in df.inputFiles()[:1]]
    if any(f"/{column}=" in relpath for relpath in relpaths for column in schema.names):
        return (
            file_stream_reader(spark)
            .schema(df.schema)
            .parquet(path)
            .select(*schema.names)
        )
    # No declared column is a partition column, so accept any folder layout. A file stream requires
    # a folder or a glob; passing the name as a glob also matches a single-file table.
    reader = (
        file_stream_reader(spark).schema(schema).option("recursiveFileLookup", True)
    )
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def stream_raw(
    spark: SparkSession, data_dir: str, fixed: Collection[str] = ()
) -> RawTables:
    """Stream charges, activity and journal. Tables in `fixed` are read as static DataFrames."""
    readers = {
        name: read_table if name in fixed else stream_table for name in RAW_TABLE_NAMES
    }
    return RawTables(*(read(spark, data_dir, name) for name, read in readers.items()))
