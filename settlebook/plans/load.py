"""Load the CSV feeds into typed raw tables and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, replace, when

from settlebook.operators.unions import union_all
from settlebook.runtime.parallel import run_in_parallel
from settlebook.sources.csv_feeds import (
    CsvFiles,
    get_accepted_records,
    get_expected_header,
    parse_lines,
    get_rejected_lines,
)
from settlebook.sources.line_archive import get_data_lines
from settlebook.sources.raw import RAW_TABLE_NAMES, read_table, table_path
from settlebook.sources.schemas import FEED_SCHEMAS, INPUT_SCHEMAS
from settlebook.sources.warehouse import Warehouse

_RAW_TABLES = dict(zip(FEED_SCHEMAS, RAW_TABLE_NAMES))


def _quarantine_table_name(feed: str) -> str:
    return f"quarantine/{feed}_lines"


def _load_lines(feed: str, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse each line once and write it to either the raw table or the quarantine table."""
    table_name = _RAW_TABLES[feed]
    metadata_columns = [
        name for name in INPUT_SCHEMAS[table_name].names if name in lines.columns
    ]
    # Only rejected lines need their original text after parsing.
    parsed = parse_lines(lines, FEED_SCHEMAS[feed])
    parsed = parsed.withColumn(
        "line", when(col("reason").isNotNull(), col("line"))
    ).persist()
    try:
        raw_df, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace(
                table_path("raw", table_name),
                get_accepted_records(parsed, *metadata_columns),
            ),
            lambda: warehouse.replace(
                _quarantine_table_name(feed), get_rejected_lines(parsed)
            ),
        )
    finally:
        parsed.unpersist()
    return raw_df


def load_feed(feed: str, files: CsvFiles, warehouse: Warehouse) -> DataFrame:
    """Overwrite a feed's raw and quarantine tables with the contents of the CSV files.

    The warehouse's `raw` layer has the same layout as a `data_dir`, so other jobs can read from it.
    Charges and events use their file's timestamp as `loaded_at`, so it is stable across reruns.
    """
    return _load_lines(
        feed, files.read_lines(warehouse.spark, FEED_SCHEMAS[feed]), warehouse
    )


def load_files(
    spark: SparkSession, charges: str, activity: str, journal: str, out_dir: str
) -> DataFrame:
    """Load the three feeds' CSV files or directories into `<out_dir>/raw`; return line counts."""
    warehouse = Warehouse.at(spark, out_dir)

    def load_and_count(feed: str, path: str) -> DataFrame:
        accepted = load_feed(feed, CsvFiles(path), warehouse)
        rejected = spark.read.parquet(warehouse.path(_quarantine_table_name(feed)))
        return accepted.agg(
            lit(feed).alias("feed"), count("*").alias("accepted_count")
        ).select("*", rejected.agg(count("*")).scalar().alias("rejected_count"))

    paths = {"charges": charges, "activity": activity, "journal": journal}
    return union_all(
        run_in_parallel(
            spark, *(partial(load_and_count, *feed) for feed in paths.items())
        )
    )


def load_archived_feed(feed: str, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Like `load_feed`, but read from `export_lines`, which has line numbers but no timestamps."""
    archive = read_table(warehouse.spark, data_dir, "export_lines")
    return _load_lines(feed, get_data_lines(archive, feed), warehouse)


def validate_archive(archive: DataFrame) -> DataFrame:
    """Return the location and rejection reason of each archived line that would fail to load."""
    return union_all(
        get_rejected_lines(parse_lines(get_data_lines(archive, feed), schema)).drop(
            "line"
        )
        for feed, schema in FEED_SCHEMAS.items()
    )


def summarize_files(archive: DataFrame, feed: str) -> DataFrame:
    """Validate the header and count lines by parse outcome for each archived file of a feed."""
    is_header = col("line_no") == 1
    line = col("line")
    is_record = ~is_header & (line != "")
    matches_header = replace(line, lit('"')) == get_expected_header(FEED_SCHEMAS[feed])
    return (
        parse_lines(archive.filter(col("feed") == feed), FEED_SCHEMAS[feed])
        .groupBy("feed", "file_name")
        .agg(
            bool_or(is_header & matches_header).alias("has_declared_header"),
            count("*").alias("line_count"),
            count_if(~is_header & ~is_record).alias("empty_count"),
            count_if(is_record & col("reason").isNull()).alias("accepted_count"),
            count_if(is_record & col("reason").isNotNull()).alias("rejected_count"),
        )
    )


def load_charges_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived charge files into the raw charges table and return it."""
    return load_archived_feed("charges", data_dir, Warehouse.at(spark, out_dir))


def load_activity_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived balance-transaction files into the raw activity table and return it."""
    return load_archived_feed("activity", data_dir, Warehouse.at(spark, out_dir))


def load_journal_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived journal files into the raw journal table and return it."""
    return load_archived_feed("journal", data_dir, Warehouse.at(spark, out_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed archived line and its rejection reason, without loading any data.

    The reason is 'shape' for invalid quoting or an incorrect field count, and 'value' for an
    invalid amount or timestamp, in which case `bad_field` gives the field's 1-based position.
    """
    return validate_archive(read_table(spark, data_dir, "export_lines"))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archived file to detect corrupt files and header changes.

    Fields are loaded by position, so a file without the expected header may load into the wrong
    columns. A file's line count covers its header and its empty, accepted and rejected lines.
    """
    archive = read_table(spark, data_dir, "export_lines")
    return union_all(summarize_files(archive, feed) for feed in FEED_SCHEMAS)
