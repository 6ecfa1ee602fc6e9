"""Streaming ingestion of activity CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, uuid, when

from settlebook.sources.csv_feeds import CsvFiles, parse_lines
from settlebook.sources.line_archive import get_data_lines
from settlebook.sources.raw import stream_table
from settlebook.sources.schemas import ACTIVITY_SCHEMA
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming.runner import (
    LiveTable,
    deduplicate_stream,
    record_digest,
    start,
)

_TABLE = "live/activity"


def ingest_activity_lines(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Append a stream's new records and its bad lines to `live/activity`, and read the former.

    The table has one partition per `verdict`, 'accepted' and 'rejected'. Each line is parsed once,
    and both kinds are committed together, so neither can fall behind the other.
    """
    is_valid = col("reason").isNull()
    parsed_df = parse_lines(lines_df, ACTIVITY_SCHEMA).select(
        *(
            when(is_valid, col("record")[name]).alias(name)
            for name in ACTIVITY_SCHEMA.names
        ),
        *(when(~is_valid, col(name)).alias(name) for name in lines_df.columns),
        "reason",
        "bad_field",
        when(is_valid, "accepted").otherwise("rejected").alias("verdict"),
    )
    # Give each rejected line a unique key so none are deduplicated and line counts reconcile.
    dedup_key = when(is_valid, record_digest(ACTIVITY_SCHEMA)).otherwise(
        uuid().cast("binary")
    )
    writer = (
        deduplicate_stream(parsed_df, dedup_key)
        .writeStream.format("parquet")
        .partitionBy("verdict")
    )
    query = start(
        writer.option("path", warehouse.path(_TABLE)), "activity", warehouse, interval
    )

    def read_accepted_records() -> DataFrame:
        activity_df = warehouse.read(_TABLE, parsed_df.schema)
        return activity_df.filter(col("verdict") == "accepted").select(
            *ACTIVITY_SCHEMA.names
        )

    return LiveTable(read_accepted_records, query)


def ingest_folder(
    spark: SparkSession, activity: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Ingest a folder's new activity CSV files, once or every `interval`, such as '5 minutes'."""
    lines_df = CsvFiles(activity).stream_lines(spark, ACTIVITY_SCHEMA)
    return ingest_activity_lines(
        lines_df, Warehouse.at(spark, out_dir), interval
    ).result()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the archived activity files as a stream and return the valid, deduplicated records.

    Records are duplicates if all their typed values match, regardless of CSV formatting. Records
    that share an ID but differ in other fields are all retained.
    """
    lines_df = get_data_lines(stream_table(spark, data_dir, "export_lines"), "activity")
    return ingest_activity_lines(lines_df, Warehouse.at(spark, out_dir)).result()
