"""The event ledger: every balance transaction with its signed amount, category and date columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.functions.dates import calendar_days_between, month_start
from settlebook.functions.events import revenue_category
from settlebook.models.enrichment import classify_activity
from settlebook.runtime.session import changed_setting
from settlebook.sources.raw import RawTables, read_raw
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file uses memory. A task with more month partitions than this sorts its remaining rows.
_MAX_OPEN_PARTITIONS = 40


def build_ledger(raw: RawTables) -> DataFrame:
    """Build the ledger. Event and charge timestamps are compared as stored, without conversion."""
    derived = {
        "event_month": month_start("event_at"),
        "charge_month": month_start("charged_at"),
        "days_since_charge": calendar_days_between("charged_at", "event_at"),
        "revenue_category": revenue_category(),
        "has_original_currency_amount": col("amount_original_currency").isNotNull(),
    }
    return (
        classify_activity(raw)
        .withColumns(derived)
        .selectExpr(*MART_SCHEMAS["ledger_events"].names)
    )


@contextmanager
def in_month_files(ledger: DataFrame) -> Iterator[DataFrame]:
    """Yield the ledger with concurrent writers enabled, so each task opens one file per month.

    Ledger rows are the widest in the build. Repartitioning by month would shuffle more bytes than
    all their inputs combined, and sorting by month would spill to disk.
    """
    spark = ledger.sparkSession
    with changed_setting(
        spark,
        _MAX_FILE_WRITERS_CONF,
        int(spark.conf.get(_MAX_FILE_WRITERS_CONF)) or _MAX_OPEN_PARTITIONS,
    ):
        yield ledger


def write_ledger(ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored ledger, partitioned so each month can be read or rebuilt separately."""
    with in_month_files(ledger) as df:
        return warehouse.publish_mart("ledger_events", df, "event_month")


def ledger_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the event ledger mart and return it.

    No event is dropped: each appears once per matching succeeded charge row, or once as an orphan
    with null charge details.
    """
    return write_ledger(
        build_ledger(read_raw(spark, data_dir)), Warehouse.at(spark, out_dir)
    )
