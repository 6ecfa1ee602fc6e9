"""Monitoring tables maintained by upserting the updated rows of streaming aggregations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from settlebook.domain import TRANSFER
from settlebook.functions.dates import date_of, hours, timestamp_literal
from settlebook.functions.events import (
    event_time_to_utc,
    is_subtype,
    load_time,
    revenue_category,
    signed_amount,
)
from settlebook.functions.money import sum_money
from settlebook.functions.text import first_label
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.models.staging import CONVERSION_FAILED, DERIVED_FLOW
from settlebook.runtime import clock
from settlebook.sources.raw import stream_table
from settlebook.sources.schemas import ACTIVITY_SCHEMA
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming.runner import (
    LiveTable,
    batch_writer,
    deduplicate_stream,
    with_materialized_batch,
    record_digest,
    start,
)

_SETTLEMENT_TERM_HOURS = 168
_LATE_AFTER_HOURS = 24


def monitor_cash_flow(
    activity: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain net cash flow by day and revenue category, deduplicating redelivered events."""
    totals = (
        deduplicate_stream(
            activity.dropna(subset="event_at"), record_digest(ACTIVITY_SCHEMA)
        )
        .groupBy(
            date_of("event_at").alias("event_date"),
            revenue_category().alias("revenue_category"),
        )
        .agg(
            count("*").alias("event_count"),
            sum_money(signed_amount("amount")).alias("net_amount"),
        )
    )
    table = warehouse.patched("live/daily_cash_flow", "event_date", "revenue_category")
    writer = batch_writer(totals, with_materialized_batch(table.upsert))
    return LiveTable(table.read, start(writer, "daily_cash_flow", warehouse, interval))


def monitor_loads(
    activity: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain row and quality issue counts in 24-hour load-time windows sliding by six hours."""
    issue_flags = {
        "late_count": col("loaded_at")
        > event_time_to_utc("event_at") + hours(_LATE_AFTER_HOURS),
        "no_charge_count": col("charge_id").isNull(),
        "wrong_flow_count": ~col("flow_direction").eqNullSafe(expr(DERIVED_FLOW)),
        "conversion_failed_count": expr(CONVERSION_FAILED),
    }
    counts = (
        activity.withColumns(issue_flags)
        .groupBy(window(load_time(), "24 hours", "6 hours"))
        .agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in issue_flags]
        )
        .select(col("window.start").alias("window_start"), "row_count", *issue_flags)
    )
    table = warehouse.patched("live/load_monitor", "window_start")
    writer = batch_writer(counts, with_materialized_batch(table.upsert))
    return LiveTable(table.read, start(writer, "load_monitor", warehouse, interval))


def monitor_settlements(
    charges: DataFrame,
    activity: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Track charges without an on-time transfer, removing each if such a transfer is loaded later.

    Charges that are not yet due are included so that they can become overdue without new input.
    Readers should filter on `due_at`.
    """
    transfers = activity.filter(is_subtype(TRANSFER)).select("charge_id", "event_at")
    succeeded_charges = filter_succeeded_charges(charges).select(
        "charge_id", "charged_at"
    )
    transfer_at = col("first_transfer_at")
    due_at = col("due_at")
    state = first_label(
        {
            "missing": due_at.isNotNull() & transfer_at.isNull(),
            "late": transfer_at > due_at,
        }
    )
    settlements = (
        succeeded_charges.unionByName(transfers, allowMissingColumns=True)
        .dropna(subset="charge_id")
        .groupBy("charge_id")
        .agg(
            F.min("charged_at").alias("charged_at"),
            (F.min("charged_at") + hours(_SETTLEMENT_TERM_HOURS)).alias("due_at"),
            event_time_to_utc(F.min("event_at")).alias("first_transfer_at"),
        )
        .withColumn("settlement_state", state)
    )
    table = warehouse.patched("live/open_settlements", "charge_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_df.dropna(subset="settlement_state"), batch_id)

    writer = batch_writer(settlements, with_materialized_batch(process_batch))
    return LiveTable(table.read, start(writer, "open_settlements", warehouse, interval))


def stream_daily_cash_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate daily net amounts by revenue category, on a cash basis.

    Unlike the marts, this groups by event date and deduplicates redelivered events. Orphan events
    are included; events without a timestamp are dropped.
    """
    activity = stream_table(spark, data_dir, "raw_activity")
    return monitor_cash_flow(activity, Warehouse.at(spark, out_dir), interval).result()


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the activity feed's volume, late rows and data quality issues over sliding windows.

    Windows span 24 hours of load time and slide by six hours. A row is late if it is loaded more
    than a day after its event time.
    """
    activity = stream_table(spark, data_dir, "raw_activity")
    return monitor_loads(activity, Warehouse.at(spark, out_dir), interval).result()


def stream_overdue_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the succeeded charges with no transfer to the tenant within seven days.

    Only charges due before `as_of` (default: now) are returned. Those without any transfer are
    labeled 'missing' and the rest 'late'.
    """
    charges = stream_table(spark, data_dir, "raw_charges")
    activity = stream_table(spark, data_dir, "raw_activity")
    open_settlements = monitor_settlements(
        charges, activity, Warehouse.at(spark, out_dir), interval
    ).result()
    return open_settlements.filter(
        col("due_at") < timestamp_literal(as_of or clock.now())
    )
