"""Monitor the charge and activity feeds for late-arriving data and volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    stddev,
    try_divide,
    when,
)

from settlebook.functions.dates import date_of, hours_between, month_start
from settlebook.functions.events import event_time_to_utc, load_time
from settlebook.functions.text import first_label
from settlebook.operators.unions import union_all
from settlebook.sources.raw import read_table
from settlebook.sources.schemas import FEED_TIME_COLUMNS

# Inclusive upper bound of each delay band, in hours.
_DELAY_BANDS = {"hour": 1, "day": 24, "week": 168, "month": 720}
_BASELINE_DAYS = 28
_ANOMALY_STDDEV_THRESHOLD = 3


def summarize_arrival_delays(activity: DataFrame) -> DataFrame:
    """Count each month's events, bucketed by the delay between event time and first load."""
    delay = col("delay_hours")
    band = first_label(
        {name: delay <= limit for name, limit in _DELAY_BANDS.items()}, "longer"
    )
    month_total = F.sum("event_count").over(Window.partitionBy("event_month"))
    return (
        activity.groupBy("balance_transaction_id")
        .agg(F.min("event_at").alias("event_at"), F.min(load_time()).alias("loaded_at"))
        .dropna(subset="event_at")
        .withColumn(
            "delay_hours", hours_between(event_time_to_utc("event_at"), "loaded_at")
        )
        .groupBy(month_start("event_at").alias("event_month"), band.alias("delay_band"))
        .agg(count("*").alias("event_count"), F.max(delay).alias("max_delay_hours"))
        .select(
            "event_month",
            "delay_band",
            "event_count",
            (col("event_count") / month_total).alias("event_share"),
            "max_delay_hours",
        )
    )


def detect_volume_anomalies(record_dates: DataFrame) -> DataFrame:
    """Compare each table's daily row count, including empty days, with the preceding 28 days."""
    date_window = Window.partitionBy("table_name").orderBy("activity_date")
    daily_counts = record_dates.groupBy("table_name", "day").count().dropna()
    gap_end_date = date_sub(lead("day").over(date_window.orderBy("day")), 1)
    filled_counts = (
        daily_counts.withColumn("until", coalesce(gap_end_date, "day"))
        .withColumn("activity_date", explode(sequence("day", "until")))
        .select(
            "table_name",
            "activity_date",
            when(col("activity_date") == col("day"), col("count"))
            .otherwise(0)
            .alias("row_count"),
        )
    )

    baseline = date_window.rowsBetween(-_BASELINE_DAYS, -1)
    is_complete = count("*").over(baseline) == _BASELINE_DAYS
    deviation = col("row_count") - col("baseline_mean")
    is_zero_variance_outlier = (col("baseline_stddev") == 0) & (deviation != 0)
    is_anomaly = (
        F.abs("z_score") > _ANOMALY_STDDEV_THRESHOLD
    ) | is_zero_variance_outlier
    return (
        filled_counts.withColumn(
            "baseline_mean", when(is_complete, avg("row_count").over(baseline))
        )
        .withColumn(
            "baseline_stddev", when(is_complete, stddev("row_count").over(baseline))
        )
        .withColumn("z_score", try_divide(deviation, col("baseline_stddev")))
        .withColumn("is_anomaly", is_anomaly.eqNullSafe(True))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delays to help decide how long a month must stay open.

    Each month's transactions are bucketed by the delay of their first delivery: up to an hour, a
    day, a week, a month, or longer.
    """
    return summarize_arrival_delays(read_table(spark, data_dir, "raw_activity"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an unusual drop or spike in a feed's volume.

    A day is anomalous if its row count is more than three standard deviations from the mean of the
    preceding 28 days. Days with no rows are included.
    """
    record_dates = union_all(
        read_table(spark, data_dir, name).select(
            lit(name).alias("table_name"), date_of(time_column).alias("day")
        )
        for name, time_column in FEED_TIME_COLUMNS.items()
    )
    return detect_volume_anomalies(record_dates)
