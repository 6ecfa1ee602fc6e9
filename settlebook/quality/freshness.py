"""Current and historical freshness checks for the charge and activity feeds.

Each feed's thresholds come from the Spark session configuration, for example
`spark.settlebook.freshness.raw_activity.warnAfterHours`.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
)

from settlebook.functions.dates import hours, hours_between, timestamp_literal
from settlebook.functions.events import load_time
from settlebook.functions.text import first_label
from settlebook.operators.unions import union_all
from settlebook.runtime import clock
from settlebook.sources.raw import read_table
from settlebook.sources.schemas import FEED_TIME_COLUMNS

_FIRST_HOUR = datetime(1970, 1, 1)


class AgeLimits(NamedTuple):
    """Warning and error thresholds, in hours, for the age of a feed's latest row."""

    warn: float = 24
    error: float = 48

    @classmethod
    def of(cls, spark: SparkSession, table_name: str) -> "AgeLimits":
        """Read a table's thresholds from the session config, falling back to the defaults."""
        conf_key = f"spark.settlebook.freshness.{table_name}.{{}}AfterHours"
        defaults = cls()._asdict().items()
        return cls(
            *(
                float(spark.conf.get(conf_key.format(level), str(age)))
                for level, age in defaults
            )
        )

    def status(self, age: Column) -> Column:
        """Classify an age as 'error', 'warn' or 'pass'. A null age is an error."""
        conditions = {
            "error": age.isNull() | (age > self.error),
            "warn": age > self.warn,
        }
        return first_label(conditions, "pass")


def freshness(
    rows: DataFrame, time_column: str, as_of: datetime, limits: AgeLimits
) -> DataFrame:
    """Return the latest row's age and status. A feed with no timestamped rows reports 'error'."""
    age = hours_between("newest_at", timestamp_literal(as_of))
    latest_df = rows.agg(F.max(time_column).alias("newest_at"))
    return latest_df.withColumns({"age_hours": age, "status": limits.status(age)})


def stale_periods(
    rows: DataFrame, time_column: str, as_of: datetime, limits: AgeLimits
) -> DataFrame:
    """Return periods of consecutive hours when the rows loaded so far would not pass `freshness`.

    Rows are first aggregated by load hour, so the unpartitioned windows scale with the time range
    rather than the data volume.
    """

    def to_epoch_hours(timestamp: Column) -> Column:
        return (timestamp - timestamp_literal(_FIRST_HOUR)).cast("decimal(18,6)") / 3600

    hour = col("hour")
    last_hour = floor(to_epoch_hours(timestamp_literal(as_of))).cast("long")
    hour_window = Window.orderBy("hour")
    hourly_loads = (
        rows.dropna(subset=time_column)
        .groupBy(ceil(to_epoch_hours(load_time())).cast("long").alias("hour"))
        .agg(F.max(time_column).alias("newest_at"))
        .filter(hour <= last_hour)
        .withColumn("newest_at", F.max("newest_at").over(hour_window))
        .withColumn("until", coalesce(lead(hour).over(hour_window) - 1, last_hour))
    )
    stale_checks = (
        hourly_loads.withColumn("hour", explode(sequence(hour, "until")))
        .withColumn("check_at", timestamp_literal(_FIRST_HOUR) + hours(1) * hour)
        .withColumn("age", hours_between("newest_at", "check_at"))
        .filter(col("age") > limits.warn)
        .withColumn("period", hour - row_number().over(hour_window))
    )
    periods = stale_checks.groupBy("period").agg(
        F.min("check_at").alias("first_check_at"),
        F.max("check_at").alias("last_check_at"),
        F.max("age").alias("max_age_hours"),
        limits.status(F.max("age")).alias("status"),
        (F.max(hour) == last_hour).alias("is_open"),
    )
    return periods.drop("period")


def _check_feeds(
    check: Callable[..., DataFrame], spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    def check_feed(table_name: str) -> DataFrame:
        rows = read_table(spark, data_dir, table_name)
        limits = AgeLimits.of(spark, table_name)
        result_df = check(rows, FEED_TIME_COLUMNS[table_name], as_of, limits)
        return result_df.select(lit(table_name).alias("table_name"), "*")

    return union_all(map(check_feed, FEED_TIME_COLUMNS))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check the age of the latest charge and event against the warning and error thresholds.

    Age is measured from the row's own timestamp, as stored, to `as_of` (default: now). Thresholds
    are 24 and 48 hours unless overridden in the session config. The journal has no timestamp and
    is not checked.
    """
    return _check_feeds(freshness, spark, data_dir, as_of or clock.now())


def feed_staleness_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find every period in which a feed was stale, to show when reports ran on outdated data.

    Each feed is checked on the hour from its first load to `as_of` (default: now), using only the
    rows loaded by that time. A period that includes the last check is still open.
    """
    return _check_feeds(stale_periods, spark, data_dir, as_of or clock.now())
