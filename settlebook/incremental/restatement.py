"""Compare each month's revenue as of its close with the current figure.

By default, a month closes five days after month end. To avoid rebuilding the marts once per month,
each row is tagged with the earliest month still open when it was loaded, and all closes are
computed in one pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from settlebook.domain import SUCCEEDED
from settlebook.functions.dates import hours, month_start
from settlebook.functions.events import load_time
from settlebook.functions.money import cents_or_zero, dollars
from settlebook.models.monthly import (
    build_monthly,
    merge_orphan_totals,
    summarize_months,
    aggregate_events_as_orphans,
)
from settlebook.models.pnl import compute_event_totals, compute_charge_pnl
from settlebook.models.staging import clean_charges
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.sources.raw import RawTables, read_raw


def build_monthly_at_close(raw: RawTables, grace_days: int) -> DataFrame:
    """Build the monthly mart using only the rows loaded before each month's close."""
    first_close = month_start(load_time() - hours(24 * grace_days))
    charges = raw.charges.filter(col("charge_status") == SUCCEEDED)

    hot_keys = find_hot_keys(charges, "charge_id")
    charges_at_close = clean_charges(
        charges.filter(first_close <= month_start("created_at"))
    )
    totals = compute_event_totals(
        raw.activity.withColumn("first_close", first_close), "first_close"
    )
    charge_totals = skew_join(
        charges_at_close, totals, "charge_id", hot=hot_keys
    ).filter(col("first_close") <= month_start("charged_at"))

    first_close_by_charge = charges.groupBy("charge_id").agg(
        F.min(first_close).alias("known_from")
    )
    events = raw.activity.filter(first_close <= month_start("event_at"))
    orphans = (
        aggregate_events_as_orphans(events, "charge_id")
        .join(first_close_by_charge, "charge_id", "left")
        .filter("known_from IS NULL OR known_from > recognized_month")
    )
    return summarize_months(
        compute_charge_pnl(charge_totals, raw.journal, hot_keys),
        merge_orphan_totals(orphans),
    )


def compare_closes(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two monthly marts' settled and in-flight revenue and compute the restated amount."""
    combined = closed.withColumn("side", lit("closed")).unionByName(
        current.withColumn("side", lit("current"))
    )

    def sum_cents(side: str, column: str) -> Column:
        return F.sum(cents_or_zero(when(col("side") == side, col(column))))

    closed_settled, settled = (
        sum_cents(s, "net_revenue_settled") for s in ("closed", "current")
    )
    closed_in_flight, in_flight = (
        sum_cents(s, "net_revenue_in_flight") for s in ("closed", "current")
    )
    return (
        combined.dropna(subset="recognized_month")
        .groupBy("recognized_month", "addon_type")
        .agg(
            dollars(closed_settled).alias("closed_net_settled"),
            dollars(settled).alias("current_net_settled"),
            dollars(closed_in_flight).alias("closed_in_flight"),
            dollars(in_flight).alias("current_in_flight"),
            dollars(settled + in_flight - closed_settled - closed_in_flight).alias(
                "restated_amount"
            ),
        )
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, grace_days: int = 5
) -> DataFrame:
    """Report how late-arriving fees, transfers and charges changed monthly revenue after close.

    A month closes `grace_days` after month end. Returns one row per month and addon type, with
    settled and in-flight revenue both at close and now.
    """
    raw = read_raw(spark, data_dir)
    return compare_closes(build_monthly_at_close(raw, grace_days), build_monthly(raw))
