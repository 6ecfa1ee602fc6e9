"""Cash timing reports: running balances, outflow lags and reserves for late-arriving costs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from settlebook.domain import COST_SUBTYPES, OUTFLOW_SUBTYPES
from settlebook.functions.dates import month_number, month_number_of, month_start
from settlebook.functions.events import is_subtype, signed_amount
from settlebook.functions.money import (
    cents,
    cents_or_zero,
    dollars,
    safe_ratio,
    zero_if_null,
)
from settlebook.models.enrichment import roll_up_journal, filter_succeeded_charges
from settlebook.operators.running import running_sum
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.operators.slices import Ordering
from settlebook.runtime import clock
from settlebook.sources.raw import RawTables, read_raw, read_table

# Number of months after the charge month in which costs are still expected.
_DEVELOPMENT_MONTHS = 3


def compute_running_balances(activity: DataFrame) -> DataFrame:
    """Compute platform and per-charge balances after each event, ordering null timestamps last."""
    events = activity.select(
        "balance_transaction_id",
        "charge_id",
        "event_at",
        cents_or_zero(signed_amount("amount")).alias("net"),
    )
    sort_keys = [col("event_at").isNull(), "event_at", "balance_transaction_id"]
    balances = running_sum(events, "platform", "net", Ordering(sort_keys))
    balances = running_sum(
        balances, "charge", "net", Ordering(sort_keys, ["charge_id"], like=events)
    )
    return balances.select(
        "balance_transaction_id",
        "charge_id",
        "event_at",
        dollars("net").alias("net_amount"),
        dollars("platform").alias("platform_balance"),
        when(col("charge_id").isNotNull(), dollars("charge")).alias("charge_balance"),
    )


def build_lag_triangle(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate outflows by charge month, event subtype and lag in months."""
    outflows = (
        activity.select("event_at", "charge_id", "event_subtype", "amount")
        .filter(is_subtype(*OUTFLOW_SUBTYPES))
        .dropna(subset="event_at")
    )
    charge_months = (
        filter_succeeded_charges(charges)
        .dropna(subset="charged_at")
        .groupBy("charge_id", month_start("charged_at").alias("charge_month"))
        .agg(count("*").alias("copies"))
    )
    lag = greatest(month_number("event_at") - month_number("charge_month"), lit(0))
    lag_totals = (
        skew_join(outflows, charge_months, "charge_id")
        .groupBy("charge_month", "event_subtype", lag.alias("lag_months"))
        .agg(
            F.sum("copies").alias("event_count"),
            F.sum(cents_or_zero("amount") * col("copies")).alias("landed"),
        )
    )
    group_window = Window.partitionBy("charge_month", "event_subtype")
    cumulative_cents = F.sum("landed").over(group_window.orderBy("lag_months"))
    return lag_totals.withColumns(
        {
            "amount": dollars("landed"),
            "cumulative_amount": dollars(cumulative_cents),
            "landed_share": safe_ratio(
                cumulative_cents, F.sum("landed").over(group_window)
            ),
        }
    ).drop("landed")


def _compute_cost_development(
    raw: RawTables, cutoff_month: int, lags: Sequence[int]
) -> DataFrame:
    """Aggregate gross, total cost and cost at each lag by charge month and addon list.

    Only charges and costs up to and including month number `cutoff_month` are counted.
    """
    month, cost = col("month"), col("cost")
    charges = filter_succeeded_charges(raw.charges).filter(
        month_number("charged_at") <= cutoff_month
    )
    hot_keys = find_hot_keys(charges, "charge_id")
    costs = raw.activity.groupBy(
        "charge_id", month_number("event_at").alias("month")
    ).agg(F.sum(when(is_subtype(*COST_SUBTYPES), cents("amount"))).alias("cost"))
    posted_cost = when(month <= cutoff_month, cost)
    lag = month - month_number("charged_at")
    aggregations = {
        "gross": cents(F.max("charge_amount")),
        "cost": F.sum(posted_cost),
        **{f"cost_{k}": F.sum(when(lag == k, posted_cost)) for k in lags},
    }
    per_charge = (
        skew_join(charges, costs, "charge_id", hot=hot_keys)
        .groupBy("charge_id", "charged_at")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return (
        skew_join(
            per_charge, roll_up_journal(raw.journal), "charge_id", "left", hot=hot_keys
        )
        .groupBy(month_start("charged_at").alias("charge_month"), "addon_types")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in aggregations])
    )


def estimate_cost_reserves(raw: RawTables, last_month: date) -> DataFrame:
    """Estimate outstanding costs per charge month and addon list as of the end of `last_month`.

    For each lag that a month has not yet reached, apply the cost per dollar of gross observed at
    that lag in older months with the same addon list.
    """
    cutoff_month = month_number_of(last_month)
    age = cutoff_month - month_number("charge_month")
    lags = range(1, _DEVELOPMENT_MONTHS + 1)

    def estimate_reserve_rate(lag: int) -> Column:
        def sum_developed_months(name: str) -> Column:
            return F.sum(when(age >= lag, col(name))).over(
                Window.partitionBy("addon_types")
            )

        rate = safe_ratio(
            sum_developed_months(f"cost_{lag}"), sum_developed_months("gross")
        )
        return zero_if_null(when(age < lag, rate))

    return _compute_cost_development(raw, cutoff_month, lags).select(
        "charge_month",
        "addon_types",
        dollars("gross").alias("gross_charges"),
        dollars("cost").alias("landed_cost"),
        (dollars("gross") * sum(map(estimate_reserve_rate, lags))).alias("reserve"),
    )


def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running platform and per-charge balances after every event.

    Events are ordered by timestamp (nulls last), then transaction id. Orphan and duplicate events
    are included.
    """
    return compute_running_balances(read_table(spark, data_dir, "raw_activity"))


def recognition_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each charge month's outflows are posted, linking revenue to cash.

    Returns one row per charge month, subtype and lag in months, with the cumulative share of the
    total posted by that lag.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return build_lag_triangle(charges, read_table(spark, data_dir, "raw_activity"))


def late_cost_reserve(
    spark: SparkSession, data_dir: str, last_month: date | None = None
) -> DataFrame:
    """Estimate the fees, refunds and disputes not yet posted for recent months' charges.

    Reserves are based on the costs that older months with the same addons incurred in the three
    months after the charge month. Months at least three months old have a reserve of 0.
    `last_month` is the reporting cutoff and defaults to the last complete month.
    """
    return estimate_cost_reserves(
        read_raw(spark, data_dir), last_month or clock.months_ago(1)
    )
