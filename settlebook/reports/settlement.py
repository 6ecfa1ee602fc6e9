"""Settlement reports: unsettled charge aging, monthly roll-forward and settlement lag."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from settlebook.functions.dates import (
    date_of,
    calendar_days_between,
    month_from_number,
    month_number,
    timestamp_literal,
)
from settlebook.functions.money import cents, dollars, sum_money, zero_if_null
from settlebook.functions.text import first_label
from settlebook.models.marts import open_table
from settlebook.models.pnl import in_flight_cents
from settlebook.runtime import clock

# Inclusive upper bound of each age band in days; older charges are 'over_90'.
_AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
_PERCENTILES = (50, 90, 99)


def bucket_unsettled_by_age(pnl: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the charge mart's unsettled rows by tenant list and age band."""
    age = calendar_days_between("charged_at", timestamp_literal(as_of))
    bands = {
        "unknown": age.isNull(),
        **{name: age <= max_age for name, max_age in _AGE_BANDS.items()},
    }
    return (
        pnl.filter("NOT is_settled")
        .groupBy("dbtenant_ids", first_label(bands, "over_90").alias("age_band"))
        .agg(
            F.count("*").alias("charge_count"),
            count_if(col("expected_transfer_amount").isNull()).alias(
                "no_estimate_count"
            ),
            sum_money("gross_charge_amount").alias("gross_charges"),
            sum_money("expected_transfer_amount").alias("expected_transfers"),
            dollars(zero_if_null(F.sum(in_flight_cents()))).alias(
                "net_revenue_in_flight"
            ),
            F.min("charged_at").alias("oldest_charged_at"),
        )
    )


def roll_forward(pnl: DataFrame) -> DataFrame:
    """Compute opening, added, released and closing in-flight charges per month, without gaps.

    A charge is released by its first transfer, but never before the month in which it was added.
    """
    added_month = month_number("charged_at")
    transfer_date = date_add(
        date_of("charged_at"), col("days_to_first_transfer").cast("int")
    )
    released_month = when(
        col("is_settled"), greatest(added_month, month_number(transfer_date))
    )
    value = cents("gross_charge_amount") - cents("expected_transfer_amount")
    movement_months = create_map(
        lit("added"), added_month, lit("released"), released_month
    )
    measures = {"count": lit(1), "value": col("value")}
    aggregations = {
        f"{movement}_{name}": F.sum(when(col("move") == movement, measure))
        for name, measure in measures.items()
        for movement in ("added", "released")
    }
    active_months = (
        pnl.dropna(subset="charged_at")
        .select(
            value.alias("value"), explode(movement_months).alias("move", "busy_month")
        )
        .dropna(subset="busy_month")
        .groupBy("busy_month")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )

    # Unpartitioned windows are safe from here on: there is at most one row per calendar month.
    fill_until = coalesce(
        lead("busy_month").over(Window.orderBy("busy_month")) - 1, "busy_month"
    )
    has_activity = col("month") == col("busy_month")
    all_months = (
        active_months.withColumn("until", fill_until)
        .withColumn("month", explode(sequence("busy_month", "until")))
        .withColumns(
            {name: zero_if_null(when(has_activity, col(name))) for name in aggregations}
        )
    )

    def compute_balances(name: str) -> dict[str, Column]:
        added = col(f"added_{name}")
        released = col(f"released_{name}")
        closing = F.sum(added - released).over(Window.orderBy("month"))
        opening = closing - added + released
        return {
            "opening": opening,
            "added": added,
            "released": released,
            "closing": closing,
        }

    return all_months.select(
        month_from_number("month").alias("report_month"),
        *[
            count.alias(f"{prefix}_count")
            for prefix, count in compute_balances("count").items()
        ],
        *[
            dollars(amount).alias(f"{prefix}_value")
            for prefix, amount in compute_balances("value").items()
        ],
    )


def compute_lag_percentiles(pnl: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to first transfer from a histogram of whole days."""
    lag = col("days_to_first_transfer")
    measured = col("measured")
    group_window = Window.partitionBy("charge_month", "addon_types")
    histogram = (
        pnl.groupBy("charge_month", "addon_types", lag)
        .agg(F.count("*").alias("charges"), F.count(lag).alias("measured"))
        .withColumn("through", F.sum(measured).over(group_window.orderBy(lag)))
        .withColumn("total", F.sum(measured).over(group_window))
    )
    return histogram.groupBy("charge_month", "addon_types").agg(
        F.sum("charges").alias("charge_count"),
        F.sum(measured).alias("measured_count"),
        *[
            F.min(when(col("through") * 100 >= col("total") * pct, lag)).alias(
                f"p{pct}_days"
            )
            for pct in _PERCENTILES
        ],
        F.max(lag).alias("max_days"),
        try_divide(F.sum(lag * measured), F.sum(measured)).alias("mean_days"),
    )


def unsettled_aging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Report the aging of charges awaiting transfer, with amounts owed and in-flight revenue.

    Returns one row per tenant list and age band: up to 7, 30 or 90 days, or older. Age is measured
    at `as_of`, which defaults to today.
    """
    return bucket_unsettled_by_age(
        open_table("charge_pnl", spark, data_dir, out_dir), as_of or clock.today()
    )


def in_flight_rollforward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll unsettled charges forward to show what was in flight at each past month end.

    Opening + added - released = closing, for both charge count and value. Value is the gross
    amount minus the expected transfer.
    """
    return roll_forward(open_table("charge_pnl", spark, data_dir, out_dir))


def settlement_lag_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report exact percentiles of days from charge to first transfer, per month and addon list.

    Uses the nearest-rank method: each percentile is the smallest lag that covers at least that
    share of the charges with a non-null lag.
    """
    return compute_lag_percentiles(open_table("charge_pnl", spark, data_dir, out_dir))
