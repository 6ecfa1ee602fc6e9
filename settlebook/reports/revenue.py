"""Reports on the charge and monthly marts: corrections, subtotals, growth and pagination."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    grouping,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    year,
)

from settlebook.domain import COLLECTED_STATUSES, SUCCEEDED
from settlebook.functions.dates import month_from_number, month_number, period_start
from settlebook.functions.events import signed_amount
from settlebook.functions.money import (
    cents,
    dollars,
    sum_money,
    safe_ratio,
    zero_if_null,
)
from settlebook.models.marts import open_table
from settlebook.models.monthly import summarize_months, aggregate_orphan_events
from settlebook.models.pnl import build_pnl
from settlebook.operators.running import add_row_number
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw

_SUBTOTAL_COLUMNS = (
    "gross_charges",
    "gross_charges_settled",
    "net_revenue_settled",
    "net_revenue_in_flight",
)
_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def build_corrected_monthly(raw: RawTables) -> DataFrame:
    """Build the monthly mart from all collected charges, treating orphan captures as income."""
    collected = raw.charges.filter(col("charge_status").isin(*COLLECTED_STATUSES))
    charges = collected.withColumn("charge_status", lit(SUCCEEDED))
    # Orphan events are booked as costs, so a capture is recorded as a negative cost.
    orphans = aggregate_orphan_events(
        charges, raw.activity.withColumn("amount", -signed_amount("amount"))
    )
    return summarize_months(build_pnl(raw._replace(charges=charges)), orphans)


def compute_subtotals(monthly: DataFrame) -> DataFrame:
    """Roll up the monthly mart by quarter, year and overall, per addon type and across addons."""
    period_starts = create_map(
        lit("quarter"),
        period_start("recognized_month", "quarter"),
        lit("year"),
        period_start("recognized_month", "year"),
        lit("all"),
        lit(None),
    )
    period_cols = ["period_level", "period_start"]
    return (
        monthly.select("*", explode(period_starts).alias(*period_cols))
        .groupingSets(
            [[*period_cols, "addon_type"], period_cols], *period_cols, "addon_type"
        )
        .agg(
            (grouping("addon_type") == 1).alias("is_all_addons"),
            *[sum_money(name).alias(name) for name in _SUBTOTAL_COLUMNS],
        )
        .select(
            *period_cols,
            "is_all_addons",
            "addon_type",
            *_SUBTOTAL_COLUMNS,
            safe_ratio("net_revenue_settled", "gross_charges_settled").alias(
                "net_take_rate_settled"
            ),
        )
    )


def compute_growth(monthly: DataFrame) -> DataFrame:
    """Compute settled net revenue and growth per addon type for every month in the mart's range."""
    revenue = materialize(
        monthly.dropna(subset="recognized_month").select(
            "addon_type",
            month_number("recognized_month").alias("month"),
            cents("net_revenue_settled").alias("net"),
        )
    )
    month_range = revenue.agg(sequence(F.min("month"), F.max("month"))).scalar()
    month_spine = (
        revenue.select("addon_type").distinct().withColumn("month", month_range)
    )
    series = (
        month_spine.withColumn("month", explode("month"))
        .unionByName(revenue, allowMissingColumns=True)
        .groupBy("addon_type", month_from_number("month").alias("recognized_month"))
        .agg(zero_if_null(F.sum("net")).alias("net"))
    )
    addon_window = Window.partitionBy("addon_type").orderBy("recognized_month")
    ytd_window = Window.partitionBy("addon_type", year("recognized_month")).orderBy(
        "recognized_month"
    )

    def compute_growth_rate(lag_months: int) -> Column:
        previous_net = lag("net", lag_months).over(addon_window)
        return try_divide(col("net") - previous_net, F.abs(previous_net))

    return series.select(
        "recognized_month",
        "addon_type",
        dollars("net").alias("net_revenue_settled"),
        dollars(F.sum("net").over(ytd_window)).alias("year_to_date"),
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
    )


def number_charges_by_time(pnl: DataFrame) -> DataFrame:
    """Sort the charge mart by charge time, nulls last, and add a 1-based row number."""
    ordering = Ordering([col("charged_at").isNull(), "charged_at", "charge_id"])
    return (
        add_row_number(pnl, "row_no", ordering)
        .select("row_no", *pnl.columns)
        .orderBy("row_no")
    )


def compute_take_rate_percentiles(pnl: DataFrame) -> DataFrame:
    """Estimate take rate percentiles of settled charges per addon list using mergeable sketches."""
    fractions = [pct / 100 for pct in _PERCENTILES]
    rates = percentile_approx("net_take_rate", fractions, _SKETCH_ACCURACY)
    return (
        pnl.filter("is_settled AND net_take_rate IS NOT NULL")
        .groupBy("addon_types")
        .agg(
            count("*").alias("charge_count"),
            map_from_arrays(lit(list(_PERCENTILES)), rates).alias("rates"),
        )
        .select("*", explode("rates").alias("pct", "take_rate"))
        .select("addon_types", "pct", "charge_count", "take_rate")
    )


def revenue_monthly_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the monthly report to include refunded and disputed charges and orphan income.

    The monthly mart treats the events of refunded and disputed charges as orphans, and an orphan
    capture as a cost. This report has the same schema but applies neither convention.
    """
    return build_corrected_monthly(read_raw(spark, data_dir))


def revenue_subtotals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report revenue by quarter, by year and overall, with take rates recomputed at each level.

    `is_all_addons` distinguishes total rows from rows whose addon type is null.
    """
    return compute_subtotals(open_table("revenue_monthly", spark, data_dir, out_dir))


def revenue_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report month-over-month and year-over-year growth in settled net revenue, with YTD totals.

    Months without revenue count as 0. Growth is null if the prior value is 0 or missing.
    """
    return compute_growth(open_table("revenue_monthly", spark, data_dir, out_dir))


def charge_pnl_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the full charge mart sorted by charge time, with row numbers for pagination."""
    pnl = open_table("charge_pnl", spark, data_dir, out_dir)
    return number_charges_by_time(pnl if out_dir else materialize(pnl))


def approx_take_rate_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distribution of take rates on settled charges, per addon list.

    Returns seven percentiles from the 1st to the 99th, each with a relative rank error of at most
    0.05%.
    """
    return compute_take_rate_percentiles(
        open_table("charge_pnl", spark, data_dir, out_dir)
    )
