"""Monthly forecasts of each tenant's gross and settled net revenue, for budgeting.

Most tenants have too few charges to estimate their own seasonality, so platform-wide factors are
used. A tenant's level is the exponentially weighted mean of its deseasonalised gross. Inactive
months count as zero, so forecasts for churned tenants decay. Net revenue is gross times margin.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    rint,
    when,
)

from settlebook.functions.dates import month_from_number, month_number, month_number_of
from settlebook.functions.money import (
    cents,
    dollars,
    sum_money,
    safe_ratio,
    zero_if_null,
)
from settlebook.learning.features import clamp
from settlebook.reports.allocation import tenant_monthly_revenue
from settlebook.runtime import clock
from settlebook.runtime.scratch import materialize

# Exponential decay factor: the weight of a month relative to the following month.
_DECAY = 0.7
# Prior weight, in cents of gross, for shrinking a tenant's margin towards the platform margin.
_MARGIN_PRIOR = 200_000
_SEASON_RANGE = (0.25, 4.0)


def forecast_tenants(
    tenant_months: DataFrame, last_month: date, horizon: int
) -> DataFrame:
    """Forecast `horizon` months for tenants seen by `last_month`, one row per tenant and month."""
    origin = month_number_of(last_month)
    history = _build_time_series(tenant_months).filter(col("month") <= origin)
    seasonal_factors = lit(_seasonal_factors(history))

    def get_seasonal_factor(month: Column) -> Column:
        return get(seasonal_factors, pmod(month, 12))

    # Exclude the last month from margins because its transfers are still in flight.
    mature_net, mature_gross = (
        zero_if_null(F.sum(when(col("month") < origin, col(name))))
        for name in ("net", "gross")
    )
    net_ratio = coalesce(
        safe_ratio(mature_net, mature_gross), safe_ratio(F.sum("net"), F.sum("gross"))
    )
    platform_margin = history.agg(zero_if_null(net_ratio)).first()[0]
    margin = (mature_net + _MARGIN_PRIOR * platform_margin) / (
        mature_gross + _MARGIN_PRIOR
    )

    weighted = (
        col("gross")
        / get_seasonal_factor(col("month"))
        * F.pow(_DECAY, origin - col("month"))
    )
    total_weight = (1 - F.pow(_DECAY, origin - F.min("month") + 1)) / (1 - _DECAY)
    tenants = history.groupBy("dbtenant_id").agg(
        (F.sum(weighted) / total_weight).alias("level"),
        clamp(margin, -1, 1).alias("margin"),
        count("*").alias("months_observed"),
    )
    month = origin + col("months_ahead")
    gross = col("level") * get_seasonal_factor(month)
    return tenants.withColumn(
        "months_ahead", explode(lit([*range(1, horizon + 1)]))
    ).select(
        "dbtenant_id",
        month_from_number(month).alias("forecast_month"),
        "months_ahead",
        "months_observed",
        dollars(rint(gross)).alias("gross_charges"),
        dollars(rint(gross * col("margin"))).alias("net_revenue_settled"),
    )


def backtest(tenant_months: DataFrame, last_month: date, horizon: int) -> DataFrame:
    """Backtest a forecast from `last_month` against a naive baseline that repeats that month.

    The metric is weighted absolute percentage error (WAPE) across tenants, as a fraction.
    """
    series = _build_time_series(tenant_months)
    baseline = series.filter(col("month") == month_number_of(last_month)).select(
        "dbtenant_id", col("gross").alias("last_gross"), col("net").alias("last_net")
    )

    def wape(predicted: Column, actual: str) -> Column:
        absolute_error = F.abs(zero_if_null(predicted) - zero_if_null(actual))
        return safe_ratio(F.sum(absolute_error), F.sum(F.abs(actual)))

    return (
        forecast_tenants(tenant_months, last_month, horizon)
        .withColumn("month", month_number("forecast_month"))
        .join(baseline, "dbtenant_id", "left")
        .join(series, ["dbtenant_id", "month"], "left")
        .groupBy("forecast_month", "months_ahead")
        .agg(
            count("*").alias("tenant_count"),
            sum_money("gross_charges").alias("forecast_gross"),
            dollars(zero_if_null(F.sum("gross"))).alias("actual_gross"),
            wape(cents("gross_charges"), "gross").alias("gross_error"),
            wape(col("last_gross"), "gross").alias("naive_gross_error"),
            wape(cents("net_revenue_settled"), "net").alias("net_error"),
            wape(col("last_net"), "net").alias("naive_net_error"),
        )
    )


def _build_time_series(tenant_months: DataFrame) -> DataFrame:
    return tenant_months.dropna(subset=["dbtenant_id", "charge_month"]).select(
        "dbtenant_id",
        month_number("charge_month").alias("month"),
        greatest(cents("gross_charges"), lit(0)).alias("gross"),
        cents("net_revenue_settled").alias("net"),
    )


def _seasonal_factors(history: DataFrame) -> list[float]:
    """Return factors for January to December: gross relative to the same tenants' monthly average.

    Normalising by each tenant's own average keeps platform growth out of the factors. Only tenants
    whose history spans at least 12 months are included.
    """
    tenant_window = Window.partitionBy("dbtenant_id")
    factor = clamp(safe_ratio(F.sum("gross"), F.sum("average")), *_SEASON_RANGE)
    factors = (
        history.withColumn("average", avg("gross").over(tenant_window))
        .withColumn(
            "span",
            F.max("month").over(tenant_window) - F.min("month").over(tenant_window) + 1,
        )
        .filter(col("span") >= 12)
        .groupBy(pmod("month", 12))
        .agg(factor)
    )
    factor_by_month = dict(factors.collect())
    return [factor_by_month.get(month) or 1.0 for month in range(12)]


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: date | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each tenant's gross charges and settled net revenue for the coming months.

    Returns one row per tenant for each of the `horizon` months after `last_month`, which defaults
    to the last complete month. `months_observed` is the number of months of history used.
    """
    tenant_months = materialize(tenant_monthly_revenue(spark, data_dir, out_dir))
    return forecast_tenants(tenant_months, last_month or clock.months_ago(1), horizon)


def revenue_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: date | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Backtest the revenue forecast so that budgets can allow for forecast error.

    Errors are summed absolute tenant errors over summed absolute actuals (WAPE). The naive baseline
    repeats `last_month`, which defaults to the latest month followed by `horizon` complete months.
    """
    tenant_months = materialize(tenant_monthly_revenue(spark, data_dir, out_dir))
    return backtest(tenant_months, last_month or clock.months_ago(1 + horizon), horizon)
