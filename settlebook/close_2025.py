"""Date-dependent jobs with their dates pinned so that the 2025 close is reproducible.

The underlying jobs default to the current time or require explicit dates. Their SQL specifications
define the results for the dates pinned here. Any `options` are forwarded to the job.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.audits import charges
from settlebook.incremental import ledger
from settlebook.learning import classifiers, forecast, transfers
from settlebook.quality import freshness
from settlebook.reports import cash, settlement
from settlebook.streaming import monitors

_NEW_YEAR = datetime(2026, 1, 1)
_LAST_MONTH = date(2025, 12, 1)
_MID_YEAR = date(2025, 7, 1)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source freshness as of 2026-01-01 22:00."""
    return freshness.source_freshness(spark, data_dir, datetime(2026, 1, 1, 22))


def feed_staleness_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed staleness incidents up to 2026-01-02 22:00."""
    return freshness.feed_staleness_incidents(spark, data_dir, datetime(2026, 1, 2, 22))


def charges_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The succeeded charges without events, aged to the end of the year."""
    return charges.charges_without_activity(spark, data_dir, _NEW_YEAR.date())


def unsettled_aging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the aging of unsettled charges as of year end."""
    return settlement.unsettled_aging(spark, data_dir, out_dir, as_of=_NEW_YEAR.date())


def stream_overdue_settlements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find charges due by year end that missed their transfer deadline."""
    return monitors.stream_overdue_settlements(
        spark, data_dir, out_dir, as_of=_NEW_YEAR
    )


def late_cost_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reserve for late-arriving costs as of the end of December."""
    return cash.late_cost_reserve(spark, data_dir, _LAST_MONTH)


def incremental_ledger_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ledger as of the end of September, then apply monthly incremental loads."""
    cutoffs = [datetime(2025, month, 1) for month in (10, 11, 12)]
    return ledger.incremental_ledger_events(spark, data_dir, out_dir, cutoffs=cutoffs)


def backfill_ledger_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the ledger as of mid-year, then backfill June to include late-arriving data."""
    dates = {"month": date(2025, 6, 1), "first_built_at": datetime(2025, 7, 1)}
    return ledger.backfill_ledger_month(spark, data_dir, out_dir, **dates)


def dispute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dispute risk for charges from April onward."""
    return classifiers.dispute_risk_scores(spark, data_dir, date(2025, 4, 1))


def addon_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict addon types with a model trained on charges before mid-year."""
    return classifiers.addon_type_prediction(spark, data_dir, _MID_YEAR)


def transfer_amount_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transfer amounts with a model trained on charges before mid-year."""
    return transfers.transfer_amount_prediction(spark, data_dir, _MID_YEAR)


def revenue_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast revenue for the months after December."""
    return forecast.revenue_forecast(spark, data_dir, last_month=_LAST_MONTH, **options)


def revenue_forecast_backtest(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Backtest the revenue forecast against fourth-quarter actuals."""
    return forecast.revenue_forecast_backtest(
        spark, data_dir, last_month=date(2025, 9, 1), **options
    )
