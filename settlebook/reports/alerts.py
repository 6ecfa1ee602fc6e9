"""Monthly summary of the alert mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from settlebook.functions.dates import month_start
from settlebook.functions.money import sum_money
from settlebook.models.marts import open_table


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate alert counts, charge counts and amounts by month, alert type and severity."""
    month = month_start("event_at").alias("alert_month")
    return alerts.groupBy(month, "alert_type", "severity").agg(
        count("*").alias("alert_count"),
        count_distinct("charge_id").alias("charge_count"),
        sum_money("amount").alias("amount"),
        F.max("amount").alias("largest_amount"),
    )


def alert_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report monthly alert counts and affected amounts by alert type."""
    return summarize_alerts(open_table("quality_alerts", spark, data_dir, out_dir))
