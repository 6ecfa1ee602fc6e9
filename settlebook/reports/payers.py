"""Payer reports: distinct payer counts and failed charge recovery."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    struct,
    when,
    xxhash64,
)

from settlebook.domain import SUCCEEDED
from settlebook.functions.dates import (
    hours,
    hours_between,
    month_from_number,
    month_number,
    timestamp_literal,
)
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.operators.running import running_min
from settlebook.operators.slices import Ordering
from settlebook.sources.raw import read_table

_PAYER_COLUMN = "tenant_customer_id"
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_TRAILING_MONTHS = 12


def find_recoveries(charges: DataFrame, within_hours: int) -> DataFrame:
    """Match each failed charge to the next successful charge with the same payer and amount.

    Only successes within `within_hours` count. A running minimum over attempts in reverse
    chronological order finds the next success, which avoids joining each failure to all of its
    payer's successes.
    """
    status = col("charge_status")
    is_paid = col("paid")
    attempts = charges.filter(
        status.isin("failed", SUCCEEDED) & col("created_at").isNotNull()
    )
    attempts = attempts.select(
        "charge_id",
        "created_at",
        _PAYER_COLUMN,
        "charge_amount",
        (status == SUCCEEDED).alias("paid"),
    )
    failure = struct(
        "created_at",
        col(_PAYER_COLUMN).isNull().alias("lacks_payer"),
        _PAYER_COLUMN,
        col("charge_amount").isNull().alias("lacks_amount"),
        "charge_amount",
    )
    failures = (
        attempts.groupBy("charge_id")
        .agg(
            F.max(is_paid).alias("paid"), F.min(when(~is_paid, failure)).alias("first")
        )
        .filter(~is_paid)
        .select("charge_id", is_paid, "first.*")
        .select(*attempts.columns)
    )

    # Failures sort first on timestamp ties, since only a strictly later success is a recovery.
    time_reversed = timestamp_literal(date(1970, 1, 1)) - col("created_at")
    ordering = Ordering(
        [time_reversed, is_paid], [_PAYER_COLUMN, "charge_amount"], like=attempts
    )
    success = when(is_paid, struct("created_at", "charge_id"))
    timeline = failures.unionByName(attempts.filter(is_paid).dropna())
    is_within_limit = col("next.created_at") <= col("created_at") + hours(within_hours)
    recovery = when(is_within_limit, col("next"))
    return (
        running_min(timeline, "next", success, ordering)
        .filter(~is_paid)
        .select(
            "charge_id",
            col("created_at").alias("failed_at"),
            _PAYER_COLUMN,
            "charge_amount",
            recovery["charge_id"].alias("recovered_by"),
            hours_between("created_at", recovery["created_at"]).alias(
                "hours_to_recovery"
            ),
        )
    )


def count_payers(charges: DataFrame) -> DataFrame:
    """Estimate distinct payers per month and trailing year from monthly HyperLogLog sketches."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketches = (
        filter_succeeded_charges(charges)
        .dropna(subset=["charged_at", _PAYER_COLUMN])
        .groupBy(month_number("charged_at").alias("source"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(_PAYER_COLUMN), _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("payers", hll_sketch_estimate("sketch"))
    )

    def get_month_value(name: str) -> Column:
        return F.max(when(col("source") == col("month"), col(name)))

    report_months = sequence("source", col("source") + (_TRAILING_MONTHS - 1))
    return (
        sketches.withColumn("month", explode(report_months))
        .groupBy(month_from_number("month").alias("charge_month"))
        .agg(
            get_month_value("rows").alias("row_count"),
            get_month_value("payers").alias("payers_month"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("payers_12m"),
        )
        .dropna(subset="row_count")
    )


def failed_charge_recovery(
    spark: SparkSession, data_dir: str, within_hours: int = 168
) -> DataFrame:
    """Report which failed charges were later recovered, to measure actual lost revenue.

    A failure is recovered by the payer's next successful charge for the same amount, if it occurs
    within `within_hours`. One success may recover multiple failures.
    """
    return find_recoveries(read_table(spark, data_dir, "raw_charges"), within_hours)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of paying customers per month and over the trailing twelve months.

    The estimates have a standard error under 1%; `row_count` is exact.
    """
    return count_payers(read_table(spark, data_dir, "raw_charges"))
