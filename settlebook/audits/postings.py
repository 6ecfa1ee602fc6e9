"""Balance transaction audits: flow direction, double postings, FX conversion and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, struct, when

from settlebook.functions.dates import date_of, seconds_between
from settlebook.functions.events import signed_amount
from settlebook.functions.money import cents, cents_or_zero, dollars
from settlebook.models.staging import CONVERSION_FAILED, DERIVED_FLOW
from settlebook.operators.running import add_previous_value, running_sum
from settlebook.operators.skew import skew_join
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import read_table

_TRANSACTION = "balance_transaction_id"


def compare_flow_directions(activity: DataFrame) -> DataFrame:
    """Compare stored and derived flow directions by event kind and compute the misstatement."""
    total = col("total")
    source_flow = col("flow_direction")
    source_net = (
        when(source_flow == "inflow", total)
        .when(source_flow == "outflow", -total)
        .otherwise(0)
    )
    return (
        activity.groupBy("event_type", "event_subtype", source_flow)
        .agg(
            count("*").alias("event_count"),
            F.sum(cents_or_zero("amount")).alias("total"),
        )
        .select(
            "event_type",
            "event_subtype",
            source_flow.alias("source_flow"),
            expr(DERIVED_FLOW).alias("derived_flow"),
            (~source_flow.eqNullSafe(expr(DERIVED_FLOW))).alias("is_mismatch"),
            "event_count",
            dollars(total).alias("amount"),
            dollars(source_net - signed_amount(total)).alias("misstatement"),
        )
    )


def find_double_postings(activity: DataFrame, within_seconds: int) -> DataFrame:
    """Find events shortly after one with the same charge, subtype and amount but a different id."""
    match_keys = ["charge_id", "event_subtype", "amount"]
    sort_keys = ["event_at", _TRANSACTION]
    postings = activity.select(_TRANSACTION, *match_keys, "event_at").dropna()
    ordering = Ordering(sort_keys, match_keys, like=postings)
    return (
        add_previous_value(
            postings.distinct(), "previous", struct(*sort_keys), ordering
        )
        .select(
            *postings.columns,
            col("previous")[_TRANSACTION].alias("previous_transaction_id"),
            seconds_between("previous.event_at", "event_at").alias("gap_seconds"),
        )
        .filter(col("previous_transaction_id") != col(_TRANSACTION))
        .filter(col("gap_seconds") <= within_seconds)
    )


def estimate_original_amounts(activity: DataFrame) -> DataFrame:
    """Estimate original amounts for failed conversions from the currency's latest implied rate.

    The as-of lookup runs on one row per currency and day before being joined to the events.
    """
    fx_events = activity.filter(col("currency") != "USD").withColumn(
        "day", date_of("event_at")
    )
    has_valid_amounts = (col("amount") > 0) & (col("amount_original_currency") > 0)

    def sum_valid_cents(amount_column: str) -> Column:
        return F.sum(when(has_valid_amounts, cents(amount_column)))

    quote = when(col("rate").isNotNull(), struct(col("day").alias("rate_date"), "rate"))
    daily_rates = (
        fx_events.dropna(subset="day")
        .groupBy("currency", "day")
        .agg(
            (
                sum_valid_cents("amount_original_currency") / sum_valid_cents("amount")
            ).alias("rate")
        )
        .withColumn(
            "quote", F.max(quote).over(Window.partitionBy("currency").orderBy("day"))
        )
    )
    failed_conversions = fx_events.filter(CONVERSION_FAILED)
    return skew_join(
        failed_conversions, daily_rates, ["currency", "day"], "left"
    ).select(
        _TRANSACTION,
        "event_at",
        "currency",
        "amount",
        "quote.*",
        (col("amount") * col("quote.rate")).alias("estimated_original_amount"),
    )


def monetary_unit_sample(activity: DataFrame, draws: int) -> DataFrame:
    """Sample transactions at fixed intervals of cumulative absolute amount, ordered by id."""
    transactions = materialize(
        activity.groupBy(_TRANSACTION)
        .agg(F.max(F.abs(cents("amount"))).alias("size_cents"))
        .filter(col("size_cents") > 0)
    )

    def count_draws_up_to(offset: Column) -> Column:
        # Draws are at the midpoints of equal intervals. Decimals keep the product from overflowing.
        total = col("total").cast("decimal(19,0)")
        return call_function(
            "div", offset.cast("decimal(19,0)") * 2 * draws + total - 1, total * 2
        )

    end = col("last_cent")
    return (
        running_sum(
            transactions,
            "last_cent",
            "size_cents",
            Ordering([_TRANSACTION]),
            total="total",
        )
        .withColumn(
            "hits", count_draws_up_to(end) - count_draws_up_to(end - col("size_cents"))
        )
        .filter(col("hits") > 0)
        .drop("total")
    )


def flow_direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incorrect source flow directions and quantify the misstatement they would cause.

    Return one row per event type, subtype and stored direction. `misstatement` is the amount signed
    by the stored direction minus the amount signed by the derived direction.
    """
    return compare_flow_directions(read_table(spark, data_dir, "raw_activity"))


def suspected_double_postings(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find events posted twice under different ids, which the uniqueness test cannot detect.

    An event is flagged if the previous event with the same charge, subtype and amount has a
    different id and is at most `within_seconds` earlier.
    """
    return find_double_postings(
        read_table(spark, data_dir, "raw_activity"), within_seconds
    )


def fx_missing_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the original-currency amount for events whose conversion failed.

    Use the latest daily rate implied by other events in the same currency, on or before the event
    date.
    """
    return estimate_original_amounts(read_table(spark, data_dir, "raw_activity"))


def audit_sample(spark: SparkSession, data_dir: str, draws: int = 500) -> DataFrame:
    """Draw a deterministic monetary unit sample of transactions, weighting every cent equally.

    A large transaction can be selected more than once, and is always selected if it accounts for at
    least 1 / `draws` of the total absolute amount.
    """
    return monetary_unit_sample(read_table(spark, data_dir, "raw_activity"), draws)
