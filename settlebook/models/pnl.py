"""Profit and loss per charge: gross, six outflow types, net revenue and settlement.

Each row is defined as the aggregate of all (event, succeeded charge row) pairs that share a charge
id and creation time. The pairs are never materialized: events are pre-aggregated by charge id,
which reduces a charge with millions of events before the shuffle. Every input is then shuffled
once, on the charge id. Event totals are mergeable, so streaming jobs update them per micro-batch.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from settlebook.domain import OUTFLOW_SUBTYPES, REVENUE_CATEGORIES, SUCCEEDED, TRANSFER
from settlebook.functions import ColumnOrName
from settlebook.functions.dates import calendar_days_between, month_start
from settlebook.functions.events import amount_of, is_subtype
from settlebook.functions.money import cents, dollars, safe_ratio
from settlebook.models.enrichment import (
    HAS_MULTIPLE_ADDONS,
    roll_up_journal,
    filter_succeeded_charges,
)
from settlebook.models.staging import CONVERSION_FAILED
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.sources.raw import RawTables, read_raw
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse

OUTFLOW_COLUMNS = {
    subtype: f"{REVENUE_CATEGORIES[subtype]}_amount" for subtype in OUTFLOW_SUBTYPES
}

# Columns the totals need. Streams must select them explicitly, as batches get no column pruning.
EVENT_TOTAL_INPUT_COLUMNS = (
    "charge_id",
    "event_at",
    "event_subtype",
    "amount",
    "currency",
    "amount_original_currency",
)
# Aggregate function for each event total. The same function also merges partial results.
_TOTAL_AGGREGATORS: dict[str, Callable[[ColumnOrName], Column]] = {
    **{f"{subtype}_cents": F.sum for subtype in OUTFLOW_SUBTYPES},
    "all_cents": F.sum,
    "event_count": F.sum,
    "is_settled": F.max,
    "first_transfer_at": F.min,
    "is_original_currency_amount_missing": F.max,
}


# Cached because building an expression takes many JVM calls and streams need these in every batch.
@cache
def _merge_totals_exprs() -> Sequence[Column]:
    return [agg_func(name).alias(name) for name, agg_func in _TOTAL_AGGREGATORS.items()]


@cache
def _single_event_totals() -> Mapping[str, Column]:
    is_transfer = is_subtype(TRANSFER)
    return {
        **{
            f"{subtype}_cents": cents(amount_of(subtype))
            for subtype in OUTFLOW_SUBTYPES
        },
        "all_cents": cents("amount"),
        "event_count": lit(1),
        "is_settled": is_transfer.eqNullSafe(True),
        "first_transfer_at": when(is_transfer, col("event_at")),
        "is_original_currency_amount_missing": expr(CONVERSION_FAILED),
    }


@cache
def _pnl_columns() -> Mapping[str, Column]:
    outflows = {
        column: col(f"{subtype}_cents") for subtype, column in OUTFLOW_COLUMNS.items()
    }
    gross = cents("gross_charge_amount")
    net = gross - sum(outflows.values())
    return {
        **{column: dollars(amount) for column, amount in outflows.items()},
        "charge_month": month_start("charged_at"),
        "charge_status": lit(SUCCEEDED),
        "net_revenue": dollars(net),
        "net_take_rate": safe_ratio(net, gross),
        "days_to_first_transfer": calendar_days_between(
            "charged_at", "first_transfer_at"
        ),
    }


def compute_event_totals(activity: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events by charge id, with amounts in cents."""
    return merge_event_totals(activity.withColumns(_single_event_totals()), *extra_keys)


def merge_event_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge `compute_event_totals` results from disjoint sets of events."""
    return totals.groupBy("charge_id", *extra_keys).agg(*_merge_totals_exprs())


def compute_charge_pnl(
    joined_df: DataFrame, journal: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Compute P&L mart rows from staged charges joined to their event totals.

    Gross comes from the charge amount, not from its capture events. Events with an unknown
    subtype are counted but do not reduce revenue. A transfer of any amount settles a charge.
    """
    return compute_grouped_pnl(joined_df, journal, hot).selectExpr(
        *MART_SCHEMAS["charge_pnl"].names
    )


def compute_grouped_pnl(
    joined_df: DataFrame, journal: DataFrame, hot: Sequence[int], *extra_keys: str
) -> DataFrame:
    """Like `compute_charge_pnl`, but also group by `extra_keys` and keep the event totals."""
    charges = joined_df.groupBy("charge_id", "charged_at", *extra_keys).agg(
        F.max("charge_amount").alias("gross_charge_amount"),
        F.max("expected_transfer_amount").alias("expected_transfer_amount"),
        *_merge_totals_exprs(),
    )
    return (
        skew_join(charges, roll_up_journal(journal), "charge_id", "left", hot=hot)
        .selectExpr("*", HAS_MULTIPLE_ADDONS)
        .withColumns(_pnl_columns())
    )


def build_pnl_from_totals(
    charges: DataFrame, totals: DataFrame, journal: DataFrame
) -> DataFrame:
    """Build the P&L mart from the `compute_event_totals` result for all events."""
    succeeded = filter_succeeded_charges(charges)
    hot_keys = find_hot_keys(succeeded, "charge_id")
    return compute_charge_pnl(
        skew_join(succeeded, totals, "charge_id", hot=hot_keys), journal, hot_keys
    )


def build_pnl(raw: RawTables) -> DataFrame:
    """Build the P&L mart from the raw tables. Succeeded charges with no events are excluded."""
    return build_pnl_from_totals(
        raw.charges, compute_event_totals(raw.activity), raw.journal
    )


def cents_if_settled(amount_col: str) -> Column:
    """Return a P&L row's amount in cents if the charge is settled, otherwise 0."""
    return when(col("is_settled"), cents(amount_col)).otherwise(0)


def in_flight_cents() -> Column:
    """Return gross minus the expected transfer in cents for an unsettled charge, otherwise 0."""
    projected = cents("gross_charge_amount") - cents("expected_transfer_amount")
    return when(col("is_settled"), 0).otherwise(projected)


def store_pnl(pnl: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the charge P&L mart, replacing the previous version."""
    return warehouse.publish_mart("charge_pnl", pnl)


def charge_pnl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the charge-level profit and loss mart and return it.

    The grain is one row per charge id and creation time, for succeeded charges with events. Net
    revenue is overstated until `is_settled` is true, because the tenant has not been paid yet.
    """
    return store_pnl(build_pnl(read_raw(spark, data_dir)), Warehouse.at(spark, out_dir))
