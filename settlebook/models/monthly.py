"""Monthly revenue per addon type, with settled and in-flight revenue reported separately.

Charges are recognised in the month they were made, regardless of when their fees post. Orphan
events use their event month and the addon type 'unattributed', so their cost is always included.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from settlebook.domain import UNATTRIBUTED
from settlebook.functions.dates import month_start
from settlebook.functions.events import amount_of
from settlebook.functions.money import cents, dollars, safe_ratio
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.pnl import (
    build_pnl,
    compute_event_totals,
    cents_if_settled,
    in_flight_cents,
    compute_grouped_pnl,
)
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.operators.unions import union_all
from settlebook.sources.raw import RawTables, read_raw, read_table
from settlebook.sources.schemas import MART_SCHEMAS, MONEY, RATE, LONG
from settlebook.sources.warehouse import Warehouse

_SCHEMA = MART_SCHEMAS["revenue_monthly"]

# Maps each monthly column that is a plain sum to its source column in the charge mart.
_SUM_SOURCE_COLUMNS = {
    "gross_charges": "gross_charge_amount",
    "connect_transfers_out": "connect_transfer_amount",
    "processing_fees": "processing_fee_amount",
    "interchange_fees": "interchange_fee_amount",
    "dispute_fees": "dispute_fee_amount",
    "refunds": "refund_amount",
    "reversals": "reversal_amount",
}
# The only monthly columns that orphan events contribute to.
_ORPHAN_COLUMNS = ("dispute_fees", "refunds", "net_revenue_settled")


@cache
def revenue_terms() -> Mapping[str, Column]:
    """Return expressions for a charge mart row's contribution to each money column, in cents."""
    return {
        **{name: cents(source) for name, source in _SUM_SOURCE_COLUMNS.items()},
        "gross_charges_settled": cents_if_settled("gross_charge_amount"),
        "net_revenue_settled": cents_if_settled("net_revenue"),
        "net_revenue_in_flight": in_flight_cents(),
    }


def aggregate_charges(pnl: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the charges and sum their `revenue_terms` per month and addon list."""
    grouped = pnl.groupBy(
        col("charge_month").alias("recognized_month"),
        col("addon_types").alias("addon_type"),
    )
    return grouped.agg(
        count_distinct("charge_id").alias("charge_count"),
        count_if("is_settled").alias("settled_charge_count"),
        *[F.sum(term).alias(name) for name, term in revenue_terms().items()],
        *extra_aggs,
    )


def format_monthly_totals(totals: DataFrame) -> DataFrame:
    """Convert totals in cents to the monthly mart schema."""
    return totals.select(*_output_columns())


@cache
def _output_columns() -> Sequence[Column]:
    metrics = {name: dollars(name) for name in revenue_terms()}
    metrics["net_take_rate_settled"] = safe_ratio(
        "net_revenue_settled", "gross_charges_settled"
    )
    return [metrics.get(name, col(name)).alias(name) for name in _SCHEMA.names]


def compute_attributed_revenue(pnl: DataFrame, is_stored: bool = False) -> DataFrame:
    """Aggregate the charge mart by month and addon list; each multi-addon list is its own group.

    Counting distinct ids in a stored mart requires a shuffle. The count is computed separately to
    avoid shuffling all the partial sums with every id.
    """
    totals, keys = aggregate_charges(pnl), ("recognized_month", "addon_type")
    if is_stored:
        parts = [totals.select(*keys, "charge_count"), totals.drop("charge_count")]
        metrics = [F.max(name).alias(name) for name in totals.drop(*keys).columns]
        totals = union_all(parts, fill_missing=True).groupBy(*keys).agg(*metrics)
    return format_monthly_totals(totals)


def _orphan_terms(
    subtype_cents: Callable[[str], Column], total_cents: Column
) -> dict[str, Column]:
    """Return orphan contributions in cents. Every event is a settled cost, even a capture."""
    return dict(
        zip(
            _ORPHAN_COLUMNS,
            [subtype_cents("dispute_fee"), subtype_cents("refund"), -total_cents],
        )
    )


def aggregate_events_as_orphans(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events by month and `extra_keys`, treating every event as an orphan."""
    terms = _orphan_terms(lambda subtype: cents(amount_of(subtype)), cents("amount"))
    contributions = events.withColumns(
        {"recognized_month": month_start("event_at"), **terms}
    )
    return merge_orphan_totals(contributions, *extra_keys)


def merge_orphan_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial totals computed from disjoint sets of events."""
    sums = [F.sum(name).alias(name) for name in _ORPHAN_COLUMNS]
    return totals.groupBy("recognized_month", *extra_keys).agg(*sums)


def aggregate_orphan_events(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate events with no succeeded charge by month. Only sums per charge id are shuffled."""
    succeeded_ids = get_distinct_charge_ids(filter_succeeded_charges(charges))
    per_charge = aggregate_events_as_orphans(activity, "charge_id")
    return merge_orphan_totals(per_charge.join(succeeded_ids, "charge_id", "left_anti"))


def compute_unattributed_revenue(totals: DataFrame) -> DataFrame:
    """Convert monthly orphan totals to the mart schema, with other counts and amounts set to 0."""
    columns = {
        **{
            f.name: lit(0).cast(f.dataType)
            for f in _SCHEMA
            if f.dataType in (LONG, MONEY)
        },
        **{name: dollars(name) for name in _ORPHAN_COLUMNS},
        "addon_type": lit(UNATTRIBUTED),
        "net_take_rate_settled": lit(None).cast(RATE),
    }
    return totals.withColumns(columns).select(*_SCHEMA.names)


def summarize_months(
    pnl: DataFrame, orphan_totals: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Build the monthly mart from the charge mart and the monthly orphan totals."""
    return compute_attributed_revenue(pnl, is_stored).unionByName(
        compute_unattributed_revenue(orphan_totals)
    )


def build_monthly_from_marts(ledger: DataFrame, pnl: DataFrame) -> DataFrame:
    """Build the monthly mart from the stored event ledger and charge mart."""
    orphan_totals = aggregate_events_as_orphans(ledger.filter("is_orphan_activity"))
    return summarize_months(pnl, orphan_totals, is_stored=True)


def build_monthly(raw: RawTables) -> DataFrame:
    """Build the monthly mart with a single scan of each raw table.

    Events are aggregated by charge id and month. Totals with no succeeded charge keep their event
    month and go through the same pipeline as charges, differing only in the final aggregation.
    """
    succeeded = filter_succeeded_charges(raw.charges)
    is_orphan = col("is_orphan")
    hot_keys = find_hot_keys(succeeded, "charge_id")
    totals = compute_event_totals(
        raw.activity.withColumn("month", month_start("event_at")), "month"
    )
    joined = skew_join(
        totals, succeeded, "charge_id", "left", hot=(), hot_right=hot_keys
    )
    joined = joined.withColumn("is_orphan", isnull("charge_status")).withColumn(
        "charged_at", when(is_orphan, col("month")).otherwise(col("charged_at"))
    )

    month = col("charge_month").alias("recognized_month")
    addon = (
        when(is_orphan, UNATTRIBUTED).otherwise(col("addon_types")).alias("addon_type")
    )
    # Rows are still partitioned by charge id, so grouping by it to count ids needs no shuffle.
    pnl = compute_grouped_pnl(joined, raw.journal, hot_keys, "is_orphan")
    partial_aggs, final_aggs = _charge_and_orphan_aggregates()
    return format_monthly_totals(
        pnl.groupBy("charge_id", month, addon, is_orphan)
        .agg(*partial_aggs)
        .groupBy("recognized_month", "addon_type", is_orphan)
        .agg(count_if(~is_orphan).alias("charge_count"), *final_aggs)
    )


@cache
def _charge_and_orphan_aggregates() -> tuple[Sequence[Column], Sequence[Column]]:
    """Return the partial and final aggregate expressions for charge and orphan P&L rows."""
    orphan_terms = _orphan_terms(
        lambda subtype: col(f"{subtype}_cents"), col("all_cents")
    )
    charge_terms = {
        **revenue_terms(),
        "settled_charge_count": col("is_settled").cast("int"),
    }
    partial_aggs = [
        F.sum(when(col("is_orphan"), orphan_terms.get(name, 0)).otherwise(term)).alias(
            name
        )
        for name, term in charge_terms.items()
    ]
    return partial_aggs, [F.sum(name).alias(name) for name in charge_terms]


def sort_monthly_report(monthly: DataFrame) -> DataFrame:
    """Sort by month, then addon type, with nulls last."""
    return monthly.orderBy(
        asc_nulls_last("recognized_month"), asc_nulls_last("addon_type")
    )


def write_monthly(monthly: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored monthly mart."""
    return warehouse.publish_mart("revenue_monthly", monthly)


def revenue_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly revenue mart and return it in report order.

    Use `net_revenue_settled` for reporting. `net_revenue_in_flight` estimates revenue for charges
    with a pending transfer, as the gross amount minus the expected transfer.
    """
    monthly = build_monthly(read_raw(spark, data_dir))
    return sort_monthly_report(write_monthly(monthly, Warehouse.at(spark, out_dir)))


def revenue_monthly_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue attributed to succeeded charges."""
    return compute_attributed_revenue(build_pnl(read_raw(spark, data_dir)))


def revenue_monthly_orphan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unattributed monthly revenue from events with no succeeded charge."""
    charges = read_table(spark, data_dir, "raw_charges")
    activity = read_table(spark, data_dir, "raw_activity")
    return compute_unattributed_revenue(aggregate_orphan_events(charges, activity))
