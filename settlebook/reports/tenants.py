"""Tenant reports: rankings, revenue movements, cohort retention, and dispute and refund rates.

Per-tenant windows run over one row per month, so large tenants do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from settlebook.domain import COLLECTED_STATUSES
from settlebook.functions.dates import month_from_number, month_number
from settlebook.functions.events import is_subtype
from settlebook.functions.money import cents, dollars, safe_ratio, zero_if_null
from settlebook.functions.text import first_label
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.operators.running import add_row_number
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.operators.slices import Ordering
from settlebook.reports.allocation import tenant_monthly_revenue
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw, read_table

_TRAILING_MONTHS = 3
# Maps the disputed and refunded charge statuses to their corresponding event subtypes.
_DISPUTE_REFUND_SUBTYPES = {"disputed": "dispute_fee", "refunded": "refund"}


def _select_valid_tenant_months(tenant_months: DataFrame, amount_col: str) -> DataFrame:
    """Drop rows with a null tenant or month; select `dbtenant_id`, `month` number and `cents`."""
    return tenant_months.dropna(subset=["dbtenant_id", "charge_month"]).select(
        "dbtenant_id",
        month_number("charge_month").alias("month"),
        cents(amount_col).alias("cents"),
    )


def rank_tenants(tenant_months: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top tenants by settled net revenue, with their previous month's rank."""
    revenue = materialize(
        _select_valid_tenant_months(tenant_months, "net_revenue_settled")
    )
    ranked = add_row_number(
        revenue, "rank", Ordering([-col("cents"), "dbtenant_id"], ["month"])
    )
    rank = col("rank").cast("int")
    previous_ranks = ranked.select(
        "dbtenant_id", (col("month") + 1).alias("month"), rank.alias("previous_rank")
    )
    cumulative_cents = F.sum("cents").over(Window.partitionBy("month").orderBy("rank"))
    return (
        ranked.filter(col("rank") <= top_n)
        .join(previous_ranks, ["dbtenant_id", "month"], "left")
        .join(revenue.groupBy("month").agg(F.sum("cents").alias("total")), "month")
        .select(
            month_from_number("month").alias("charge_month"),
            rank.alias("tenant_rank"),
            "dbtenant_id",
            dollars("cents").alias("net_revenue_settled"),
            safe_ratio("cents", "total").alias("revenue_share"),
            safe_ratio(cumulative_cents, "total").alias("cumulative_share"),
            "previous_rank",
        )
    )


def compute_revenue_movements(tenant_months: DataFrame) -> DataFrame:
    """Break down monthly changes in gross by tenant movement type, treating negative gross as 0."""
    tenant_window = Window.partitionBy("dbtenant_id").orderBy("month")
    month = col("month")
    current = col("now")
    previous = col("before")
    month_over_month = (
        _select_valid_tenant_months(tenant_months, "gross_charges")
        .withColumn("now", greatest("cents", lit(0)))
        .withColumns(
            {
                "before": zero_if_null(
                    F.max(current).over(tenant_window.rangeBetween(-1, -1))
                ),
                "is_known": F.max(current > 0).over(
                    tenant_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "continues": lead(month).over(tenant_window).eqNullSafe(month + 1),
            }
        )
    )

    def build_struct(**fields: Column) -> Column:
        return struct(*[value.alias(name) for name, value in fields.items()])

    observed = build_struct(
        month=month, before=previous, now=current, is_observed=lit(True)
    )
    # Impute zero gross for the next month if the tenant has no row for it.
    imputed = build_struct(
        month=month + 1, before=current, now=lit(0), is_observed=lit(False)
    )
    transitions = when(col("continues"), array(observed)).otherwise(
        array(observed, imputed)
    )
    movement = first_label(
        {
            "returned": (previous == 0) & (current > 0) & col("is_known"),
            "new": (previous == 0) & (current > 0),
            "lost": (previous > 0) & (current == 0),
            "expanded": current > previous,
            "contracted": current < previous,
            "unchanged": current > 0,
        }
    )
    movements = (
        month_over_month.select("is_known", inline(transitions))
        .groupBy(
            month_from_number(month).alias("charge_month"), movement.alias("movement")
        )
        .agg(
            count("*").alias("tenant_count"),
            dollars(F.sum(previous)).alias("previous_gross"),
            dollars(F.sum(current)).alias("current_gross"),
            dollars(F.sum(current - previous)).alias("gross_change"),
            F.max("is_observed").alias("is_observed"),
        )
    )
    # The unpartitioned window is safe: at most seven rows per calendar month remain.
    is_in_observed_range = F.max("is_observed").over(
        Window.orderBy(desc("charge_month"))
    )
    return (
        movements.withColumn("has_happened", is_in_observed_range)
        .filter("has_happened AND movement IS NOT NULL")
        .drop("is_observed", "has_happened")
    )


def compute_cohort_retention(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute monthly tenant retention per addon, with cohorts defined by month of first use."""
    entries = journal.dropna(subset=["dbtenant_id", "addon_type"])
    charge_months = (
        filter_succeeded_charges(charges)
        .select("charge_id", month_number("charged_at").alias("month"))
        .dropna()
        .distinct()
    )
    active_counts = materialize(
        skew_join(entries, charge_months, "charge_id")
        .groupBy("dbtenant_id", "addon_type")
        .agg(F.min("month").alias("cohort"), collect_set("month").alias("months"))
        .select("addon_type", "cohort", explode("months").alias("month"))
        .groupBy("addon_type", "cohort", "month")
        .count()
    )
    month_spine = (
        active_counts.filter("month = cohort")
        .withColumn("last", active_counts.agg(F.max("month")).scalar())
        .withColumn("month", explode(sequence("cohort", "last")))
        .withColumnRenamed("count", "cohort_size")
    )
    return month_spine.join(
        active_counts, ["addon_type", "cohort", "month"], "left"
    ).select(
        "addon_type",
        month_from_number("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "cohort_size",
        zero_if_null("count").alias("active_tenants"),
        (zero_if_null("count") / col("cohort_size")).alias("retention"),
    )


def compute_dispute_refund_rates(raw: RawTables) -> DataFrame:
    """Compute dispute and refund counts and trailing rates per tenant and month.

    Only collected charges are included.
    """
    status = col("charge_status")
    collected = raw.charges.filter(status.isin(*COLLECTED_STATUSES)).dropna(
        subset="created_at"
    )
    events = raw.activity.filter(is_subtype(*_DISPUTE_REFUND_SUBTYPES.values()))
    charges = (
        collected.select("charge_id", "created_at", "charge_status")
        .unionByName(
            events.select("charge_id", "event_subtype"), allowMissingColumns=True
        )
        .groupBy("charge_id")
        .agg(
            month_number(F.min("created_at")).alias("month"),
            *[
                F.max((status == outcome) | is_subtype(subtype)).alias(outcome)
                for outcome, subtype in _DISPUTE_REFUND_SUBTYPES.items()
            ],
        )
        .dropna(subset="month")
    )
    tenants = raw.journal.select("charge_id", "dbtenant_id").dropna()
    monthly_counts = (
        skew_join(
            tenants.distinct(),
            charges,
            "charge_id",
            hot=find_hot_keys(tenants, "charge_id"),
        )
        .groupBy("dbtenant_id", "month")
        .agg(
            count("*").alias("charge_count"),
            *[
                count_if(outcome).alias(f"{outcome}_count")
                for outcome in _DISPUTE_REFUND_SUBTYPES
            ],
        )
    )
    tenant_window = Window.partitionBy("dbtenant_id").orderBy("month")
    trailing_window = tenant_window.rangeBetween(1 - _TRAILING_MONTHS, 0)

    def compute_trailing_rate(count_col: str) -> Column:
        return F.sum(count_col).over(trailing_window) / F.sum("charge_count").over(
            trailing_window
        )

    return monthly_counts.select(
        "dbtenant_id",
        month_from_number("month").alias("charge_month"),
        "charge_count",
        "disputed_count",
        "refunded_count",
        compute_trailing_rate("disputed_count").alias("dispute_rate_3m"),
        compute_trailing_rate("refunded_count").alias("refund_rate_3m"),
    )


def top_tenants_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Rank each month's top tenants and report revenue concentration.

    Tenants are ranked by settled net revenue. Shares are relative to the monthly total across all
    tenants, and `previous_rank` may exceed `top_n`.
    """
    return rank_tenants(tenant_monthly_revenue(spark, data_dir, out_dir), top_n)


def tenant_revenue_movement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute the monthly change in gross to new, returned, expanded, contracted or lost tenants.

    A month without positive gross counts as 0, so a tenant is classified as lost when its gross
    drops to 0 and as returned when it becomes positive again.
    """
    return compute_revenue_movements(tenant_monthly_revenue(spark, data_dir, out_dir))


def tenant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of tenants still using an addon in each month since their first use.

    Returns one row per addon, cohort month and month offset, including months with no active
    tenants.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return compute_cohort_retention(
        charges, read_table(spark, data_dir, "raw_journal_entries")
    )


def tenant_dispute_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's trailing three-month dispute and refund rates.

    Includes refunded and disputed charges, which the marts exclude. A charge counts as disputed or
    refunded if it has that status or a corresponding dispute fee or refund event at any time.
    """
    return compute_dispute_refund_rates(read_raw(spark, data_dir))
