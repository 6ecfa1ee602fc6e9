"""Measure how reporting basis, duplicates and time zones affect the marts' monthly metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from settlebook.domain import CAPTURE, OTHER_CATEGORY
from settlebook.functions import ColumnOrName, as_column
from settlebook.functions.dates import date_of, month_start
from settlebook.functions.events import amount_of, event_time_to_utc, signed_amount
from settlebook.functions.money import cents, cents_or_zero, dollars, zero_if_null
from settlebook.incremental.merges import get_latest_loaded_rows
from settlebook.models.facts import deduplicate_charges
from settlebook.models.ledger import build_ledger
from settlebook.models.monthly import (
    build_monthly,
    summarize_months,
    aggregate_orphan_events,
)
from settlebook.models.pnl import build_pnl, in_flight_cents
from settlebook.operators.skew import skew_join
from settlebook.operators.unions import union_all
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw, read_table


def build_revenue_bridge(
    ledger: DataFrame, pnl: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Reconcile the ledger's signed total to reported revenue, itemizing each adjustment.

    Gross comes from the charges instead of the captures; events of other subtypes are not
    deducted; orphan captures count as cost; unsettled charges are projected. Any residual comes
    from null amounts and conflicting duplicates.
    """
    is_orphan = col("is_orphan_activity")
    captured_cents = cents(amount_of(CAPTURE))
    is_other = col("revenue_category") == OTHER_CATEGORY
    projection = zero_if_null(in_flight_cents()) - cents_or_zero("net_revenue")
    steps = [
        "ledger_net",
        "gross_basis",
        "other_events",
        "orphan_charges",
        "in_flight_projection",
    ]
    monthly_totals = _sum_per_month(
        _select_monthly_metrics(
            ledger,
            when(is_orphan, col("event_month")).otherwise(col("charge_month")),
            ledger_net=cents("net_amount"),
            gross_basis=when(~is_orphan, -captured_cents),
            other_events=when(~is_orphan & is_other, cents("amount")),
            orphan_charges=when(is_orphan, -2 * captured_cents),
        ),
        _select_monthly_metrics(
            pnl,
            "charge_month",
            gross_basis=cents("gross_charge_amount"),
            in_flight_projection=when(~col("is_settled"), projection),
        ),
        _select_monthly_metrics(
            monthly,
            "recognized_month",
            reported_net=sum(
                map(cents_or_zero, ["net_revenue_settled", "net_revenue_in_flight"])
            ),
        ),
    )
    unexplained = col("reported_net") - sum(map(col, steps))
    return _convert_to_dollars(
        monthly_totals, [*steps, "reported_net"], unexplained=unexplained
    )


def deduplicate_raw_tables(raw: RawTables) -> RawTables:
    """Return the raw tables with only the latest loaded row for each charge and transaction."""
    return raw._replace(
        charges=materialize(get_latest_loaded_rows(raw.charges, "charge_id")),
        activity=materialize(
            get_latest_loaded_rows(raw.activity, "balance_transaction_id")
        ),
    )


def compare_to_deduplicated(reported: DataFrame, deduped: DataFrame) -> DataFrame:
    """Compare monthly gross and settled net revenue in the reported and deduplicated marts."""
    gross = cents("gross_charges")
    net = cents("net_revenue_settled")
    monthly_totals = _sum_per_month(
        _select_monthly_metrics(
            reported, "recognized_month", reported_gross=gross, reported_net_settled=net
        ),
        _select_monthly_metrics(
            deduped, "recognized_month", clean_gross=gross, clean_net_settled=net
        ),
    )
    return _convert_to_dollars(
        monthly_totals,
        ["reported_gross", "clean_gross", "reported_net_settled", "clean_net_settled"],
        net_distortion=col("reported_net_settled") - col("clean_net_settled"),
    )


def compare_event_timezones(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate events by month using both stored and UTC-converted timestamps."""
    time_by_zone = {"stored": col("event_at"), "utc": event_time_to_utc("event_at")}
    zone_structs = [
        struct(
            lit(zone).alias("clock"),
            month_start(event_time).alias("event_month"),
            (date_of(event_time) < date_of("charged_at")).alias("is_before_charge"),
        )
        for zone, event_time in time_by_zone.items()
    ]

    def sum_for_zone(zone: str, value: Column) -> Column:
        return zero_if_null(F.sum(when(col("clock") == zone, value)))

    net = cents(signed_amount("amount"))
    is_early = col("is_before_charge").cast("int")
    columns = ("event_at", "charge_id", "event_subtype", "amount")
    events = activity.select(*columns).dropna(subset="event_at")
    return (
        skew_join(events, deduplicate_charges(charges), "charge_id", "left")
        .select("*", inline(array(*zone_structs)))
        .groupBy("event_month")
        .agg(
            *[
                sum_for_zone(zone, lit(1)).alias(f"{zone}_event_count")
                for zone in time_by_zone
            ],
            *[
                dollars(sum_for_zone(zone, net)).alias(f"{zone}_net_amount")
                for zone in time_by_zone
            ],
            *[
                sum_for_zone(zone, is_early).alias(f"{zone}_before_charge_count")
                for zone in time_by_zone
            ],
        )
    )


def _select_monthly_metrics(
    df: DataFrame, month: ColumnOrName, **metrics: Column
) -> DataFrame:
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.select(as_column(month).alias("recognized_month"), *metric_columns)


def _sum_per_month(*dfs: DataFrame) -> DataFrame:
    """Union the inputs by name and sum each metric per month; missing or null values count as 0."""
    combined = union_all(dfs, fill_missing=True)
    sums = [zero_if_null(F.sum(name)).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("recognized_month").agg(*sums)


def _convert_to_dollars(
    df: DataFrame, metric_names: Sequence[str], **derived: Column
) -> DataFrame:
    dollar_columns = [dollars(name).alias(name) for name in [*metric_names, *derived]]
    return df.withColumns(derived).select("recognized_month", *dollar_columns)


def ledger_to_monthly_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge the ledger's signed total to the monthly mart's revenue, itemizing each adjustment.

    For each month, `ledger_net` plus the four adjustments equals `reported_net`, apart from an
    `unexplained` residual caused by nulls and conflicting duplicates.
    """
    raw = read_raw(spark, data_dir)
    pnl = materialize(build_pnl(raw))
    monthly = summarize_months(pnl, aggregate_orphan_events(raw.charges, raw.activity))
    return build_revenue_bridge(build_ledger(raw), pnl, monthly)


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how much duplicate charge and transaction ids distort the monthly report.

    The `clean_*` metrics use only the latest loaded row for each charge and transaction.
    """
    raw = read_raw(spark, data_dir)
    return compare_to_deduplicated(
        build_monthly(raw), build_monthly(deduplicate_raw_tables(raw))
    )


def timezone_cutoff_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the month-end cutoff impact of converting event times to UTC to match charge times.

    For each month, report the event count, net amount and number of events dated before their
    charge, using both stored and UTC timestamps.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return compare_event_timezones(charges, read_table(spark, data_dir, "raw_activity"))
