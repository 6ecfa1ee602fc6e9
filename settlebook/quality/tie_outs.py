"""Reconcile metrics that must match between two marts.

Marts can be rebuilt independently, and the ledger can be rebuilt one month at a time. A mismatch
indicates that the marts were built from different snapshots of the raw tables.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from settlebook.functions.events import amount_of
from settlebook.functions.money import sum_money, zero_if_null
from settlebook.models import alerts
from settlebook.models.marts import Marts, build_marts, read_marts
from settlebook.models.pnl import OUTFLOW_COLUMNS
from settlebook.operators.unions import union_all
from settlebook.sources.raw import read_raw
from settlebook.sources.warehouse import Warehouse


class _MartMetric(NamedTuple):
    """A mart name and the aggregate expression that computes a metric from it."""

    mart: str
    total: Column


def _get_tie_out_metrics() -> dict[str, tuple[_MartMetric, _MartMetric]]:
    """Map each metric name to its definitions in the source mart and the derived mart."""
    ledger, pnl, monthly, alert_mart = Marts._fields
    is_orphan = col("is_orphan_activity")
    is_settled = col("is_settled")
    has_charges = col("charge_count") > 0

    def build_alert_metrics(
        rule: alerts.AlertRule, mart: str
    ) -> tuple[_MartMetric, _MartMetric]:
        return (
            _MartMetric(mart, count_if(expr(rule.condition))),
            _MartMetric(alert_mart, count_if(col("alert_type") == rule.alert_type)),
        )

    return {
        "attributed_events": (
            _MartMetric(ledger, count_if(~is_orphan)),
            _MartMetric(pnl, zero_if_null(F.sum("event_count"))),
        ),
        **{
            column: (
                _MartMetric(ledger, sum_money(when(~is_orphan, amount_of(subtype)))),
                _MartMetric(pnl, sum_money(column)),
            )
            for subtype, column in OUTFLOW_COLUMNS.items()
        },
        "gross_charges": (
            _MartMetric(pnl, sum_money("gross_charge_amount")),
            _MartMetric(monthly, sum_money("gross_charges")),
        ),
        "net_revenue_settled": (
            _MartMetric(pnl, sum_money(when(is_settled, col("net_revenue")))),
            _MartMetric(
                monthly, sum_money(when(has_charges, col("net_revenue_settled")))
            ),
        ),
        "unattributed_cost": (
            _MartMetric(ledger, sum_money(when(is_orphan, col("amount")))),
            _MartMetric(
                monthly, sum_money(when(~has_charges, -col("net_revenue_settled")))
            ),
        ),
        **{
            rule.alert_type: build_alert_metrics(rule, ledger)
            for rule in alerts.EVENT_RULES
        },
        **{
            rule.alert_type: build_alert_metrics(rule, pnl) for rule in alerts.PNL_RULES
        },
    }


def reconcile_marts(marts: Marts) -> DataFrame:
    """Return one row per metric with its source and derived values, scanning each mart once."""
    metrics_by_mart: dict[str, list[Column]] = {name: [] for name in Marts._fields}
    for metric_name, definitions in _get_tie_out_metrics().items():
        for side, (mart, agg_expr) in zip(("source", "derived"), definitions):
            metrics_by_mart[mart].append(
                struct(lit(metric_name), lit(side), lit(mart), agg_expr.cast("double"))
            )
    metrics_df = union_all(
        df.agg(array(*metrics_by_mart[name]).alias("readings")).select(
            inline("readings").alias("figure", "side", "mart", "value")
        )
        for name, df in marts._asdict().items()
    )
    comparison_df = metrics_df.groupBy("figure").agg(
        *[
            F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
            for side in ("source", "derived")
            for name in ("mart", "value")
        ]
    )
    values_match = col("source_value") == col("derived_value")
    return comparison_df.withColumn(
        "status", when(values_match, "pass").otherwise("fail")
    )


def mart_tie_outs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the marts, reading them from `out_dir` if given and building them otherwise.

    The result has one row per shared metric, with its value in both the source mart and the
    derived mart.
    """
    warehouse = Warehouse.at(spark, out_dir)
    if out_dir:
        return reconcile_marts(read_marts(warehouse))
    return reconcile_marts(build_marts(read_raw(spark, data_dir), warehouse))
