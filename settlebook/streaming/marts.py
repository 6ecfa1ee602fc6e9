"""Streaming charge P&L, monthly revenue and alert marts that tolerate out-of-order inputs.

A stream-stream outer join would have to stop waiting for a missing charge at some watermark.
Instead, each micro-batch recomputes the affected charges from its own rows and a persisted digest
of earlier batches. The digest stores per-charge totals, so historical events are never rescanned.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from settlebook.domain import SUCCEEDED
from settlebook.models import alerts
from settlebook.models.enrichment import classify_activity
from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.monthly import (
    merge_orphan_totals,
    format_monthly_totals,
    revenue_terms,
    aggregate_charges,
    aggregate_orphan_events,
    compute_unattributed_revenue,
)
from settlebook.models.pnl import (
    EVENT_TOTAL_INPUT_COLUMNS,
    compute_event_totals,
    merge_event_totals,
    build_pnl_from_totals,
)
from settlebook.models.staging import CONVERSION_FAILED
from settlebook.operators.skew import prune_by_keys
from settlebook.operators.unions import union_all
from settlebook.runtime.parallel import run_in_parallel
from settlebook.sources.raw import RawTables, stream_raw
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming.digest import Digest
from settlebook.streaming.runner import (
    MultiplexedStream,
    LiveTable,
    batch_writer,
    with_materialized_batch,
    start,
)


def maintain_pnl(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain the charge P&L mart from charge and activity streams and a static journal."""
    table = warehouse.patched("live/charge_pnl", "charge_id")
    inputs = MultiplexedStream(
        _filter_succeeded(raw.charges), raw.activity.select(*EVENT_TOTAL_INPUT_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        charges, activity = inputs.split(batch_df)
        digest = Digest.extend(
            warehouse,
            "charge_pnl",
            batch_id,
            charges=charges,
            totals=compute_event_totals(activity),
        )
        totals = merge_event_totals(digest.so_far("totals"))
        pnl = build_pnl_from_totals(
            digest.so_far("charges"), totals, digest.narrow(raw.journal)
        )
        table.upsert(pnl, batch_id)

    writer = batch_writer(inputs.stream, process_batch)
    return LiveTable(table.read, start(writer, "charge_pnl", warehouse, interval))


def maintain_monthly(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain the monthly revenue mart from an activity stream and static charges and journal.

    Each batch appends deltas: its charges' current contribution to their months, minus their
    previous contribution. This is how a first transfer moves a charge from in-flight to settled.
    """
    table = warehouse.patched("live/revenue_monthly", "recognized_month", "addon_type")
    deltas_table = warehouse.patched("digests/revenue_monthly/movements")
    orphans_table = warehouse.patched("digests/revenue_monthly/orphans")

    def process_batch(activity: DataFrame, batch_id: int) -> None:
        digest = Digest.extend(
            warehouse,
            "revenue_monthly",
            batch_id,
            totals=compute_event_totals(activity),
        )
        charges = digest.narrow(raw.charges)
        journal = digest.narrow(raw.journal)

        def to_deltas(totals: DataFrame, sign: int) -> DataFrame:
            return _compute_deltas(
                build_pnl_from_totals(charges, merge_event_totals(totals), journal),
                sign,
            )

        batch_totals = digest.added("totals")
        if digest.has_past:
            prior_totals = digest.earlier("totals")
            deltas = to_deltas(prior_totals.unionByName(batch_totals), +1).unionByName(
                to_deltas(prior_totals, -1)
            )
        else:
            deltas = to_deltas(batch_totals, +1)
        run_in_parallel(
            warehouse.spark,
            lambda: deltas_table.append(deltas, batch_id),
            lambda: orphans_table.append(
                aggregate_orphan_events(charges, activity), batch_id
            ),
        )
        unattributed = compute_unattributed_revenue(
            merge_orphan_totals(orphans_table.read())
        )
        table.upsert(
            _merge_deltas(deltas_table.read()).unionByName(unattributed), batch_id
        )

    writer = batch_writer(
        raw.activity.select(*EVENT_TOTAL_INPUT_COLUMNS), process_batch
    )
    return LiveTable(table.read, start(writer, "revenue_monthly", warehouse, interval))


def _compute_deltas(pnl: DataFrame, sign: int) -> DataFrame:
    """Return signed aggregates with non-null term counts, since a sum of no terms must be null."""
    term_counts = [
        count(term).alias(f"{name}_terms") for name, term in revenue_terms().items()
    ]
    return aggregate_charges(pnl, *term_counts, lit(sign).alias("sign"))


def _merge_deltas(deltas: DataFrame) -> DataFrame:
    def signed_sum(name: str) -> Column:
        return F.sum(col(name) * col("sign"))

    totals = deltas.groupBy("recognized_month", "addon_type").agg(
        *[
            signed_sum(name).alias(name)
            for name in ("charge_count", "settled_charge_count")
        ],
        *[
            when(signed_sum(f"{name}_terms") > 0, signed_sum(name)).alias(name)
            for name in revenue_terms()
        ],
    )
    return format_monthly_totals(totals)


def maintain_alerts(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain the open alerts from charge, activity and journal entry streams."""
    table = warehouse.patched("live/quality_alerts", "charge_id", "alert_type")
    inputs = MultiplexedStream(
        _filter_succeeded(raw.charges), raw.activity, raw.journal
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        charges, activity, journal = inputs.split(batch_df)
        digest = Digest.extend(
            warehouse,
            "quality_alerts",
            batch_id,
            charges=charges,
            journal=journal,
            totals=compute_event_totals(activity),
            unconverted=activity.filter(CONVERSION_FAILED),
        )
        table.replace(*_compute_alert_changes(activity, digest), batch_id)

    writer = batch_writer(inputs.stream, with_materialized_batch(process_batch))
    return LiveTable(table.read, start(writer, "quality_alerts", warehouse, interval))


def _compute_alert_changes(
    activity: DataFrame, digest: Digest
) -> tuple[DataFrame, DataFrame]:
    """Return the stale alert keys to delete and the new or recomputed alerts for a batch.

    Alerts on earlier events are re-evaluated only when their charge or its journal entries change.
    This avoids repeatedly rewriting them for a charge that receives events in every batch.
    """
    charges = digest.so_far("charges")
    journal = digest.so_far("journal")
    totals = merge_event_totals(digest.so_far("totals"))
    changed_ids = get_distinct_charge_ids(
        digest.added("charges"), digest.added("journal")
    )

    def classify(events: DataFrame) -> DataFrame:
        return classify_activity(RawTables(charges, events, journal))

    new_alerts = [
        alerts.build_event_alerts(classify(activity)),
        alerts.build_journal_alerts(charges, journal),
        alerts.build_pnl_alerts(build_pnl_from_totals(charges, totals, journal)),
    ]
    stale_ids = {
        alerts.ORPHAN: get_distinct_charge_ids(digest.added("charges")),
        alerts.CURRENCY: changed_ids,
    }
    if digest.has_past:
        events_to_recheck = prune_by_keys(digest.earlier("unconverted"), changed_ids)
        new_alerts.append(
            alerts.build_event_alerts(classify(events_to_recheck), [alerts.CURRENCY])
        )
        for rule in (alerts.MISSING_JOURNAL, alerts.MULTI_ADDON, alerts.PENDING):
            stale_ids[rule] = digest.touched
    stale_keys = (
        ids.withColumn("alert_type", lit(rule.alert_type))
        for rule, ids in stale_ids.items()
    )
    return union_all(stale_keys), union_all(new_alerts)


def _filter_succeeded(charges: DataFrame) -> DataFrame:
    return charges.filter(col("charge_status") == SUCCEEDED)


def stream_charge_pnl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the charge P&L mart as charges and their events arrive, possibly weeks apart.

    Events that precede their charge are included once it arrives. When the stream has caught up,
    the result equals `charge_pnl`.
    """
    raw = stream_raw(spark, data_dir, fixed=["raw_journal_entries"])
    return maintain_pnl(raw, Warehouse.at(spark, out_dir), interval).result()


def stream_revenue_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly revenue, moving charges from in-flight to settled as transfers arrive.

    Only activity is streamed; charges and journal must not change between runs. When the stream
    has caught up, the result equals `revenue_monthly`.
    """
    raw = stream_raw(spark, data_dir, fixed=["raw_charges", "raw_journal_entries"])
    return maintain_monthly(raw, Warehouse.at(spark, out_dir), interval).result()


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the open alerts, clearing each when its charge, journal entry or transfer arrives.

    When the stream has caught up, the result equals `quality_alerts`.
    """
    raw = stream_raw(spark, data_dir)
    return maintain_alerts(raw, Warehouse.at(spark, out_dir), interval).result()
