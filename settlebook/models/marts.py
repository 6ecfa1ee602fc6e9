"""Build and publish the four marts in dependency order."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from settlebook.models.alerts import build_alerts, collect_alerts, store_alerts
from settlebook.models.enrichment import (
    classify_activity,
    enrich_charges,
    roll_up_journal,
)
from settlebook.models.ledger import build_ledger, write_ledger
from settlebook.models.monthly import (
    build_monthly,
    build_monthly_from_marts,
    write_monthly,
)
from settlebook.models.pnl import build_pnl, store_pnl
from settlebook.models.shared_inputs import shared_by_marts
from settlebook.models.staging import clean_activity, clean_charges, clean_journal
from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import scratch_scope
from settlebook.sources.raw import RawTables, read_raw, read_table
from settlebook.sources.schemas import INPUT_SCHEMAS, MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each view and mart to the function that builds it from the raw tables.
MODELS: dict[str, Callable[[RawTables], DataFrame]] = {
    "stage_charges": lambda raw: clean_charges(raw.charges),
    "stage_activity": lambda raw: clean_activity(raw.activity),
    "stage_journal": lambda raw: clean_journal(raw.journal),
    "journal_rollup": lambda raw: roll_up_journal(raw.journal),
    "charges_enriched": lambda raw: enrich_charges(raw.charges, raw.journal),
    "activity_classified": classify_activity,
    "ledger_events": build_ledger,
    "charge_pnl": build_pnl,
    "revenue_monthly": build_monthly,
    "quality_alerts": build_alerts,
}
TABLE_NAMES = (*INPUT_SCHEMAS, *MODELS)


class Marts(NamedTuple):
    """The mart DataFrames, with fields named after their tables."""

    ledger_events: DataFrame
    charge_pnl: DataFrame
    revenue_monthly: DataFrame
    quality_alerts: DataFrame


class BuildRun(NamedTuple):
    """The result of a rebuild: the published marts and the errors of those that failed."""

    number: int
    published: dict[str, DataFrame]
    failed: dict[str, Exception]

    def outcome(self, mart: str) -> str:
        """Return the mart's status: 'published', 'failed' or 'skipped'."""
        if mart in self.published:
            return "published"
        return "failed" if mart in self.failed else "skipped"


def build_detail_marts(raw: RawTables, warehouse: Warehouse) -> list[DataFrame]:
    """Rebuild the event ledger and the charge mart in parallel, as they are independent."""
    return run_in_parallel(
        warehouse.spark, *_get_detail_build_steps(raw, warehouse).values()
    )


def try_build_marts(raw: RawTables, warehouse: Warehouse) -> BuildRun:
    """Publish each mart that can be built; a mart that fails keeps its previous version.

    The monthly and alert marts depend on the stored ledger and charge mart, and are skipped unless
    this run has published both.
    """
    warehouse = warehouse.for_next_run()
    run = BuildRun(warehouse.run_no, {}, {})

    def try_publish(mart: str, step: Callable[[], DataFrame]) -> None:
        try:
            run.published[mart] = step()
        except Exception as error:
            logger.error("%s was not published: %s", mart, error)
            run.failed[mart] = error

    def try_publish_in_parallel(**steps: Callable[[], DataFrame]) -> None:
        run_in_parallel(
            warehouse.spark, *(partial(try_publish, *step) for step in steps.items())
        )

    with scratch_scope(warehouse.spark), ExitStack() as stack:
        try:
            raw = stack.enter_context(shared_by_marts(raw))
        except Exception as error:
            # Continue so that an unreadable input is reported against the marts that read it.
            logger.warning("the marts will each read their own input: %s", error)
        try_publish_in_parallel(**_get_detail_build_steps(raw, warehouse))
        if not run.failed:
            ledger = run.published["ledger_events"]
            pnl = run.published["charge_pnl"]
            try_publish_in_parallel(
                revenue_monthly=lambda: write_monthly(
                    build_monthly_from_marts(ledger, pnl), warehouse
                ),
                quality_alerts=lambda: store_alerts(
                    collect_alerts(raw, ledger, pnl), warehouse
                ),
            )
    return run


def build_marts(raw: RawTables, warehouse: Warehouse) -> Marts:
    """Rebuild all four marts, raising the first error if any of them fails."""
    run = try_build_marts(raw, warehouse)
    if run.failed:
        raise next(iter(run.failed.values()))
    return Marts(**run.published)


def _get_detail_build_steps(
    raw: RawTables, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "ledger_events": lambda: write_ledger(build_ledger(raw), warehouse),
        "charge_pnl": lambda: store_pnl(build_pnl(raw), warehouse),
    }


def read_marts(warehouse: Warehouse) -> Marts:
    """Read the marts stored by a previous build."""
    return Marts(*map(warehouse.read_mart, Marts._fields))


def open_table(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Load an input table or model. Marts are read from `out_dir` if given, otherwise computed."""
    if name in INPUT_SCHEMAS:
        return read_table(spark, data_dir, name)
    if out_dir and name in MART_SCHEMAS:
        return Warehouse.at(spark, out_dir).read_mart(name)
    return MODELS[name](read_raw(spark, data_dir))
