"""Full rebuild pipeline. Every step overwrites its output, so an interrupted run is safe to rerun.

Each mart's published version stays readable until the new version built alongside it is complete.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from settlebook.functions.money import sum_money
from settlebook.models.marts import Marts, BuildRun, try_build_marts, build_marts
from settlebook.models.monthly import sort_monthly_report
from settlebook.operators.unions import union_all
from settlebook.plans.catalog import publish_catalog
from settlebook.plans.load import load_archived_feed, load_files
from settlebook.quality.suites import check_models, check_raw_tables
from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, create_empty_df, read_raw
from settlebook.sources.schemas import FEED_SCHEMAS, MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The column summed to produce each mart's control total.
_CONTROL_COLUMNS = {
    "ledger_events": "net_amount",
    "charge_pnl": "net_revenue",
    "revenue_monthly": "net_revenue_settled",
    "quality_alerts": "amount",
}
# A run without an output directory must not overwrite the catalog entries of the real marts.
_SCRATCH_PREFIX = "scratch_"


def compute_control_totals(marts: Marts) -> DataFrame:
    """Return each mart's row count and control total, for reconciling builds."""
    return union_all(
        _compute_control_total(name, df) for name, df in marts._asdict().items()
    )


def _compute_control_total(mart: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(mart).alias("mart"),
        count("*").alias("row_count"),
        sum_money(_CONTROL_COLUMNS[mart]).alias("control_total"),
    )


def publish_and_report(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Publish the marts that build successfully and return a snapshot of every mart's status."""
    run = try_build_marts(raw, warehouse)
    return materialize(
        union_all(_get_mart_status(mart, run, warehouse) for mart in MART_SCHEMAS)
    )


def _get_mart_status(mart: str, run: BuildRun, warehouse: Warehouse) -> DataFrame:
    version = warehouse.edition(mart)
    df = (
        warehouse.read_mart(mart)
        if version
        else create_empty_df(warehouse.spark, MART_SCHEMAS[mart])
    )
    return _compute_control_total(mart, df).select(
        lit(run.number).alias("run_no"),
        "mart",
        lit(run.outcome(mart)).alias("outcome"),
        lit(version and version.number).cast("int").alias("visible_run_no"),
        "row_count",
        "control_total",
    )


def _build_and_test(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Build marts from the warehouse's raw layer. Test failures are saved and logged, not raised."""
    spark = warehouse.spark
    data_dir = warehouse.path("raw")
    raw = read_raw(spark, data_dir)
    marts = build_marts(raw, warehouse)
    publish_catalog(data_dir, warehouse, prefix)
    model_test_results = check_models(raw, marts.ledger_events, marts.charge_pnl)
    reports = run_in_parallel(
        spark,
        lambda: warehouse.replace("tests/raw_table_tests", check_raw_tables(raw)),
        lambda: warehouse.replace("tests/model_tests", model_test_results),
    )
    failed_tests = union_all(report.select("status") for report in reports).filter(
        "status = 'fail'"
    )
    if failure_count := failed_tests.count():
        logger.warning(
            "%d declared tests failed; see %s", failure_count, warehouse.path("tests")
        )
    return sort_monthly_report(marts.revenue_monthly)


def build_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Rebuild and publish the views and the four marts.

    Returns each mart's row count and a control total of its main amount column, for reconciling
    builds. Rows from previous builds are fully replaced, unless this build fails.
    """
    warehouse = Warehouse.at(spark, out_dir)
    marts = build_marts(read_raw(spark, data_dir), warehouse)
    publish_catalog(data_dir, warehouse, prefix if out_dir else _SCRATCH_PREFIX)
    return compute_control_totals(marts)


def publish_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild as many marts as possible and report the state of all four as visible to Finance.

    A mart's `outcome` is 'published', 'failed', or 'skipped' if an upstream mart failed. A failed
    or skipped mart keeps all its previous rows. `visible_run_no` is the run that built the visible
    rows, or null if the mart has never been published.
    """
    return publish_and_report(read_raw(spark, data_dir), Warehouse.at(spark, out_dir))


def run_from_files(
    spark: SparkSession,
    charges: str,
    activity: str,
    journal: str,
    out_dir: str,
    prefix: str = "",
) -> DataFrame:
    """Load the three feeds' CSV files, build and test the marts, and return monthly revenue."""
    load_files(spark, charges, activity, journal, out_dir)
    return _build_and_test(Warehouse.at(spark, out_dir), prefix)


def files_to_monthly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Load the three archived CSV feeds, build and test the marts, and return monthly revenue.

    Rejected lines are quarantined and excluded, so the events of a rejected charge become orphans.
    Test failures are saved under `tests`, and neither remove rows nor stop the run.
    """
    warehouse = Warehouse.at(spark, out_dir)
    run_in_parallel(
        spark,
        *(
            partial(load_archived_feed, feed, data_dir, warehouse)
            for feed in FEED_SCHEMAS
        ),
    )
    return _build_and_test(warehouse, prefix if out_dir else _SCRATCH_PREFIX)
