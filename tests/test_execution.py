"""Tests for physical execution: scans, shuffles and partition skew."""

import re
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from settlebook.models.alerts import alert_orphan, sort_for_triage, build_journal_alerts
from settlebook.models.enrichment import classify_activity
from settlebook.models.ledger import build_ledger, ledger_events, write_ledger
from settlebook.models.marts import try_build_marts, build_marts
from settlebook.models.monthly import build_monthly
from settlebook.models.pnl import build_pnl
from settlebook.models.shared_inputs import shared_by_marts
from settlebook.operators.running import running_sum
from settlebook.operators.skew import skew_join, skew_lookup_join
from settlebook.operators.slices import Ordering
from settlebook.quality.suites import check_raw_tables
from settlebook.plans.export import export_marts_csv
from settlebook.runtime.sizing import HOT_KEY_ROWS_CONF, shuffle_partitions
from settlebook.sources.raw import read_raw
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_spec
from tests.support.sessions import FAST_CONF, SKEW_HANDLING_CONF, create_session

ROW_COUNT = 60_000
LARGE_UNSKEWED_CONF = SKEW_HANDLING_CONF | {
    HOT_KEY_ROWS_CONF: "100000",
    "spark.sql.shuffle.partitions": "97",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def published(plan_of, monkeypatch) -> dict[str, str]:
    """Capture the query plan of each mart published during the test."""
    original_publish = Warehouse.publish_mart
    plans = {}
    stdout_lock = Lock()

    def explain_and_publish(
        warehouse: Warehouse, mart: str, df: DataFrame, *partition_cols: str
    ):
        with stdout_lock:
            plans[mart] = plan_of(df)
        return original_publish(warehouse, mart, df, *partition_cols)

    monkeypatch.setattr(Warehouse, "publish_mart", explain_and_publish)
    return plans


@pytest.fixture(scope="module")
def large_raw(default_spark, sample_dir):
    """Read the sample tables with auto-broadcast disabled to simulate large inputs."""
    session = create_session(
        default_spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    return read_raw(session, sample_dir)


@pytest.fixture(scope="module")
def skewed(default_spark) -> DataFrame:
    """Return a 32-partition DataFrame in which a third of the rows share one key."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        HOT_KEY_ROWS_CONF: "1000",
    }
    df = create_session(default_spark, SKEW_HANDLING_CONF | conf).range(
        ROW_COUNT, numPartitions=32
    )
    return df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def get_largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert len(partition_ids) == ROW_COUNT
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("build", [build_ledger, build_pnl])
def test_detail_marts_scan_and_shuffle_each_input_once(large_raw, plan_of, build):
    plan = plan_of(build(large_raw))
    assert (
        count_plan_operators(plan, "Scan parquet")
        == count_plan_operators(plan, "Exchange")
        == 3
    )
    assert "EqualTo(charge_status,succeeded)" in plan
    assert "loaded_at" not in plan and "tenant_customer_id" not in plan


def test_ledger_write_uses_zstd_and_adds_no_shuffle(large_raw, tmp_path, published):
    spark = large_raw.charges.sparkSession
    write_ledger(build_ledger(large_raw), Warehouse(spark, str(tmp_path)))
    assert count_plan_operators(published["ledger_events"], "Exchange") == 3
    footers = map(
        pq.read_metadata, tmp_path.glob("marts/ledger_events/a/event_month=*/*.parquet")
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_marts_share_one_shuffle_of_charges_and_journal(
    default_spark, messy_dir, plan_of
):
    raw = read_raw(create_session(default_spark, LARGE_UNSKEWED_CONF), messy_dir)
    with shared_by_marts(raw) as shared:
        alerts = build_journal_alerts(shared.charges, shared.journal)
        plans = [
            plan_of(df) for df in (build_ledger(shared), build_pnl(shared), alerts)
        ]
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans] == [1, 1, 0]
    assert "InMemoryRelation" not in plan_of(build_pnl(shared))
    assert shuffle_partitions(raw.charges.sparkSession) == 97


@pytest.mark.parametrize(
    "settings", [LARGE_UNSKEWED_CONF, SKEW_HANDLING_CONF], ids=["even", "hot charges"]
)
def test_marts_rebuilt_from_large_tables_match_spec(
    spark, messy_dir, tmp_path, settings
):
    session = create_session(spark, FAST_CONF | settings)
    marts = build_marts(read_raw(session, messy_dir), Warehouse(session, str(tmp_path)))
    for name, df in marts._asdict().items():
        assert_matches_spec(df, name, messy_dir)


def test_unreadable_large_input_fails_dependent_marts(spark, messy_dir, tmp_path):
    session = create_session(spark, FAST_CONF | LARGE_UNSKEWED_CONF)
    raw = read_raw(session, messy_dir)
    unreadable_raw = raw._replace(
        journal=raw.journal.where("assert_true(charge_id = '') IS NULL")
    )
    result = try_build_marts(unreadable_raw, Warehouse(session, str(tmp_path)))
    assert (
        set(result.failed) == {"ledger_events", "charge_pnl"} and not result.published
    )


def test_export_minimizes_shuffles_and_writes_uncompressed_csv(
    spark, messy_dir, tmp_path, published
):
    export_marts_csv(
        create_session(spark, FAST_CONF | LARGE_UNSKEWED_CONF), messy_dir, str(tmp_path)
    )
    charge_shuffle_pattern = r"Input \[(\d+)\].*\nArguments: hashpartitioning\(.*charge_id.*ENSURE_REQUIREMENTS"
    shuffle_widths = {
        mart: re.findall(charge_shuffle_pattern, plan)
        for mart, plan in published.items()
    }
    assert [len(shuffle_widths[mart]) for mart in MART_SCHEMAS] == [1, 1, 1, 0]
    assert shuffle_widths["revenue_monthly"] == ["3"]
    for mart, schema in MART_SCHEMAS.items():
        files = tmp_path.glob(f"export/{mart}/part-*")
        assert {file.read_text().partition("\n")[0] for file in files} == {
            ",".join(schema.names)
        }


def test_monthly_revenue_scans_each_input_once(large_raw, plan_of):
    plan = plan_of(build_monthly(large_raw))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (3, 5)


def test_orphan_alerts_do_not_require_journal(spark, messy_dir, tmp_path):
    for name in ("raw_charges.parquet", "raw_activity.parquet"):
        (tmp_path / name).symlink_to(f"{messy_dir}/{name}")
    assert_matches_spec(alert_orphan(spark, str(tmp_path)), "alert_orphan", messy_dir)


def test_hot_key_preserves_predicate_pushdown_and_adds_no_shuffle(
    default_spark, sample_dir, plan_of
):
    raw = read_raw(
        create_session(default_spark, SKEW_HANDLING_CONF | {HOT_KEY_ROWS_CONF: "1000"}),
        sample_dir,
    )
    plan = plan_of(classify_activity(raw).where("event_subtype = 'refund'"))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "BroadcastExchange"),
    ) == (3, 1)
    assert (
        plan.count("EqualTo(event_subtype,refund)")
        == plan.count("raw_activity.parquet")
        == 2
    )


def test_quality_checks_share_one_scan_per_table(large_raw, plan_of):
    assert (
        count_plan_operators(plan_of(check_raw_tables(large_raw)), "Scan parquet") == 3
    )


def test_ledger_month_filter_prunes_partitions(spark, messy_dir, plan_of):
    june_df = ledger_events(spark, messy_dir).where(
        "event_month = TIMESTAMP_NTZ '2025-06-01'"
    )
    assert re.search(r"PartitionFilters: \[.*event_month", plan_of(june_df))


def test_skew_join_balances_hot_key_even_with_single_partition_or_duplicate_rows(
    skewed,
):
    lookup_df = skewed.sparkSession.range(ROW_COUNT).selectExpr(
        "id AS key", "-id AS detail"
    )
    assert get_largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    for df in (skewed, skewed.coalesce(1), skewed.select("key")):
        assert get_largest_task_share(skew_join(df, lookup_df, "key")) < 1 / 8
    assert get_largest_task_share(skew_lookup_join(skewed, lookup_df, "key")) < 1 / 8


@pytest.mark.parametrize(
    "ordering",
    [Ordering(["id"]), Ordering(["id"], ["key"]), Ordering(["key"])],
    ids=["whole table", "hot group", "tied rows"],
)
def test_running_sum_avoids_partition_skew(skewed, ordering):
    assert get_largest_task_share(running_sum(skewed, "sum", "id", ordering)) < 1 / 8


def test_sorting_tied_alerts_avoids_partition_skew(skewed):
    constant_columns = dict.fromkeys(
        ["severity", "alert_type", "balance_transaction_id"], lit("same")
    )
    alerts = skewed.selectExpr("key AS event_at").withColumns(constant_columns)
    assert get_largest_task_share(sort_for_triage(alerts)) < 1 / 8
