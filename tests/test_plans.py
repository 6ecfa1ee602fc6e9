"""End-to-end pipeline tests covering stored outputs, published tables and reruns."""

import os

import pytest

from settlebook.models import marts
from settlebook.models.pnl import build_pnl, charge_pnl
from settlebook.plans.build import (
    build_all_marts,
    files_to_monthly_report,
    publish_marts,
)
from settlebook.plans.export import export_marts_csv
from settlebook.sources.csv_export import read_csv
from settlebook.sources.schemas import MART_SCHEMAS
from tests.support.compare import assert_matches_spec, collect_rows
from tests.support.rows import charge, event, write_input_tables

CATALOG = {
    "staging.charges": "stage_charges",
    "staging.activity": "stage_activity",
    "staging.journal": "stage_journal",
    "intermediate.charges_enriched": "charges_enriched",
    "intermediate.activity_classified": "activity_classified",
    **{f"marts.{name}": name for name in MART_SCHEMAS},
}


@pytest.fixture(scope="module")
def rebuilt(spark, messy_dir, tmp_path_factory):
    """Build the marts from old inputs, fail a rebuild from new inputs midway, then retry it."""
    base_dir = tmp_path_factory.mktemp("rebuilt")
    options = {"out_dir": str(base_dir / "out"), "prefix": "rebuilt_"}
    old_tables = {
        "charges": [charge("old")],
        "activity": [event("old", event_at="2001-01-01")],
    }
    build_all_marts(
        spark, write_input_tables(str(base_dir / "old"), **old_tables), **options
    )
    assert spark.table("rebuilt_marts.ledger_events").count() == 1

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "store_pnl", lambda *_: 1 / 0)
        build_all_marts(spark, messy_dir, **options)
    build_all_marts(spark, messy_dir, **options)


@pytest.mark.usefixtures("rebuilt")
@pytest.mark.parametrize(("table", "spec"), CATALOG.items())
def test_catalog_reflects_only_latest_build(spark, messy_dir, table, spec):
    assert_matches_spec(spark.table(f"rebuilt_{table}"), spec, messy_dir)


def test_failed_rebuild_leaves_previous_mart_readable(spark, data_dir, warehouse):
    def run_with_charge(charge_id: str) -> dict:
        write_input_tables(
            data_dir, charges=[charge(charge_id)], activity=[event(charge_id)]
        )
        report = publish_marts(spark, data_dir, warehouse.root)
        return {
            row[0]: row[1:]
            for row in collect_rows(report, "mart", "outcome", "visible_run_no")
        }

    def build_failing_pnl(raw):
        return build_pnl(raw).filter("assert_true(charge_id = 'a') IS NULL")

    assert set(run_with_charge("a").values()) == {("published", 1)}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(marts, "build_pnl", build_failing_pnl)
        assert run_with_charge("b") == {
            "ledger_events": ("published", 2),
            "charge_pnl": ("failed", 1),
            "revenue_monthly": ("skipped", 1),
            "quality_alerts": ("skipped", 1),
        }
    previous_pnl_df = warehouse.read_mart("charge_pnl")
    assert set(run_with_charge("c").values()) == {("published", 3)}
    assert collect_rows(previous_pnl_df, "charge_id") == [("a",)]
    for name in MART_SCHEMAS:
        assert_matches_spec(warehouse.read_mart(name), name, data_dir)
        assert sorted(os.listdir(warehouse.path(f"marts/{name}"))) == ["a", "b"]


def test_catalog_reflects_single_mart_rebuild(spark, data_dir, warehouse):
    build_all_marts(
        spark, write_input_tables(data_dir), warehouse.root, prefix="alone_"
    )
    for expected_count, charge_id in enumerate("ab", start=1):
        write_input_tables(
            data_dir, charges=[charge(charge_id)], activity=[event(charge_id)]
        )
        charge_pnl(spark, data_dir, warehouse.root)
        assert spark.table("alone_marts.charge_pnl").count() == expected_count


def test_activity_classified_view_salts_hot_keys(spreading_spark, messy_dir, warehouse):
    build_all_marts(spreading_spark, messy_dir, warehouse.root, prefix="hot_")
    view = "hot_intermediate.activity_classified"
    assert "_salt" in spreading_spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
    assert_matches_spec(spreading_spark.table(view), "activity_classified", messy_dir)


def test_publishing_never_drops_a_managed_table(spark, empty_dir, warehouse):
    spark.sql("CREATE DATABASE taken_raw")
    spark.range(3).write.saveAsTable("taken_raw.raw_charges")
    with pytest.raises(ValueError, match="not an external table"):
        build_all_marts(spark, empty_dir, warehouse.root, prefix="taken_")
    assert spark.table("taken_raw.raw_charges").count() == 3


def test_csv_pipeline_writes_rejected_lines_and_test_results(
    spark, messy_dir, warehouse
):
    files_to_monthly_report(spark, messy_dir, warehouse.root, prefix="files_")

    def read_output(pattern: str):
        return spark.read.parquet(warehouse.path(pattern))

    assert_matches_spec(
        read_output("quarantine/*").drop("line"), "csv_rejected_lines", messy_dir
    )
    assert_matches_spec(
        read_output("raw/raw_charges.parquet"), "load_charges_csv", messy_dir
    )
    assert_matches_spec(
        read_output("tests/raw_table_tests"), "raw_table_tests", warehouse.path("raw")
    )
    assert read_output("tests/model_tests").count() == 21


def test_csv_export_round_trips_marts(spark, sample_root, warehouse):
    data_dir = str(sample_root / "sf0.001")
    export_marts_csv(spark, data_dir, warehouse.root)
    for name, schema in MART_SCHEMAS.items():
        assert_matches_spec(
            read_csv(spark, warehouse.path(f"export/{name}"), schema), name, data_dir
        )
