"""Tests for when mart exports are compressed, and that compression preserves their content."""

import gzip
from pathlib import Path

import pytest

from settlebook.models.marts import Marts, read_marts
from settlebook.plans.export import export_marts, export_marts_csv
from settlebook.sources.raw import create_empty_df
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse

MAX_SPREADSHEET_ROWS = 1_048_575


def make_marts_with_alerts(spark, alert_count: int) -> Marts:
    """Build marts that are empty except for `alert_count` synthetic alerts."""
    empty_marts = Marts(
        *(create_empty_df(spark, MART_SCHEMAS[name]) for name in Marts._fields)
    )
    alerts = spark.range(alert_count, numPartitions=4).selectExpr(
        "'pending_settlement' AS alert_type",
        "'info' AS severity",
        "'ch_' || id AS charge_id",
    )
    alerts = empty_marts.quality_alerts.unionByName(alerts, allowMissingColumns=True)
    return empty_marts._replace(quality_alerts=alerts)


def list_export_files(warehouse: Warehouse, mart: str) -> list[Path]:
    return list(Path(warehouse.root).glob(f"export/{mart}/part-*"))


def text_of(file: Path) -> bytes:
    return (
        gzip.decompress(file.read_bytes())
        if file.suffix == ".gz"
        else file.read_bytes()
    )


def test_mart_over_spreadsheet_row_limit_is_compressed(default_spark, tmp_path):
    warehouse = Warehouse(default_spark, str(tmp_path))
    count = MAX_SPREADSHEET_ROWS + 1
    manifest = export_marts(
        make_marts_with_alerts(default_spark, count), warehouse
    ).collect()
    files = list_export_files(warehouse, "quality_alerts")
    assert (
        sum(file.stat().st_size for file in files)
        < sum(map(len, map(text_of, files))) / 4
    )
    assert {row.row_count for row in manifest if row.mart == "quality_alerts"} == {
        count
    }
    assert {
        file.suffix for file in list_export_files(warehouse, "revenue_monthly")
    } == {".csv"}


@pytest.mark.parametrize(
    ("count", "compression"),
    [(MAX_SPREADSHEET_ROWS, None), (MAX_SPREADSHEET_ROWS + 1, "none")],
)
def test_mart_is_uncompressed_within_row_limit_or_on_request(
    default_spark, tmp_path, count, compression
):
    warehouse = Warehouse(default_spark, str(tmp_path))
    export_marts(make_marts_with_alerts(default_spark, count), warehouse, compression)
    assert {file.suffix for file in list_export_files(warehouse, "quality_alerts")} == {
        ".csv"
    }


def test_uncompressed_export_overwrites_gzip_export_with_same_content(
    spark, messy_dir, warehouse
):
    def read_exported_lines(suffix: str) -> dict[str, list[bytes]]:
        lines_by_mart = {}
        for mart, schema in MART_SCHEMAS.items():
            files = list_export_files(warehouse, mart)
            assert {file.suffix for file in files} == {suffix}
            lines_per_file = [text_of(file).splitlines() for file in files]
            assert {lines[0].decode() for lines in lines_per_file} == {
                ",".join(schema.names)
            }
            lines_by_mart[mart] = sorted(
                line for lines in lines_per_file for line in lines[1:]
            )
        return lines_by_mart

    manifest = sorted(
        export_marts_csv(spark, messy_dir, warehouse.root, "gzip").collect()
    )
    decompressed_lines = read_exported_lines(".gz")
    assert sorted(export_marts(read_marts(warehouse), warehouse).collect()) == manifest
    assert read_exported_lines(".csv") == decompressed_lines
