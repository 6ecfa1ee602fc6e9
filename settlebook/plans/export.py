"""CSV export of the marts for Finance, with a manifest built by reading the files back."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from settlebook.functions.money import as_decimal
from settlebook.models.marts import Marts, build_marts
from settlebook.operators.unions import union_all
from settlebook.runtime.parallel import run_in_parallel
from settlebook.sources.csv_export import read_csv, write_csv
from settlebook.sources.raw import read_raw
from settlebook.sources.schemas import MART_SCHEMAS, RATE_COLUMNS, TEXT
from settlebook.sources.warehouse import Warehouse

# Spreadsheet row limit, excluding the header row.
_MAX_SPREADSHEET_ROWS = 2**20 - 1


def export_marts(
    marts: Marts, warehouse: Warehouse, compression: str | None = None
) -> DataFrame:
    """Write one folder per mart under `export` and return a manifest of per-column counts."""
    spark = warehouse.spark
    folders = {name: warehouse.path(f"export/{name}") for name in Marts._fields}
    write_jobs = [
        partial(_write_mart, df, folders[name], compression)
        for name, df in marts._asdict().items()
    ]
    run_in_parallel(spark, *write_jobs)
    return union_all(
        _build_manifest(name, read_csv(spark, folder, MART_SCHEMAS[name]))
        for name, folder in folders.items()
    )


def _write_mart(rows: DataFrame, folder: str, compression: str | None) -> None:
    """Write a mart as CSV. Large marts default to gzip, as text is several times the table size."""
    if compression is None:
        compression = "gzip" if rows.count() > _MAX_SPREADSHEET_ROWS else "none"
    write_csv(_format_amounts(rows), folder, compression)


def _format_amounts(rows: DataFrame) -> DataFrame:
    """Cast amounts to two-place decimals; as a double, ten million would be written as 1.0E7."""
    amount_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name not in RATE_COLUMNS
    ]
    return rows.withColumns({name: as_decimal(name) for name in amount_cols})


def _build_manifest(mart: str, rows: DataFrame) -> DataFrame:
    def build_column_stats(position: int, name: str, is_string: bool) -> Column:
        return struct(
            lit(mart).alias("mart"),
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name) == "" if is_string else lit(False)).alias("empty_count"),
        )

    column_stats = [
        build_column_stats(i, f.name, f.dataType == TEXT)
        for i, f in enumerate(rows.schema, start=1)
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def export_marts_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Rebuild the four marts, export them as CSV and return a manifest of the exported files.

    The manifest has one row per mart and column, with the row, null and empty-string counts read
    back from the files, so that the recipient can validate the export.

    By default, marts over the spreadsheet row limit (1,048,575) are written as `.csv.gz` and others
    as `.csv`. Set `compression` to 'none' or 'gzip' to use one format regardless of size.
    """
    warehouse = Warehouse.at(spark, out_dir)
    return export_marts(
        build_marts(read_raw(spark, data_dir), warehouse), warehouse, compression
    )
