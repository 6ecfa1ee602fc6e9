"""Manage SQL catalog tables and views over stored files, without modifying the files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from settlebook.runtime.files import qualify_path


def register_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Create or replace an external Parquet table located at `path`."""
    _drop_external(spark, table)
    spark.catalog.createTable(table, qualify_path(spark, path), "parquet", schema)


def point_view_to_slot(
    spark: SparkSession, view: str, folder: str, slot: str, schema: StructType
) -> None:
    """Register the table stored in `folder/slot` and atomically switch the view to it."""
    register_table(spark, f"{view}__{slot}", f"{folder}/{slot}", schema)
    query = f"SELECT {', '.join(schema.names)} FROM {view}__{slot}"
    if view_points_to_folder(spark, view, folder):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        statement = f"CREATE OR REPLACE VIEW {view} COMMENT {{folder}} AS {query}"
        spark.sql(statement, folder=qualify_path(spark, folder))


def view_points_to_folder(spark: SparkSession, view: str, folder: str) -> bool:
    """Return whether `point_view_to_slot` last pointed the view to a slot in `folder`."""
    catalog = spark.catalog
    location = qualify_path(spark, folder)
    return catalog.tableExists(view) and catalog.getTable(view).description == location


def _drop_external(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not an external table; use another prefix"
            )
        spark.sql(f"DROP TABLE {table}")
