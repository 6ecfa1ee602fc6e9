"""The model in the SQL catalog, so that anyone can `SELECT * FROM marts.revenue_monthly`.

There is one database per layer. Raw tables are external tables over their files. Staging and
intermediate models are views, which are recomputed on every read, and each mart is a view of its
published edition.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from settlebook.domain import SUCCEEDED
from settlebook.models import enrichment, staging
from settlebook.operators.skew import build_salted_left_join_sql
from settlebook.runtime.files import qualify_path
from settlebook.sources.catalog_entries import register_table
from settlebook.sources.raw import RAW_TABLE_NAMES, table_path
from settlebook.sources.schemas import INPUT_SCHEMAS
from settlebook.sources.warehouse import Warehouse

LAYERS = ("raw", "staging", "intermediate", "marts")


def publish_catalog(data_dir: str, warehouse: Warehouse, prefix: str = "") -> None:
    """Create or replace all four layers; `prefix` namespaces the databases by environment."""
    spark = warehouse.spark
    databases = {layer: f"`{prefix}{layer}`" for layer in LAYERS}
    for layer, database in databases.items():
        location = qualify_path(spark, warehouse.path(layer))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}", path=location
        )
    for name in RAW_TABLE_NAMES:
        path = table_path(data_dir, name)
        register_table(spark, f"{databases['raw']}.{name}", path, INPUT_SCHEMAS[name])
    for name, query in _iter_view_definitions(spark, databases):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    warehouse.show_marts(f"{prefix}marts")


def query_catalog(
    spark: SparkSession, query: str, data_dir: str, out_dir: str, prefix: str = ""
) -> DataFrame:
    """Run a SQL query against the raw tables, the views and the marts stored in `out_dir`."""
    publish_catalog(data_dir, Warehouse.at(spark, out_dir), prefix)
    return spark.sql(query)


def _iter_view_definitions(
    spark: SparkSession, databases: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    """Yield (name, query) for each view. Create each view before advancing the iterator."""
    raw_db, staging_db, intermediate_db = (databases[layer] for layer in LAYERS[:3])

    def build_select(columns: list[str], source: str) -> str:
        return f"SELECT {', '.join(columns)} FROM {source}"

    yield f"{staging_db}.charges", build_select(
        staging.CHARGE_COLUMNS, f"{raw_db}.raw_charges"
    )
    yield f"{staging_db}.activity", build_select(
        staging.ACTIVITY_COLUMNS, f"{raw_db}.raw_activity"
    )
    yield f"{staging_db}.journal", build_select(
        staging.JOURNAL_COLUMNS, f"{raw_db}.raw_journal_entries"
    )

    rollup_query = build_select(
        ["charge_id", *enrichment.ROLLUP_AGGREGATES], f"{staging_db}.journal"
    )
    charges_source = f"""
        {staging_db}.charges LEFT JOIN ({rollup_query} GROUP BY charge_id) USING (charge_id)
        WHERE charge_status = '{SUCCEEDED}'"""
    enriched_view = f"{intermediate_db}.charges_enriched"
    yield enriched_view, build_select(enrichment.ENRICHED_COLUMNS, charges_source)

    events_source = build_salted_left_join_sql(
        spark,
        f"{staging_db}.activity",
        enriched_view,
        key="charge_id",
        row_id="balance_transaction_id",
    )
    yield f"{intermediate_db}.activity_classified", build_select(
        enrichment.CLASSIFIED_COLUMNS, events_source
    )
