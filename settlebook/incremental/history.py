"""SCD Type 2 history of charge status, which determines whether events count as revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from settlebook.incremental.merges import CHANGE_ORDER, get_latest_loaded_rows
from settlebook.operators.running import add_row_number, add_previous_value
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import read_table
from settlebook.sources.warehouse import Warehouse


def build_status_history(charges: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per charge and status period from raw charges and their change records.

    The initial status comes from the raw charge and has no known start, so `valid_from` is null.
    """
    initial = get_latest_loaded_rows(
        charges.select("charge_id", "charge_status", "loaded_at"), "charge_id"
    )
    distinct_changes = changes.select(
        "charge_id", "charge_status", *CHANGE_ORDER
    ).distinct()
    # The initial state has a null change time and ID, so it sorts before every change record.
    states = distinct_changes.unionByName(
        initial.drop("loaded_at"), allowMissingColumns=True
    )

    ordering = Ordering(CHANGE_ORDER, ["charge_id"], like=changes)
    status = struct("charge_status")
    period_starts = add_previous_value(states, "previous", status, ordering).filter(
        ~col("previous").eqNullSafe(status)
    )
    periods = materialize(
        add_row_number(period_starts, "period_no", ordering).select(
            "charge_id",
            col("period_no").cast("int"),
            "charge_status",
            col("changed_at").alias("valid_from"),
        )
    )
    period_ends = periods.filter(col("period_no") > 1).select(
        "charge_id",
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    history = periods.join(period_ends, ["charge_id", "period_no"], "left")
    return history.withColumn("is_current", col("valid_to").isNull())


def charge_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the status history, with one row per charge and status period.

    The first period holds the raw charge's status and has an unknown start. Each status change
    opens a new period. Duplicate change records are ignored.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    changes = read_table(spark, data_dir, "charge_changes")
    warehouse = Warehouse.at(spark, out_dir)
    return warehouse.replace(
        "current/charge_status_history", build_status_history(charges, changes)
    )
