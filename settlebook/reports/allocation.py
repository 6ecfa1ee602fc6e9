"""Allocate charges across multiple addons or tenants, exact to the cent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from settlebook.functions.money import cents, dollars, allocate_evenly, zero_if_null
from settlebook.models.enrichment import filter_succeeded_charges
from settlebook.models.marts import open_table
from settlebook.models.pnl import cents_if_settled, in_flight_cents
from settlebook.operators.running import add_row_number
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.operators.slices import Ordering
from settlebook.sources.raw import RawTables, read_raw


def _explode_by_party(pnl: DataFrame, raw: RawTables, party_column: str) -> DataFrame:
    """Expand each charge mart row to one row per distinct party in its journal entries.

    A charge with no parties keeps one row with a null party. Parties are read from the journal
    rather than the mart's comma-separated lists because their names may contain commas.
    """
    charge_parties = raw.journal.select("charge_id", party_column).dropna()
    party_order = Ordering([party_column], ["charge_id"], like=charge_parties)
    ranked = add_row_number(
        charge_parties.distinct(), "position", party_order, total="party_count"
    )
    return skew_join(
        pnl,
        ranked,
        "charge_id",
        "left",
        hot=find_hot_keys(filter_succeeded_charges(raw.charges), "charge_id"),
        hot_right=find_hot_keys(charge_parties, "charge_id"),
    ).fillna(1, ["position", "party_count"])


def _share(amount_cents: Column) -> Column:
    return allocate_evenly(amount_cents, "position", "party_count")


def allocate_to_addons(pnl: DataFrame, raw: RawTables) -> DataFrame:
    """Allocate each charge's gross and net revenue evenly across its addons."""
    return _explode_by_party(pnl, raw, "addon_type").select(
        "charge_id",
        "charged_at",
        "addon_type",
        "is_settled",
        col("party_count").alias("addon_count"),
        dollars(_share(cents("gross_charge_amount"))).alias("allocated_gross"),
        dollars(_share(cents("net_revenue"))).alias("allocated_net"),
    )


def allocate_to_tenants(pnl: DataFrame, raw: RawTables) -> DataFrame:
    """Allocate each charge evenly across its tenants, then sum by tenant and charge month."""
    amounts = {
        "gross_charges": cents("gross_charge_amount"),
        "net_revenue_settled": cents_if_settled("net_revenue"),
        "net_revenue_in_flight": in_flight_cents(),
    }
    return (
        _explode_by_party(pnl, raw, "dbtenant_id")
        .withColumns({name: zero_if_null(amount) for name, amount in amounts.items()})
        .groupBy("dbtenant_id", "charge_month")
        .agg(
            count("*").alias("charge_count"),
            count_if(col("party_count") > 1).alias("shared_charge_count"),
            *[dollars(F.sum(_share(col(name)))).alias(name) for name in amounts],
        )
    )


def addon_revenue_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each charge evenly across its addons, so all revenue can be reported by addon.

    Allocations sum exactly to the charge's amounts: remainder cents go to its first addons in
    binary sort order.
    """
    pnl = open_table("charge_pnl", spark, data_dir, out_dir)
    return allocate_to_addons(pnl, read_raw(spark, data_dir))


def tenant_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report gross, settled and in-flight revenue per tenant and month.

    Multi-tenant charges are split evenly to the cent, and charges with no tenant are grouped under
    a null tenant, so each month's totals reconcile with the attributed part of the monthly mart.
    """
    pnl = open_table("charge_pnl", spark, data_dir, out_dir)
    return allocate_to_tenants(pnl, read_raw(spark, data_dir))
