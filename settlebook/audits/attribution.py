"""Charge attribution audits: stale journal links, missing tenants and related accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from settlebook.functions.money import zero_if_null
from settlebook.functions.text import first_label
from settlebook.models.facts import deduplicate_charges
from settlebook.operators.components import connected_components
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import read_table

_ACCOUNT = "platform_customer_id"
_PAYER = "tenant_customer_id"


def find_invalid_journal_links(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Find preassigned journal keys that do not resolve to an entry for the same charge."""
    links = charges.select("charge_id", "journalentry_id").distinct()
    entries = journal.select(
        "journalentry_id",
        col("charge_id").alias("entry_charge_id"),
        lit(True).alias("exists"),
    )
    link_fault = first_label(
        {
            "no_key": col("journalentry_id").isNull(),
            "missing_entry": col("exists").isNull(),
            "entry_without_charge": col("entry_charge_id").isNull(),
            "other_charge": col("entry_charge_id") != col("charge_id"),
        }
    )

    def left_skew_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
        return skew_join(
            left, right, join_key, "left", hot=find_hot_keys(charges, join_key)
        )

    invalid_links = left_skew_join(links, entries, "journalentry_id").filter(
        link_fault.isNotNull()
    )
    return left_skew_join(
        invalid_links, journal.groupBy("charge_id").count(), "charge_id"
    ).select(
        "charge_id",
        "journalentry_id",
        link_fault.alias("link_fault"),
        "entry_charge_id",
        zero_if_null("count").alias("own_entry_count"),
    )


def suggest_tenants(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Suggest the account's most frequent tenant for succeeded charges with no journal entry."""
    tenants = journal.select(
        "charge_id", "dbtenant_id", lit(True).alias("has_entry")
    ).distinct()
    charge_tenants = materialize(
        skew_join(
            deduplicate_charges(charges).select("charge_id", _ACCOUNT),
            tenants,
            "charge_id",
            "left",
            hot=(),
            hot_right=find_hot_keys(journal, "charge_id"),
        )
    )
    top_tenant = F.min(struct(-col("count"), "dbtenant_id"))
    suggestions = (
        charge_tenants.dropna(subset=[_ACCOUNT, "dbtenant_id"])
        .groupBy(_ACCOUNT, "dbtenant_id")
        .count()
        .groupBy(_ACCOUNT)
        .agg(
            top_tenant["dbtenant_id"].alias("suggested_dbtenant_id"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("vote_share"),
        )
    )
    unmatched = charge_tenants.filter(col("has_entry").isNull())
    return skew_join(unmatched, suggestions, _ACCOUNT, "left").select(
        "charge_id",
        _ACCOUNT,
        "suggested_dbtenant_id",
        zero_if_null("votes").alias("votes"),
        "vote_share",
    )


def cluster_accounts(charges: DataFrame) -> DataFrame:
    """Cluster billing accounts into connected components linked by shared payers."""
    links = materialize(
        charges.select(_ACCOUNT, _PAYER).dropna(subset=_ACCOUNT).distinct()
    )
    # Linking a payer's accounts to its lowest account id gives the same components as all pairs.
    payer_links = links.dropna()
    payers = payer_links.groupBy(_PAYER).agg(F.min(_ACCOUNT).alias("home"))
    edges = skew_join(payer_links, payers, _PAYER).select(_ACCOUNT, "home")
    components = connected_components(edges).withColumnRenamed("node", _ACCOUNT)

    accounts = materialize(
        links.select(_ACCOUNT)
        .distinct()
        .join(components, _ACCOUNT, "left")
        .join(payers.groupBy(col("home").alias(_ACCOUNT)).count(), _ACCOUNT, "left")
        .select(
            _ACCOUNT,
            coalesce("component", _ACCOUNT).alias("cluster_id"),
            zero_if_null("count").alias("payers_at_home"),
        )
    )
    clusters = accounts.groupBy("cluster_id").agg(
        count("*").alias("account_count"), F.sum("payers_at_home").alias("payer_count")
    )
    return skew_join(accounts, clusters, "cluster_id").select(
        _ACCOUNT, *clusters.columns
    )


def journal_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the journal key assigned at charge creation against the current journal.

    Return only invalid links: a null key, a missing entry, an entry without a charge, or an entry
    for another charge. These cases are why the marts join the journal on charge id.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return find_invalid_journal_links(
        charges, read_table(spark, data_dir, "raw_journal_entries")
    )


def recover_missing_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tenant for each succeeded charge without a journal entry.

    The suggestion is the most frequent tenant among the billing account's other charges.
    `vote_share` is that tenant's relative frequency and indicates confidence.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return suggest_tenants(charges, read_table(spark, data_dir, "raw_journal_entries"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billing accounts linked directly or transitively by shared payers.

    This lets related accounts be analyzed together. The cluster id is its lowest account id; an
    account without shared payers forms a singleton cluster.
    """
    return cluster_accounts(read_table(spark, data_dir, "raw_charges"))
