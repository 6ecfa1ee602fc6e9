"""Classify orphan events by cause and match orphan transfers to charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from settlebook.domain import SUCCEEDED, TRANSFER
from settlebook.functions.dates import seconds_between
from settlebook.functions.events import event_time_to_utc, is_subtype
from settlebook.functions.money import cents, dollars
from settlebook.functions.text import descending_key, first_label, normalized_id
from settlebook.models.facts import deduplicate_charges, flag_matching_charges
from settlebook.operators.running import add_previous_value, running_sum
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import read_table

_EVENT_COLUMNS = (
    "balance_transaction_id",
    "charge_id",
    "event_at",
    "event_subtype",
    "amount",
)


def classify_orphans(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each orphan event with its cause and, if known, the charge status or suggested id."""
    status_by_id = charges.groupBy("charge_id").agg(
        F.max(col("charge_status").eqNullSafe(SUCCEEDED)).alias("has_succeeded"),
        F.max("charge_status").alias("charge_status"),
    )
    normalized_id_lookup = charges.groupBy(
        normalized_id("charge_id").alias("spelling")
    ).agg(F.min("charge_id").alias("similar_id"))

    def add_normalized_id(df: DataFrame) -> DataFrame:
        return df.withColumn("spelling", normalized_id("charge_id"))

    events = skew_join(
        activity.select(*_EVENT_COLUMNS), status_by_id, "charge_id", "left"
    )
    orphans = add_normalized_id(events.filter("has_succeeded IS NOT TRUE"))
    cause = first_label(
        {
            "no_charge_id": col("charge_id").isNull(),
            "not_succeeded": col("has_succeeded").isNotNull(),
            "misspelt_id": col("similar_id").isNotNull(),
        },
        "unknown_charge",
    )
    hot_keys = find_hot_keys(add_normalized_id(activity), "spelling")
    return skew_join(
        orphans, normalized_id_lookup, "spelling", "left", hot=hot_keys
    ).select(
        *_EVENT_COLUMNS,
        cause.alias("cause"),
        "charge_status",
        when(cause == "misspelt_id", col("similar_id")).alias("suggested_charge_id"),
    )


def match_lost_transfers(
    charges: DataFrame, activity: DataFrame, within_days: int
) -> DataFrame:
    """Match transfers with no charge id to unsettled charges by amount, closest in time first.

    Candidate pairs are never enumerated, since their count is quadratic for common amounts.
    Within one amount's timeline, greedily taking the closest pair is equivalent to bracket
    matching, where charges open and transfers close. A running sum gives each row its nesting
    depth, and a transfer matches the previous row at that depth. Any pair enclosing one that
    exceeds `within_days` also exceeds it, so that filter can be applied last.
    """
    sort_keys = ["at", "is_transfer", "tie_break"]
    is_transfer = col("is_transfer")
    timeline = materialize(_build_timeline(charges, activity))
    open_counts = running_sum(
        timeline,
        "open",
        when(is_transfer, -1).otherwise(1),
        Ordering(sort_keys, ["cents"]),
    )
    depths = materialize(
        open_counts.withColumn("depth", col("open") + is_transfer.cast("int"))
    )
    return (
        add_previous_value(
            depths,
            "charge",
            struct("id", "at"),
            Ordering(sort_keys, ["cents", "depth"]),
        )
        .filter(is_transfer)
        .select(
            col("id").alias("balance_transaction_id"),
            col("charge.id").alias("charge_id"),
            dollars("cents").alias("amount"),
            seconds_between("charge.at", "at").alias("gap_seconds"),
        )
        .filter(col("gap_seconds") <= within_days * 86_400)
    )


def _build_timeline(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Union unsettled charges and orphan transfers. On timestamp ties, lowest ids match first."""
    transfers = activity.filter(is_subtype(TRANSFER))
    orphan_transfers = (
        transfers.filter(col("charge_id").isNull())
        .groupBy(col("balance_transaction_id").alias("id"))
        .agg(
            event_time_to_utc(F.min("event_at")).alias("at"),
            cents(F.max("amount")).alias("cents"),
        )
        .withColumns({"is_transfer": lit(True), "tie_break": col("id")})
    )
    unsettled_charges = (
        flag_matching_charges(deduplicate_charges(charges), transfers, "is_settled")
        .filter("NOT is_settled")
        .select(
            col("charge_id").alias("id"),
            col("charged_at").alias("at"),
            cents("expected_transfer_amount").alias("cents"),
            lit(False).alias("is_transfer"),
            descending_key("charge_id").alias("tie_break"),
        )
    )
    return orphan_transfers.unionByName(unsettled_charges).dropna(
        subset=["at", "cents"]
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphan events: a missing, misspelt or unknown charge id, or an unsuccessful charge.

    An id counts as misspelt if it matches a charge after trimming spaces and normalizing ASCII
    case. That charge's id is returned as a suggestion.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return classify_orphans(charges, read_table(spark, data_dir, "raw_activity"))


def orphan_transfer_matches(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Propose one-to-one matches between orphan transfers and charges that appear unsettled.

    A transfer must equal the charge's expected transfer to the cent and occur at most `within_days`
    after the charge. Pairs closest in time are matched first.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return match_lost_transfers(
        charges, read_table(spark, data_dir, "raw_activity"), within_days
    )
