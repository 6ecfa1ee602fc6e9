"""Detect charges with an anomalous event mix, amounts or timing.

Uses a histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned, and
a bin's surprisal is the negative logarithm of its relative frequency. The method is unsupervised,
robust to outliers, and identifies the feature that contributes most to each score.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

from settlebook.domain import CAPTURE, REVENUE_CATEGORIES, TRANSFER
from settlebook.functions.dates import hours_between
from settlebook.functions.events import event_time_to_utc, is_subtype
from settlebook.functions.money import cents, safe_ratio, zero_if_null
from settlebook.learning.features import clamp
from settlebook.models.enrichment import roll_up_journal
from settlebook.models.facts import deduplicate_charges, deduplicate_events
from settlebook.models.staging import CONVERSION_FAILED
from settlebook.operators.running import add_row_number
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw

# Groups of event subtypes whose amounts are summed and compared with the gross charge amount.
_MONEY_FLOWS = {
    "captured": (CAPTURE,),
    "transferred": (TRANSFER,),
    "fee": ("processing_fee", "interchange"),
    "returned": ("refund", "reversal"),
}
# Number of bins per feature. Bin 0 is reserved for missing values.
_BINS = 256


def _share_bin(ratio: Column) -> Column:
    """Bin a ratio in steps of 0.1 after clamping it to [-1, 3]."""
    return rint(clamp(ratio, -1, 3) * 10) + 11


def _magnitude_bin(value: Column) -> Column:
    """Bin a value on a signed log2 scale."""
    magnitude = least(floor(log2(F.abs(value) + 1)), lit(_BINS // 2 - 1))
    return signum(value) * magnitude + _BINS // 2


def _binned_features() -> dict[str, Column]:
    def days_since_charge(event_time_col: str) -> Column:
        return hours_between("charged_at", event_time_to_utc(event_time_col)) / 24

    gross_cents = cents("charge_amount")
    bins = {
        "event_mix": col("kinds"),
        "repeated_events": _magnitude_bin(col("event_count") - bit_count("kinds")),
        "charge_size": _magnitude_bin(col("charge_amount")),
        **{
            f"{flow}_share": _share_bin(safe_ratio(flow, gross_cents))
            for flow in _MONEY_FLOWS
        },
        "first_event_delay": _magnitude_bin(days_since_charge("first_event_at")),
        "last_event_delay": _magnitude_bin(days_since_charge("last_event_at")),
    }
    return {
        feature: zero_if_null(bin_index).cast("int")
        for feature, bin_index in bins.items()
    }


def _build_charge_features(raw: RawTables) -> DataFrame:
    """Aggregate deduplicated events per succeeded charge; `kinds` is a bitmask of event subtypes."""
    subtype_bit = coalesce(
        *[
            when(is_subtype(subtype), 1 << i)
            for i, subtype in enumerate(REVENUE_CATEGORIES)
        ],
        lit(1 << len(REVENUE_CATEGORIES)),
    )
    event_stats = (
        deduplicate_events(raw.activity)
        .groupBy("charge_id")
        .agg(
            F.count("*").alias("event_count"),
            bit_or(subtype_bit).alias("kinds"),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
            F.max(is_subtype(TRANSFER)).alias("is_settled"),
            F.max(expr(CONVERSION_FAILED)).alias("is_unconverted"),
            *[
                zero_if_null(F.sum(when(is_subtype(*subtypes), cents("amount")))).alias(
                    flow
                )
                for flow, subtypes in _MONEY_FLOWS.items()
            ],
        )
    )
    has_alert = expr(
        "is_settled IS NOT TRUE OR is_unconverted IS TRUE"
        " OR journal_entry_count IS NULL OR distinct_addon_type_count > 1"
    )
    return (
        deduplicate_charges(raw.charges)
        .join(event_stats, "charge_id")
        .join(roll_up_journal(raw.journal), "charge_id", "left")
        .withColumn("has_alert", has_alert)
    )


def score_anomalies(raw: RawTables) -> DataFrame:
    """Score each charge that has events and report its top feature; rank 1 is the most anomalous."""
    features = _binned_features()
    output_cols = [
        "charge_id",
        "charged_at",
        "charge_amount",
        "event_count",
        "has_alert",
    ]
    binned = _build_charge_features(raw).select(
        *output_cols, array(*features.values()).alias("bins")
    )
    charges = materialize(binned)

    # The collect is bounded to one row per feature and bin, regardless of the number of charges.
    histograms = [[0] * _BINS for _ in features]
    bin_counts = charges.select(posexplode("bins")).groupBy("pos", "col").count()
    for feature_index, bin_index, count in bin_counts.collect():
        histograms[feature_index][bin_index] = count

    surprisals = {
        feature: get(
            _surprisal_per_bin(histograms[feature_index]), col("bins")[feature_index]
        )
        for feature_index, feature in enumerate(features)
    }
    top_feature = greatest(
        *[
            struct(bits.alias("bits"), lit(name).alias("trait"))
            for name, bits in surprisals.items()
        ]
    )
    scored = charges.select(
        *output_cols,
        sum(surprisals.values()).alias("anomaly_score"),
        when(top_feature["bits"] > 0, top_feature["trait"]).alias("main_reason"),
    )
    by_score = Ordering([-col("anomaly_score"), "charge_id"])
    return add_row_number(scored, "anomaly_rank", by_score).select(
        "anomaly_rank", *scored.columns
    )


def _surprisal_per_bin(histogram: list[int]) -> Column:
    """Return each bin's surprisal in bits, offset so that the most frequent bin scores 0."""
    max_count = max(histogram)
    surprisals = [math.log2(max_count / count) if count else 0.0 for count in histogram]
    return from_json(lit(json.dumps(surprisals)), "array<double>")


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank charges by anomaly score to surface issues that the five alert rules miss.

    `main_reason` is the feature that contributes most to the score, and `has_alert` indicates
    whether the charge is already flagged in the alert mart.
    """
    return score_anomalies(read_raw(spark, data_dir))
