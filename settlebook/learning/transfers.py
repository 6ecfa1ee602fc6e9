"""Refine the tenant transfer estimate made when a charge is created.

Estimation errors are systematic for tenants whose terms differ from those on record, so the model
is a lookup table of correction factors: the median actual-to-expected ratio among the most similar
past charges. Medians minimise absolute error and are robust to partial and duplicate transfers.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    when,
)

from settlebook.domain import TRANSFER
from settlebook.functions.dates import timestamp_literal
from settlebook.functions.money import cents, dollars, safe_ratio
from settlebook.learning.features import get_dated_charges, quoted_share
from settlebook.models.enrichment import roll_up_journal
from settlebook.models.facts import aggregate_postings_per_charge
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw

_EXPECTED = "expected_transfer_amount"
_MIN_PEERS = 3


class _PeerGroup(NamedTuple):
    """The denominator column (`basis`) and grouping keys (`alike`) for a transfer ratio."""

    basis: str
    alike: Sequence[str]


# Ordered from most to least predictive; the first group with enough past charges is used.
_PEER_GROUPS = (
    _PeerGroup(_EXPECTED, ("seller", "quoted_share")),
    _PeerGroup(_EXPECTED, ("platform_customer_id",)),
    _PeerGroup("charge_amount", ("seller", "addon_types")),
)


def predict_transfers(raw: RawTables, cutoff: date) -> DataFrame:
    """Train on charges before `cutoff` with a known transfer and predict transfers for the rest."""
    transfers = aggregate_postings_per_charge(raw.activity, TRANSFER)
    charges = materialize(
        get_dated_charges(raw.charges)
        .join(transfers, "charge_id", "left")
        .join(roll_up_journal(raw.journal), "charge_id", "left")
        .select(
            "charge_id",
            "charged_at",
            "charge_amount",
            _EXPECTED,
            "platform_customer_id",
            "addon_types",
            coalesce("dbtenant_ids", "platform_customer_id").alias("seller"),
            quoted_share().alias("quoted_share"),
            dollars("posted_cents").alias("actual_transfer"),
        )
    )
    is_training = (col("charged_at") < timestamp_literal(cutoff)) & col(
        "actual_transfer"
    ).isNotNull()
    training = charges.filter(is_training)
    to_score = charges.filter(~is_training)

    scored, estimates = to_score, []
    for level, (basis, join_keys) in enumerate(_PEER_GROUPS):
        ratios = training.groupBy(*join_keys).agg(
            _median_ratio(basis).alias(f"ratio_{level}")
        )
        scored = skew_join(
            scored,
            ratios.dropna(),
            join_keys,
            "left",
            hot=find_hot_keys(to_score, join_keys),
        )
        estimates.append(_apply_ratio(basis, col(f"ratio_{level}")))

    median_share, median_transfer = training.agg(
        _median_ratio("charge_amount"), _median(col("actual_transfer"))
    ).first()
    *corrected_estimates, estimate_from_gross = estimates
    estimate = coalesce(
        *corrected_estimates,
        _EXPECTED,
        estimate_from_gross,
        _apply_ratio("charge_amount", lit(median_share)),
        lit(median_transfer),
    )
    return scored.select(
        "charge_id",
        "charged_at",
        _EXPECTED,
        "actual_transfer",
        dollars(greatest(cents(estimate), lit(0))).alias("predicted_transfer"),
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _median_ratio(basis: str) -> Column:
    ratio = safe_ratio("actual_transfer", basis)
    return when(count(ratio) >= _MIN_PEERS, _median(ratio))


def _apply_ratio(basis: str, ratio: Column) -> Column:
    return when(col(basis) > 0, col(basis) * ratio)


def transfer_amount_prediction(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Predict each charge's transfer to the tenant, to improve in-flight revenue estimates.

    The model is trained on settled charges before `cutoff` and scores all others. Their
    `actual_transfer` is included for evaluation only and does not affect the predictions.
    """
    return predict_transfers(read_raw(spark, data_dir), cutoff)
