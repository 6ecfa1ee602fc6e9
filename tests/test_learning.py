"""Tests for the ML models: accuracy on held-out charges and absence of target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from settlebook.close_2025 import (
    addon_type_prediction,
    dispute_risk_scores,
    revenue_forecast,
    revenue_forecast_backtest,
    transfer_amount_prediction,
)
from settlebook.domain import COLLECTED_STATUSES
from settlebook.learning.anomalies import ledger_anomaly_scores
from settlebook.learning.classifiers import predict_addons, score_dispute_risk
from settlebook.learning.features import get_dated_charges
from settlebook.learning.segments import tenant_segments
from settlebook.learning.transfers import predict_transfers
from settlebook.sources.raw import read_raw
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, charge, entry, event, write_input_tables, transfer

CUTOFF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def messy(spreading_spark, messy_dir):
    return read_raw(spreading_spark, messy_dir)


def get_scored_charge_ids(raw, *statuses: str) -> list[str]:
    holdout_df = get_dated_charges(raw.charges, statuses).where(
        f"charged_at >= '{CUTOFF}'"
    )
    return [charge_id for (charge_id,) in collect_rows(holdout_df, "charge_id")]


def test_dispute_risk_meets_min_auc_and_is_calibrated(default_spark, large_dir):
    scores = dispute_risk_scores(default_spark, large_dir).where(
        "charged_at < '2025-10-01'"
    )
    scores = scores.toPandas()
    num_disputed = scores.was_disputed.sum()
    num_undisputed = (~scores.was_disputed).sum()
    mean_rank = scores.risk.rank()[scores.was_disputed].mean()
    assert (mean_rank - (num_disputed + 1) / 2) / num_undisputed >= 0.6
    assert 0.5 <= scores.risk.mean() / scores.was_disputed.mean() <= 2


def test_dispute_risk_ignores_events_and_status_of_scored_charges(messy):
    scored_ids = get_scored_charge_ids(messy, *COLLECTED_STATUSES)
    masked_raw = messy._replace(
        charges=messy.charges.replace(
            ["refunded", "disputed"], "succeeded", "charge_status"
        ),
        activity=messy.activity.where(~col("charge_id").isin(scored_ids)),
    )
    risks, masked_risks = (
        dict(collect_rows(score_dispute_risk(raw, CUTOFF), "charge_id", "risk"))
        for raw in (messy, masked_raw)
    )
    assert sorted(risks) == sorted(scored_ids) and all(
        0 < risk < 1 for risk in risks.values()
    )
    assert masked_risks == pytest.approx(risks, abs=1e-6)


def test_addon_prediction_beats_majority_class_baseline(default_spark, large_dir):
    labeled = addon_type_prediction(default_spark, large_dir).dropna().toPandas()
    error_count = (labeled.predicted_addon != labeled.known_addon).sum()
    assert (
        len(labeled) >= 500
        and error_count <= 0.75 * labeled.known_addon.value_counts().min()
    )


def test_addon_prediction_ignores_journal_entries_of_scored_charges(messy):
    is_scored = (
        col("charge_id")
        .isin(get_scored_charge_ids(messy, "succeeded"))
        .eqNullSafe(True)
    )
    swap = {"payments": "screening", "screening": "payments"}
    swapped = (
        messy.journal.where(is_scored)
        .replace(swap)
        .union(messy.journal.where(~is_scored))
    )
    columns = ("charge_id", "screening_probability")
    probabilities, swapped_probabilities = (
        dict(collect_rows(predict_addons(messy.charges, journal, CUTOFF), *columns))
        for journal in (messy.journal, swapped)
    )
    assert probabilities and all(
        0 <= probability <= 1 for probability in probabilities.values()
    )
    assert swapped_probabilities == pytest.approx(probabilities, abs=1e-6)


def test_transfer_prediction_beats_expected_amount_baseline(default_spark, large_dir):
    labeled = transfer_amount_prediction(default_spark, large_dir).dropna().toPandas()
    model_mae, baseline_mae = (
        (labeled[column] - labeled.actual_transfer).abs().mean()
        for column in ("predicted_transfer", "expected_transfer_amount")
    )
    assert len(labeled) >= 500 and model_mae <= 0.9 * baseline_mae


def test_transfer_prediction_ignores_events_of_scored_charges(messy):
    is_scored = col("charge_id").isin(get_scored_charge_ids(messy, "succeeded"))
    amounts, masked_amounts = (
        dict(
            collect_rows(
                predict_transfers(raw, CUTOFF), "charge_id", "predicted_transfer"
            )
        )
        for raw in (messy, messy._replace(activity=messy.activity.where(~is_scored)))
    )
    assert amounts and all(0 <= amount < np.inf for amount in amounts.values())
    assert masked_amounts == amounts


def test_segments_are_compact_and_match_nearest_centroid(default_spark, large_dir):
    tenants = tenant_segments(default_spark, large_dir).toPandas()
    features = tenants[["log_charges", "log_average_charge", "margin"]].to_numpy()
    points = features / features.std(axis=0)
    labels = tenants.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * points.var(
        axis=0
    ).sum() * len(points)


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 900.0]])
def test_segmentation_handles_fewer_tenants_than_segments(spark, data_dir, amounts):
    names = [f"n{i}" for i in range(len(amounts))]
    write_input_tables(
        data_dir,
        charges=[*map(charge, names, amounts), charge("loss", -1.0)],
        activity=[event(name) for name in [*names, "loss"]],
        journal=[entry(name, tenant=name) for name in [*names, "loss"]],
    )
    segments = dict(
        collect_rows(tenant_segments(spark, data_dir), "dbtenant_id", "segment")
    )
    assert sorted(segments) == names and len(set(segments.values())) == len(
        set(amounts)
    )


def test_forecast_beats_naive_baseline(default_spark, large_dir):
    errors = revenue_forecast_backtest(default_spark, large_dir).toPandas()
    assert sorted(errors.months_ahead) == [1, 2, 3]
    assert errors.gross_error.mean() < errors.naive_gross_error.mean()
    assert errors.net_error.mean() < errors.naive_net_error.mean()


def test_forecast_is_flat_for_steady_tenant_and_zero_for_churned_tenant(
    spark, data_dir
):
    dates = {f"c{month}": f"2025-{month:02}-15" for month in range(1, 13)} | {
        "old": "2021-01-15"
    }
    write_input_tables(
        data_dir,
        charges=[charge(name, created_at=day) for name, day in dates.items()],
        activity=[transfer(name) for name in dates],
        journal=[entry(name, "gone" if name == "old" else "steady") for name in dates],
    )
    columns = ("dbtenant_id", "forecast_month", "gross_charges", "net_revenue_settled")
    assert_same_rows(
        collect_rows(revenue_forecast(spark, data_dir, horizon=1), *columns),
        [
            ("steady", at("2026-01-01"), 100.0, 30.0),
            ("gone", at("2026-01-01"), 0.0, 0.0),
        ],
    )


def test_injected_anomalies_without_alerts_rank_first(spark, data_dir):
    anomalies = {"overpaid": {"amount": 250.0}, "slow": {"event_at": "2025-12-01"}}
    names = [*anomalies, *(f"usual {number}" for number in range(60))]
    write_input_tables(
        data_dir,
        charges=[charge(name) for name in names],
        journal=[entry(name) for name in names],
        activity=[
            *map(event, names),
            *(transfer(n, **anomalies.get(n, {})) for n in names),
        ],
    )
    ranked_df = ledger_anomaly_scores(spark, data_dir).where("anomaly_score > 0")
    assert_same_rows(
        collect_rows(
            ranked_df, "anomaly_rank", "charge_id", "main_reason", "has_alert"
        ),
        [
            (1, "overpaid", "transferred_share", False),
            (2, "slow", "last_event_delay", False),
        ],
    )


def test_messy_charges_get_finite_scores_and_unique_ranks(spreading_spark, messy_dir):
    scored_df = ledger_anomaly_scores(spreading_spark, messy_dir).orderBy(
        "anomaly_rank"
    )
    ranks, scores = zip(*collect_rows(scored_df, "anomaly_rank", "anomaly_score"))
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)
