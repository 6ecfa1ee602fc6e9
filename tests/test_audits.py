"""Tests for audits not expressible in SQL: brute-force comparisons and threshold edge cases."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from settlebook.audits.attribution import customer_identity_clusters
from settlebook.audits.charges import fee_outliers
from settlebook.audits.marts import ledger_to_monthly_bridge
from settlebook.audits.orphans import orphan_transfer_matches
from settlebook.audits.postings import audit_sample, suspected_double_postings
from settlebook.sources.raw import read_table
from tests.support.compare import assert_same_rows, collect_rows, get_spec_rows
from tests.support.graphs import label_connected_components
from tests.support.rows import at, charge, event, write_input_tables, transfer

START = at("2025-03-01")


def compute_greedy_matches(data_dir: str) -> list[tuple]:
    """Match candidate pairs best first, skipping transfers and charges already matched."""
    matched_transfers = set()
    matched_charges = set()
    matches = []
    for pair in get_spec_rows("transfer_candidates", data_dir):
        if pair[0] not in matched_transfers and pair[1] not in matched_charges:
            matched_transfers.add(pair[0])
            matched_charges.add(pair[1])
            matches.append(pair)
    assert matches
    return matches


def test_orphan_matches_equal_greedy_reference_on_sample_data(spark, sample_dir):
    matches = orphan_transfer_matches(spark, sample_dir)
    assert_same_rows(collect_rows(matches), compute_greedy_matches(sample_dir))


@pytest.mark.parametrize(("seed", "distinct_times"), [(0, 3), (1, 12), (2, 2000)])
def test_orphan_matches_equal_greedy_reference_with_competing_candidates(
    spreading_spark, data_dir, seed, distinct_times
):
    rng = random.Random(seed)

    def random_time(lag_hours: int):
        days = rng.randrange(distinct_times) * 180 / distinct_times
        return rng.choice([None, *[START + timedelta(days, hours=-lag_hours)] * 20])

    def random_amount():
        return rng.choice([None, 0.0, -0.0, float(rng.randrange(30)), *[19.99] * 4])

    charges = [
        charge(
            f"c{rng.randrange(900)}",
            created_at=random_time(0),
            expected_transfer_amount=random_amount(),
        )
        for _ in range(300)
    ]
    activity = [transfer(f"c{n}") for n in range(50)] + [
        transfer(
            None,
            random_amount(),
            event_at=random_time(5),
            balance_transaction_id=f"t{rng.randrange(900)}",
        )
        for _ in range(300)
    ]
    write_input_tables(data_dir, charges=charges, activity=activity)
    matches = orphan_transfer_matches(spreading_spark, data_dir)
    assert_same_rows(collect_rows(matches), compute_greedy_matches(data_dir))


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_dir"), ("spreading_spark", "messy_dir")]
)
def test_clusters_match_connected_components_of_accounts_and_payers(
    request, session, tables
):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    charges = read_table(spark, data_dir, "raw_charges").dropna(
        subset="platform_customer_id"
    )
    component_by_node = label_connected_components(
        (
            ("account", account),
            ("account", account) if payer is None else ("payer", payer),
        )
        for account, payer in set(
            collect_rows(charges, "platform_customer_id", "tenant_customer_id")
        )
    )
    sizes = Counter(
        (component, node_type)
        for (node_type, _), component in component_by_node.items()
    )
    expected = [
        (node_id, component[1], sizes[component, "account"], sizes[component, "payer"])
        for (node_type, node_id), component in component_by_node.items()
        if node_type == "account"
    ]
    assert_same_rows(
        collect_rows(customer_identity_clusters(spark, data_dir)), expected
    )


def test_flags_double_postings_within_two_minutes(spark, data_dir):
    offset_seconds = {"t1": 0, "t2": 120, "t3": 120, "t4": 241}
    activity = [
        event(
            "a",
            balance_transaction_id=txn_id,
            event_at=START + timedelta(seconds=offset),
        )
        for txn_id, offset in offset_seconds.items()
    ]
    result_df = suspected_double_postings(
        spark, write_input_tables(data_dir, activity=activity * 2)
    )
    assert_same_rows(
        collect_rows(
            result_df,
            "balance_transaction_id",
            "previous_transaction_id",
            "gap_seconds",
        ),
        [("t2", "t1", 120.0), ("t3", "t2", 0.0)],
    )


def test_fee_outliers_flags_only_high_fees_in_bands_with_nonzero_spread(
    spark, data_dir
):
    varied_fees = {"a": 2.9, "b": 3.0, "c": 3.1, "low": 0.1, "high": 9.0}
    zero_spread_fees = {"x": 1.0, "y": 1.0, "z": 9.0}
    write_input_tables(
        data_dir,
        charges=[
            charge(charge_id, 100.0 if charge_id in varied_fees else 10.0)
            for charge_id in varied_fees | zero_spread_fees
        ],
        activity=[
            event(charge_id, "processing_fee", fee)
            for charge_id, fee in (varied_fees | zero_spread_fees).items()
        ],
    )
    outliers = collect_rows(fee_outliers(spark, data_dir), "charge_id", "robust_z")
    assert outliers == [("high", pytest.approx(0.6745 * 60))]


def test_audit_sample_allocates_all_draws_when_draws_exceed_total_cents(
    spark, data_dir
):
    amounts = {"t1": 0.01, "t2": -0.03, "t3": 0.0, "t4": None}
    activity = [
        event("a", amount=amount, balance_transaction_id=txn_id)
        for txn_id, amount in amounts.items()
    ]
    sample = audit_sample(
        spark, write_input_tables(data_dir, activity=activity), draws=8
    )
    assert_same_rows(collect_rows(sample), [("t1", 1, 1, 2), ("t2", 3, 4, 6)])


def test_bridge_fully_reconciles_clean_tables(spark, data_dir):
    activity = [
        *(
            event("settled", "charge", 90.0),
            transfer("settled"),
            event("settled", "other", 2.0),
        ),
        *(event("waiting"), event("waiting", "refund", 4.0)),
        *(event("unknown", "charge", 8.0), event(None, "refund", 16.0)),
    ]
    write_input_tables(
        data_dir, charges=[charge("settled"), charge("waiting")], activity=activity
    )
    bridge = ledger_to_monthly_bridge(spark, data_dir)
    assert collect_rows(bridge) == [(START, 106.0, 10.0, 2.0, -16.0, -66.0, 36.0, 0.0)]
