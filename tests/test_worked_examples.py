"""End-to-end job tests against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date

from settlebook.audits.orphans import orphan_causes
from settlebook.audits.postings import fx_missing_amount_estimate
from settlebook.audits.statuses import charge_status_conflicts
from settlebook.incremental.pnl import charge_pnl_diff
from settlebook.models.enrichment import journal_rollup
from settlebook.models.monthly import (
    revenue_monthly,
    revenue_monthly_attributed,
    revenue_monthly_orphan,
)
from settlebook.quality.freshness import feed_staleness_incidents
from settlebook.reports.allocation import tenant_monthly_revenue
from settlebook.reports.cash import (
    late_cost_reserve,
    ledger_running_balance,
    recognition_lag_triangle,
)
from settlebook.reports.revenue import revenue_monthly_corrected, revenue_subtotals
from settlebook.reports.settlement import (
    in_flight_rollforward,
    settlement_lag_percentiles,
    unsettled_aging,
)
from settlebook.reports.tenants import (
    tenant_cohort_retention,
    tenant_dispute_refund_rates,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    at,
    make_change_event,
    charge,
    entry,
    event,
    write_input_tables,
    transfer,
)
from tests.support.sessions import FAST_CONF, create_session

MARCH = at("2025-03-01")
MADE = at("2025-03-10 12:00")


def test_reserves_use_historical_cost_rate_at_each_lag(spark, data_dir):
    creation_times = {
        "sep": "2025-09-30",
        "nov": "2025-11-01",
        "dec": "2025-12-31",
        "jan": "2026-01-01",
    }
    costs = [
        ("sep", 6.0, "2025-10-01"),
        ("sep", 6.0, "2025-10-01"),
        ("sep", 2.0, "2025-12-31 23:59"),
        ("sep", 50.0, None),
        ("nov", 4.0, "2025-12-01"),
        ("dec", 50.0, "2026-01-01"),
        ("jan", 1.0, "2026-01-01"),
    ]
    write_input_tables(
        data_dir,
        charges=[
            charge(charge_id, created_at=created_at)
            for charge_id, created_at in creation_times.items()
        ],
        activity=[
            event(charge_id, "refund", cost, event_at=event_at)
            for charge_id, cost, event_at in costs
        ],
    )
    # Historical losses by lag: $16 of $200 at one month, none at two, and $2 of $100 at three.
    assert_same_rows(
        collect_rows(late_cost_reserve(spark, data_dir, date(2025, 12, 1))),
        [
            (at("2025-09-01"), None, 100.0, 14.0, 0.0),
            (at("2025-11-01"), None, 100.0, 4.0, 2.0),
            (at("2025-12-01"), None, 100.0, 0.0, 10.0),
        ],
    )


def test_charges_stay_in_flight_until_month_of_first_transfer(spark, data_dir):
    charges = [
        charge("slow", created_at="2025-01-31 23:59:59"),
        charge("slow", 110.0, created_at="2025-01-31 23:59:59"),
        charge("never", expected_transfer_amount=None, created_at="2025-01-01"),
        *(charge(charge_id) for charge_id in ("early", "undated", "silent")),
        charge("timeless", created_at=None),
    ]
    activity = [
        *(
            transfer("slow", event_at=event_at)
            for event_at in ("2025-03-01", "2025-05-01")
        ),
        transfer("early", event_at="2025-02-01"),
        transfer("undated", event_at=None),
        *map(event, ["never", "timeless"]),
    ]
    assert_same_rows(
        collect_rows(
            in_flight_rollforward(
                spark, write_input_tables(data_dir, charges=charges, activity=activity)
            )
        ),
        [
            (at("2025-01-01"), 0, 2, 0, 2, 0.0, 40.0, 0.0, 40.0),
            (at("2025-02-01"), 2, 0, 0, 2, 40.0, 0.0, 0.0, 40.0),
            (MARCH, 2, 2, 3, 1, 40.0, 60.0, 100.0, 0.0),
        ],
    )


def test_running_balances_include_tied_rows_and_sort_null_timestamps_last(
    spark, data_dir
):
    postings = [
        ("t1", "a", "charge", 100.0, "2025-03-01"),
        ("t2", "a", "refund", 0.1, "2025-03-01"),
        ("t2", "a", "refund", 0.2, "2025-03-01"),
        ("T3", None, None, 5.0, "2025-03-01"),
        ("t4", "b", "charge", None, "2025-03-02"),
        ("t0", "a", "refund", 9.7, None),
    ]
    activity = [
        event(*event_args, balance_transaction_id=transaction_id, event_at=event_at)
        for transaction_id, *event_args, event_at in postings
    ]
    balances_df = ledger_running_balance(
        spark, write_input_tables(data_dir, activity=activity)
    )
    assert_same_rows(
        collect_rows(
            balances_df, "balance_transaction_id", "platform_balance", "charge_balance"
        ),
        [
            ("T3", -5.0, None),
            ("t1", 95.0, 100.0),
            *[("t2", 94.7, 99.7)] * 2,
            ("t4", 94.7, 0.0),
            ("t0", 85.0, 90.0),
        ],
    )


def test_allocation_splits_charge_evenly_and_assigns_remainder_cents_to_first_tenants(
    spark, data_dir
):
    write_input_tables(
        data_dir,
        charges=[charge("shared", 1.0), charge("nameless")],
        activity=[transfer("shared", 1.02), event("nameless")],
        journal=[
            entry("nameless", None),
            *(entry("shared", tenant) for tenant in [*"baaZ", None]),
        ],
    )
    assert_same_rows(
        collect_rows(tenant_monthly_revenue(spark, data_dir)),
        [
            ("Z", MARCH, 1, 1, 0.34, -0.01, 0.0),
            ("a", MARCH, 1, 1, 0.33, -0.01, 0.0),
            ("b", MARCH, 1, 1, 0.33, 0.0, 0.0),
            (None, MARCH, 1, 0, 100.0, 0.0, 30.0),
        ],
    )


def test_pnl_diff_reports_added_removed_and_changed_charges(spark, data_dir):
    charge_ids = ("recovering", "same", "failing", "unpriced", "redated")
    charges = [
        charge("recovering", charge_status="pending"),
        *map(charge, charge_ids[1:]),
    ]
    updates = [
        charge("same"),
        charge("failing"),
        charge("failing", charge_status="failed"),
        charge("recovering"),
        charge("unpriced", None),
        charge("redated", created_at=None),
    ]
    write_input_tables(
        data_dir,
        charges=charges,
        activity=map(event, charge_ids),
        charge_changes=[
            make_change_event(index, "2025-05-01", row)
            for index, row in enumerate(updates)
        ],
    )
    assert_same_rows(
        collect_rows(charge_pnl_diff(spark, data_dir)),
        [
            ("failing", MADE, "removed", None, 100.0, None),
            ("recovering", MADE, "added", None, None, 100.0),
            (
                "unpriced",
                MADE,
                "changed",
                "gross_charge_amount,net_revenue",
                100.0,
                None,
            ),
            ("redated", MADE, "removed", None, 100.0, None),
            ("redated", None, "added", None, None, 100.0),
        ],
    )


def test_each_orphan_is_assigned_first_matching_cause(spark, data_dir):
    statuses = [("ch", "failed"), ("ch", "pending"), ("CH", "succeeded"), ("é", None)]
    write_input_tables(
        data_dir,
        charges=[
            charge(charge_id, charge_status=status) for charge_id, status in statuses
        ],
        activity=map(event, [None, "ch", "CH", " Ch ", "\tch", "é", "É"]),
    )
    causes_df = orphan_causes(spark, data_dir)
    assert_same_rows(
        collect_rows(
            causes_df, "charge_id", "cause", "charge_status", "suggested_charge_id"
        ),
        [
            (None, "no_charge_id", None, None),
            ("ch", "not_succeeded", "pending", None),
            (" Ch ", "misspelt_id", None, "CH"),
            ("\tch", "unknown_charge", None, None),
            ("é", "not_succeeded", None, None),
            ("É", "unknown_charge", None, None),
        ],
    )


def test_missing_amount_estimate_uses_latest_fx_rate_as_of_event_date(spark, data_dir):
    def make_fx_refund(event_at, amount, original_amount=None, currency="CAD"):
        fields = {
            "event_at": event_at,
            "currency": currency,
            "amount_original_currency": original_amount,
        }
        return event("a", "refund", amount, **fields)

    converted_events = [
        make_fx_refund("2025-03-02 23:59", *pair)
        for pair in ((10, 12), (30, 48), (5, 0), (-5, 9))
    ]
    unconverted_events = [
        make_fx_refund("2025-03-01 23:59", 1.0),
        make_fx_refund("2025-03-02 00:00", 2.0),
        make_fx_refund("2025-12-01", None),
        make_fx_refund(None, 3.0),
        make_fx_refund("2025-03-03", 4.0, currency="usd"),
        make_fx_refund("2025-03-03", 5.0, currency=None),
    ]
    estimates_df = fx_missing_amount_estimate(
        spark,
        write_input_tables(data_dir, activity=converted_events + unconverted_events),
    )
    assert_same_rows(
        collect_rows(
            estimates_df, "amount", "rate_date", "rate", "estimated_original_amount"
        ),
        [
            (2.0, date(2025, 3, 2), 1.5, 3.0),
            (None, date(2025, 3, 2), 1.5, None),
            *[(amount, None, None, None) for amount in (1.0, 3.0, 4.0)],
        ],
    )


def test_settlement_lag_percentiles_use_nearest_rank(spark, data_dir):
    lags = [-1, 1, 1, 1, 1, 2, 2, 2, 5, 16]
    transfers = [
        transfer(str(n), event_at=f"2025-03-{10 + lag:02}")
        for n, lag in enumerate(lags)
    ]
    write_input_tables(
        data_dir,
        charges=[
            *(charge(str(n)) for n in range(11)),
            charge("timeless", created_at=None),
        ],
        activity=[*transfers, event("10"), transfer("timeless")],
    )
    assert_same_rows(
        collect_rows(settlement_lag_percentiles(spark, data_dir)),
        [(MARCH, None, 11, 10, 1, 5, 16, 16, 3.0), (None, None, 1, 0, *[None] * 5)],
    )


def test_status_conflicts_use_amounts_from_latest_loaded_events(spark, data_dir):
    statuses = {
        "paid": "pending",
        "over": None,
        "unmarked": "succeeded",
        "short": "refunded",
        "feeless": "succeeded",
        "corrected": "refunded",
    }
    superseded_refund = event("corrected", "refund", 1.0)
    write_input_tables(
        data_dir,
        charges=[
            charge("free", 0.0),
            *(
                charge(charge_id, charge_status=status)
                for charge_id, status in statuses.items()
            ),
        ],
        charge_changes=[
            make_change_event(
                1, "2025-05-01", charge("feeless", charge_status="disputed")
            )
        ],
        activity=[
            transfer("paid", 0.01),
            event("free", "refund", 5.0),
            event("over", "refund", 100.01),
            *(event("unmarked", "refund", amount) for amount in (99.9, 0.1, None)),
            *[event("short", "refund", 50.0)] * 2,
            *[superseded_refund, superseded_refund | {"amount": 100.0}],
        ],
    )
    conflicts_df = charge_status_conflicts(spark, data_dir)
    assert_same_rows(
        collect_rows(conflicts_df, "charge_id", "refunded_amount", "conflict"),
        [
            ("paid", 0.0, "unpaid_with_money"),
            ("over", 100.01, "over_refunded"),
            ("unmarked", 100.0, "refund_not_marked"),
            ("short", 50.0, "refund_missing"),
            ("feeless", 0.0, "dispute_fee_missing"),
        ],
    )


def test_feed_is_stale_from_hour_after_threshold_until_fresh_row_is_loaded(
    spark, data_dir
):
    freshness_conf = {
        "spark.settlebook.freshness.raw_charges.warnAfterHours": "2",
        "spark.settlebook.freshness.raw_charges.errorAfterHours": "4",
    }
    times = [
        ("00:00", "00:30"),
        ("00:00", "04:00"),
        ("05:30", "06:00"),
        ("09:00", "09:01"),
    ]
    charges = [
        charge(
            "a",
            created_at=f"2025-03-01 {created_time}",
            loaded_at=f"2025-03-01 {loaded_time}",
        )
        for created_time, loaded_time in times
    ]
    write_input_tables(
        data_dir,
        charges=charges,
        activity=[event("a", event_at=None, loaded_at="2025-01-01")],
    )
    session = create_session(spark, FAST_CONF | freshness_conf)
    assert_same_rows(
        collect_rows(
            feed_staleness_incidents(session, data_dir, at("2025-03-01 09:59"))
        ),
        [
            (
                "raw_charges",
                at("2025-03-01 03:00"),
                at("2025-03-01 05:00"),
                5.0,
                "error",
                False,
            ),
            (
                "raw_charges",
                at("2025-03-01 08:00"),
                at("2025-03-01 09:00"),
                3.5,
                "warn",
                True,
            ),
        ],
    )


def test_journal_rollup_lists_distinct_values_in_byte_order(spark, data_dir):
    entries = [
        entry("a", "é"),
        entry("a", "Z", ""),
        entry("a", "Z", None),
        entry(None, None, None),
    ]
    assert_same_rows(
        collect_rows(
            journal_rollup(spark, write_input_tables(data_dir, journal=entries))
        ),
        [("a", "Z,é", ",payments", 3, 2), (None, "", "", 1, 0)],
    )


def test_orphans_are_not_merged_with_addon_named_unattributed(spark, data_dir):
    write_input_tables(
        data_dir,
        charges=[
            charge("a"),
            charge("a", created_at=MARCH),
            charge("b", charge_status="refunded"),
        ],
        activity=[transfer("a"), event("b", "refund", 8.0), event(None, amount=3.0)],
        journal=[entry("a", addon="unattributed"), entry("b")],
    )

    def collect_metrics(job) -> list[tuple]:
        columns = (
            "addon_type",
            "charge_count",
            "settled_charge_count",
            "net_revenue_settled",
        )
        return collect_rows(job(spark, data_dir), *columns)

    attributed_row = ("unattributed", 1, 2, 60.0)
    orphan_row = ("unattributed", 0, 0, -11.0)
    assert_same_rows(collect_metrics(revenue_monthly), [attributed_row, orphan_row])
    assert collect_metrics(revenue_monthly_attributed) == [attributed_row]
    assert collect_metrics(revenue_monthly_orphan) == [orphan_row]
    corrected_rows = [
        attributed_row,
        ("payments", 1, 0, 0.0),
        ("unattributed", 0, 0, 3.0),
    ]
    assert_same_rows(collect_metrics(revenue_monthly_corrected), corrected_rows)


def test_subtotals_distinguish_null_addon_from_all_addons(spark, data_dir):
    write_input_tables(
        data_dir,
        charges=[
            charge("a", created_at="2025-03-31"),
            charge("b", 300.0, created_at="2025-04-01"),
        ],
        activity=[transfer("a", 50.0), transfer("b", 270.0)],
        journal=[entry("a")],
    )
    subtotals_df = revenue_subtotals(spark, data_dir).filter(
        "period_level = 'year' OR is_all_addons"
    )
    assert_same_rows(
        collect_rows(
            subtotals_df,
            "period_level",
            "is_all_addons",
            "addon_type",
            "net_take_rate_settled",
        ),
        [
            ("quarter", True, None, 0.5),
            ("quarter", True, None, 0.1),
            ("year", False, "payments", 0.5),
            ("year", False, None, 0.1),
            ("year", True, None, 0.2),
            ("all", True, None, 0.2),
        ],
    )


def test_backdated_outflows_are_assigned_to_charge_month(spark, data_dir):
    refunds = {
        "2025-01-01": 1.0,
        "2025-03-31 23:59": None,
        "2025-05-01": 3.0,
        None: 50.0,
    }
    activity = [
        event("a", "refund", amount, event_at=event_at)
        for event_at, amount in refunds.items()
    ]
    write_input_tables(
        data_dir, charges=[charge("a")], activity=[event("a"), *activity]
    )
    assert_same_rows(
        collect_rows(recognition_lag_triangle(spark, data_dir)),
        [
            (MARCH, "refund", 0, 2, 1.0, 1.0, 0.25),
            (MARCH, "refund", 2, 1, 3.0, 4.0, 1.0),
        ],
    )


def test_unsettled_charges_change_age_band_at_eight_days(spark, data_dir):
    creation_times = ["2025-04-09", "2025-04-01", "2025-03-31 23:59", None]
    charges = [charge("a", created_at=created_at) for created_at in creation_times]
    write_input_tables(
        data_dir,
        charges=[*charges, charge("paid")],
        activity=[event("a"), transfer("paid")],
    )
    aging_df = unsettled_aging(spark, data_dir, as_of=date(2025, 4, 8))
    assert_same_rows(
        collect_rows(aging_df, "age_band", "charge_count", "net_revenue_in_flight"),
        [("0-7", 2, 60.0), ("8-30", 1, 30.0), ("unknown", 1, 30.0)],
    )


def test_tenant_returning_after_inactive_month_counts_as_retained(spark, data_dir):
    creation_times = {
        "first": "2025-03-31 23:59",
        "again": "2025-05-01",
        "undated": None,
    }
    write_input_tables(
        data_dir,
        charges=[
            charge(charge_id, created_at=created_at)
            for charge_id, created_at in creation_times.items()
        ],
        journal=[
            *map(entry, creation_times),
            entry("first", "south"),
            entry("undated", "west"),
        ],
    )
    cohorts_df = tenant_cohort_retention(spark, data_dir)
    assert_same_rows(
        collect_rows(cohorts_df, "months_since", "cohort_size", "retention"),
        [(0, 2, 1.0), (1, 2, 0.0), (2, 2, 0.5)],
    )


def test_trailing_rate_window_spans_three_calendar_months_not_three_rows(
    spark, data_dir
):
    charges = [
        charge("jan", charge_status="disputed", created_at="2025-01-31"),
        charge("mar"),
        charge("apr", created_at="2025-04-01"),
    ]
    journal = [entry(charge_id) for charge_id in ("jan", "mar", "mar", "apr")]
    write_input_tables(
        data_dir,
        charges=charges,
        activity=[event("mar", "refund", None)],
        journal=journal,
    )
    rates_df = tenant_dispute_refund_rates(spark, data_dir).orderBy("charge_month")
    expected = [(1.0, 0.0), (0.5, 0.5), (0.0, 0.5)]
    assert collect_rows(rates_df, "dispute_rate_3m", "refund_rate_3m") == expected
