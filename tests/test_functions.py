"""Tests for the shared column expressions."""

import pytest
from pyspark.sql.functions import lit

from settlebook.functions import dates, money, text
from tests.support.compare import collect_rows
from tests.support.rows import at


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    amounts = spark.createDataFrame(
        [(0.1,)] * 300 + [(1e12,), (1.15,), (-1e12,)], "amount double"
    )
    for num_partitions in (1, 7):
        assert (
            amounts.repartition(num_partitions)
            .agg(money.sum_money("amount"))
            .first()[0]
            == 31.15
        )


def test_sum_money_returns_zero_for_all_null_input(spark):
    amounts = spark.createDataFrame([(None,)], "amount double")
    assert collect_rows(amounts.agg(money.sum_money("amount"))) == [(0.0,)]


@pytest.mark.parametrize(
    ("cents", "shares"),
    [
        (100, [34, 33, 33]),
        (-101, [-34, -34, -33]),
        (1, [1, 0, 0]),
        (0, [0, 0]),
        (7, [7]),
    ],
)
def test_allocate_evenly_preserves_total_and_assigns_remainder_to_first_shares(
    spark, cents, shares
):
    share = money.allocate_evenly(lit(cents), "id", lit(len(shares)))
    assert collect_rows(spark.range(1, len(shares) + 1).select(share)) == [
        (s,) for s in shares
    ]


def test_safe_ratio_is_null_unless_denominator_is_positive(spark):
    denominators = spark.createDataFrame(
        [(4.0,), (0.0,), (-4.0,), (None,)], "whole double"
    )
    ratios = denominators.select(money.safe_ratio(lit(1.0), "whole"))
    assert collect_rows(ratios) == [(0.25,), (None,), (None,), (None,)]


@pytest.mark.parametrize(
    ("start", "end", "midnights", "seconds"),
    [
        ("2025-03-18 23:59:59", "2025-03-19 00:00:01", 1, 2.0),
        ("2025-03-18 00:00", "2025-03-18 23:59:59.5", 0, 86399.5),
        ("2025-03-19 02:00", "2025-03-18 21:00", -1, -18000.0),
        ("2025-03-09 01:00", "2025-03-09 04:00", 0, 10800.0),
    ],
)
def test_time_differences_ignore_session_time_zone(
    spark, start, end, midnights, seconds
):
    bounds = (dates.timestamp_literal(at(start)), dates.timestamp_literal(at(end)))
    result_df = spark.range(1).select(
        dates.calendar_days_between(*bounds), dates.seconds_between(*bounds)
    )
    assert collect_rows(result_df) == [(midnights, seconds)]


@pytest.mark.parametrize("day", ["1969-12-31", "1970-01-01", "2024-02-29"])
def test_month_number_round_trips_to_month_start(spark, day):
    month_number = dates.month_number(dates.timestamp_literal(at(day)))
    result_df = spark.range(1).select(
        month_number, dates.month_from_number(month_number)
    )
    assert collect_rows(result_df) == [
        (dates.month_number_of(at(day)), at(day).replace(day=1))
    ]


def test_descending_key_sorts_in_reverse_byte_order(spark):
    words = ["", "a", "a\x00", "ab", "b", "B", "é", "～", "\U0001f3e0"]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    actual = [word for (word,) in collect_rows(df.orderBy(text.descending_key("word")))]
    assert actual == sorted(words, key=str.encode, reverse=True)


def test_normalized_id_only_trims_spaces_and_lowercases_ascii(spark):
    assert (
        spark.range(1).select(text.normalized_id(lit("  CH_É\t "))).first()[0]
        == "ch_É\t"
    )
