"""Tests for data quality checks defined in a TOML config file."""

import pytest

from settlebook.quality.configured import configured_test_suite
from tests.support.compare import collect_rows
from tests.support.rows import charge, entry, event, write_input_tables

CHECK_SUITE_TOML = """
[pairs]
kind = "unique"
table = "raw_journal_entries"
columns = ["charge_id", "dbtenant_id"]

[known]
kind = "relationship"
table = "stage_activity"
columns = ["charge_id"]
to_table = "charges_enriched"
to_columns = ["charge_id"]
severity = "warn"

[dollars]
kind = "accepted_values"
table = "raw_activity"
columns = ["currency"]
values = ["USD"]

[linked]
kind = "not_null"
table = "ledger_events"
columns = ["charge_id"]
where = "amount > 1000"
"""


@pytest.fixture
def run(spark, data_dir, tmp_path):
    write_input_tables(
        data_dir,
        charges=[charge("a"), charge("a")],
        activity=[
            event("a"),
            event(None, currency=None),
            *[event("A", currency="usd")] * 2,
        ],
        journal=[
            *[entry("a") for _ in range(3)],
            entry("a", None),
            entry("a", None),
            entry("b"),
        ],
    )

    def run_suite(suite_toml: str) -> list[tuple]:
        (tmp_path / "suite.toml").write_text(suite_toml)
        return collect_rows(
            configured_test_suite(spark, data_dir, suite=str(tmp_path / "suite.toml"))
        )

    return run_suite


def test_each_check_kind_counts_failures_independently(run):
    assert run(CHECK_SUITE_TOML) == [
        ("pairs", 6, 1, "fail"),
        ("known", 4, 2, "warn"),
        ("dollars", 4, 1, "fail"),
        ("linked", 0, 0, "pass"),
    ]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('"unique"', '"distinct"', "unknown kind 'distinct'"),
        ('"ledger_events"', '"ledger"', "unknown table 'ledger'"),
        ('"charges_enriched"', '"charges"', "unknown table 'charges'"),
        ('"currency"', '"Currency"', "unknown column 'Currency'"),
        ('to_columns = ["charge_id"]', 'to_columns = ["id"]', "unknown column 'id'"),
        ('["USD"]', '"USD"', "as lists"),
        ("severity", "level", "unknown settings"),
    ],
)
def test_rejects_invalid_suite_config(run, right, wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        run(CHECK_SUITE_TOML.replace(right, wrong))
