"""End-to-end CLI tests, from synthetic CSV input to SQL query results."""

from datetime import date, timedelta
from inspect import signature

import pytest

from settlebook.cli import build_parser, main, moment
from settlebook.jobs import find_jobs
from tests.support.rows import at, charge, event, write_input_tables

INPUT_CSV_LINES = {
    "charges": ["a,account,payer,80,succeeded,2025-03-10 12:00:00,e1,60"],
    "activity": [
        "t1,a,2025-03-10 07:00:00,charge,charge,80.00,inflow,USD,80.00",
        "t2,a,2025-03-12 07:00:00,transfer,connect_transfer,61.25,outflow,USD,61.25",
    ],
    "journal": ["e1,a,north,payments", "too,short"],
}


@pytest.fixture
def file_options(tmp_path) -> list[str]:
    for feed, lines in INPUT_CSV_LINES.items():
        (tmp_path / f"{feed}.csv").write_text("\n".join(["header", *lines]))
    return [f"--{feed}={tmp_path}/{feed}.csv" for feed in INPUT_CSV_LINES]


def test_load_build_test_and_query(spark, warehouse, file_options, capsys):
    out_option = f"--out-dir={warehouse.root}"
    dir_options = [f"--data-dir={warehouse.path('raw')}", out_option]
    assert main(["load", *file_options, out_option], spark) == 0
    assert "|journal|1|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["build_all_marts", *dir_options, "--prefix=cli_"], spark) == 0
    assert main(["model_tests", *dir_options], spark) == 0
    query_option = (
        "--query=SELECT addon_type, net_revenue_settled FROM cli_marts.revenue_monthly"
    )
    assert main(["sql", query_option, *dir_options, "--prefix=cli_"], spark) == 0
    assert "|payments|18.75|" in capsys.readouterr().out.replace(" ", "")


def test_run_command_executes_pipeline_and_saves_report(spark, warehouse, file_options):
    report_path = warehouse.path("report")
    options = [f"--out-dir={warehouse.root}", "--prefix=run_", f"--save={report_path}"]
    assert main(["run", *file_options, *options], spark) == 0
    assert spark.read.parquet(report_path).first().net_revenue_settled == 18.75


@pytest.mark.parametrize(("as_of", "status"), [("2026-01-01", 0), ("2030-01-01", 1)])
def test_source_freshness_fails_on_stale_feed(spark, messy_dir, as_of, status):
    command = ["source_freshness", f"--data-dir={messy_dir}", f"--as-of={as_of}"]
    assert main(command, spark) == status


def test_source_freshness_defaults_to_current_time(spark, data_dir):
    def write_rows_and_check_freshness(timestamp) -> int:
        write_input_tables(
            data_dir,
            charges=[charge("a", created_at=timestamp)],
            activity=[event("a", event_at=timestamp)],
        )
        return main(["source_freshness", f"--data-dir={data_dir}"], spark)

    assert write_rows_and_check_freshness(moment("now") - timedelta(days=3)) == 1
    assert write_rows_and_check_freshness(moment("now")) == 0


def test_no_job_has_hardcoded_default_date():
    parameters = [
        p for job in find_jobs().values() for p in signature(job).parameters.values()
    ]
    assert not any(isinstance(parameter.default, date) for parameter in parameters)


def test_missing_input_is_logged_and_returns_distinct_exit_code(
    spark, data_dir, caplog
):
    assert main(["charge_pnl", f"--data-dir={data_dir}"], spark) == 2
    assert "raw_charges.parquet" in caplog.text


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in find_jobs())


def test_timestamps_are_parsed_as_utc():
    assert (
        moment("2025-03-10T07:00-05:00")
        == moment("2025-03-10 12:00")
        == at("2025-03-10 12:00")
    )
    assert moment("now").tzinfo is None
