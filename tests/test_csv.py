"""Tests for CSV ingestion and export. All lines are synthetic, many deliberately malformed."""

import gzip
import os
from itertools import product

import pytest

from settlebook.plans.load import load_feed, load_journal_csv
from settlebook.sources.csv_export import read_csv, write_csv
from settlebook.sources.csv_feeds import CsvFiles, get_accepted_records, parse_lines
from settlebook.sources.schemas import CHARGES_SCHEMA, JOURNAL_SCHEMA
from tests.support.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.support.rows import at, export, write_input_tables
from tests.support.sessions import FAST_CONF, create_session


def make_charge_line(
    amount: str = "1.5", time: str = "2024-02-29 23:59:59", last: str = ""
) -> str:
    return f"id,account,payer,{amount},succeeded,{time},entry,{last}"


def parse_csv_lines(spark, lines, schema):
    return parse_lines(
        spark.createDataFrame([(line,) for line in lines], "line string"), schema
    )


def test_fields_are_unquoted_but_never_trimmed(spark):
    long_text = 'say ""x"", ' * 20_000
    records = {
        "a,b,c,d": ("a", "b", "c", "d"),
        ',"",,': (None, None, None, None),
        ' a ,"b,""c""",é\\,""""': (" a ", 'b,"c"', "é\\", '"'),
        '#a,NULL,",",': ("#a", "NULL", ",", None),
        f'a,"{long_text}",c,d': ("a", long_text.replace('""', '"'), "c", "d"),
    }
    assert_same_rows(
        collect_rows(
            get_accepted_records(parse_csv_lines(spark, records, JOURNAL_SCHEMA))
        ),
        records.values(),
    )


def test_malformed_quoting_and_wrong_field_counts_are_shape_errors(spark):
    lines = [
        "a,b,c",
        "a,b,c,d,",
        '"a,b,c,d',
        'a"b,b,c,d',
        '"a"b,b,c,d',
        ' "a",b,c,d',
        '""",b,c,d',
    ]
    errors = collect_rows(
        parse_csv_lines(spark, lines, JOURNAL_SCHEMA), "reason", "bad_field"
    )
    assert errors == [("shape", None)] * len(lines)


def parse_line_reference(line: str) -> tuple | None:
    """Parse a CSV line into fields with a state machine; return None if quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else tuple(field or None for field in fields)


def test_parser_matches_reference_on_all_short_quote_and_comma_combinations(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    expected = {
        line: fields
        for line in lines
        if len(fields := parse_line_reference(line) or ()) == 2
    }
    accepted_df = parse_csv_lines(spark, lines, JOURNAL_SCHEMA[:2]).filter(
        "reason IS NULL"
    )
    assert {
        row[0]: row[1:] for row in collect_rows(accepted_df, "line", "record.*")
    } == expected


def test_amount_and_timestamp_formats_are_strictly_validated(spark):
    valid_lines = [
        make_charge_line(amount) for amount in ("-0", '"7.25"', "9" * 12, "", '""')
    ]
    invalid_amounts = [
        "1e3",
        "NaN",
        "+1",
        ".5",
        "5.",
        "1.234",
        " 1",
        "$41.00",
        "9" * 13,
        "١",
    ]
    invalid_times = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-1-1 0:0:0",
    ]
    first_bad_field_by_line = {
        **dict.fromkeys(valid_lines),
        **{make_charge_line(amount, time="never"): 4 for amount in invalid_amounts},
        **{make_charge_line(time=time, last="N/A"): 6 for time in invalid_times},
        make_charge_line(last="N/A"): 8,
    }
    assert (
        dict(
            collect_rows(
                parse_csv_lines(spark, first_bad_field_by_line, CHARGES_SCHEMA),
                "line",
                "bad_field",
            )
        )
        == first_bad_field_by_line
    )


def test_load_skips_only_first_line_and_empty_lines(warehouse, tmp_path):
    header = ",".join(JOURNAL_SCHEMA.names)
    feed_dir = tmp_path / "journal"
    (feed_dir / "later").mkdir(parents=True)
    (feed_dir / "a.csv").write_bytes(
        f"﻿{header}\r\n1,a,b,c\r\n\r\n \r\n{header}".encode()
    )
    (feed_dir / "later" / "b.csv.gz").write_bytes(
        gzip.compress(b"other,names,do,too\n2,a,b,c\nx\n")
    )

    for _ in range(2):
        loaded_df = load_feed("journal", CsvFiles(str(feed_dir)), warehouse)
    assert_same_rows(
        collect_rows(loaded_df, "journalentry_id"),
        [("1",), ("2",), ("journalentry_id",)],
    )
    rejected_df = warehouse.spark.read.parquet(
        warehouse.path("quarantine/journal_lines")
    )
    rejected_lines = [
        (path.split("/")[-1], line)
        for path, line in collect_rows(rejected_df, "file_name", "line")
    ]
    assert_same_rows(rejected_lines, [("a.csv", " "), ("b.csv.gz", "x")])


def test_line_with_bom_is_either_loaded_or_quarantined(spark, data_dir, warehouse):
    for line in ("\ufeffe1,c,t,payments", '\ufeff"e1",c,t,payments'):
        write_input_tables(data_dir, export_lines=export("journal", line))
    loaded_df = load_journal_csv(spark, data_dir, warehouse.root)
    rejected_df = spark.read.parquet(warehouse.path("quarantine/journal_lines"))
    assert collect_rows(loaded_df, "journalentry_id") == [("\ufeffe1",)]
    assert collect_rows(rejected_df, "line") == [(line,)]


def test_loaded_at_is_file_modification_time_in_utc(warehouse, tmp_path):
    path = tmp_path / "charges.csv"
    path.write_text(f"header\n{make_charge_line()}")
    os.utime(path, (0, 1_000_000_000))
    loaded_df = load_feed("charges", CsvFiles(str(path)), warehouse)
    assert collect_rows(loaded_df, "loaded_at") == [(at("2001-09-09 01:46:40"),)]


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("\n".join(["header", *map(str, range(2000))]))
    session = create_session(
        spark, FAST_CONF | {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    lines = CsvFiles(str(path)).read_lines(session, JOURNAL_SCHEMA)
    assert_same_rows(collect_rows(lines, "line"), [(str(n),) for n in range(2000)])


@pytest.fixture
def awkward_rows(spark):
    texts = [None, "", " ", ' a,"b" ', "é\\", "#x", "null", '""', "two\nlines", "\\N"]
    rows = [(text, at("2025-03-09 02:30:00"), 98765432.1, True) for text in texts]
    schema = "text string, time timestamp_ntz, amount double, flag boolean"
    return spark.createDataFrame([*rows, (None, None, None, None)], schema)


def test_export_round_trips(spark, awkward_rows, tmp_path):
    write_csv(awkward_rows.limit(1), str(tmp_path))
    write_csv(awkward_rows, str(tmp_path))
    assert_same_frames(
        read_csv(spark, str(tmp_path), awkward_rows.schema), awkward_rows
    )


def test_compressed_export_round_trips(spark, awkward_rows, tmp_path):
    write_csv(awkward_rows.limit(1), str(tmp_path))
    write_csv(awkward_rows, str(tmp_path), "gzip")
    assert {path.suffix for path in tmp_path.glob("part-*")} == {".gz"}
    assert_same_frames(
        read_csv(spark, str(tmp_path), awkward_rows.schema), awkward_rows
    )


def test_export_distinguishes_null_from_empty_string(awkward_rows, tmp_path):
    write_csv(
        awkward_rows.filter("coalesce(text, '') = ''").drop("amount"), str(tmp_path)
    )
    lines_per_file = [path.read_text().splitlines() for path in tmp_path.glob("*.csv")]
    assert {lines[0] for lines in lines_per_file} == {"text,time,flag"}
    records = {line for lines in lines_per_file for line in lines[1:]}
    assert records == {",2025-03-09 02:30:00,true", '"",2025-03-09 02:30:00,true', ",,"}
