"""Tests for reading and writing CSV and JSON. The malformed files are synthetic test data."""

import csv
import io
import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from milkshed.schemas import RAW_ALIASES, RAW_COLUMNS
from milkshed.sources.csv_files import (
    parse_extracts,
    scan_extracts,
    scan_typed_csv,
    write_sorted_csv,
)
from milkshed.sources.folders import overwrite_dir
from milkshed.sources.inputs import read_input
from milkshed.sources.json_files import audit_json, export_json, scan_json
from tests.messy_data import EDGE_CASE_NAMES, EDGE_CASE_VALUES
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    collect_rows,
    count_rows_per_task,
    settings,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_preserves_text_and_reads_empty_strings_as_null(spark, tmp_path):
    texts = [
        *EDGE_CASE_NAMES,
        *EDGE_CASE_VALUES,
        "06",
        "null",
        "\\",
        '\\"',
        "ends with\r",
        "﻿marked",
        "a\x00b",
    ]
    texts += ['\x00"\x00', "x" * 50_000]
    rows = [(index, text, text) for index, text in enumerate(texts)]
    schema = "n int, inner string, last string"
    write_sorted_csv(make_df(spark, rows, schema), str(tmp_path / "out"), ["n"])
    expected = [(index, text or None, text or None) for index, text in enumerate(texts)]
    assert_same_rows(scan_typed_csv(spark, str(tmp_path / "out"), schema), expected)


def test_sorted_csv_is_globally_sorted_and_overwrites_previous_output(spark, tmp_path):
    df = spark.range(500).selectExpr("string(id * 37 % 500) AS text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):
            write_sorted_csv(df, str(tmp_path / "out"), ["text"])
    files = sorted((tmp_path / "out").glob("*.csv"))
    written = [
        record["text"]
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1 and written == sorted(map(str, range(500)))


def test_typed_csv_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'year,value\r\n2020,"1,200"\r\n2021,007\r\n')
    assert collect_rows(
        scan_typed_csv(spark, str(tmp_path), "year int, value string")
    ) == [(2020, "1,200"), (2021, "007")]


@pytest.mark.parametrize(
    ("text", "shared"), [('1,200 "lb"', True), ("two\nlines", False)]
)
def test_large_snapshot_file_is_split_across_tasks_unless_multiline(
    spark, tmp_path, monkeypatch, text, shared
):
    monkeypatch.setattr("milkshed.sources.csv_files.LARGE_SNAPSHOT_BYTES", 1000)
    rows = [(year, text) for year in range(1000, 2000)]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("year", "value"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = scan_typed_csv(spark, str(tmp_path), "year int, value string")
        assert_same_rows(df, rows)
        assert (len(count_rows_per_task(df)) > 1) == shared


@pytest.mark.parametrize(
    "text",
    [
        "value,year\n1,2020\n",
        "year\n2020\n",
        "year,value\n20x0,1\n",
        "year,value\n2020.5,1\n",
    ],
)
def test_typed_csv_fails_on_invalid_header_or_year(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS):
        scan_typed_csv(spark, str(tmp_path), "year int, value string").collect()


def test_extract_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'state_fips,Value,value,state_fips_code\n1,"1,200",x,06\n\n2,,y\n'
    )
    (tmp_path / "b.csv").write_bytes(
        b'VALUE,state_fips,VALUE\r\nold,07,"two\r\nlines ""quoted""",surplus\r\n""'
    )
    records_df = scan_extracts(
        spark, [str(tmp_path)], ["state_fips", "value", "year"], RAW_ALIASES
    )
    expected = [
        ("06", "1,200", ""),
        ("", "", ""),
        ("07", 'two\r\nlines "quoted"', ""),
        ("", "", ""),
    ]
    assert_same_rows(records_df.drop("file_path"), expected)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'line, "one"\n' * 50_000
    files_df = make_df(
        spark, [('note,n\n"' + note.replace('"', '""') + '",1',)], "body string"
    )
    assert collect_rows(parse_extracts(files_df, ["n", "note"], {})) == [("1", note)]


def test_large_extract_is_parsed_by_multiple_tasks(spark):
    body = "n,filler\n" + "".join(f"{number},{'x' * 64}\n" for number in range(100_000))
    records_df = parse_extracts(
        make_df(spark, [(body,), ("n\n-1",)], "body string"), ["n"], {}
    )
    numbers, partition_ids = zip(
        *collect_rows(
            records_df.selectExpr("int(n)", "IF(n < 0, NULL, spark_partition_id())")
        )
    )
    assert (
        sorted(numbers) == list(range(-1, 100_000))
        and len(set(partition_ids) - {None}) > 1
    )


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_parse_extracts_matches_python_csv_module(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def get_field(record, column):
        return next(
            (
                record[name]
                for name in RAW_ALIASES.get(column, [column])
                if name in record
            ),
            "",
        )

    expected = [
        (file["file_id"], *[get_field(record, column) for column in RAW_COLUMNS])
        for file in read_input_rows(data_dir, "extract_files")
        for record in csv.DictReader(io.StringIO(file["body"], newline=""), restval="")
    ]
    files_df = read_input(spark, data_dir, "extract_files").select("file_id", "body")
    assert_same_rows(parse_extracts(files_df, RAW_COLUMNS, RAW_ALIASES), expected)


def test_json_export_writes_explicit_nulls_and_iso_dates(spark, tmp_path):
    schema = "code string, day date, amount double, flag boolean"
    path = str(tmp_path / "out")
    row = ("06", date(2024, 1, 1), None, True)
    for _ in range(2):
        export_json(make_df(spark, [row], schema), path)
    records = [
        json.loads(line)
        for file in (tmp_path / "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert records == [
        {"code": "06", "day": "2024-01-01", "amount": None, "flag": True}
    ]
    assert collect_rows(scan_json(spark, path, schema)) == [row]


def test_json_arrays_can_be_loaded(spark, tmp_path):
    (tmp_path / "mart.json").write_text(json.dumps([{"n": 1}, {"n": None}], indent=1))
    assert collect_rows(scan_json(spark, str(tmp_path), "n int", arrays=True)) == [
        (1,),
        (None,),
    ]


def test_json_audit_distinguishes_explicit_null_from_missing_key(spark, tmp_path):
    records = [{"n": 2, "text": "b"}, {"n": None, "text": None}, {"text": '"n":null'}]
    (tmp_path / "part.json").write_text(
        "\n".join(json.dumps(record, separators=(",", ":")) for record in records)
    )
    assert collect_rows(audit_json(spark, str(tmp_path), "n int, text string")) == [
        ("n", 3, 1, 2.0, 2.0, None, None),
        ("text", 3, 1, None, None, '"n":null', "b"),
    ]


def test_failed_overwrite_leaves_directory_unchanged(spark, tmp_path):
    path = str(tmp_path / "out")
    export_json(spark.range(3), path)

    def write_then_fail(staging_path):
        spark.range(9).write.json(staging_path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        overwrite_dir(spark, path, write_then_fail)
    assert scan_json(spark, path, "id bigint").count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_overwrite_backs_up_existing_directory_contents(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("keep me")
    export_json(spark.range(1), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("_replaced-*/notes.txt")] == [
        "keep me"
    ]
