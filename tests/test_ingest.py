"""Tests for ingesting source data or downloads into CSV snapshots and loading them into a warehouse."""

import csv
import logging
from dataclasses import asdict

from milkshed.jobs import export, ingest
from milkshed.series import ALL_SERIES, HERDS, INVENTORY
from milkshed.sources.warehouse import Warehouse
from milkshed.statements import expand_statements
from tests.plain_matching import resolve_and_fetch_request
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    make_observation,
    collect_rows,
    write_input,
)


def build_dairy_snapshots(data_dir):
    observations = read_input_rows(data_dir, "observations")
    rows_by_series = {
        series: resolve_and_fetch_request(asdict(series), observations)[2]
        for series in ALL_SERIES
    }
    return {
        series: [tuple(field or None for field in row) for row in rows]
        for series, rows in rows_by_series.items()
    }


def test_dairy_series_are_written_to_sorted_snapshots(spark, messy_dir, tmp_path):
    expected = [
        (series.name, *row)
        for series, rows in build_dairy_snapshots(messy_dir).items()
        for row in rows
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_source_series(spark, messy_dir, str(tmp_path)), expected
        )
    sort_keys = []
    for path in sorted((tmp_path / "yield").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            sort_keys += [
                [record[name] for name in ingest.SNAPSHOT_ORDER]
                for record in csv.DictReader(csv_file)
            ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_drifted_label_is_repaired_and_empty_series_is_logged(spark, tmp_path, caplog):
    drifted_label = HERDS.short_desc.replace("OPERATIONS", "FARMS")
    rows = [
        make_observation(HERDS, "WI", 2020, "YEAR", short_desc=drifted_label),
        # The exact inventory label still exists, though only in an early year, so the fuzzy match is not used.
        make_observation(INVENTORY, "WI", 2012, "JAN"),
        make_observation(
            INVENTORY, "WI", 2020, "JAN", short_desc=f"{INVENTORY.short_desc}S"
        ),
    ]
    write_input(tmp_path, "observations", rows)
    with caplog.at_level(logging.INFO, "milkshed"):
        ingested_df = ingest.ingest_source_series(spark, str(tmp_path))
    assert collect_rows(ingested_df, "series", "short_desc") == [
        ("herds", drifted_label)
    ]
    assert drifted_label in caplog.text and "'state_count': 1" in caplog.text
    assert caplog.text.count("the source has no rows") == 3


def test_loading_snapshots_into_raw_layer_is_idempotent(spark, tmp_path):
    body = 'Value,year,state_alpha,state_fips_code\n" 1,200",2024,CA,06\n" 1,200",2024,CA,06\n'
    write_input(
        tmp_path, "extract_files", [{"file_id": 1, "series": "yield", "body": body}]
    )
    ingest.ingest_extract_files(spark, str(tmp_path), str(tmp_path / "snapshots"))
    for _ in range(2):
        loaded_df = ingest.load_snapshots(
            spark, str(tmp_path / "snapshots"), str(tmp_path / "warehouse")
        )
        assert (
            collect_rows(loaded_df)
            == [("yield", 2024, None, None, None, "CA", "06", None, None, " 1,200")] * 2
        )


def test_builds_warehouse_from_snapshots_of_downloaded_files(spark, tmp_path):
    for series in ALL_SERIES:
        (tmp_path / "downloads" / series.name).mkdir(parents=True)
    herds_dir = tmp_path / "downloads" / "herds"
    (herds_dir / "states.csv").write_text(
        "year,state_alpha,reference_period_desc,Value\n2024,WI,YEAR,5\n"
    )
    (herds_dir / "nation.csv").write_text(
        "VALUE,reference_period_desc,state_alpha,year\n9,YEAR,US,2024\n"
    )
    ingest.ingest_downloads(
        spark, str(tmp_path / "downloads"), str(tmp_path / "snapshots")
    )
    assert (
        ingest.build_from_snapshots(
            spark, str(tmp_path / "snapshots"), str(tmp_path / "warehouse")
        ).count()
        == 15
    )
    mart_df = Warehouse(spark, str(tmp_path / "warehouse")).scan_table(
        "marts", "herd_consolidation"
    )
    assert_same_rows(
        mart_df.select("state_alpha", "licensed_herds"), [("WI", 5.0), ("US", 9.0)]
    )


def test_refresh_builds_ranking_from_ingested_data(spark, small_dir, tmp_path):
    for series, rows in build_dairy_snapshots(small_dir).items():
        write_input(tmp_path / "pulled", series.raw_table, rows)
    ranking_df = export.refresh_from_source(
        spark, small_dir, str(tmp_path / "warehouse"), str(tmp_path / "out")
    )
    assert not ranking_df.isEmpty()
    reference_sql = expand_statements(
        f"SELECT {', '.join(ranking_df.columns)} FROM $productivity_ranking"
    )
    assert_matches_sql(ranking_df, tmp_path / "pulled", reference_sql)
    assert (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .scan_table("audit", "quality_report")
        .count()
        == 69
    )
