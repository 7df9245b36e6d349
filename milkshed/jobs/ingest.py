"""Jobs that extract the dairy series from the source into CSV snapshots and load them into the raw layer."""

import logging
from collections.abc import Iterable
from dataclasses import asdict, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, when

from milkshed.jobs.build import RawSource, WarehouseBuild, build_and_check
from milkshed.operators.extracts import (
    union_extracts,
    has_descriptors,
    normalize_columns,
    profile_extract,
)
from milkshed.plans.relations import RAW_SERIES
from milkshed.plans.requests import (
    DESCRIPTOR_COLUMNS,
    SCOPE_COLUMNS,
    fetch_requested_observations,
    filter_eligible_observations,
    resolve_requests,
)
from milkshed.plans.staging import union_series
from milkshed.schemas import PERIOD_COLUMN, RAW_ALIASES, RAW_COLUMNS, RAW_SCHEMA
from milkshed.series import ALL_SERIES, Series
from milkshed.session import run_concurrently, create_literal_df
from milkshed.sources.csv_files import (
    parse_extracts,
    scan_extracts,
    scan_typed_csv,
    write_sorted_csv,
)
from milkshed.sources.folders import materialize, create_scratch_path
from milkshed.sources.inputs import read_input
from milkshed.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT_ORDER = ("year", "state_alpha", PERIOD_COLUMN)
REQUESTS_LAYER = "requests"


def snapshot_source(snapshot_dir: str) -> RawSource:
    """Return a ``RawSource`` for the CSV snapshots in ``snapshot_dir``, which has one directory per series."""
    return RawSource(
        lambda series: f"{snapshot_dir}/{series.name}",
        lambda spark, path: scan_typed_csv(spark, path, RAW_SCHEMA),
    )


def write_snapshots(df: DataFrame, snapshot_dir: str) -> None:
    """Overwrite each series' snapshot with its rows, sorted and limited to the nine raw columns."""

    def write_snapshot(series: Series) -> None:
        series_df = df.filter(col("series") == series.name).selectExpr(*RAW_COLUMNS)
        write_sorted_csv(
            series_df, snapshot_source(snapshot_dir).path_of(series), SNAPSHOT_ORDER
        )

    run_concurrently(df.sparkSession, write_snapshot, ALL_SERIES)


def load_snapshots(
    spark: SparkSession, snapshot_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the four raw tables from the CSV snapshots and return the stored rows, tagged by series.

    An invalid header or a non-integer year fails that table's load and leaves the table unchanged.
    """
    build = WarehouseBuild(
        Warehouse(spark, warehouse_dir), snapshot_source(snapshot_dir)
    )
    build.run(RAW_SERIES)
    return union_series(
        {series: build.published[name] for name, series in RAW_SERIES.items()}
    )


def build_from_snapshots(
    spark: SparkSession, snapshot_dir: str, warehouse_dir: str
) -> DataFrame:
    """Rebuild the warehouse from the CSV snapshots, run all checks, and return one row per relation."""
    return build_and_check(
        Warehouse(spark, warehouse_dir), snapshot_source(snapshot_dir)
    )


def ingest_source_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the four dairy series from the bulk source into sorted CSV snapshots, and return their rows.

    All four are extracted in a single scan. Label repair runs only for series that return no rows.
    """
    output_dir = output_dir or create_scratch_path(spark, "snapshots")
    observations = read_input(spark, data_dir, "observations")
    extracted_df = _extract_series(observations, ALL_SERIES)
    profiles = _collect_series_profiles(extracted_df)
    if repaired_series := _repair_labels(
        [series for series in ALL_SERIES if series.name not in profiles], observations
    ):
        recovered_df = _extract_series(observations, repaired_series)
        extracted_df = union_extracts(
            [extracted_df, recovered_df], extracted_df.columns, RAW_ALIASES
        )
        profiles |= _collect_series_profiles(recovered_df)

    for series in ALL_SERIES:
        if series.name in profiles:
            log.info("pulled %s", profiles[series.name].asDict())
        else:
            log.warning("the source has no rows for the %s series", series.name)
    write_snapshots(extracted_df, output_dir)
    source = snapshot_source(output_dir)
    return union_series(
        {series: source.read(spark, source.path_of(series)) for series in ALL_SERIES}
    )


def _extract_series(observations: DataFrame, wanted: Iterable[Series]) -> DataFrame:
    conditions = {
        series.name: _matches_series(series, DESCRIPTOR_COLUMNS) for series in wanted
    }
    # Two series may share a label after a repair, so emit the row once per matching series.
    series_col = explode(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    df = (
        filter_eligible_observations(observations)
        .filter(reduce(or_, conditions.values()))
        .withColumn("series", series_col)
    )
    return materialize(
        normalize_columns(
            df.filter("series IS NOT NULL"), ["series", *RAW_COLUMNS], RAW_ALIASES
        )
    )


def _matches_series(series: Series, descriptor_cols: Iterable[str]) -> Column:
    return has_descriptors({name: getattr(series, name) for name in descriptor_cols})


def _collect_series_profiles(extracted_df: DataFrame) -> dict[str, Row]:
    """Collect the profile of each non-empty series (at most four), keyed by series name."""
    states_df = extracted_df.select("series", "state_alpha").distinct()
    profiles_df = profile_extract(
        extracted_df,
        "series",
        states_df,
        {"periods": PERIOD_COLUMN, "labels": "short_desc"},
    )
    return {profile.series: profile for profile in profiles_df.collect()}


def _repair_labels(empty_series: list[Series], observations: DataFrame) -> list[Series]:
    """Return the series whose label no longer exists in their scope, relabeled with the closest match."""
    if not empty_series:
        return []
    schema = ", ".join(f"{name} string" for name in ("name", *DESCRIPTOR_COLUMNS))
    requests_df = create_literal_df(
        observations.sparkSession, map(asdict, empty_series), schema
    )
    in_scope = reduce(
        or_, [_matches_series(series, SCOPE_COLUMNS) for series in empty_series]
    )
    repairs = (
        resolve_requests(requests_df, observations.filter(in_scope))
        .filter("status = 'repaired'")
        .collect()
    )
    for repair in repairs:
        log.warning(
            "%s: label %r has drifted; using %r",
            repair.name,
            repair.short_desc,
            repair.resolved_label,
        )
    labels = {repair.name: repair.resolved_label for repair in repairs}
    return [
        replace(series, short_desc=labels[series.name])
        for series in empty_series
        if series.name in labels
    ]


def read_download_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse downloaded extracts into file ID, series, ``passthrough_cols`` and the nine raw columns as strings."""
    return parse_extracts(
        files.select("file_id", "series", *passthrough_cols, "body"),
        RAW_COLUMNS,
        RAW_ALIASES,
    )


def ingest_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union downloaded CSV extracts of any layout into one sorted snapshot per series, and return the records."""
    records_df = materialize(
        read_download_records(read_input(spark, data_dir, "extract_files"))
    )
    write_snapshots(records_df, output_dir or create_scratch_path(spark, "snapshots"))
    return records_df


def ingest_downloads(
    spark: SparkSession, download_dir: str, snapshot_dir: str
) -> DataFrame:
    """Union the CSV files of any layout in each series' directory into sorted snapshots, and return the records."""
    extracts = {
        series: scan_extracts(
            spark, [f"{download_dir}/{series.name}"], RAW_COLUMNS, RAW_ALIASES
        )
        for series in ALL_SERIES
    }
    records_df = materialize(union_series(extracts))
    write_snapshots(records_df, snapshot_dir)
    return records_df


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested label, which may have drifted, to the closest source label in the same scope."""
    requests, observations = (
        read_input(spark, data_dir, name)
        for name in ("series_requests", "observations")
    )
    return resolve_requests(requests, observations).select(
        "request_id", "resolved_label", "similarity", "status"
    )


def pull_requested_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fetch, store and return the rows for all series requests in one batch, repairing drifted labels.

    Requests that need review are written to ``repaired_labels`` and ``unserved_requests`` in the same layer.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observations = read_input(spark, data_dir, "observations")
    resolved_df = materialize(
        resolve_requests(read_input(spark, data_dir, "series_requests"), observations)
    )
    fetched_df = warehouse.publish_table(
        fetch_requested_observations(resolved_df, observations),
        REQUESTS_LAYER,
        "pulled_rows",
    )
    audit_tables = {
        "repaired_labels": resolved_df.filter("status = 'repaired'"),
        "unserved_requests": resolved_df.join(
            fetched_df.select("request_id").distinct(), "request_id", "left_anti"
        ),
    }

    def publish_audit_table(name: str) -> None:
        row_count = warehouse.publish_table(
            audit_tables[name], REQUESTS_LAYER, name
        ).count()
        log.info(
            "%s: %d, listed in %s",
            name,
            row_count,
            warehouse.table(REQUESTS_LAYER, name).path,
        )

    run_concurrently(spark, publish_audit_table, audit_tables)
    return fetched_df
