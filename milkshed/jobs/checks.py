"""Data quality jobs that return a layer's check results or the failing rows for a single check.

By default, checks run directly on the inputs. If ``warehouse_dir`` is given, checks on warehouse relations read
only published data, so they return the failures that ``check_warehouse`` counts.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from milkshed.jobs.ingest import read_download_records
from milkshed.jobs.tables import derive_relations, derive_national_relations, published
from milkshed.operators import checks
from milkshed.operators.filters import filter_scope
from milkshed.operators.joins import materialize_lookup, union_by_name
from milkshed.plans import audits, profiling, quality, requests
from milkshed.plans.relations import (
    INTERMEDIATE,
    MARTS,
    RAW,
    STAGING,
    get_relation_names,
)
from milkshed.schemas import CELL_KEY
from milkshed.series import ALL_SERIES, MONTHLY_SERIES
from milkshed.session import run_concurrently
from milkshed.sources.inputs import read_input, read_raw
from milkshed.sources.warehouse import Warehouse

VALIDATION_LAYER = "validation"


def _check_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    layer: str,
    shared: Collection[str] = (),
) -> DataFrame:
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir, shared)
    )
    return union_by_name(
        quality.check_relation(name, relations) for name in get_relation_names(layer)
    ).drop("layer")


def check_raw_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the four raw tables for null keys and duplicate cells."""
    return _check_layer(spark, data_dir, warehouse_dir, RAW)


def check_staging_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the four staging views for null keys, unexpected units and duplicate periods."""
    return _check_layer(spark, data_dir, warehouse_dir, STAGING)


def check_intermediate_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the four intermediate tables: keys, ranges, referential integrity and national reconciliation."""
    return _check_layer(
        spark,
        data_dir,
        warehouse_dir,
        INTERMEDIATE,
        shared=["monthly_panel", "annual_panel"],
    )


def check_mart_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the three marts: keys, ranges, referential integrity, and plausibility of yields and herd sizes."""
    return _check_layer(
        spark, data_dir, warehouse_dir, MARTS, shared=["monthly_panel", "annual_panel"]
    )


def check_yield_band(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly yields outside the physically plausible range."""
    check = quality.check_yield_band()
    if warehouse_dir:
        monthly_df = published(spark, warehouse_dir)["production_trends"]
    else:
        # Build the panel only for state-years that already have an out-of-range yield in staging.
        failing_df = check.offenders(
            derive_relations(spark, data_dir)["stage_yield"]
        ).select("state_alpha", "year")
        keys_df = materialize_lookup(failing_df.distinct())
        relations = derive_relations(
            spark,
            data_dir,
            narrow=lambda df: df.join(keys_df, keys_df.columns, "left_semi"),
        )
        monthly_df = relations["monthly_panel"]
    return check.offenders(monthly_df).select(
        "state_alpha", "month_date", "milk_per_cow_lb"
    )


def check_herd_size(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return state-years where cows per herd is non-positive or implausibly large."""
    if warehouse_dir:
        herds_df = published(spark, warehouse_dir)["herd_consolidation"]
    else:
        herds_df = derive_relations(spark, data_dir)["herd_counts"]
    failing_df = quality.check_herd_size().offenders(herds_df)
    return failing_df.select(
        "state_alpha", "year", "licensed_herds", "avg_milk_cow_head", "cows_per_herd"
    )


def check_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return months where summed state production is outside 90 to 100 percent of the national total."""
    if warehouse_dir:
        return quality.check_reconciliation().offenders(
            published(spark, warehouse_dir)["monthly_panel"]
        )
    states_df = filter_scope(
        derive_relations(spark, data_dir).condensed_panel(), "parts"
    )
    return quality.check_reconciliation().offenders(
        union_by_name(
            [states_df, derive_national_relations(spark, data_dir)["monthly_panel"]]
        )
    )


def check_relationship(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return panel states that have yield or inventory rows but are missing from staged production."""
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir)
    )
    if warehouse_dir:
        panel_df = relations["monthly_panel"].selectExpr("*", "1L AS panel_rows")
    else:
        panel_df = relations.condensed_panel()
    agg_exprs = [
        "sum(panel_rows) AS orphan_rows",
        "min(month_date) AS first_month",
        "max(month_date) AS last_month",
    ]
    check = checks.check_relationship(
        "state_alpha", relations["stage_production"], details=agg_exprs
    )
    return check.offenders(panel_df).drop("row_count")


def check_accepted_units(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return unexpected units in each staged series, with counts of the affected rows and states."""
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir)
    )
    return audits.find_unexpected_units(
        {series: relations[series.raw_table] for series in ALL_SERIES}
    )


def check_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each state's monthly series, which misalign row-based lags and trailing sums."""
    return audits.find_series_gaps(read_raw(spark, data_dir, MONTHLY_SERIES))


def check_state_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states with multiple names or FIPS codes, which cause panel rows to split and fan out."""
    return audits.find_state_variants(read_raw(spark, data_dir))


def check_measure_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state-months where production differs from yield times cow count by more than one percent."""
    return audits.find_identity_violations(read_raw(spark, data_dir, MONTHLY_SERIES))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate source cells, distinguishing exact duplicates from conflicting values."""
    return profiling.find_duplicate_cells(read_input(spark, data_dir, "observations"))


def check_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested series that match no source rows or exceed the per-download row limit."""
    requests_df, observations_df = (
        read_input(spark, data_dir, name)
        for name in ("series_requests", "observations")
    )
    return requests.find_volume_violations(requests_df, observations_df)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells added, removed or revised in a new download compared with the stored snapshots."""
    downloaded_df = read_download_records(read_input(spark, data_dir, "extract_files"))
    return audits.diff_snapshot(downloaded_df, read_raw(spark, data_dir))


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one valid row per raw cell, quarantine the rest with a reason, and return the quarantined rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = audits.validate_rows(read_raw(spark, data_dir))
    outputs = {
        "accepted_rows": validated_df.filter("reason IS NULL").drop("reason"),
        "quarantined_rows": validated_df.filter("reason IS NOT NULL"),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.publish_table(outputs[name], VALIDATION_LAYER, name),
        outputs,
    )
    return warehouse.scan_table(VALIDATION_LAYER, "quarantined_rows").select(
        *CELL_KEY, "value", "reason"
    )
