"""Resolve and fetch series requests against the bulk source, whose labels change as the publisher rewords them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from milkshed.operators.checks import check_volume
from milkshed.operators.extracts import normalize_columns, select_series
from milkshed.operators.groups import rows_per_slice
from milkshed.operators.joins import fits_broadcast, salted_join
from milkshed.operators.matching import resolve_labels
from milkshed.schemas import RAW_ALIASES, RAW_COLUMNS
from milkshed.series import SURVEY_PROGRAMME

SUBJECT_COLUMNS = ("sector_desc", "group_desc", "commodity_desc", "statisticcat_desc")
# Labels are matched within a scope. In a request, a null class is a wildcard.
SCOPE_COLUMNS = (*SUBJECT_COLUMNS, "class_desc")
DESCRIPTOR_COLUMNS = (*SCOPE_COLUMNS, "freq_desc", "short_desc")

# Filters applied to every extract, and the source's row limit per download.
FIRST_YEAR = 2015
AGG_LEVELS = ("STATE", "NATIONAL")
DOWNLOAD_ROW_CAP = 50_000


def filter_eligible_observations(observations: DataFrame) -> DataFrame:
    """Filter to survey observations at the supported aggregation levels, from ``FIRST_YEAR`` onward."""
    return select_series(
        observations, {"source_desc": SURVEY_PROGRAMME}, FIRST_YEAR, AGG_LEVELS
    )


def resolve_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Match each request to the closest source label in its scope, adding a similarity score and a status."""
    catalogue = (
        observations.select(*SCOPE_COLUMNS, "short_desc")
        .dropna(subset=list(SUBJECT_COLUMNS))
        .distinct()
    )
    return resolve_labels(
        requests, _add_wildcard_class_rows(catalogue), SCOPE_COLUMNS, "short_desc"
    )


def fetch_requested_observations(
    resolved_requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the observations matching each resolved request, as ``request_id`` plus the nine raw columns.

    ``resolved_requests`` must be materialized. Observations are skewed toward a few series, so the requests are
    broadcast when small enough. Otherwise, a salted join splits each hot key according to its output size.
    """
    join_keys = [*SUBJECT_COLUMNS, "freq_desc", "short_desc"]
    requests = resolved_requests.selectExpr(
        "request_id",
        *SUBJECT_COLUMNS,
        "class_desc AS wanted_class",
        "freq_desc",
        "resolved_label AS short_desc",
    ).filter("short_desc IS NOT NULL")
    eligible_df = normalize_columns(
        filter_eligible_observations(observations),
        [*SCOPE_COLUMNS, *RAW_COLUMNS],
        RAW_ALIASES,
    )
    if fits_broadcast(requests):
        joined_df = eligible_df.join(broadcast(requests), join_keys)
    else:
        joined_df = salted_join(
            eligible_df, requests, join_keys, rows_per_slice(eligible_df.sparkSession)
        )
    return joined_df.filter("wanted_class IS NULL OR wanted_class = class_desc").select(
        "request_id", *RAW_COLUMNS
    )


def find_volume_violations(
    requests: DataFrame, observations: DataFrame, cap: int = DOWNLOAD_ROW_CAP
) -> DataFrame:
    """Return requests that, without label resolution, match no rows or exceed ``cap`` at any aggregation level."""
    count_columns = [f"{level.lower()}_rows" for level in AGG_LEVELS]
    count_exprs = [
        expr(f"count_if(agg_level_desc = '{level}') AS {name}")
        for level, name in zip(AGG_LEVELS, count_columns)
    ]
    class_counts = (
        filter_eligible_observations(observations)
        .groupBy(*DESCRIPTOR_COLUMNS)
        .agg(*count_exprs)
    )
    totals = (
        _add_wildcard_class_rows(class_counts)
        .groupBy(*DESCRIPTOR_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return check_volume(requests, totals, DESCRIPTOR_COLUMNS, cap).select(
        "request_id", *count_columns, "problem"
    )


def _add_wildcard_class_rows(df: DataFrame) -> DataFrame:
    """Emit each row with both its own class and a null class, so wildcard requests can use an equi-join."""
    return df.withColumn(
        "class_desc", expr("explode(array_distinct(array(class_desc, NULL)))")
    )
