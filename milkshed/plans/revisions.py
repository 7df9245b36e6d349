"""Apply the revision feed of new and corrected cells, and report the resulting changes.

A cell's latest revision is the one with the greatest load time, with ties broken by the greatest id. Because
this is a maximum, the result is the same however revisions are batched, delayed or redelivered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    equal_null,
    lag,
    lit,
    max_by,
    struct,
)

from milkshed.functions.measures import is_outlier, relative_change, zscore
from milkshed.functions.parsing import parse_number
from milkshed.operators.filters import filter_monthly_grain
from milkshed.operators.groups import (
    Grouping,
    Groups,
    aggregate_small_groups,
    repartition_by_keys,
)
from milkshed.operators.joins import (
    KeySet,
    materialize_lookup,
    join_null_safe,
    union_by_name,
)
from milkshed.operators.latest import latest_observation
from milkshed.operators.peers import add_peer_moments, add_peer_rank
from milkshed.operators.upserts import upsert_rows
from milkshed.plans.intermediate import ANNUAL_YIELD, filter_yield_peers
from milkshed.plans.relations import LazyRelations
from milkshed.plans.staging import union_series
from milkshed.schemas import CELL_KEY, PERIOD_COLUMN, RAW_COLUMNS, STATE
from milkshed.series import MONTHLY_SERIES, Series
from milkshed.session import JobPool
from milkshed.sources.folders import materialize

PRECEDENCE_COLUMNS = ("load_time", "revision_id")
_CONTENT_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in CELL_KEY)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each cell: its series, the raw columns, ``load_time`` and ``revision_id``."""
    return aggregate_small_groups(
        revisions, CELL_KEY, lambda df: _deduplicate_by_precedence(df, CELL_KEY)
    )


def _deduplicate_by_precedence(
    revisions: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return latest_observation(
        revisions, key_columns, [*PRECEDENCE_COLUMNS, *_CONTENT_COLUMNS]
    )


def with_null_revision_columns(df: DataFrame) -> DataFrame:
    """Add a null ``load_time`` and ``revision_id`` to snapshot rows, so any revision takes precedence over them."""
    return df.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS load_time", "bigint(NULL) AS revision_id"
    )


def apply_revisions(
    raw_df: DataFrame, series: Series, latest_revisions: DataFrame
) -> DataFrame:
    """Upsert a series' ``latest_revisions`` into its raw table, replacing all rows of each revised cell."""
    series_revisions = latest_revisions.filter(col("series") == series.name)
    revised_keys = KeySet.measure(
        series_revisions.select("state_alpha", "year", PERIOD_COLUMN)
    )
    return upsert_rows(raw_df, revised_keys, series_revisions.selectExpr(*RAW_COLUMNS))


def merge_revision_batch(
    target_df: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Merge a batch's latest revisions into one series' stored rows, which must include the revision columns.

    A revision replaces all rows of its cell, unless the cell already holds a revision with higher precedence.
    """
    key_columns = [name for name in CELL_KEY if name != "series"]
    revised_keys = KeySet.measure(latest_revisions.select(*key_columns))
    existing_revisions = revised_keys.listed_rows(
        target_df.filter("revision_id IS NOT NULL")
    )
    # Each key has at most one existing revision, so sorting for map-side aggregation would not shrink the shuffle.
    candidates = repartition_by_keys(
        existing_revisions.unionByName(latest_revisions.select(*target_df.columns)),
        key_columns,
        2 * latest_revisions.count(),
    )
    return upsert_rows(
        target_df,
        revised_keys,
        _deduplicate_by_precedence(candidates, key_columns),
        gather_by="year",
    )


def build_revised_relations(
    raw_tables: Mapping[Series, DataFrame],
    revisions: DataFrame,
    scope: DataFrame | None = None,
) -> LazyRelations:
    """Build the relations with revisions applied, optionally limited to the states or state-years in ``scope``."""

    def filter_to_scope(df: DataFrame) -> DataFrame:
        return df if scope is None else df.join(scope, scope.columns, "left_semi")

    latest_revisions = materialize(get_latest_revisions(filter_to_scope(revisions)))
    return LazyRelations(
        lambda series: apply_revisions(
            filter_to_scope(raw_tables[series]), series, latest_revisions
        )
    )


def filter_panel_revisions(revisions: DataFrame) -> DataFrame:
    """Filter to the revisions that affect the monthly panel."""
    return filter_monthly_grain(
        revisions.filter(
            col("series").isin(*[series.name for series in MONTHLY_SERIES])
        )
    )


def get_revised_panel_keys(revisions: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` of the revisions that affect the monthly panel."""
    return materialize_lookup(
        filter_panel_revisions(revisions).select(*keys).distinct()
    )


def ranking_restatement(
    raw_tables: Mapping[Series, DataFrame], revisions: DataFrame
) -> DataFrame:
    """Return the ranking mart rows changed by revisions, with their old and new yield, rank and outlier flag.

    ``change`` is ``entered`` or ``left`` for a state added to or removed from the ranking, ``revised`` if its
    own yield changed, or ``displaced`` if only revisions to other states changed its rank or flag.
    """

    def add_rank_and_outlier_flag(df: DataFrame, groups: Groups) -> DataFrame:
        ranked_df = add_peer_rank(
            add_peer_moments(df, groups, "yield_lb"), groups, "yield_lb"
        )
        outlier_flag = is_outlier(zscore("yield_lb", "mean", "stddev"))
        return ranked_df.withColumn("is_outlier", outlier_flag).withColumnRenamed(
            "peer_rank", "rank"
        )

    peers_df = _build_old_and_new_peers(raw_tables, revisions)
    ranked_df = Grouping.measure(peers_df, ["year", "edition"]).apply(
        peers_df, add_rank_and_outlier_flag
    )
    pivot_exprs = {
        f"{edition}_{name}": f"max(IF(edition = '{edition}', {name}, NULL))"
        for name in ("yield_lb", "rank", "is_outlier")
        for edition in ("old", "new")
    }
    pivoted_df = ranked_df.groupBy(*STATE, "year").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in pivot_exprs.items()]
    )
    change_expr = """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
        WHEN old_yield_lb <> new_yield_lb THEN 'revised'
        WHEN old_rank <> new_rank OR old_is_outlier IS DISTINCT FROM new_is_outlier THEN 'displaced' END"""
    return pivoted_df.selectExpr(
        *STATE, "year", f"{change_expr} AS change", *pivot_exprs
    ).filter("change IS NOT NULL")


def _build_old_and_new_peers(
    raw_tables: Mapping[Series, DataFrame], revisions: DataFrame
) -> DataFrame:
    """Union the ``old`` and ``new`` yield peers, tagged by ``edition``. Only revised state-years are recomputed."""
    with JobPool(revisions.sparkSession) as pool:
        old_peers_future = pool.submit(
            lambda: filter_yield_peers(LazyRelations(raw_tables.get)["annual_panel"])
        )
        revised_keys = get_revised_panel_keys(revisions, "state_alpha", "year")
        recomputed_peers = filter_yield_peers(
            build_revised_relations(raw_tables, revisions, revised_keys)["annual_panel"]
        )
    old_peers = old_peers_future.result()
    return union_by_name(
        df.selectExpr(
            f"'{edition}' AS edition", *STATE, "year", f"{ANNUAL_YIELD} AS yield_lb"
        )
        for edition, df in {
            "old": old_peers,
            "new": upsert_rows(old_peers, revised_keys, recomputed_peers),
        }.items()
    )


def build_value_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's value, with each version valid from its load time until the next.

    A revision that repeats the previous value does not create a new version.
    """
    latest_per_load = revisions.groupBy(
        *CELL_KEY, col("load_time").alias("valid_from")
    ).agg(
        F.max("revision_id").alias("revision_id"),
        max_by(parse_number("value"), "revision_id").alias("cell_value"),
    )

    def build_versions(df: DataFrame, groups: Groups) -> DataFrame:
        # Wrap the value in a struct to distinguish a null previous value from no previous revision.
        value_struct = struct("cell_value")
        df = groups.with_history(
            df,
            ["valid_from"],
            1,
            lambda window: {
                "repeats": equal_null(value_struct, lag(value_struct).over(window))
            },
        )
        changes_df = groups.with_totals_before(
            df.filter("NOT repeats"), {"earlier": lit(1)}, ["valid_from"]
        )
        return groups.with_history(
            changes_df,
            [desc("valid_from")],
            1,
            lambda desc_window: {"valid_to": lag("valid_from").over(desc_window)},
        )

    history_df = Grouping.measure(revisions, CELL_KEY).apply(
        latest_per_load, build_versions
    )
    version_expr = "int(earlier + 1) AS version"
    return history_df.selectExpr(
        *CELL_KEY, version_expr, "revision_id", "cell_value", "valid_from", "valid_to"
    )


def revision_bias(
    raw_tables: Mapping[Series, DataFrame], revisions: DataFrame
) -> DataFrame:
    """Summarize the count, direction and size of the latest revisions to stored values, per series and year.

    Only cells with a stored numeric value are included. A cell counts as withdrawn if its latest revision
    has no numeric value.
    """
    new_values = materialize_lookup(
        get_latest_revisions(revisions).select(
            *CELL_KEY, parse_number("value").alias("new")
        )
    )
    grouped_by_cell = join_null_safe(
        union_series(raw_tables), new_values, CELL_KEY
    ).groupBy(*CELL_KEY, "new")
    changes_df = grouped_by_cell.agg(F.max(parse_number("value")).alias("old")).filter(
        "old IS NOT NULL"
    )
    change_pct = relative_change("new", "old")
    return changes_df.groupBy("series", "year").agg(
        count("*").alias("revised_cells"),
        F.expr("count_if(new > old) AS raised"),
        F.expr("count_if(new < old) AS lowered"),
        F.expr("count_if(new IS NULL) AS withdrawn"),
        avg(change_pct).alias("mean_change_pct"),
        avg(F.abs(change_pct)).alias("mean_absolute_change_pct"),
    )
