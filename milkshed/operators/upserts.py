"""Idempotent upserts and appends."""

from functools import reduce

from pyspark.sql import DataFrame

from milkshed.operators.joins import KeySet
from milkshed.sources.tables import Transform, Layout, VersionedTable

# Each append adds a directory to every partition it touches; partitions with more than this many are compacted.
MAX_APPENDED_DIRS = 16


def upsert_rows(
    df: DataFrame, scope: DataFrame | KeySet, updates_df: DataFrame, gather_by: str = ""
) -> DataFrame:
    """Replace all rows of ``df`` whose keys are in ``scope`` with ``updates_df``.

    The updates are not shuffled. If ``gather_by`` names a column, the few retained rows that had to be
    shuffled are rebalanced on it to reduce the number of output files.
    """
    replaced_keys = scope if isinstance(scope, KeySet) else KeySet(scope)
    unshuffled_df, *shuffled_dfs = replaced_keys.other_rows(df)
    rebalanced_dfs = [
        subset_df.hint("rebalance", gather_by) if gather_by else subset_df
        for subset_df in shuffled_dfs
    ]
    return reduce(DataFrame.unionByName, [unshuffled_df, updates_df, *rebalanced_dfs])


def upsert_table(
    table: VersionedTable, scope: DataFrame, updates_df: DataFrame
) -> None:
    """Apply ``upsert_rows`` to a stored table, rewriting only the partitions that ``scope`` touches."""
    table.merge(
        table.partitions_of(scope),
        lambda existing_df: upsert_rows(existing_df, scope, updates_df),
    )


def append_new_rows(
    table: VersionedTable,
    df: DataFrame,
    id_column: str,
    layout: Layout = Layout(),
    prune: Transform = lambda df: df,
) -> None:
    """Append rows whose ID is not already in the table, then compact it as needed (see ``compact``).

    A redelivered ID must map to the same partition, since other partitions are not checked for duplicates.
    """
    if not table.exists():
        table.store(df, layout)
    elif partitions := table.partitions_of(df):
        existing_ids_df = (
            table.read(partitions)
            .select(id_column)
            .join(df.select(id_column).distinct(), id_column, "left_semi")
        )
        table.append(df.join(existing_ids_df.distinct(), id_column, "left_anti"))
        table.compact(MAX_APPENDED_DIRS, prune)
