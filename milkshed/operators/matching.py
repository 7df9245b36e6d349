"""Fuzzy join that matches each query label to the most similar candidate label in the same scope.

Labels are compared in pairs of blocks (tiles), so a large scope is distributed across many tasks without
creating a row per label pair. In large scopes, each label is first scored against a few likely candidates.
Exact bounds evaluated in Spark then prune blocks that cannot equal that score, so few pairs are scored in
Python and the best match is never missed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from milkshed.functions.similarity import match_closest_labels
from milkshed.operators.groups import Grouping
from milkshed.operators.joins import join_null_safe, union_by_name
from milkshed.sources.folders import materialize

SIMILARITY_CUTOFF = 0.4
LABELS_PER_BLOCK = 256

# Long MinHash sketches identify near-exact matches precisely, while short ones tolerate several edits.
_SKETCH_SIZES = (3, 4, 5, 6) * 6
_LENGTHS_PER_BAND = 4
# Above this threshold, computing the edit distance costs more than the scoring it could avoid.
_MAX_PRUNING_EDITS = 12


def resolve_labels(
    query_df: DataFrame,
    candidates_df: DataFrame,
    scope: Sequence[str],
    label_col: str,
    cutoff: float = SIMILARITY_CUTOFF,
    block_size: int = LABELS_PER_BLOCK,
) -> DataFrame:
    """Add ``resolved_label``, ``similarity`` and ``status`` to ``query_df``.

    The status is ``exact`` if the label is among the candidates, ``repaired`` if a candidate scores at least
    ``cutoff``, and ``unmatched`` otherwise. Only distinct labels without an exact match are scored.
    """
    keys = [*scope, label_col]
    tagged_df = query_df.select(*keys, lit(False).alias("_offered")).union(
        candidates_df.select(*keys, lit(True))
    )
    labels_df = materialize(
        tagged_df.groupBy(*keys).agg(F.max("_offered").alias("_offered"))
    )

    tiles_df = build_candidate_tiles(
        labels_df.withColumnRenamed(label_col, "_label"), scope, cutoff, block_size
    )
    fuzzy_matches = _select_best_matches(tiles_df, scope, cutoff).select(
        *scope,
        col("_label").alias(label_col),
        col("_best.offered").alias("resolved_label"),
        "_best.similarity",
    )
    exact_matches = labels_df.filter("_offered").select(*keys, label_col, lit(1.0))

    status = when(col("resolved_label") == col(label_col), "exact")
    status = status.when(isnotnull("resolved_label"), "repaired").otherwise("unmatched")
    return join_null_safe(
        query_df, fuzzy_matches.union(exact_matches), keys, "left"
    ).withColumn("status", status)


def build_candidate_tiles(
    labels_df: DataFrame, scope: Sequence[str], cutoff: float, block_size: int
) -> DataFrame:
    """Pair arrays of query labels (``_drifted``) with candidate arrays (``_labels``), covering every best match.

    ``labels_df`` must be materialized and hold each scope's distinct ``_label`` values, with ``_offered``
    marking the candidates.
    """
    grouping = Grouping.measure(labels_df, scope, limit=2 * block_size)
    collect_exprs = [
        "collect_list(_label) FILTER (WHERE NOT _offered) AS _drifted",
        "collect_list(_label) FILTER (WHERE _offered) AS _labels",
    ]
    small_scopes_df = (
        grouping.ordinary_rows(labels_df).groupBy(*scope).agg(*map(expr, collect_exprs))
    )
    tile_dfs = [
        _repartition_tiles(
            small_scopes_df.filter("size(_drifted) > 0 AND size(_labels) > 0")
        )
    ]
    if grouping.oversized is not None:
        labels_df = grouping.oversized_rows(labels_df).filter("_label IS NOT NULL")
        approx_matches = materialize(
            _select_best_matches(_build_minhash_tiles(labels_df, scope), scope, cutoff)
        )
        tile_dfs.append(
            approx_matches.selectExpr(
                *scope, "array(_label) AS _drifted", "array(_best.offered) AS _labels"
            )
        )
        tile_dfs.append(
            _build_pruned_tiles(labels_df, approx_matches, scope, cutoff, block_size)
        )
    return union_by_name(tile_dfs)


def _select_best_matches(
    tiles_df: DataFrame, scope: Sequence[str], cutoff: float
) -> DataFrame:
    matches = tiles_df.select(
        *scope, inline_outer(match_closest_labels("_drifted", "_labels", cutoff))
    )
    best_match = F.max(struct("similarity", "offered")).alias("_best")
    return (
        matches.groupBy(*scope, col("wanted").alias("_label"))
        .agg(best_match)
        .filter("_best.offered IS NOT NULL")
    )


def _repartition_tiles(tiles_df: DataFrame) -> DataFrame:
    """Fix the partition count so Spark does not coalesce tiles, which are small but expensive to process."""
    return tiles_df.repartition(tiles_df.sparkSession.sparkContext.defaultParallelism)


def _build_minhash_tiles(labels_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Pair each query label with one candidate per shared MinHash sketch (the smallest trigram hashes)."""
    trigrams_sql = "transform(sequence(1, greatest(length(_label) - 2, 1)), at -> upper(substring(_label, at, 3)))"
    hashes_sql = (
        "array_distinct(transform(_trigrams, trigram -> xxhash64(trigram, seed)))"
    )
    sketch_sql = f"xxhash64(slice(sort_array({hashes_sql}), 1, size))"
    sketches = _repartition_tiles(labels_df).withColumn("_trigrams", expr(trigrams_sql))
    sketches = sketches.selectExpr(
        "*",
        f"explode(transform(array{_SKETCH_SIZES}, (size, seed) -> {sketch_sql})) _sketch",
    )
    candidates_df = (
        sketches.filter("_offered")
        .groupBy(*scope, "_sketch")
        .agg(F.max("_label").alias("_offer"))
    )
    pairs_df = join_null_safe(
        sketches.filter("NOT _offered"), candidates_df, [*scope, "_sketch"]
    )
    return pairs_df.groupBy(*scope, array("_label").alias("_drifted")).agg(
        collect_set("_offer").alias("_labels")
    )


def _build_pruned_tiles(
    labels_df: DataFrame,
    approx_matches: DataFrame,
    scope: Sequence[str],
    cutoff: float,
    block_size: int,
) -> DataFrame:
    """Pair each candidate block with the query labels whose approximate match it could equal or beat."""
    query_df = join_null_safe(
        labels_df.filter("NOT _offered"), approx_matches, [*scope, "_label"], "left"
    )
    query = expr(
        f"struct(_label AS text, coalesce(_best.similarity, {cutoff}D) AS score, _best.offered AS guess)"
    )
    query_df = _hash_into_blocks(query_df, scope, query, block_size).select(
        *scope, col("_members").alias("_asking")
    )
    candidates_df = _hash_into_blocks(
        labels_df.filter("_offered"), scope, col("_label"), block_size
    )

    # A score of s leaves at most a fraction 1 - s of the two labels' characters unmatched. That many insertions
    # and deletions turn one into the other, which bounds both their length difference and their edit distance.
    def max_edits_sql(length_sql: str) -> str:
        return f"int((1 - own.score) * (length(own.text) + {length_sql}) + 1e-9)"

    min_length = f"_band * {_LENGTHS_PER_BAND}"
    closest_length = f"least(greatest(length(own.text), {min_length}), {min_length} + {_LENGTHS_PER_BAND - 1})"
    length_check = (
        f"abs(length(own.text) - {closest_length}) <= {max_edits_sql(closest_length)}"
    )
    edit_check = f"offer IS DISTINCT FROM own.guess AND levenshtein(own.text, offer, {max_edits_sql('length(offer)')}) >= 0"
    may_match = f"{length_check} AND ({max_edits_sql(closest_length)} > {_MAX_PRUNING_EDITS} OR exists(_members, offer -> {edit_check}))"
    tiles_df = _repartition_tiles(
        join_null_safe(query_df, candidates_df, scope).filter(
            f"exists(_asking, own -> {length_check})"
        )
    )
    # Exploding a single-element array evaluates the expensive filter once; a plain predicate would repeat it.
    pruned_sql = f"explode(filter(array(filter(_asking, own -> {may_match}).text), texts -> size(texts) > 0)) AS _drifted"
    return tiles_df.selectExpr(*scope, pruned_sql, "_members AS _labels")


def _hash_into_blocks(
    labels_df: DataFrame, scope: Sequence[str], element: Column, block_size: int
) -> DataFrame:
    """Hash the labels in each scope and length ``_band`` into ``_members`` arrays of about ``block_size``."""
    banded = labels_df.withColumn(
        "_band", expr(f"length(_label) div {_LENGTHS_PER_BAND}")
    )
    keys = [*scope, "_band"]
    counts = banded.groupBy(*keys).agg(ceil(count("*") / block_size).alias("_blocks"))
    block_id = pmod(xxhash64("_label"), "_blocks").alias("_block")
    return (
        join_null_safe(banded, counts, keys)
        .groupBy(*keys, block_id)
        .agg(collect_list(element).alias("_members"))
    )
