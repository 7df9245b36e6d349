"""Fuzzy label matching by Ratcliff/Obershelp similarity, which Spark has no built-in function for."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_closest_labels(
    queries: Column | str, candidates: Column | str, cutoff: float
) -> Column:
    """Match each query label to its closest candidate, returning an array of ``(wanted, similarity, offered)``.

    The lexicographically greatest candidate wins ties. Queries with no score of at least ``cutoff`` are omitted.
    """

    @pandas_udf("array<struct<wanted string, similarity double, offered string>>")
    def match(query_lists: pd.Series, candidate_lists: pd.Series) -> pd.Series:
        pairs = zip(query_lists, candidate_lists)
        return pd.Series(
            [list(find_best_matches(*pair, cutoff)) for pair in pairs], dtype=object
        )

    return match(queries, candidates)


def find_best_matches(
    queries: Sequence[str], candidates: Sequence[str], cutoff: float
) -> Iterator[dict]:
    """Yield each query's best match, scoring candidates by descending upper bound and pruning the rest early."""
    for query, upper_bounds in zip(
        queries, _similarity_upper_bounds(queries, candidates)
    ):
        best_match = (-1.0, "")
        for upper_bound, candidate in sorted(
            zip(upper_bounds, candidates), reverse=True
        ):
            if upper_bound < cutoff or (upper_bound, candidate) < best_match:
                break
            best_match = max(
                best_match,
                (
                    SequenceMatcher(None, candidate, query, autojunk=False).ratio(),
                    candidate,
                ),
            )
        if best_match[0] >= cutoff:
            yield {
                "wanted": query,
                "similarity": best_match[0],
                "offered": best_match[1],
            }


def _similarity_upper_bounds(
    queries: Sequence[str], candidates: Sequence[str]
) -> Iterator[list[float]]:
    """For each query, yield an upper bound on its similarity to each candidate.

    Matched characters form a common subsequence, so the longest common subsequence (LCS) bounds their count.
    A bit-parallel algorithm packs all candidates into one integer to get every LCS length at once (Hyyrö, 2004).
    """
    offsets = [0, *accumulate(len(candidate) + 1 for candidate in candidates)]
    char_masks = defaultdict(int)
    for offset, candidate in zip(offsets, candidates):
        for position, char in enumerate(candidate, offset):
            char_masks[char] |= 1 << position
    all_chars_mask = sum(char_masks.values())

    for query in queries:
        unmatched_mask = all_chars_mask
        for char in query:
            match_mask = unmatched_mask & char_masks[char]
            unmatched_mask = (
                (unmatched_mask + match_mask) | (unmatched_mask - match_mask)
            ) & all_chars_mask
        matched_bits = f"{all_chars_mask ^ unmatched_mask:b}"[::-1]
        yield [
            (
                2.0
                * matched_bits.count("1", offset, offset + len(candidate))
                / (len(candidate) + len(query))
                if candidate != query
                else 1.0
            )
            for offset, candidate in zip(offsets, candidates)
        ]
