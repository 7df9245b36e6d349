"""Pure-Python reference implementations of label matching and request fetching, used to verify the Spark versions."""

from milkshed.plans.requests import SUBJECT_COLUMNS
from milkshed.schemas import RAW_COLUMNS


def count_matching_characters(candidate, target):
    """Count matching characters by finding the earliest longest common substring and recursing on both sides."""
    for length in range(min(len(candidate), len(target)), 0, -1):
        for start in range(len(candidate) - length + 1):
            if (target_start := target.find(candidate[start : start + length])) >= 0:
                left = count_matching_characters(
                    candidate[:start], target[:target_start]
                )
                return (
                    left
                    + length
                    + count_matching_characters(
                        candidate[start + length :], target[target_start + length :]
                    )
                )
    return 0


def similarity(candidate, target):
    return (
        1.0
        if candidate == target
        else 2 * count_matching_characters(candidate, target) / len(candidate + target)
    )


def find_closest_match(target, candidates):
    scores = [(similarity(label, target), label) for label in candidates]
    return max((score for score in scores if score[0] >= 0.4), default=(None, None))


def resolve_and_fetch_request(request, observations):
    """Return the similarity score, resolved label and matching raw rows for a request."""
    in_scope = [
        row
        for row in observations
        if all(row[name] == request[name] for name in SUBJECT_COLUMNS)
        and request["class_desc"] in (None, row["class_desc"])
    ]
    score, label = find_closest_match(
        request["short_desc"], {row["short_desc"] for row in in_scope}
    )
    rows = [
        tuple(
            row["state_fips_code" if name == "state_fips" else name]
            for name in RAW_COLUMNS
        )
        for row in in_scope
        if (row["short_desc"], row["freq_desc"], row["source_desc"])
        == (label, request["freq_desc"], "SURVEY")
        and row["year"] >= 2015
        and row["agg_level_desc"] in ("STATE", "NATIONAL")
    ]
    return score, label, rows
