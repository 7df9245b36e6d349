"""Tests for fuzzy label matching and source fetches, compared with a brute-force reference implementation."""

import random
from dataclasses import asdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.functions.similarity import find_best_matches
from milkshed.jobs import ingest
from milkshed.operators import joins
from milkshed.operators.matching import resolve_labels, build_candidate_tiles
from milkshed.plans.requests import fetch_requested_observations, find_volume_violations
from milkshed.series import HERDS
from milkshed.sources.inputs import read_input
from milkshed.sources.warehouse import Warehouse
from tests.plain_matching import find_closest_match, resolve_and_fetch_request
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    make_observation,
    collect_rows,
    count_rows_per_task,
    write_input,
)

LABEL_STRATEGY = st.text("ab 𝔸-", max_size=9)


@settings(deadline=None, database=None)
@given(
    st.lists(LABEL_STRATEGY, unique=True, max_size=4),
    st.lists(LABEL_STRATEGY, unique=True, max_size=8),
)
def test_upper_bound_pruning_preserves_best_match(queries, candidates):
    best_matches = {
        match["wanted"]: (match["similarity"], match["offered"])
        for match in find_best_matches(queries, candidates, 0.4)
    }
    assert [best_matches.get(label, (None, None)) for label in queries] == [
        find_closest_match(label, candidates) for label in queries
    ]


def test_long_labels_are_compared_in_full():
    label = "AB" * 150
    assert (
        list(find_best_matches([f"x{label}"], [f"y{label}"], 0.4))[0]["similarity"]
        == 300 / 301
    )


def test_ties_resolve_to_greatest_label_across_blocks(spark):
    labels = [
        (1, "abx"),
        (1, "aba"),
        (1, "qqq"),
        (1, "ab345678"),
        (1, "ab34567"),
        (2, "aba"),
    ]
    queries_df = make_df(spark, labels, "scope int, label string")
    candidates_df = make_df(
        spark, [(1, f"ab{letter}") for letter in "aabcdefz"], "scope int, label string"
    )
    assert_same_rows(
        resolve_labels(queries_df, candidates_df, ["scope"], "label", block_size=2),
        [
            (1, "abx", "abz", 2 / 3, "repaired"),
            (1, "aba", "aba", 1.0, "exact"),
            (1, "ab34567", "abz", 0.4, "repaired"),
            (1, "ab345678", None, None, "unmatched"),
            (1, "qqq", None, None, "unmatched"),
            (2, "aba", None, None, "unmatched"),
        ],
    )


def make_misspelled_labels(num_candidates, num_misspelled):
    """Return synthetic candidate labels and misspelled copies with one to three random edits each."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ABCDEILMNORSTU", k=rng.randint(3, 9))) for _ in range(60)
    ]
    candidates = sorted(
        {
            " ".join(rng.choices(words, k=rng.randint(4, 8)))
            for _ in range(num_candidates)
        }
    )
    misspelled = set()
    for label in rng.choices(candidates, k=num_misspelled):
        for position in rng.sample(range(len(label) - 3), rng.randint(1, 3)):
            label = (
                label[:position]
                + rng.choice(["", "x", "-" + label[position]])
                + label[position + 1 :]
            )
        misspelled.add(label)
    return candidates, sorted(misspelled - set(candidates))


def test_pruning_in_large_scope_preserves_best_matches(spark):
    candidates, misspelled = make_misspelled_labels(120, 40)
    candidates += [candidates[0] + suffix for suffix in "ABC"]
    misspelled += [
        candidates[0] + "D",
        candidates[1].lower(),
        candidates[2][:12],
        candidates[3][::-1],
        "",
        "?",
    ]
    input_dfs = [
        make_df(spark, [(None, label) for label in labels], "scope int, label string")
        for labels in (misspelled, candidates)
    ]
    resolved_df = resolve_labels(*input_dfs, ["scope"], "label", block_size=8)
    expected = [(label, *find_closest_match(label, candidates)) for label in misspelled]
    assert_same_rows(
        resolved_df.select("label", "similarity", "resolved_label"), expected
    )


def test_most_candidate_pairs_are_pruned_in_large_scope(spark):
    candidates, misspelled = make_misspelled_labels(3000, 500)
    rows = [(1, label, True) for label in candidates] + [
        (1, label, False) for label in misspelled
    ]
    tiles_df = build_candidate_tiles(
        make_df(spark, rows, "scope int, _label string, _offered boolean"),
        ["scope"],
        0.4,
        256,
    )
    ((pair_count,),) = collect_rows(
        tiles_df.selectExpr("sum(size(_drifted) * size(_labels))")
    )
    assert len(misspelled) <= pair_count < 0.1 * len(candidates) * len(misspelled)


def test_hot_label_is_spread_across_tasks_when_broadcast_is_disabled(
    spark, tmp_path, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    write_input(
        tmp_path,
        "observations",
        [make_observation(HERDS, f"S{i}", 2020, "YEAR") for i in range(400)],
    )
    write_input(
        tmp_path,
        "series_requests",
        [asdict(HERDS) | {"request_id": request_id} for request_id in range(3)],
    )
    requests_df, observations_df = (
        read_input(spark, str(tmp_path), name)
        for name in ("series_requests", "observations")
    )
    fetched_df = fetch_requested_observations(
        requests_df.selectExpr("*", "short_desc AS resolved_label"), observations_df
    )
    expected = [(request_id, f"S{i}") for request_id in range(3) for i in range(400)]
    assert_same_rows(fetched_df.select("request_id", "state_alpha"), expected)
    assert count_rows_per_task(fetched_df)[0] < 300


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_requests_are_resolved_and_fetched(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    observations = read_input_rows(data_dir, "observations")
    requests = read_input_rows(data_dir, "series_requests")
    reference_results = {
        req["request_id"]: resolve_and_fetch_request(req, observations)
        for req in requests
    }
    statuses = {
        req["request_id"]: {None: "unmatched", req["short_desc"]: "exact"}.get(
            reference_results[req["request_id"]][1], "repaired"
        )
        for req in requests
    }

    expected = [
        (request_id, label, score, statuses[request_id])
        for request_id, (score, label, _) in reference_results.items()
    ]
    assert_same_rows(ingest.resolve_labels(spark, data_dir), expected)

    fetched_df = ingest.pull_requested_series(spark, data_dir, str(tmp_path))
    assert_same_rows(
        fetched_df,
        [
            (request_id, *row)
            for request_id, (_, _, rows) in reference_results.items()
            for row in rows
        ],
    )
    expected_ids_by_table = {
        "repaired_labels": [
            (request_id,)
            for request_id, status in statuses.items()
            if status == "repaired"
        ],
        "unserved_requests": [
            (request_id,)
            for request_id, (_, _, rows) in reference_results.items()
            if not rows
        ],
    }
    for name, expected_ids in expected_ids_by_table.items():
        assert_same_rows(
            Warehouse(spark, str(tmp_path))
            .scan_table(ingest.REQUESTS_LAYER, name)
            .select("request_id"),
            expected_ids,
        )


def test_request_over_download_cap_is_reported(spark, tmp_path):
    write_input(
        tmp_path,
        "observations",
        [make_observation(HERDS, "WI", year, "YEAR") for year in range(2013, 2018)],
    )
    write_input(tmp_path, "series_requests", [asdict(HERDS) | {"request_id": 1}])
    input_dfs = [
        read_input(spark, str(tmp_path), name)
        for name in ("series_requests", "observations")
    ]
    assert collect_rows(find_volume_violations(*input_dfs, cap=2)) == [
        (1, 3, 0, "over_cap")
    ]
    assert find_volume_violations(*input_dfs, cap=3).isEmpty()
