"""Tests for SimHash fingerprints, the trie join and connected components against brute-force references."""

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from milkshed.llm.components import connected_components, contract_to_stars
from milkshed.llm.queries import near_duplicate_groups
from milkshed.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    simhash_components,
)
from milkshed.llm.trie_join import find_close_pairs, build_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_input_rows, collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def make_clustered_fingerprints(count):
    """Return distinct fingerprints, about a third of them in one cluster. Any bit may flip, including the sign bit."""
    rng = np.random.default_rng(count)
    centres = rng.integers(2**64, size=count // 6, dtype=np.uint64)
    fingerprints = np.concatenate(
        [np.repeat(centres, 4), np.full(count // 3, centres[0])]
    )
    for _ in range(3):
        fingerprints ^= rng.integers(2, size=count, dtype=np.uint64) << rng.integers(
            64, size=count, dtype=np.uint64
        )
    return np.unique(fingerprints)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, generate_text(0, 4), generate_text(1, 150_000)],
    ids=lambda text: repr(text)[:20],
)
def test_fingerprint_matches_reference(text):
    assert simhash_fingerprint(
        (text or "").encode()
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_traversal_finds_each_close_pair_once(budget):
    fingerprints = make_clustered_fingerprints(600)
    pairs = np.concatenate(
        list(find_close_pairs(fingerprints, fingerprints, 0, 0, budget)), axis=1
    )
    assert sorted(zip(*pairs.tolist())) == reference_edges(
        fingerprints.tolist(), budget
    )
    assert reference_components(
        zip(*contract_to_stars(pairs).tolist())
    ) == reference_components(zip(*pairs.tolist()))


def test_splitting_oversized_subtries_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(600).view(np.int64).tolist()
    edges = build_hamming_edges(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
        2,
        subtrie_leaves=110,
    )
    assert reference_components(collect_rows(edges)) == reference_components(
        reference_edges(fingerprints, 2)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(-1, -node) for node in range(2, 40)]
        + [(100, 101), (101, 100)]
    )
    assignments = collect_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    )
    assert (
        len(assignments) == len(dict(assignments))
        and len(set(dict(assignments).values())) == 3
    )
    assert reference_components(assignments) == reference_components(edges)


def test_near_duplicate_groups_match_reference_on_sample_data(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_input_rows(medium_dir, "documents")
    }
    groups = reference_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    group_ids = {doc_id: min(group) for group in groups for doc_id in group}
    expected = [
        (doc_id, f"{value:016x}", group_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_text(0, 4000)
    other = generate_text(1, 50)
    edge_case_rows = [
        {"doc_id": 5, "text": other},
        {"doc_id": None, "text": other},
        {"doc_id": 3, "text": generate_text(2, 50)},
    ]
    edge_case_rows += [{"doc_id": None, "text": generate_text(3, 50)}] * 2
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                original,
                original.upper(),
                original + " x",
                other,
                *edge_case_rows,
            ],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "n"),
        [(doc_id, "mine") for doc_id in (0, 2, 3, 5, None)],
    )
    assert_same_rows(
        deduplicated.select("text"),
        [
            (text,)
            for text in (
                None,
                original,
                generate_text(2, 50),
                other,
                generate_text(3, 50),
            )
        ],
    )


def test_empty_input_has_no_components(spark):
    assert simhash_components(make_documents_df(spark, [])).collect() == []
