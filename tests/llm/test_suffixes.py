"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.llm.multikey import multikey_quicksort
from milkshed.llm.queries import repeated_passages
from milkshed.llm.suffix_buckets import SuffixBuckets, unpack_records
from milkshed.llm.suffix_runs import SuffixRuns
from milkshed.llm.suffixes import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_input_rows, collect_rows


def reference_removed_spans(texts, length):
    """Yield the kept bytes and removed spans of each text, removing windows that occur in an earlier text."""
    seen = set()
    for text in [(text or "").encode() for text in texts]:
        windows = [
            text[offset : offset + length] for offset in range(len(text) - length + 1)
        ]
        removed_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(windows):
            if window in seen:
                removed_mask[offset : offset + length] = True
        seen.update(windows)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), [
            {"start": start, "end": end} for start, end in spans
        ]


def make_overlapping_texts(count, alphabet):
    """Return texts that mix random letters, short repeating patterns, and variable-length substrings of earlier texts."""
    rng, texts = random.Random(count), [""]
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(8)):
            source = rng.choice(texts)
            random_text = "".join(rng.choices(alphabet, k=rng.randrange(1, 90)))
            substring = source[rng.randrange(len(source) + 1) :][: rng.randrange(130)]
            parts.append(
                rng.choice(
                    [
                        random_text,
                        random_text[: rng.randint(1, 5)] * 30,
                        substring,
                        substring,
                    ]
                )
            )
        texts.append("".join(parts))
    return texts


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 256, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_sorts_rows_and_returns_common_prefix_lengths(rows):
    order, lcp = multikey_quicksort(np.array(rows, ">u8").reshape(-1, 3).view(np.uint8))
    sorted_rows = [rows[index] for index in order]
    assert sorted_rows == sorted(rows) and sorted(order) == list(range(len(rows)))
    expected_lcp = [
        max(size for size in range(4) if a[:size] == b[:size])
        for a, b in zip(sorted_rows, sorted_rows[1:])
    ]
    assert lcp.tolist() == [-1, *expected_lcp][: len(rows)]


@pytest.mark.parametrize(
    ("length", "alphabet", "options"),
    [
        (50, "abé", {"bucket_records": 200, "fan_out": 4}),
        (9, "abcd", {"bucket_records": 4000}),
        (77, "ab", {}),
    ],
)
def test_removed_spans_match_reference_regardless_of_suffix_partitioning(
    spark, length, alphabet, options
):
    texts = make_overlapping_texts(300, alphabet)
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts).repartition(3), length, **options
    )
    assert collect_rows(result.orderBy("doc_id"), "kept", "removed") == list(
        reference_removed_spans(texts, length)
    )


def test_handles_edge_case_rows_long_texts_and_duplicates_at_length_threshold(spark):
    long_text = generate_text(0, 60_000)
    boundary_texts = [f"<{long_text[65_500:65_549]}>", f"[{long_text[65_500:65_550]}]"]
    texts = [*EDGE_CASE_TEXTS, long_text, "a" * 60, *boundary_texts, long_text]
    edge_case_rows = [
        {"doc_id": doc_id, "text": letter * 60}
        for doc_id, letter in [(11, "a"), (11, "b"), (11, "b"), (None, "a")]
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, texts + edge_case_rows))
    )
    expected = [
        (doc_id, kept, "mine")
        for doc_id, (kept, _) in enumerate(reference_removed_spans(texts, 50))
    ]
    assert [len(kept) for _, kept, _ in expected[-4:]] == [0, 51, 2, 0]
    expected += [
        (11, b"", "mine"),
        *[(11, b"b" * 60, "mine")] * 2,
        (None, b"a" * 60, "mine"),
    ]
    assert_same_rows(result.select("doc_id", "kept", "`a.b`"), expected)
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "texts",
    [["=" * 300] * 200, ["=" * 60_000], [generate_text(0, 15)] * 9000],
    ids=["short", "long", "copies"],
)
def test_heavily_repeated_passage_does_not_skew_buckets(spark, texts):
    runs = SuffixRuns(50)
    df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS text"
    )
    buckets = SuffixBuckets(df, runs, bucket_records=2000)

    def count_records(bucket: pa.Table) -> pa.Table:
        return pa.table(
            {"records": [sum(map(len, unpack_records(bucket["parcel"], runs)))]}
        )

    bucket_sizes = np.array(
        collect_rows(
            buckets.gather(*buckets.parts(1)).applyInArrow(
                count_records, "records long"
            )
        )
    )
    assert bucket_sizes.max() < bucket_sizes.sum() / 8


def test_repeated_passages_match_reference_on_sample_data(spark, small_dir):
    docs = sorted(
        read_input_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            n := len(row["text"].encode()),
            n - len(kept),
            len(removed_spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for row, (kept, removed_spans) in zip(
            docs, reference_removed_spans([row["text"] for row in docs], 50)
        )
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)
