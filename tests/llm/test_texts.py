"""Tests that splitting long texts into chunks preserves every word and byte."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from milkshed.llm.texts import (
    split_bounded_chunks,
    iter_chunk_batches,
    split_overlapping_chunks,
    iter_row_slices,
    split_words,
)

TEXT_STRATEGY = st.text("ab \n\x0bé ", max_size=60).map(str.encode)


def reference_word_ngrams(text, n):
    words = text.split()
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


@given(TEXT_STRATEGY, st.integers(0, 3), st.integers(1, 9))
def test_each_word_ngram_appears_in_exactly_one_chunk(text, overlap, size):
    ngrams = [
        ngram
        for chunk in split_overlapping_chunks(text, overlap, size)
        for ngram in reference_word_ngrams(chunk, overlap + 1)
    ]
    assert ngrams == reference_word_ngrams(text, overlap + 1)


@given(st.lists(TEXT_STRATEGY, max_size=6), st.integers(1, 40))
def test_batches_and_slices_cover_all_texts_in_order(texts, size):
    column = pa.array([b"sliced off", *texts], pa.binary())[1:]
    reassembled = [b""] * len(texts)
    for row_indices, batch in iter_chunk_batches(column, size):
        for row_index, chunk in zip(row_indices, batch):
            assert len(chunk) <= 2 * size
            reassembled[row_index] += chunk
    assert reassembled == texts
    assert [
        text for row_slice in iter_row_slices(column, size) for text in texts[row_slice]
    ] == texts
    (words, offsets), expected_words = split_words(column), [
        text.split() for text in texts
    ]
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == expected_words


def test_chunk_boundary_prefers_whitespace_to_punctuation_and_never_splits_a_character():
    assert list(split_bounded_chunks(b"aaaa,a bbb", 4)) == [b"aaaa,a", b" bbb"]
    assert list(split_bounded_chunks(b"aaaaa,bbbb", 4)) == [b"aaaaa", b",bbbb"]
    assert [
        chunk.decode() for chunk in split_bounded_chunks("一二三四五".encode(), 4)
    ] == ["一二", "三四", "五"]
