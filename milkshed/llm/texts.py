"""Utilities for processing Arrow batches of UTF-8 text in chunks of bounded size."""

import re
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# An odd constant with evenly mixed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITE_SPACE = re.compile(rb"\s+")
_ASCII_NON_ALPHANUMERIC = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")


def split_overlapping_chunks(
    text: bytes, overlap: int = 0, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Split a text at word boundaries into chunks of about ``size`` bytes.

    Each chunk also includes the first ``overlap`` words of the next, so every n-gram of ``overlap + 1`` words
    appears in exactly one chunk. An empty text yields one empty chunk.
    """
    start = 0
    while (
        len(
            separators := list(
                islice(_WHITE_SPACE.finditer(text, start + size), overlap + 1)
            )
        )
        > overlap
    ):
        yield text[start : separators[-1].start()]
        start = separators[0].end()
    yield text[start:]


def split_bounded_chunks(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Split a text into chunks of ``size`` to ``2 * size`` bytes. The last chunk may be shorter.

    Splits at whitespace if any is in range, then at a non-alphanumeric ASCII byte, then at a character boundary.
    """
    start = 0
    while len(text) - start > 2 * size:
        search_range = (start + size, start + 2 * size)
        matches = (
            pattern.search(text, *search_range)
            for pattern in (_WHITE_SPACE, _ASCII_NON_ALPHANUMERIC, _CHARACTER_START)
        )
        end = next((match.start() for match in matches if match), start + size)
        yield text[start:end]
        start = end
    yield text[start:]


def iter_chunk_batches(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``split_bounded_chunks`` of all texts in batches of about ``size`` bytes, with each chunk's row index."""
    row_indices, batch, batch_bytes = [], [], 0
    for row_index, text in enumerate(texts):
        for chunk in split_bounded_chunks(text.as_py(), size):
            row_indices.append(row_index)
            batch.append(chunk)
            batch_bytes += len(chunk)
            if batch_bytes >= size:
                yield np.array(row_indices), batch
                row_indices, batch, batch_bytes = [], [], 0
    if batch:
        yield np.array(row_indices), batch


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a text array's data buffer, and its offsets rebased to start at 0."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. This is the inverse of ``buffers``."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def from_byte_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary array with one element per row."""
    return from_buffers(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_row_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows that contain about ``size`` bytes each, without splitting any text."""
    slice_starts = run_starts(buffers(texts)[1][:-1] // size)
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
