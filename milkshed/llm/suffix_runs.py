"""Pack suffixes into runs so that a corpus can be suffix-sorted without one record per byte.

Only the first ``length`` bytes of a suffix, its window, are compared. Each window has a minimizer: among its
leading positions, the one whose next 8 bytes have the lowest hash. The minimizer depends only on the window's
content, so identical windows have it at the same offset, and adjacent windows usually share it (Roberts et al., 2004).

A run is a sequence of consecutive windows that share a minimizer. Its record is a row of bytes containing the
suffix from the minimizer, the bytes before the minimizer, the minimizer's offset in the first window, the window
count, the first window's position and the document id. Bytes not covered by any window of the run are zero. Any
two identical windows therefore belong to records with the same prefix of ``lead_words`` words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from milkshed.llm.multikey import WORD_BYTES, multikey_quicksort
from milkshed.llm.texts import HASH_MULTIPLIER, run_starts

_BLOCK_BYTES = 1 << 16
_MAX_ANCHOR_OFFSET = 250


@dataclass(frozen=True)
class BucketMatches:
    """Results from one bucket: duplicate byte ranges, or undecided windows that may also occur in other buckets."""

    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    undecided_windows: np.ndarray | None = None


class SuffixRuns:
    """Builds and compares run records for a fixed window length."""

    def __init__(self, length: int):
        if length < WORD_BYTES:
            raise ValueError(f"repeats must be at least {WORD_BYTES} bytes long")
        self.length = length
        # A longer prefix distinguishes more records up front, while a shorter one produces fewer records.
        self.lead_words = (
            max(length // 2, length - _MAX_ANCHOR_OFFSET + WORD_BYTES, WORD_BYTES)
            // WORD_BYTES
        )
        self.reach = length - self.lead_words * WORD_BYTES
        self._offset_column, self._count_column = (
            length + self.reach,
            length + self.reach + 1,
        )
        self._content_bytes = _round_up_to_words(self._count_column + 1)
        self.width = self._content_bytes + 2 * WORD_BYTES

    @property
    def mean_windows(self) -> float:
        return (self.reach + 2) / 2

    def records(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield blocks of records for the texts in ``data``, delimited by ``offsets`` and positioned at ``starts``."""
        length, max_offset = self.length, self.reach
        suffix_masks = np.tri(length + 1, length, -1, np.uint8)
        context_masks = np.tri(max_offset + 1, max_offset, -1, np.uint8)[:, ::-1].copy()
        for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
            minimizers = self._anchors(block)
            first_windows = run_starts(minimizers)
            last_windows = np.append(first_windows[1:], len(minimizers)) - 1
            minimizers = minimizers[first_windows].astype(np.int64)
            text_indices = offsets.searchsorted(minimizers + block_start, "right") - 1
            first_windows = np.maximum(
                first_windows, offsets[text_indices] - block_start
            )
            last_windows = np.minimum(
                last_windows, offsets[text_indices + 1] - block_start - length
            )
            first_windows, last_windows, minimizers, text_indices = np.stack(
                [first_windows, last_windows, minimizers, text_indices]
            ).compress(first_windows <= last_windows, axis=1)

            run_bytes = sliding_window_view(
                np.pad(block, max_offset), max_offset + length
            )[minimizers]
            records = np.zeros((len(minimizers), self.width), np.uint8)
            records[:, :length] = run_bytes[:, max_offset:] * suffix_masks.take(
                last_windows + length - minimizers, axis=0
            )
            records[:, length : length + max_offset] = run_bytes[
                :, :max_offset
            ] * context_masks.take(minimizers - first_windows, axis=0)
            records[:, self._offset_column], records[:, self._count_column] = (
                minimizers - first_windows,
                last_windows - first_windows + 1,
            )
            int64_view = records.view(np.int64)
            int64_view[:, -2], int64_view[:, -1] = (
                starts[text_indices]
                + first_windows
                + block_start
                - offsets[text_indices],
                doc_ids[text_indices],
            )
            yield records

    @staticmethod
    def places(records: np.ndarray) -> np.ndarray:
        """Return a two-row array of the records' first window positions and their document ids."""
        return np.ascontiguousarray(records.view(np.int64)[:, -2:].T)

    def _anchors(self, block: np.ndarray) -> np.ndarray:
        """Find each window's minimizer using a sliding minimum over hashes with the position in their low 32 bits."""
        num_positions = len(block) - self.length + 1 + self.reach
        hashes = np.ndarray(num_positions, "<u8", block, strides=(1,)) * HASH_MULTIPLIER
        hashes.view(np.uint32)[::2] = np.arange(num_positions, dtype=np.uint32)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes.astype(np.uint32)

    def judge(self, records: np.ndarray) -> Iterator[BucketMatches]:
        """Sort one bucket (a contiguous range of records) and find windows that also occur in an earlier document."""
        order, lcp_words = multikey_quicksort(records[:, : self._content_bytes])
        starts, doc_ids = self.places(records).take(order, axis=1)
        is_duplicate = doc_ids > _min_per_run(
            doc_ids, lcp_words < self._content_bytes // WORD_BYTES
        )
        window_counts = records[order[is_duplicate], self._count_column].astype(
            np.int64
        )
        yield BucketMatches(
            doc_ids[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + window_counts - 1 + self.length,
        )

        # Distinct runs with the same prefix can share windows. The first and last prefix may span adjacent buckets.
        is_new_prefix = lcp_words < self.lead_words
        prefix_ids = np.cumsum(is_new_prefix)
        min_doc_ids = _min_per_run(doc_ids, is_new_prefix)
        at_boundary = (prefix_ids == prefix_ids[0]) | (prefix_ids == prefix_ids[-1])
        has_multiple_docs = (
            np.bincount(
                prefix_ids[~is_duplicate & (doc_ids > min_doc_ids)],
                minlength=prefix_ids[-1] + 1,
            )
            > 0
        )
        is_candidate = ~is_duplicate & (has_multiple_docs[prefix_ids] | at_boundary)
        yield from self._judge_windows(
            records[order[is_candidate]],
            prefix_ids[is_candidate],
            at_boundary[is_candidate],
        )

    def _judge_windows(
        self, records: np.ndarray, prefix_ids: np.ndarray, at_boundary: np.ndarray
    ) -> Iterator[BucketMatches]:
        """Expand runs into windows and sort them per minimizer offset, since only equal offsets can match."""
        length = self.length
        max_offset = self.reach
        prefix_bytes = self.lead_words * WORD_BYTES
        starts, doc_ids = self.places(records)
        first_offsets, window_counts = (
            records[:, [self._offset_column, self._count_column]].astype(np.int64).T
        )
        run_bytes = np.hstack(
            [records[:, length : length + max_offset], records[:, :length]]
        )
        context_bytes = np.hstack(
            [run_bytes[:, :max_offset], run_bytes[:, max_offset + prefix_bytes :]]
        )
        first_dup_starts = np.full(len(records), -1)
        last_dup_starts = np.full(len(records), -1)
        for offset in range(max_offset + 1):
            run_indices = np.flatnonzero(
                (offset <= first_offsets) & (offset > first_offsets - window_counts)
            )
            sort_keys = np.zeros(
                (len(run_indices), _round_up_to_words(max_offset or 1)), np.uint8
            )
            sort_keys[:, :max_offset] = context_bytes[
                run_indices, max_offset - offset : 2 * max_offset - offset
            ]
            order, lcp_words = multikey_quicksort(
                sort_keys,
                np.diff(run_starts(prefix_ids[run_indices]), append=len(run_indices)),
            )
            run_indices = run_indices[order]
            positions = starts[run_indices] + first_offsets[run_indices] - offset
            is_duplicate = doc_ids[run_indices] > _min_per_run(
                doc_ids[run_indices], lcp_words < sort_keys.shape[1] // WORD_BYTES
            )
            first_dup_starts[run_indices[is_duplicate]] = positions[is_duplicate]
            last_dup_starts[run_indices[is_duplicate]] = np.maximum(
                last_dup_starts[run_indices[is_duplicate]], positions[is_duplicate]
            )
            if (is_undecided := at_boundary[run_indices] & ~is_duplicate).any():
                run_indices = run_indices[is_undecided]
                positions = positions[is_undecided]
                windows = run_bytes[
                    run_indices, max_offset - offset : max_offset - offset + length
                ]
                yield BucketMatches(
                    doc_ids[run_indices], positions, positions + length, windows
                )
        # Every window in a run covers its minimizer, so the run's duplicate windows form one contiguous range.
        has_duplicates = last_dup_starts >= 0
        yield BucketMatches(
            doc_ids[has_duplicates],
            first_dup_starts[has_duplicates],
            last_dup_starts[has_duplicates] + length,
        )


def _round_up_to_words(num_bytes: int) -> int:
    return -(-num_bytes // WORD_BYTES) * WORD_BYTES


def _min_per_run(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of its run. ``is_run_start`` marks the first element of each run."""
    return np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
