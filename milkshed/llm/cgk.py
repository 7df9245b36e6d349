"""Approximate passage search under edit distance, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the
current symbol, then advances or stays based on a random bit determined by the step and the symbol. Walks over
similar sequences resynchronize after an edit, so a small edit distance becomes a small Hamming distance.
A hash table then keys each window by a few sampled steps of its walk (Zhang and Zhang, 2017).

Symbols are positive integers; 0 is reserved for out-of-vocabulary symbols.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from milkshed.llm.texts import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    run_starts,
    expand_ranges,
)

MAX_WINDOW_SIZE = 32
SAMPLED_STEPS = 6
RECALL_TRIALS = 1000
MAX_TRIAL_LENGTH = 4 * MAX_WINDOW_SIZE

_CANDIDATES_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1 << 20


def window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Return the window size for each passage length: the largest power of two up to three quarters of it.

    This lets passages of similar length share the walks over a text, and gives each passage several window positions.
    A symbol's random bits come from a single 64-bit hash, which limits the window size to ``MAX_WINDOW_SIZE``.
    """
    return 1 << np.log2(np.clip(lengths * 3 // 4, 1, MAX_WINDOW_SIZE)).astype(int)


@dataclass(frozen=True)
class SampledWalk:
    """A random CGK embedding of windows, with the sampled steps that form a window's hash key."""

    window: int
    seed: np.uint64
    steps: frozenset[int]

    @classmethod
    def draw(cls, window: int, rng: np.random.Generator) -> "SampledWalk":
        # A walk advances every other step on average, so it takes about 2 * window steps to cross the window.
        steps = rng.choice(2 * window, min(SAMPLED_STEPS, window), replace=False)
        return cls(
            window, rng.integers(1 << 64, dtype=np.uint64), frozenset(steps.tolist())
        )

    def keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        key_bitmap: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk all windows in lockstep, yielding their start positions and partial keys at each sampled step.

        If a ``key_bitmap`` of indexed partial keys is given, windows that can no longer match are pruned.
        """
        symbols = np.concatenate(
            [symbols, np.zeros(2 * self.window, symbols.dtype)]
        ).astype(np.uint64)
        random_bits = (symbols ^ self.seed) * HASH_MULTIPLIER
        random_bits = (random_bits ^ random_bits >> np.uint64(29)) * HASH_MULTIPLIER
        random_bits = (random_bits ^ random_bits >> np.uint64(32)).view(np.int64)
        positions = starts.copy()
        keys = np.full(len(starts), self.seed)
        for step in range(max(self.steps) + 1):
            if step in self.steps:
                emitted = symbols.take(positions)
                if step >= self.window:
                    emitted[positions >= starts + self.window] = HASH_MULTIPLIER
                keys = (keys ^ emitted) * HASH_MULTIPLIER
                if key_bitmap is not None:
                    active = np.flatnonzero(
                        key_bitmap.take(_bitmap_slots(keys, len(key_bitmap)))
                    )
                    starts = starts.take(active)
                    positions = positions.take(active)
                    keys = keys.take(active)
                yield starts, keys
            moves = random_bits.take(positions)
            moves >>= step
            moves &= 1
            positions += moves


def _bitmap_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys >> np.uint64(65 - size.bit_length())).view(np.int64)


class HashTable:
    """An LSH table that indexes selected windows of a sequence by their keys under one sampled walk."""

    def __init__(self, walk: SampledWalk, symbols: np.ndarray, starts: np.ndarray):
        partial_keys = [keys for _, keys in walk.keys(symbols, starts)]
        order = np.argsort(partial_keys[-1], kind="stable")
        self._walk = walk
        self._keys = partial_keys[-1][order]
        self._starts = starts[order]
        self._sieve = np.zeros(
            1 << max(16, (4 * len(partial_keys) * len(starts)).bit_length()), bool
        )
        self._sieve[_bitmap_slots(np.concatenate(partial_keys), len(self._sieve))] = (
            True
        )

    def collisions(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of colliding windows as their start positions in ``symbols`` and in the indexed sequence."""
        *_, (starts, keys) = self._walk.keys(
            symbols, np.arange(len(symbols)), self._sieve
        )
        bucket_starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, "right") - bucket_starts
        for batch in np.split(
            np.arange(len(keys)),
            run_starts(np.cumsum(counts) // _CANDIDATES_PER_BATCH)[1:],
        ):
            yield np.repeat(starts[batch], counts[batch]), self._starts[
                expand_ranges(bucket_starts[batch], counts[batch])
            ]


class PassageIndex:
    """An LSH index of passages, each with its own edit limit, with enough hash tables to reach a target recall."""

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        recall: float,
        seed: int,
    ):
        self._symbols = symbols
        self._offsets = sizes_to_offsets(lengths)
        self._max_edits = max_edits
        self.tables, windows = [], window_sizes(lengths)
        for window in np.unique(windows).tolist():
            mask = windows == window
            window_starts = expand_ranges(
                self._offsets[:-1][mask], lengths[mask] - window + 1
            )
            walks = _sample_walks_for_recall(
                window, lengths[mask], max_edits[mask], recall, seed
            )
            self.tables += [HashTable(walk, symbols, window_starts) for walk in walks]

    def find(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, edit distance) for verified matches in the texts delimited by ``offsets``."""
        candidates = np.empty((3, 0), np.int64)
        for table in self.tables:
            for starts, indexed_starts in table.collisions(symbols):
                passage_ids = self._offsets.searchsorted(indexed_starts, "right") - 1
                match_starts = starts - (indexed_starts - self._offsets[passage_ids])
                new_candidates = [
                    offsets.searchsorted(starts, "right") - 1,
                    passage_ids,
                    match_starts,
                ]
                candidates = np.concatenate([candidates, new_candidates], axis=1)
                if candidates.shape[1] >= _CANDIDATES_PER_BATCH:
                    yield from self._verified(symbols, offsets, candidates)
                    candidates = candidates[:, :0]
        yield from self._verified(symbols, offsets, candidates)

    def _verified(
        self, symbols: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple]:
        candidates = candidates[:, np.lexsort(candidates)]
        candidates = candidates[:, np.diff(candidates, prepend=-1).any(axis=0)]
        edit_limits = self._max_edits[candidates[1]]
        for max_edits in np.unique(edit_limits).tolist():
            group = candidates[:, edit_limits == max_edits]
            for text_ids, passage_ids, match_starts in np.array_split(
                group, group.size * max_edits // _CELLS_PER_BATCH + 1, 1
            ):
                passages = (
                    self._symbols,
                    self._offsets[passage_ids],
                    self._offsets[passage_ids + 1],
                )
                distances = edit_distances(
                    passages,
                    (symbols, offsets[text_ids], offsets[text_ids + 1]),
                    match_starts,
                    max_edits,
                )
                is_match = distances <= max_edits
                yield from zip(
                    text_ids[is_match].tolist(),
                    passage_ids[is_match].tolist(),
                    distances[is_match].tolist(),
                )


def edit_distances(
    passages: Sequence[np.ndarray],
    texts: Sequence[np.ndarray],
    match_starts: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Compute, for each pair, the edit distance from the passage to the best text substring near its match start.

    ``passages`` and ``texts`` each hold a symbol array plus every pair's start and end offsets into it. Uses a
    vectorized, banded Levenshtein algorithm. A pair exits early with ``max_edits + 1`` once it exceeds the limit.
    """
    (passage_symbols, passage_starts, passage_ends), (
        text_symbols,
        text_starts,
        text_ends,
    ) = (passages, texts)
    distances = np.full(len(match_starts), max_edits + 1)
    pending = np.arange(len(match_starts))
    band = np.arange(-2 * max_edits, 2 * max_edits + 1)[:, None]
    costs = np.zeros((len(band), len(pending)), np.int64)
    row = 0
    while len(pending):
        positions = match_starts[pending] + row + band
        in_bounds = (positions >= text_starts[pending]) & (
            positions < text_ends[pending]
        )
        next_costs = costs + ~(
            in_bounds
            & (
                text_symbols.take(positions, mode="clip")
                == passage_symbols[passage_starts[pending] + row]
            )
        )
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - band) + band
        row = row + 1
        min_costs = costs.min(axis=0)
        finished = passage_starts[pending] + row == passage_ends[pending]
        distances[pending[finished]] = np.minimum(min_costs[finished], max_edits + 1)
        active = ~finished & (min_costs <= max_edits)
        pending = pending[active]
        costs = costs.compress(active, axis=1)
    return distances


def _sample_walks_for_recall(
    window: int, lengths: np.ndarray, max_edits: np.ndarray, recall: float, seed: int
) -> list[SampledWalk]:
    """Sample walks until they reach the target recall on simulated passages with the maximum number of edits.

    The simulation uses the worst-case length for this window: the one with the fewest window positions per edit.
    Very long passages are truncated, which is conservative because an excerpt is harder to detect than the whole.
    """
    worst_case = np.argmin((lengths - window + 1) / (max_edits + 1e-9))
    length = min(lengths[worst_case], MAX_TRIAL_LENGTH)
    rng = np.random.default_rng([seed, window])
    num_edits = -(-max_edits[worst_case] * length // lengths[worst_case])
    originals = np.arange(1, RECALL_TRIALS * length + 1)
    edited = [
        _apply_random_edits(passage, num_edits, rng) + [0] * window
        for passage in originals.reshape(-1, length).tolist()
    ]
    text = np.concatenate(edited)
    window_starts = expand_ranges(
        np.arange(RECALL_TRIALS) * length, np.full(RECALL_TRIALS, length - window + 1)
    )
    walks = []
    detected = np.zeros(RECALL_TRIALS, bool)
    while not walks or detected.mean() < recall:
        walks.append(SampledWalk.draw(window, rng))
        for _, indexed_starts in HashTable(
            walks[-1], originals, window_starts
        ).collisions(text):
            detected[indexed_starts // length] = True
    return walks


def _apply_random_edits(
    passage: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, deletions and insertions to the passage in place, and return it."""
    for edit_type in rng.integers(3, size=num_edits).tolist():
        position = rng.integers(len(passage))
        passage[position : position + 1] = ([0], [], [0, passage[position]])[edit_type]
    return passage
