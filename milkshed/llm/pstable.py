"""Locality-sensitive hashing (LSH) with p-stable projections (Datar et al., 2004) and multiprobe (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

MAX_HASHES = 32
MAX_PROBES = 1024

_SLOT_WIDTH_IN_NEIGHBOUR_DISTANCES = 1.5


def perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the ``n_probes`` most promising perturbation sets as 0/1 rows, starting with the empty set.

    Column j represents crossing the query's j-th nearest slot boundary. A set's success probability decreases with
    the sum of squared distances to those boundaries, whose expected values depend only on their rank.
    """
    ranks = np.arange(1, 2 * n_hashes + 1)
    costs, sets = (ranks * (ranks + 1)).tolist(), [()]
    heap = [(costs[0], (0,))] if n_hashes else []
    while heap and len(sets) < n_probes:
        cost, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        # Boundaries j and 2 * n_hashes - 1 - j are the two sides of one slot, and cannot both be crossed.
        is_valid = 2 * n_hashes - 1 - last not in prefix
        if is_valid:
            sets.append(boundaries)
        if last + 1 < 2 * n_hashes:
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    return np.array(
        [
            [column in boundaries for column in range(2 * n_hashes)]
            for boundaries in sets
        ],
        np.int64,
    )


@dataclass(frozen=True)
class UnitSphereTransform:
    """A mapping onto the unit sphere that reduces maximum inner product search to nearest neighbour search.

    Rows are divided by ``radius``, the largest row norm, and get an extra coordinate that brings them to unit
    length. Queries are normalised, with 0 as the extra coordinate (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    radius: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.column_stack(
            [
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True),
                np.zeros(len(vectors)),
            ]
        )


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each keyed by ``hashes`` quantised Gaussian projections and searched with ``probes`` probes.

    With no hashes there is a single bucket, and the search is exhaustive.
    """

    sphere: UnitSphereTransform
    tables: int = 1
    hashes: int = 0
    slot_width: float = 1.0
    probes: int = 1
    seed: int = 0

    @cached_property
    def _functions(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each table's projections, offsets, and the multipliers that combine its slots into one bucket key."""
        rng = np.random.default_rng(self.seed)
        shape = (self.sphere.dimensions + 1, self.hashes)
        return [
            (
                rng.normal(size=shape),
                rng.random(self.hashes),
                rng.integers(1 << 63, size=self.hashes),
            )
            for _ in range(self.tables)
        ]

    @cached_property
    def _perturbations(self) -> np.ndarray:
        return perturbation_sets(self.hashes, self.probes)

    def home_buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket in each table, with a trailing axis of length 1."""
        return self._buckets(self.sphere.rows(rows), self._perturbations[:1])

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets that each query probes in each table, most promising first."""
        return self._buckets(self.sphere.queries(queries), self._perturbations)

    def _buckets(self, points: np.ndarray, perturbations: np.ndarray) -> np.ndarray:
        buckets = []
        for projections, offsets, multipliers in self._functions:
            slots, fractions = np.divmod(
                points @ projections / self.slot_width + offsets, 1
            )
            boundary_order = np.argsort(np.hstack([fractions, 1 - fractions]), axis=1)
            key_deltas = np.concatenate([-multipliers, multipliers])[boundary_order]
            buckets.append(
                (slots.astype(np.int64) @ multipliers)[:, None]
                + key_deltas @ perturbations.T
            )
        return np.stack(buckets, axis=1)


def tune_tables(
    base_tables: HashTables,
    rows: np.ndarray,
    bucket_share: float,
    pairs: tuple[np.ndarray, np.ndarray],
    recall: float,
) -> HashTables:
    """Tune the slot width and the numbers of hashes and probes on sample data.

    Hashes are added until a bucket holds about ``bucket_share`` of the sampled ``rows``. Probes are then added
    until the target ``recall`` is reached on ``pairs`` (queries and their true neighbours). If
    ``MAX_PROBES`` probes are not enough, the number of hashes is reduced.
    """
    queries, neighbours = pairs
    distances = np.linalg.norm(
        base_tables.sphere.queries(queries) - base_tables.sphere.rows(neighbours),
        axis=1,
    )
    tables = replace(
        base_tables,
        slot_width=_SLOT_WIDTH_IN_NEIGHBOUR_DISTANCES
        * max(np.quantile(distances, 0.9), 0.01),
    )
    while (
        tables.hashes < MAX_HASHES
        and _estimate_bucket_share(tables, rows) > bucket_share
    ):
        tables = replace(tables, hashes=tables.hashes + 1)
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(tables.hashes, 0, -1):
        tables = replace(tables, hashes=n_hashes, probes=MAX_PROBES)
        probed_buckets, neighbour_buckets = tables.probed_buckets(
            unique_queries
        ), tables.home_buckets(neighbours)
        hits = np.array(
            [
                (probed_buckets[query_idx] == buckets).any(axis=0)
                for query_idx, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return replace(tables, probes=int(meets_recall.argmax()) + 1)
    return HashTables(base_tables.sphere)


def _estimate_bucket_share(tables: HashTables, rows: np.ndarray) -> float:
    """Estimate the fraction of rows in a row's bucket.

    Uses the product of per-hash collision probabilities, each of which can be estimated from a sample.
    """
    points, share = tables.sphere.rows(rows), 1.0
    rng = np.random.default_rng(tables.seed)
    for _ in range(tables.hashes):
        slots = np.floor(
            points @ rng.normal(size=points.shape[1]) / tables.slot_width + rng.random()
        )
        share *= np.square(np.unique(slots, return_counts=True)[1] / len(slots)).sum()
    return share
