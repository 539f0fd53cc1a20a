"""Multi-probe p-stable LSH: hash tables, probe sequences and parameter tuning."""

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_PROBES = 512
_CANDIDATE_HASH_COUNTS = (1, 2, 4, 6, 8, 10, 12, 15, 18, 22, 26)
# Slot width as a multiple of the neighbour search radius.
_BUCKET_WIDTH = 3.0
# Approximate cost of one bucket lookup, relative to scoring one candidate.
_PROBE_COST = 2.0


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize Gaussian projections into slots. A bucket id is a random linear hash of the slots.

    ``perturbations`` has one row per probe and one column per projection, ordered by increasing distance to a
    slot boundary. A value of 1 crosses the nearer boundary and -1 crosses the farther one.
    """

    projections: np.ndarray
    shifts: np.ndarray
    codes: np.ndarray
    table_codes: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, tables: int, hashes: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((dimensions, tables * hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(1 << 63), 1 << 63, (tables, hashes)),
            rng.integers(-(1 << 63), 1 << 63, tables),
            likeliest_perturbations(hashes, _MAX_PROBES),
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> "HashTables":
        """Create one table with no projections, so all points share a bucket and search is exhaustive."""
        return cls.random(dimensions, tables=1, hashes=0, width=1.0, seed=0)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        return self._code(np.floor(self._slots(points)))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the probe sequence per point and table: its own bucket, then those most likely to hold a neighbour."""
        slots, fractions = np.divmod(self._slots(points), 1)
        boundary_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=-1)
        code_deltas = np.take_along_axis(
            np.where(fractions < 0.5, -self.codes, self.codes), boundary_order, axis=-1
        )
        return self._code(slots)[..., None] + code_deltas @ self.perturbations.T

    def _slots(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.projections).reshape(
            len(points), *self.shifts.shape
        ) + self.shifts

    def _code(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.codes).sum(axis=-1) + self.table_codes


def likeliest_perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the top ``count`` perturbations by estimated success probability (Lv et al., "Multi-Probe LSH", 2007).

    The probability that a bucket contains a neighbour decreases with the sum of squared distances to the
    boundaries crossed. Their expected values come from the order statistics of the uniform distribution.
    """
    perturbations = np.zeros((1, 0), np.int64)
    costs = np.zeros(1)
    for rank in range(1, hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
        far_cost = 1 - rank / (hashes + 1) + near_cost
        costs = (costs[:, None] + [0, near_cost, far_cost]).ravel()
        top_indices = np.argsort(costs, kind="stable")[:count]
        perturbations = np.column_stack(
            [perturbations[top_indices // 3], np.array([0, 1, -1])[top_indices % 3]]
        )
        costs = costs[top_indices]
    return perturbations


def fit_hash_tables(
    queries: np.ndarray,
    ground_truth: list[np.ndarray],
    vector_sample: np.ndarray,
    num_vectors: int,
    tables: int,
    target_recall: float,
    seed: int,
) -> tuple[HashTables, float]:
    """Return the lowest-cost hash tables that reach ``target_recall``, along with their measured recall.

    ``ground_truth`` holds each query's true neighbours. The number of candidates the probes would fetch is
    estimated on ``vector_sample`` and extrapolated to all ``num_vectors`` vectors.
    """
    distances = np.concatenate(
        [
            np.linalg.norm(neighbours - query, axis=1)
            for query, neighbours in zip(queries, ground_truth)
        ]
    )
    quantile_index = math.ceil(target_recall * len(distances)) - 1
    width = _BUCKET_WIDTH * max(np.sort(distances)[quantile_index], 1e-6)
    configs = [(math.inf, HashTables.exhaustive(queries.shape[1]), 1.0)]
    for hashes in _CANDIDATE_HASH_COUNTS:
        hashing = HashTables.random(queries.shape[1], tables, hashes, width, seed)
        probes = hashing.probes(queries)
        hits = np.vstack(
            [
                (hashing.buckets(neighbours)[..., None] == query_probes).any(axis=1)
                for query_probes, neighbours in zip(probes, ground_truth)
            ]
        )
        first_hit = np.where(hits.any(axis=1), hits.argmax(axis=1), _MAX_PROBES)
        num_probes = np.sort(first_hit)[quantile_index] + 1
        if num_probes > _MAX_PROBES:
            break
        sample_buckets = np.sort(hashing.buckets(vector_sample), axis=None)
        probe_buckets = probes[..., :num_probes]
        num_candidates = (
            np.searchsorted(sample_buckets, probe_buckets, "right")
            - np.searchsorted(sample_buckets, probe_buckets)
        ).sum()
        cost = _PROBE_COST * tables * num_probes + num_vectors * num_candidates / (
            len(queries) * len(vector_sample)
        )
        configs.append(
            (
                cost,
                replace(hashing, perturbations=hashing.perturbations[:num_probes]),
                np.mean(first_hit < num_probes),
            )
        )
    _, best_tables, sample_recall = min(configs, key=lambda config: config[0])
    return best_tables, float(sample_recall)
