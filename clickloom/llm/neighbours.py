"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximizing inner product means minimizing distance.
Each vector hashes to one bucket per table, and a query probes its own buckets and the most likely adjacent
ones. The index is partitioned into cells of bounded size, by bucket or by vector, whichever shuffles fewer rows.
Each cell keeps its vectors in memory, streams the queries, merges the candidates from its buckets and reranks
them by exact score. Both layouts produce the same candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    mix_hash64,
)
from clickloom.llm.documents import draw
from clickloom.llm.probing import HashTables, fit_hash_tables
from clickloom.operators.hot_keys import explode_range
from clickloom.storage import checkpoint_with_aggregates

# A hot bucket must exceed 1 / _MAX_HOT_BUCKETS of all entries, which caps the hot bucket list at 16 MB.
_MAX_HOT_BUCKETS = 1 << 20
_VECTOR_SAMPLE_SIZE = 2000
_MERGE_FAN_IN = 256
_QUERY_BATCH_SIZE = 256
_ENTRY_BATCH_SIZE = 1 << 17
_TOP_K_SCHEMA = "query_id long, part long, best array<struct<loss:double,vec_id:long>>"


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 8,
    sampled_queries: int = 200,
    cell_rows: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product in double precision. A query
    never matches its own id, and ties are broken by ascending id. Ground truth for up to ``sampled_queries``
    queries is first computed by brute force. Slot width, projections and probes are tuned to reach ``recall`` on
    that sample at the lowest cost, and ``sample_recall`` reports the measured recall. Queries with fewer than
    ``k`` results are retried with refitted hash tables, and the last few fall back to exhaustive search.

    A row is dropped if its id or vector is null, or the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    A query with ``k`` or fewer candidates returns all of them. Other columns are ignored, and empty input
    produces empty output.
    """
    queries, query_stats = _get_valid_vectors(queries)
    vectors, vector_stats = _get_valid_vectors(vectors)
    space = _UnitSphereTransform(
        max(query_stats["dimensions"] or 0, vector_stats["dimensions"] or 0),
        vector_stats["norm"],
    )
    results = [
        _explode_with_rank(
            vectors.sparkSession.createDataFrame([], _TOP_K_SCHEMA).limit(0), 1.0
        )
    ]
    num_pending = query_stats["rows"] if vector_stats["rows"] else 0
    use_exhaustive = vector_stats["rows"] <= k + 1

    def search(queries: DataFrame, num_queries: int, hashing: HashTables) -> DataFrame:
        layout_cls = _choose_layout(
            num_queries, vector_stats["rows"], hashing, cell_rows
        )
        return _search_candidates(
            queries,
            vectors,
            layout_cls.of(vectors, vector_stats["rows"], space, hashing, cell_rows),
            k,
        )

    while num_pending and not use_exhaustive:
        query_sample = _sample_vectors(queries, num_pending, sampled_queries)
        ground_truth = [
            space.lift(neighbours)
            for neighbours in _find_exact_neighbours(query_sample, vectors, space, k)
        ]
        query_points = space.aim(query_sample["embedding"])
        vector_sample = _sample_vectors(
            vectors, vector_stats["rows"], _VECTOR_SAMPLE_SIZE
        )["embedding"]
        hashing, sample_recall = fit_hash_tables(
            query_points,
            ground_truth,
            space.lift(vector_sample),
            vector_stats["rows"],
            tables,
            recall,
            seed,
        )

        is_complete = F.size("best") == k
        top_k, search_stats = checkpoint_with_aggregates(
            search(queries, num_pending, hashing), full=F.count_if(is_complete)
        )
        results.append(_explode_with_rank(top_k.filter(is_complete), sample_recall))
        queries = queries.join(
            top_k.filter(is_complete).selectExpr("query_id AS vec_id"), "vec_id", "anti"
        )
        num_pending -= search_stats["full"]
        use_exhaustive = not sampled_queries < num_pending < search_stats["full"]

    if num_pending:
        results.append(
            _explode_with_rank(
                search(
                    queries, num_pending, HashTables.exhaustive(space.dimensions + 1)
                ),
                1.0,
            )
        )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps indexed vectors and queries onto the same unit sphere. ``norm`` is the largest indexed vector norm."""

    dimensions: int
    norm: float

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        rows = np.zeros((len(column), self.dimensions))
        rows[
            np.arange(self.dimensions) < column.value_lengths().to_numpy()[:, None]
        ] = column.flatten().to_numpy()
        return rows

    def lift(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        rows = self.matrix(vectors) / self.norm
        return np.column_stack(
            [rows, np.sqrt(np.maximum(1 - (rows * rows).sum(axis=1), 0))]
        )

    def aim(self, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
        rows = self.matrix(queries)
        return np.column_stack(
            [rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros(len(rows))]
        )


@dataclass(frozen=True)
class _ByVector:
    """Partitions the index by vector, so each cell holds all hash tables for a subset of the vectors.

    Each vector is shuffled once, and each query is replicated to every cell.
    """

    space: _UnitSphereTransform
    hashing: HashTables
    cells: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        rows: int,
        space: _UnitSphereTransform,
        hashing: HashTables,
        cell_rows: int,
    ) -> "_ByVector":
        return cls(space, hashing, _cell_count(vectors, rows, cell_rows))

    def deal(self, rows: DataFrame, asks: bool) -> DataFrame:
        num_cells = F.lit(self.cells).cast("long")
        return rows.withColumn(
            "cell",
            (
                explode_range(num_cells)
                if asks
                else F.pmod(F.xxhash64("vec_id"), num_cells)
            ),
        )

    def buckets(self, rows: pa.RecordBatch, asks: bool) -> pa.ListArray:
        """Return each row's buckets within a cell, or its probe buckets if the rows are queries (``asks``)."""
        bucket_ids = _buckets(self.space, self.hashing, rows, asks)
        return pa.ListArray.from_arrays(
            bucket_ids.shape[1] * np.arange(len(rows) + 1, dtype=np.int32),
            bucket_ids.ravel(),
        )


@dataclass(frozen=True)
class _ByBucket:
    """Partitions the index by bucket. Each vector is shuffled once per table, and each query at most once per probe.

    A bucket normally maps to one cell. ``crowded`` holds the sorted hot bucket ids, and ``ways`` the number of
    cells each is split across.
    """

    space: _UnitSphereTransform
    hashing: HashTables
    cells: int
    crowded: np.ndarray
    ways: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        rows: int,
        space: _UnitSphereTransform,
        hashing: HashTables,
        cell_rows: int,
    ) -> "_ByBucket":
        """Count the entries per bucket and split hot buckets that would fill more than a quarter of a cell."""

        def count_bucket_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets, counts = np.unique(
                    hashing.buckets(space.lift(batch["embedding"])), return_counts=True
                )
                yield pa.record_batch({"bucket": buckets, "count": counts})

        num_entries = len(hashing.table_codes) * rows
        num_cells = _cell_count(vectors, num_entries, cell_rows)
        num_splits = F.ceil(
            F.sum("count") / max(cell_rows / 4, num_entries / _MAX_HOT_BUCKETS)
        ).alias("ways")
        bucket_splits = (
            vectors.mapInArrow(count_bucket_entries, "bucket long, count long")
            .groupBy("bucket")
            .agg(num_splits)
            .filter("ways > 1")
        )
        hot_buckets = bucket_splits.toArrow().sort_by("bucket")
        return cls(
            space,
            hashing,
            num_cells,
            hot_buckets["bucket"].to_numpy(),
            np.minimum(hot_buckets["ways"].to_numpy(), num_cells),
        )

    def deal(self, rows: DataFrame, asks: bool) -> DataFrame:
        schema = StructType(
            [*rows.schema, *StructType.fromDDL("cell long, buckets array<long>")]
        )
        return rows.mapInArrow(partial(self._route, asks), schema)

    def buckets(self, rows: pa.RecordBatch, asks: bool) -> pa.ListArray:
        return rows["buckets"]

    def _route(
        self, asks: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each row once per destination cell, along with its buckets in that cell.

        A vector is salted to one of a bucket's cells, while a query (``asks``) is replicated to all of them.
        """
        buckets_per_row = len(self.hashing.table_codes) * (
            len(self.hashing.perturbations) if asks else 1
        )
        batch_size = max(1, _ENTRY_BATCH_SIZE // buckets_per_row)
        for rows in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            row_indices = np.repeat(np.arange(len(rows)), buckets_per_row)
            buckets = _buckets(self.space, self.hashing, rows, asks).ravel()
            if asks:
                num_splits = self._ways_of(buckets)
                row_indices = np.repeat(row_indices, num_splits)
                buckets = np.repeat(buckets, num_splits)
                salts = concat_ranges(0 * num_splits, num_splits)
            else:
                salts = _hash_non_negative(rows["vec_id"].to_numpy())[
                    row_indices
                ] % self._ways_of(buckets)
            row_cell_keys = (
                row_indices * self.cells
                + (_hash_non_negative(buckets) + salts) % self.cells
            )
            order = np.argsort(row_cell_keys)
            bounds = run_bounds(row_cell_keys[order])
            row_indices, cell_ids = np.divmod(
                row_cell_keys[order[bounds[:-1]]], self.cells
            )
            bucket_lists = pa.ListArray.from_arrays(
                bounds.astype(np.int32), buckets[order]
            )
            yield rows.take(row_indices).append_column(
                "cell", pa.array(cell_ids)
            ).append_column("buckets", bucket_lists)

    def _ways_of(self, buckets: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.ones(len(buckets), np.int64)
        positions = np.minimum(
            np.searchsorted(self.crowded, buckets), len(self.crowded) - 1
        )
        return np.where(self.crowded[positions] == buckets, self.ways[positions], 1)


_Layout = _ByVector | _ByBucket


def _choose_layout(
    num_queries: int, rows: int, hashing: HashTables, cell_rows: int
) -> type[_Layout]:
    """Choose the layout that shuffles fewer rows: by vector, until a query would reach more cells than it has probes."""
    num_tables = len(hashing.table_codes)
    num_cells = math.ceil(rows / cell_rows)
    by_bucket_cost = num_tables * (
        rows + num_queries * min(len(hashing.perturbations), num_cells)
    )
    return _ByVector if rows + num_queries * num_cells <= by_bucket_cost else _ByBucket


def _cell_count(vectors: DataFrame, num_entries: int, cell_rows: int) -> int:
    return max(
        math.ceil(num_entries / cell_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )


def _buckets(
    space: _UnitSphereTransform, hashing: HashTables, rows: pa.RecordBatch, asks: bool
) -> np.ndarray:
    """Return each row's buckets, or all its probe buckets if the rows are queries (``asks``)."""
    vectors = rows["embedding"]
    return (
        hashing.probes(space.aim(vectors))
        if asks
        else hashing.buckets(space.lift(vectors))
    ).reshape(len(rows), -1)


def _get_valid_vectors(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return the valid vectors, deduplicated by id, with their row count, maximum dimension and maximum norm."""
    norm = F.sqrt(
        F.aggregate(
            "embedding",
            F.lit(0.0),
            lambda acc, x: acc + x.cast("double") * x.cast("double"),
        )
    )
    with_norms = rows.select(
        F.col("vec_id").cast("long"),
        F.struct("embedding", norm.alias("norm")).alias("vector"),
    )
    valid = with_norms.filter(
        F.isnotnull("vec_id")
        & (F.col("vector.norm") > 0)
        & (F.col("vector.norm") < math.inf)
    )
    deduplicated = (
        valid.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select("vec_id", "vector.*")
    )
    checkpointed, stats = checkpoint_with_aggregates(
        deduplicated,
        rows=F.count("*"),
        dimensions=F.max(F.size("embedding")),
        norm=F.max("norm"),
    )
    return checkpointed.drop("norm"), stats


def _sample_vectors(rows: DataFrame, num_rows: int, sample_size: int) -> pa.Table:
    return (
        rows.filter(draw("vec_id") * num_rows < 2 * sample_size + 50)
        .orderBy(draw("vec_id"))
        .limit(sample_size)
        .toArrow()
    )


def _find_exact_neighbours(
    query_sample: pa.Table, vectors: DataFrame, space: _UnitSphereTransform, k: int
) -> list[pa.Array]:
    """Find the nearest vectors for each query in a small sample by brute force."""
    query_ids = query_sample["vec_id"].to_numpy()
    query_vectors = space.matrix(query_sample["embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, scores = (
                batch["vec_id"].to_numpy(),
                query_vectors @ space.matrix(batch["embedding"]).T,
            )
            batch_top_k = [
                _select_top_k(query_id, ids, query_scores, k)
                for query_id, query_scores in zip(query_ids, scores)
            ]
            yield _build_top_k_batch(query_ids, _hash_non_negative(ids)[0], batch_top_k)

    # Each batch yields one list per query, and a partition has far fewer batches than the merge fan-in.
    top_k = _merge_top_k(
        vectors.mapInArrow(search, _TOP_K_SCHEMA),
        _MERGE_FAN_IN * vectors.rdd.getNumPartitions(),
        k,
    )
    neighbour_ids = top_k.select("query_id", F.explode("best.vec_id").alias("vec_id"))
    neighbours = vectors.join(F.broadcast(neighbour_ids), "vec_id").toArrow()
    return [
        neighbours["embedding"].filter(neighbours["query_id"].to_numpy() == query_id)
        for query_id in query_ids
    ]


def _search_candidates(
    queries: DataFrame, vectors: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates across all probed buckets, in the ``best`` column."""
    routed_vectors = layout.deal(vectors, asks=False)
    routed_queries = layout.deal(queries, asks=True)
    combined = routed_vectors.withColumn("asks", F.lit(False)).unionByName(
        routed_queries.withColumn("asks", F.lit(True))
    )
    by_cell = combined.repartitionById(
        layout.cells, F.col("cell").cast("int")
    ).sortWithinPartitions("asks")
    return _merge_top_k(
        by_cell.mapInArrow(partial(_search_cell, layout, k), _TOP_K_SCHEMA),
        layout.cells,
        k,
    )


def _search_cell(
    layout: _Layout, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the queries for one cell. Vectors must precede queries, and only the vectors are buffered in memory."""
    vector_batches, index = [], None
    for batch in batches:
        num_vectors = batch["asks"].false_count
        if num_vectors:
            vector_batches.append(batch[:num_vectors])
        if vector_batches and num_vectors < len(batch):
            index = index or _CellIndex(pa.concat_batches(vector_batches), layout)
            for start in range(num_vectors, len(batch), _QUERY_BATCH_SIZE):
                yield index.search(batch.slice(start, _QUERY_BATCH_SIZE), k)


class _CellIndex:
    """In-memory index of one cell's vectors, with bucket members stored contiguously in sorted bucket order."""

    def __init__(self, rows: pa.RecordBatch, layout: _Layout):
        self._number = rows["cell"][0].as_py()
        self._layout = layout
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = layout.space.matrix(rows["embedding"])
        bucket_lists = layout.buckets(rows, asks=False)
        buckets = bucket_lists.flatten().to_numpy()
        order = np.argsort(buckets)
        self._bounds = run_bounds(buckets[order])
        self._buckets = buckets[order[self._bounds[:-1]]]
        self._members = np.repeat(
            np.arange(len(rows)), bucket_lists.value_lengths().to_numpy()
        )[order]

    def candidates(self, probe_buckets: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the rows in any of ``probe_buckets``."""
        probe_buckets = np.sort(probe_buckets)
        positions = np.minimum(
            np.searchsorted(self._buckets, probe_buckets), len(self._buckets) - 1
        )
        hits = positions[self._buckets[positions] == probe_buckets]
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[
            self._members[
                concat_ranges(
                    self._bounds[hits], self._bounds[hits + 1] - self._bounds[hits]
                )
            ]
        ] = True
        return np.flatnonzero(is_candidate)

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = self._layout.space.matrix(queries["embedding"])
        top_k = []
        for query_id, query_vector, probe_buckets in zip(
            query_ids, query_vectors, self._layout.buckets(queries, asks=True)
        ):
            candidates = self.candidates(probe_buckets.values.to_numpy())
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query_vector
            )
            top_k.append(_select_top_k(query_id, self._ids[candidates], scores, k))
        return _build_top_k_batch(query_ids, self._number, top_k)


def _select_top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negated scores and the ids of the top ``k`` candidates, excluding the query itself."""
    threshold = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    eligible = np.flatnonzero((scores >= threshold) & (ids != query_id))
    top_indices = eligible[np.lexsort((ids[eligible], -scores[eligible]))[:k]]
    return 0.0 - scores[top_indices], ids[top_indices]


def _build_top_k_batch(
    query_ids: np.ndarray, part_id: int, top_k: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    losses, ids = zip(*top_k)
    entries = pa.record_batch(
        {"loss": np.concatenate(losses), "vec_id": np.concatenate(ids)}
    ).to_struct_array()
    top_k_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, ids))).astype(np.int32), entries
    )
    return pa.record_batch(
        {
            "query_id": query_ids,
            "part": np.full(len(query_ids), part_id),
            "best": top_k_lists,
        }
    )


def _merge_top_k(top_k: DataFrame, num_parts: int, k: int) -> DataFrame:
    """Merge each query's top-k lists from ``num_parts`` partial results, using a tree reduction to bound group size."""
    while True:
        num_parts = math.ceil(num_parts / _MERGE_FAN_IN)
        merged = F.sort_array(F.flatten(F.collect_list("best"))).alias("merged")
        aggregated = top_k.groupBy(
            "query_id", (F.col("part") % num_parts).alias("part")
        ).agg(merged)
        distinct = F.filter(
            "merged", lambda entry, i: ~entry.eqNullSafe(F.get("merged", i - 1))
        )
        top_k = aggregated.select(
            "query_id", "part", F.slice(distinct, 1, k).alias("best")
        )
        if num_parts == 1:
            return top_k


def _explode_with_rank(top_k: DataFrame, recall: float) -> DataFrame:
    return top_k.select(
        "query_id", F.posexplode("best").alias("place", "entry")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "entry.vec_id",
        (0.0 - F.col("entry.loss")).alias("score"),
        F.lit(recall).alias("sample_recall"),
    )


def _hash_non_negative(values: np.ndarray) -> np.ndarray:
    """Hash int64 values to uniformly distributed non-negative integers."""
    return (mix_hash64(values.view(np.uint64)) >> 2).view(np.int64)
