"""Compute exact value co-occurrence counts for every pair of features.

Each example has hundreds of value pairs, most of which recur across many examples. Tasks therefore
pre-aggregate blocks of examples in NumPy, so only the partial counts are shuffled.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from clickloom import settings
from clickloom.functions import aliased_exprs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS, _BUCKET_ROWS = 500_000, 2_000_000
_BUCKET_KEYS = ["wide", "narrow", "bucket"]
_PAIR_COUNTS_SCHEMA = "wide long, narrow long, bucket long, pairs binary, n binary"
_VALUE_STATS_SCHEMA = "feature int, other int, value long, n long, partners long, commonest long, of_pairs double"


def compute_cooccurrence_stats(
    encoded: DataFrame, sizes: Sequence[int], examples: int
) -> DataFrame:
    """Return co-occurrence statistics per ``feature``, ``other`` feature and ``value``, all identified by index.

    ``n`` counts the examples with the value and ``partners`` the distinct co-occurring values of ``other``.
    ``commonest`` is the largest pair count and ``of_pairs`` the sum of ``count * ln(count)``. ``encoded`` has
    ``examples`` rows, each with one vocabulary index per feature in ``indices``; ``sizes`` are feature cardinalities.
    """
    buckets = max(1, math.ceil(examples / _BUCKET_ROWS))
    pair_counts = encoded.select("indices").mapInArrow(
        partial(_count_pairs_per_block, sizes, buckets, _BLOCK_ROWS),
        _PAIR_COUNTS_SCHEMA,
    )
    num_partitions = max(settings.shuffle_partitions(encoded.sparkSession), 4 * buckets)

    def summarize(partial_counts: pa.Table) -> pa.Table:
        return _summarize_bucket(sizes, partial_counts)

    bucket_stats = (
        pair_counts.repartition(num_partitions, *_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .applyInArrow(summarize, _VALUE_STATS_SCHEMA)
    )
    return bucket_stats.groupBy("feature", "other", "value").agg(
        *aliased_exprs(
            n="sum(n)",
            partners="sum(partners)",
            commonest="max(commonest)",
            of_pairs="sum(of_pairs)",
        )
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield vocabulary index arrays with one row per feature, covering about ``block_rows`` examples each."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["indices"].flatten().to_numpy().reshape(-1, width).T.copy())
        buffered_rows += len(batch)
        if buffered_rows >= block_rows:
            block = np.hstack(buffer)
            buffer = []
            buffered_rows = 0
            yield block
    if buffered_rows:
        yield np.hstack(buffer)


def _count_pairs_per_block(
    sizes: Sequence[int],
    buckets: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each block's value pairs as integer keys, bucketed by the higher-cardinality feature's value."""
    features_by_cardinality = sorted(
        range(len(sizes)), key=lambda feature: -sizes[feature]
    )
    for values in _blocks(batches, len(sizes), block_rows):
        values -= np.cumsum([0, *sizes[:-1]])[:, None]
        for wide, narrow in combinations(features_by_cardinality, 2):
            key_dtype = _pair_key_dtype(sizes[wide], sizes[narrow])
            pair_keys, counts = np.unique(
                (values[wide] * sizes[narrow] + values[narrow]).astype(key_dtype),
                return_counts=True,
            )
            order, starts, bucket_ids = _sort_and_group_keys(
                pair_keys // sizes[narrow] % buckets
            )
            columns = {
                "wide": [wide] * len(bucket_ids),
                "narrow": [narrow] * len(bucket_ids),
                "bucket": bucket_ids.tolist(),
            }
            for name, array in (("pairs", pair_keys), ("n", counts.astype(np.int32))):
                columns[name] = [
                    chunk.tobytes() for chunk in np.split(array[order], starts[1:])
                ]
            yield pa.record_batch(columns)


def _summarize_bucket(sizes: Sequence[int], partial_counts: pa.Table) -> pa.Table:
    """Merge one bucket's partial counts and compute per-value statistics for both features."""
    wide = partial_counts["wide"][0].as_py()
    narrow = partial_counts["narrow"][0].as_py()
    key_dtype = _pair_key_dtype(sizes[wide], sizes[narrow])
    order, starts, pair_keys = _sort_and_group_keys(
        np.frombuffer(b"".join(partial_counts["pairs"].to_pylist()), key_dtype)
    )
    counts = np.add.reduceat(
        np.frombuffer(b"".join(partial_counts["n"].to_pylist()), np.int32)[order],
        starts,
        dtype=np.int64,
    )

    def compute_stats(feature: int, other: int, values: np.ndarray) -> pa.Table:
        order, starts, distinct_values = _sort_and_group_keys(values)
        sorted_counts = counts[order]
        return pa.table(
            {
                "feature": np.full(len(distinct_values), feature, np.int32),
                "other": np.full(len(distinct_values), other, np.int32),
                "value": distinct_values.astype(np.int64),
                "n": np.add.reduceat(sorted_counts, starts),
                "partners": np.diff(starts, append=len(sorted_counts)),
                "commonest": np.maximum.reduceat(sorted_counts, starts),
                "of_pairs": np.add.reduceat(
                    sorted_counts * np.log(sorted_counts), starts
                ),
            }
        )

    return pa.concat_tables(
        [
            compute_stats(wide, narrow, pair_keys // sizes[narrow]),
            compute_stats(narrow, wide, pair_keys % sizes[narrow]),
        ]
    )


def _pair_key_dtype(wide_size: int, narrow_size: int) -> type:
    if wide_size * narrow_size >= 2**63:
        raise OverflowError(
            f"Pairs of {wide_size} and {narrow_size} values can't be numbered in 64 bits."
        )
    return np.int32 if wide_size * narrow_size < 2**31 else np.int64


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, group start offsets and distinct values of non-negative ``keys``."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return order, starts, sorted_keys[starts]
