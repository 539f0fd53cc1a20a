"""Fit rare-token weights on the executors in a few fixed-point iterations, without optimizer state.

At the optimum under an L2 penalty, a weight is its token's negated residual sum divided by ``l2 * rows``.
A token is *rare* if it occurs in at most ``l2 * rows / width`` rows of ``width`` tokens each. Setting all rare
weights by that formula and refitting the others then reduces the distance to the optimum by at least a factor
of four, and usually far more. Regardless of row count, at most ``width ** 2 / l2`` tokens aren't rare.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from clickloom.operators.fitting import tasks
from clickloom.operators.fitting.solver import Evaluation, Shard, Variants


def evaluate(
    indexed_shard: SimpleNamespace,
    variant_shard: Shard,
    variant_index: int,
    bias: float,
    common_coeffs: np.ndarray,
) -> Evaluation:
    """Evaluate one variant's rows in a shard, using ``common_coeffs`` and the shard's rare-token weights."""
    coeffs = np.empty(variant_shard.size)
    coeffs[indexed_shard.is_rare], coeffs[~indexed_shard.is_rare] = (
        indexed_shard.rare_coeffs[variant_index],
        common_coeffs[indexed_shard.places],
    )
    return variant_shard.evaluate(bias, coeffs)


def step(shards_rdd: RDD, variants: Variants, optimizers: dict) -> tuple[RDD, RDD]:
    """Update the rare weights once. Return the shards, each with its max ``change``, and the weights by token bucket."""
    states = {
        key: (*opt.weights(), opt.l2 * opt.rows)
        for key, opt in optimizers.items()
        if opt.has_optimum
    }
    num_partitions = shards_rdd.getNumPartitions()
    buckets = (
        shards_rdd.mapPartitionsWithIndex(
            partial(_emit_partial_weights, variants, states)
        )
        .groupByKey(num_partitions)
        .map(_aggregate_bucket)
    )
    updates = (
        buckets.flatMap(_emit_shard_weights)
        .partitionBy(num_partitions, int)
        .values()
        .glom()
    )
    return shards_rdd.zip(updates).map(_apply_shard_weights), buckets


def coefficients(
    shards: DataFrame, buckets: RDD, variants: Variants, model_statuses: dict
) -> DataFrame:
    """Convert ``buckets`` to coefficient rows. ``model_statuses`` maps each model name to ``(model, converged)``."""

    def serialize_bucket(bucket: SimpleNamespace) -> tuple[bytes]:
        model, converged = model_statuses[bucket.name]
        weights = dict(zip(variants, np.ma.masked_array(bucket.coeffs, ~bucket.held)))
        return (
            cloudpickle.dumps(
                list(tasks.coefficients(model, bucket.tokens, weights, converged))
            ),
        )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packed"]:
                yield from cloudpickle.loads(payload.as_buffer())

    serialized_df = shards.sparkSession.createDataFrame(
        buckets.map(serialize_bucket), "packed binary"
    )
    return serialized_df.mapInArrow(
        deserialize_batches,
        tasks.spark_schema(shards, tasks.coefficient_schema(variants)),
    )


def _emit_partial_weights(
    variants: Variants, states: dict, task: int, held: Iterable[list]
) -> Iterator[tuple]:
    """Yield each shard's partial sums for the updated rare weights and token counts, keyed by model and bucket."""
    [shards] = held
    for shard_index, shard in enumerate(shards):
        if not shard.is_rare.any():
            continue
        partial_sums = np.zeros((2, *shard.rare_coeffs.shape))
        for i, variant in enumerate(variants.values()):
            if (shard.name, i) in states:
                variant_shard, (bias, common_coeffs, scaled_l2) = (
                    Shard(**shard.arrays).only(variant),
                    states[shard.name, i],
                )
                partial_sums[0, i] = (
                    -evaluate(shard, variant_shard, i, bias, common_coeffs).per_token[
                        shard.is_rare
                    ]
                    / scaled_l2
                )
                partial_sums[1, i] = variant_shard.count().per_token[shard.is_rare]
        order = np.argsort(shard.buckets, kind="stable")
        buckets, offsets = np.unique(shard.buckets[order], return_index=True)
        for bucket, slots in zip(buckets.tolist(), np.split(order, offsets[1:])):
            yield (shard.name, bucket), (
                (task, shard_index),
                slots,
                shard.rare_tokens.take(slots),
                partial_sums[..., slots],
            )


def _aggregate_bucket(received: tuple) -> SimpleNamespace:
    (name, _), records = received
    shard_ids, slots, tokens, partial_sums = zip(
        *sorted(records, key=lambda record: record[0])
    )
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    token_indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(shard_slots) for shard_slots in slots])[:-1],
    )
    sums = np.zeros((*partial_sums[0].shape[:2], len(encoded.dictionary)))
    for indices, partial_sum in zip(token_indices, partial_sums):
        sums[..., indices] += partial_sum
    shard_mappings = list(zip(shard_ids, slots, token_indices))
    return SimpleNamespace(
        name=name,
        tokens=encoded.dictionary,
        coeffs=sums[0],
        held=sums[1] > 0,
        uses=shard_mappings,
    )


def _emit_shard_weights(bucket: SimpleNamespace) -> Iterator[tuple]:
    for (partition_id, shard_index), slots, token_indices in bucket.uses:
        yield partition_id, (shard_index, slots, bucket.coeffs[:, token_indices])


def _apply_shard_weights(paired: tuple[list, list]) -> list[SimpleNamespace]:
    shards, updates = paired
    for shard in shards:
        shard.change, shard.rare_coeffs = 0.0, shard.rare_coeffs.copy()
    for shard_index, slots, coeffs in updates:
        shard = shards[shard_index]
        shard.change = max(
            shard.change, np.abs(coeffs - shard.rare_coeffs[:, slots]).max()
        )
        shard.rare_coeffs[:, slots] = coeffs
    return shards
