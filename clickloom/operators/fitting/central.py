"""Fit sharded models whose common-token coefficients are small enough to broadcast.

The optimizers run on the driver, as in Spark ML. Each pass is one job over the cached shards, with no
row shuffle and no intermediate state to write. If an executor is lost, its shards are reloaded from
their checkpoint. Tokens that the optimizers don't track are handled by ``rare``.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.functions import aliased_exprs
from clickloom.operators.fitting import rare, tasks
from clickloom.operators.fitting.solver import Optimizer, QuasiNewton, Shard, Variants
from clickloom.storage import checkpoint

# Counts or evaluations, keyed by (model name, variant index).
Sums = dict[tuple[str, int], tuple]

# Tree aggregation merges partial sums with this fan-in until one partition remains or they fit this byte limit.
_FAN_IN, _FETCHED_BYTES = 32, 1 << 20
# Sample limits for estimating the covariance of a model's most frequent tokens, used only for preconditioning.
_TIED_TOKENS, _SAMPLED_ROWS = 512, 16_384


def token_counts(shards: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each model and token."""
    shard_token_counts = shards.selectExpr(
        "model", "inline(arrays_zip(tokens, n)) AS (token, n)"
    )
    return shard_token_counts.groupBy("model", "token").agg(*aliased_exprs(n="sum(n)"))


def fit(
    shards: DataFrame,
    common: DataFrame,
    method: type[Optimizer],
    variants: Variants,
    has_rare: bool,
) -> DataFrame:
    """Fit models on packed ``shards``, given :func:`token_counts` in ``common`` that are small enough to collect.

    ``has_rare`` indicates that those counts exclude rare tokens.
    """
    spark = shards.sparkSession
    model_table = shards.groupBy("model").count().select("*", _model_name()).toArrow()
    names = model_table["name"].to_pylist()
    models = dict(zip(names, model_table["model"]))
    shard_counts = dict(zip(names, model_table["count"].to_pylist()))
    tokens = dict.fromkeys(names, pa.array([], pa.string())) | _group_tokens_by_model(
        common
    )

    buckets = F.expr(
        f"transform(tokens, token -> pmod(hash(token), {max(shard_counts.values())})) AS buckets"
    )
    index_tokens = partial(
        _index_shard_tokens, spark.sparkContext.broadcast(tokens), len(variants)
    )
    shards_rdd = (
        shards.select(_model_name(), "packed", "tokens", buckets)
        .rdd.map(index_tokens)
        .glom()
    )
    shards_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        num_weights = len(variants) * sum(map(len, tokens.values()))
        counts = _total(
            shards_rdd.map(partial(_aggregate_counts, variants)), num_weights
        )
        variant_list = list(variants.values())
        optimizers = {
            (name, i): method(
                variant_counts, owns_bias=True, **variant_list[i].options(models[name])
            )
            for (name, i), variant_counts in counts.items()
            if variant_counts.rows
        }
        _decorrelate(
            shards_rdd, optimizers, shard_counts, settings.optimizer_bytes(spark)
        )
        _optimize(shards_rdd, variants, optimizers)
        max_change = math.inf if has_rare else 0
        while max_change > QuasiNewton.ACCURACY:
            previous_rdd, (shards_rdd, rare_buckets) = shards_rdd, rare.step(
                shards_rdd, variants, optimizers
            )
            try:
                shards_rdd.persist(StorageLevel.MEMORY_AND_DISK)
                max_change = shards_rdd.flatMap(
                    lambda partition: [shard.change for shard in partition]
                ).max()
            finally:
                previous_rdd.unpersist()
            for optimizer in optimizers.values():
                if optimizer.is_ridge:
                    optimizer.reopen()
            _optimize(shards_rdd, variants, optimizers)

        batches, model_statuses = [], {}
        for name, model in models.items():
            weights, converged = (
                tasks.allocate_weights(variants, len(tokens[name])),
                True,
            )
            for i, column in enumerate(variants):
                if variant_optimizer := optimizers.get((name, i)):
                    is_observed, (bias, coeffs) = (
                        counts[name, i].per_token > 0,
                        variant_optimizer.weights(),
                    )
                    converged &= variant_optimizer.converged
                    if variant_optimizer.has_optimum:
                        weights[column][np.append(True, is_observed)] = np.append(
                            bias, coeffs[is_observed]
                        )
            batches += tasks.coefficients(
                model, tasks.prepend_bias(tokens[name]), weights, converged
            )
            model_statuses[name] = model, converged
        schema = tasks.spark_schema(shards, tasks.coefficient_schema(variants))
        coeffs_df = spark.createDataFrame(
            pa.Table.from_batches(batches) if batches else [], schema
        )
        return (
            coeffs_df.union(
                checkpoint(
                    rare.coefficients(shards, rare_buckets, variants, model_statuses)
                )
            )
            if has_rare
            else coeffs_df
        )
    finally:
        shards_rdd.unpersist()


def _model_name() -> Column:
    return F.to_json("model").alias("name")


def _group_tokens_by_model(counts: DataFrame) -> dict[str, pa.Array]:
    """Collect each model's sorted tokens, keyed by model name."""
    sort_keys = [("name", "ascending"), ("token", "ascending")]
    token_table = counts.select(_model_name(), "token").toArrow().sort_by(sort_keys)
    tokens = {}
    offset = 0
    for name, size in zip(
        *(column.to_pylist() for column in token_table["name"].value_counts().flatten())
    ):
        tokens[name], offset = (
            token_table["token"].slice(offset, size).combine_chunks(),
            offset + size,
        )
    return tokens


def _index_shard_tokens(
    common: Broadcast, variants: int, shard: Row
) -> SimpleNamespace:
    """Deserialize a shard, map its common tokens to model vocabulary indices and initialize its rare-token state."""
    tokens = pa.array(shard.tokens, pa.string())
    vocabulary = common.value[shard.name]
    indices = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    is_rare = indices < 0
    return SimpleNamespace(
        name=shard.name,
        arrays=vars(cloudpickle.loads(shard.packed)),
        common=len(vocabulary),
        places=indices[~is_rare],
        is_rare=is_rare,
        rare_tokens=tokens.filter(is_rare),
        rare_coeffs=np.zeros((variants, is_rare.sum())),
        buckets=np.array(shard.buckets, np.int32)[is_rare],
    )


def _decorrelate(
    shards_rdd: RDD, optimizers: dict, shard_counts: dict[str, int], memory_bytes: int
) -> None:
    """Precondition large ridge fits with the covariance of their most frequent tokens, which saves most passes."""
    ridge_optimizers = {}
    for (name, _), optimizer in optimizers.items():
        if optimizer.is_ridge and not optimizer.done and optimizer.rows > _SAMPLED_ROWS:
            ridge_optimizers.setdefault(name, []).append(optimizer)
    if not ridge_optimizers:
        return
    # Across all fits, limit the matrices and the samples to about a quarter of the memory budget each.
    max_tokens = min(
        _TIED_TOKENS,
        math.isqrt(memory_bytes // (64 * sum(map(len, ridge_optimizers.values())))),
    )
    sample_size = min(_SAMPLED_ROWS, max_tokens**2 // 4 + 1)
    sample_specs = {
        name: (
            np.argsort(-sum(opt.share for opt in model_optimizers), kind="stable")[
                :max_tokens
            ],
            math.ceil(sample_size / shard_counts[name]),
        )
        for name, model_optimizers in ridge_optimizers.items()
    }
    samples = shards_rdd.flatMap(partial(_sample_token_ranks, sample_specs)).collect()
    for name, (top_tokens, _) in sample_specs.items():
        ranks = np.vstack(
            [sample for model_name, sample in samples if model_name == name]
        )
        design_matrix = np.zeros((len(ranks), len(top_tokens) + 1))
        np.put_along_axis(design_matrix, ranks, 1, axis=1)
        design_matrix -= design_matrix.mean(axis=0)
        # Add one row's worth of variance to the diagonal to account for variation the sample missed.
        covariance = (
            (design_matrix.T @ design_matrix)[:-1, :-1] + np.eye(len(top_tokens))
        ) / len(ranks)
        for optimizer in ridge_optimizers[name]:
            optimizer.decorrelate(top_tokens, covariance)


def _sample_token_ranks(
    wanted: dict[str, tuple[np.ndarray, int]], shards: list
) -> Iterator[tuple[str, np.ndarray]]:
    """Sample evenly spaced rows and encode the top tokens by frequency rank. All other tokens share the next rank."""
    for shard in shards:
        if shard.name in wanted:
            slots, (top_tokens, sample_size) = shard.arrays["slots"], wanted[shard.name]
            common_ranks, ranks = (
                np.full(size, len(top_tokens), np.int16)
                for size in (shard.common, len(shard.is_rare))
            )
            common_ranks[top_tokens] = np.arange(len(top_tokens))
            ranks[~shard.is_rare] = common_ranks[shard.places]
            yield shard.name, ranks[slots[:: math.ceil(len(slots) / sample_size)]]


def _optimize(shards_rdd: RDD, variants: Variants, optimizers: dict) -> None:
    while weights := {
        key: optimizer.weights()
        for key, optimizer in optimizers.items()
        if not optimizer.done
    }:
        num_weights = sum(len(coeffs) for _, coeffs in weights.values())
        for key, evaluation in _total(
            shards_rdd.map(partial(_evaluate_shards, variants, weights)), num_weights
        ).items():
            optimizers[key].advance(optimizers[key].summarize(evaluation))


def _aggregate_counts(variants: Variants, shards: list) -> Sums:
    counts = (
        _common_token_sums(shard, i, Shard(**shard.arrays).only(variant).count())
        for shard in shards
        for i, variant in enumerate(variants.values())
    )
    return reduce(_add, counts, {})


def _evaluate_shards(variants: Variants, weights: dict, shards: list) -> Sums:
    evaluations = (
        _common_token_sums(
            shard,
            i,
            rare.evaluate(
                shard, Shard(**shard.arrays).only(variant), i, *weights[shard.name, i]
            ),
        )
        for shard in shards
        for i, variant in enumerate(variants.values())
        if (shard.name, i) in weights
    )
    return reduce(_add, evaluations, {})


def _common_token_sums(
    indexed_shard: SimpleNamespace, variant_index: int, stats: tuple
) -> Sums:
    per_token = np.zeros(indexed_shard.common)
    per_token[indexed_shard.places] = stats.per_token[~indexed_shard.is_rare]
    return {(indexed_shard.name, variant_index): stats._replace(per_token=per_token)}


def _total(sums: RDD, size: int) -> Sums:
    """Tree-aggregate the per-partition ``sums``, each of which holds at most ``size`` values."""
    while (
        sums.getNumPartitions() > 1
        and 8 * size * sums.getNumPartitions() > _FETCHED_BYTES
    ):
        num_reducers = math.ceil(sums.getNumPartitions() / _FAN_IN)
        sums = (
            sums.mapPartitionsWithIndex(_key_by_reducer)
            .reduceByKey(_add, num_reducers, int)
            .values()
        )
    return sums.reduce(_add)


def _key_by_reducer(task: int, sums: Iterable[Sums]) -> Iterator[tuple[int, Sums]]:
    return ((task // _FAN_IN, partial_sum) for partial_sum in sums)


def _add(some: Sums, more: Sums) -> Sums:
    shared_keys = some.keys() & more.keys()
    return (
        some
        | more
        | {
            key: some[key]._make(map(np.add, some[key], more[key]))
            for key in shared_keys
        }
    )
