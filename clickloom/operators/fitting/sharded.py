"""Fit models whose rows are partitioned across many tasks, with all models sharing the same Spark jobs.

A model's rows are split into *shards*, which are packed once and not moved between passes. A large
pooled model is packed without shuffling its rows, unless its partitions are skewed. If the
coefficients of all models, or at least those of their common tokens, are small enough to
broadcast, fitting is delegated to ``central``.

Otherwise the coefficients are hash-partitioned by token into *slices*, and each pass runs two cogroups:
shards with their token weights, then slices with the resulting gradients. Neither the rows nor the
coefficients of a model have to fit on one machine. Each pass writes its state to shared storage, so
losing an executor costs at most one pass.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.functions import aliased_exprs
from clickloom.operators.fitting import central, tasks
from clickloom.operators.fitting.solver import (
    DEFAULT_VARIANTS,
    Optimizer,
    Variant,
    Variants,
)
from clickloom.operators.fitting.tasks import spark_schema
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.storage import LoopState, checkpoint

_SHARD = ["model", "shard"]
_SLICE = ["model", "slice"]

# Upper bound on optimizer state per token (excluding its text), and the resulting slice size for one shard's tokens.
_STATE_BYTES = 256
_SLICE_BYTES = f"octet_length(concat_ws('', tokens)) + {_STATE_BYTES}L * size(tokens)"
# Up to this many weights, broadcasting all of them on every pass is cheaper than fitting the rare ones separately.
_SMALL_MODEL_WEIGHTS = 1 << 17
# Repartition if any partition holds more than this multiple of the average row count per core.
_SKEW_FACTOR = 3


class ShardedFit:
    """Fit the models listed in ``sizes`` (with ``size`` in bytes), using at least ``min_shards`` shards each."""

    def __init__(
        self,
        sizes: DataFrame,
        method: type[Optimizer],
        min_shards: int = 1,
        variants: Variants = DEFAULT_VARIANTS,
    ):
        self.spark = sizes.sparkSession
        self.method = method
        self.sizes = Lookup(sizes, ["model"])
        self.min_shards = min_shards
        self.variants = variants
        self.total_size = self.sizes.table.agg(F.sum("size")).first()[0]
        self.task_count = settings.num_fit_tasks(self.spark, self.total_size)

    def run(self, rows: DataFrame) -> DataFrame:
        """Fit the listed models and return ``(model, token, *variants, converged)``. Other models' rows are ignored."""
        packed = checkpoint(self._pack_shards(rows))
        counts = common_counts = Lookup(
            central.token_counts(packed), ["model", "token"]
        )
        if len(
            self.variants
        ) * counts.rows > _SMALL_MODEL_WEIGHTS or not self._fits_centrally(counts):
            rare_thresholds = packed.groupBy("model").agg(
                *aliased_exprs(rare_rows="sum(rare_rows)")
            )
            common_counts = Lookup(
                lookup_join(counts.table, rare_thresholds, ["model"])
                .filter("n > rare_rows")
                .drop("rare_rows"),
                counts.on,
            )
        if self._fits_centrally(common_counts):
            return central.fit(
                packed,
                common_counts.table,
                self.method,
                self.variants,
                common_counts.rows < counts.rows,
            )

        variant_results = (
            self._fit_in_slices(packed, name, variant)
            for name, variant in self.variants.items()
        )
        coeffs_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), variant_results
        )
        # Sum the coefficients because every slice holds a part of the bias.
        sum_exprs = {name: f"sum(`{name}`)" for name in self.variants}
        return coeffs_df.groupBy("model", "token").agg(
            *aliased_exprs(**sum_exprs, converged="bool_and(converged)")
        )

    def _fits_centrally(self, counts: Lookup) -> bool:
        return counts.size + _STATE_BYTES * len(
            self.variants
        ) * counts.rows <= settings.optimizer_bytes(self.spark)

    def _fit_in_slices(
        self, packed: DataFrame, name: str, variant: Variant
    ) -> DataFrame:
        if variant != Variant():
            packed = checkpoint(
                packed.mapInArrow(partial(tasks.narrow_shards, variant), packed.schema)
            )
        total_bytes = packed.agg(F.sum(F.expr(_SLICE_BYTES))).first()[0]
        slices = checkpoint(
            self._open_slices(packed.drop("packed"), total_bytes or 1, variant)
        )
        shards = self._place(packed.select(*_SHARD, "packed"), _SHARD).persist()
        try:
            results = self._optimize(shards, slices.drop("tokens"))
        finally:
            shards.unpersist()

        joined = slices.join(results.hint("merge"), _SLICE)
        return joined.selectExpr(
            "model",
            "converged",
            f"inline(arrays_zip(tokens, coeffs)) AS (token, `{name}`)",
        )

    def _pack_shards(self, rows: DataFrame) -> DataFrame:
        max_bytes = settings.fit_bytes(self.spark)
        is_single_pooled_model = self.min_shards > 1 and self.sizes.rows == 1
        if (
            is_single_pooled_model
            and self.sizes.is_small
            and self.total_size > max_bytes
        ):
            model_rows = self.sizes.join(rows, "left_semi").drop("line_id")
            coalesced = model_rows.coalesce(self.task_count).withColumn(
                "task", F.spark_partition_id()
            )
            max_partition_rows, total_rows = (
                coalesced.groupBy("task")
                .count()
                .agg(F.max("count"), F.sum("count"))
                .first()
            )
            if max_partition_rows * self.min_shards <= _SKEW_FACTOR * total_rows:
                pack_partition = partial(
                    tasks.pack_in_place,
                    self.variants,
                    max(max_bytes // 2, 1),
                    self.task_count,
                )
                return coalesced.mapInArrow(
                    pack_partition, spark_schema(rows, tasks.SHARDS_SCHEMA)
                )
        return self._deal_and_pack(rows)

    def _deal_and_pack(self, rows: DataFrame) -> DataFrame:
        shard_count = F.greatest(
            F.ceil(F.col("size") / self.total_size * self.task_count),
            F.lit(self.min_shards),
        )
        sharded_rows = self.sizes.join(rows, "inner").withColumn(
            "shard", F.pmod(F.xxhash64("line_id"), shard_count)
        )
        by_shard = _group_by_task(
            self._place(sharded_rows.drop("line_id", "size"), _SHARD), _SHARD
        )
        variants = self.variants

        def pack_shard(
            key: tasks.Key, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return tasks.pack_shard(variants, key, batches)

        return by_shard.applyInArrow(
            pack_shard, spark_schema(rows, tasks.SHARDS_SCHEMA)
        )

    def _open_slices(
        self, shards: DataFrame, total_bytes: int, variant: Variant
    ) -> DataFrame:
        """Initialize slices by hash-partitioning each model's tokens. Slice 0, which owns the bias, is never empty."""
        model_stats = shards.groupBy("model").agg(
            *aliased_exprs(
                rows="sum(rows)",
                clicks="sum(clicks)",
                shards="max(shard) + 1",
                slices=f"ceil(sum({_SLICE_BYTES}) / {total_bytes} * {settings.num_fit_tasks(self.spark, total_bytes)})",
                origin="min(hash(tokens[0]))",
            )
        )
        shard_tokens = shards.selectExpr(
            *_SHARD, "posexplode(arrays_zip(tokens, n)) AS (slot, use)"
        ).selectExpr(*_SHARD, "slot", "use.tokens AS token", "use.n")
        slice_tokens = lookup_join(shard_tokens, model_stats, ["model"]).selectExpr(
            "*", "pmod(bigint(hash(token)) - origin, slices) AS slice"
        )
        method = self.method
        schema = spark_schema(shards, tasks.NEW_SLICES_SCHEMA)
        by_slice = _group_by_task(self._place(slice_tokens, _SLICE), _SLICE)
        return by_slice.applyInArrow(
            lambda key, table: tasks.init_slice(method, variant, key, table), schema
        )

    def _optimize(self, shards: DataFrame, slices: DataFrame) -> DataFrame:
        """Run passes until every slice has produced its ``coeffs``. Finished models are excluded from later passes."""
        results = [
            slices.selectExpr(
                *_SLICE, "array(0D) AS coeffs", "TRUE AS converged"
            ).limit(0)
        ]
        slices = self._place(slices, _SLICE).withColumn(
            "summary", F.lit(None).cast("array<double>")
        )
        with closing(LoopState(self.spark)) as loop:
            while True:
                state = loop.store(self._one_pass(shards, slices))
                num_running, num_finished = state.agg(
                    F.count("summary"), F.count("coeffs")
                ).first()
                if num_finished:
                    results.append(
                        checkpoint(
                            state.filter("coeffs IS NOT NULL").select(
                                *_SLICE, "coeffs", "converged"
                            )
                        )
                    )
                if not num_running:
                    return reduce(DataFrame.union, results)
                slices = self._with_model_summaries(state.filter("summary IS NOT NULL"))

    def _one_pass(self, shards: DataFrame, slices: DataFrame) -> DataFrame:
        weights = slices.mapInArrow(
            tasks.send_weights, spark_schema(slices, tasks.WEIGHTS_SCHEMA)
        )
        with_weights = _group_by_task(shards, _SHARD).cogroup(
            _group_by_task(self._place(weights, _SHARD), _SHARD)
        )
        gradients = with_weights.applyInArrow(
            tasks.evaluate_shard, spark_schema(slices, tasks.GRADIENTS_SCHEMA)
        )
        with_gradients = _group_by_task(slices, _SLICE).cogroup(
            _group_by_task(self._place(gradients, _SLICE), _SLICE)
        )
        return with_gradients.applyInArrow(
            tasks.update_slice, spark_schema(slices, tasks.SLICES_SCHEMA)
        )

    def _with_model_summaries(self, slices: DataFrame) -> DataFrame:
        """Replace each slice's summary (about 1 KB) with its model's total, so all slices take the same step."""
        sorted_summaries = "sort_array(collect_list(struct(slice, summary))).summary"
        merge_expr = "(total, next) -> zip_with(total, next, (so_far, term) -> coalesce(so_far, 0) + term)"
        agg_exprs = aliased_exprs(
            last="max(slice)",
            summary=f"aggregate({sorted_summaries}, array(0D), {merge_expr})",
        )
        summaries = (
            slices.groupBy("model")
            .agg(*agg_exprs)
            .selectExpr("model", "explode(sequence(0, last)) AS slice", "summary")
        )
        states = self._place(slices.select(*_SLICE, "state"), _SLICE)
        return states.join(
            self._place(summaries, _SLICE).hint("shuffle_hash"), [*_SLICE, "task"]
        )

    def _place(self, rows: DataFrame, key: list[str]) -> DataFrame:
        """Assign a model's shards or slices to consecutive partitions. There are too few to hash-partition evenly."""
        model_column, index_column = key
        partition_id = F.pmod(
            F.hash(model_column) + F.col(index_column), self.task_count
        ).cast("int")
        return rows.withColumn("task", partition_id).repartitionById(
            self.task_count, "task"
        )


def _group_by_task(partitioned_df: DataFrame, key: list[str]) -> GroupedData:
    return partitioned_df.groupBy(*key, "task")
