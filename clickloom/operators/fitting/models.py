"""Model fitting entry points, which choose between single-task and sharded execution.

Training rows have a ``line_id`` that is unique within a model, ``tokens`` (the same length in all rows
of a model), ``click`` and ``copies``. An optional ``offset`` is added to each row's logit. The input
is read more than once, so it should be materialized or checkpointed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.fitting import tasks
from clickloom.operators.fitting.sharded import ShardedFit
from clickloom.operators.fitting.solver import (
    DEFAULT_VARIANTS,
    GradientDescent,
    Optimizer,
    QuasiNewton,
    Variants,
)
from clickloom.operators.joins import lookup_join
from clickloom.storage import checkpoint_with_aggregates


def try_fit_models(
    rows: DataFrame,
    keys: Sequence[str] = ("creative",),
    l1: float | Column = 0.0,
    l2: float | Column = 0.0,
    penalize_bias: bool = False,
    pooled: bool = False,
    max_iterations: int | Column = QuasiNewton.MAX_ITERATIONS,
    variants: Variants = DEFAULT_VARIANTS,
) -> DataFrame:
    """Fit one logistic regression per ``keys`` group. Return ``(*keys, token, coeff, converged)`` with a bias row.

    Each model minimizes mean log-loss plus ``l1`` times the sum of absolute coefficients plus ``l2 / 2``
    times the sum of their squares. A penalty may be a column that depends on the keys. A model with
    only one label class has no finite optimum and produces no rows, unless ``penalize_bias`` extends the
    L2 penalty to its bias. A model that hasn't ``converged`` after ``max_iterations`` returns its current weights.

    Set ``pooled`` if each model trains on the full dataset, as a model without keys does. Pooled rows
    are distributed across all cores regardless of size.

    All ``variants`` of a model share one copy of its rows, which need a ``fold`` column if a variant holds
    out a fold. Each variant produces a column named after it in place of ``coeff``, null for unseen tokens.
    A model is marked ``converged`` only if all its variants have converged.
    """
    options = {
        "l1": l1,
        "l2": l2,
        "penalize_bias": penalize_bias,
        "max_iterations": max_iterations,
    }
    return _fit(rows, keys, QuasiNewton, pooled or not keys, variants, **options)


def fit_models(
    rows: DataFrame,
    keys: Sequence[str] = ("creative",),
    variants: Variants = DEFAULT_VARIANTS,
    **options,
) -> DataFrame:
    """Like :func:`try_fit_models`, but fail the job if a model doesn't converge, reporting its keys."""
    error_message = F.concat_ws(
        " ",
        F.lit("A model did not converge:"),
        *(F.col(key).cast("string") for key in keys),
    )
    checked_coeffs = {
        name: F.when(F.col("converged"), F.col(name)).otherwise(
            F.raise_error(error_message)
        )
        for name in variants
    }
    return (
        try_fit_models(rows, keys, variants=variants, **options)
        .withColumns(checked_coeffs)
        .drop("converged")
    )


def descend(
    rows: DataFrame, steps: int, rate: float, keys: Sequence[str] = ("creative",)
) -> DataFrame:
    """Return each model's weights after ``steps`` full-batch gradient steps on mean log-loss, starting from zero."""
    return _fit(
        rows, keys, GradientDescent, not keys, DEFAULT_VARIANTS, steps=steps, rate=rate
    ).drop("converged")


def _fit(
    rows: DataFrame,
    keys: Sequence[str],
    method: type[Optimizer],
    pooled: bool,
    variants: Variants,
    **options,
) -> DataFrame:
    spark = rows.sparkSession
    option_fields = F.struct(
        *(F.lit(value).alias(name) for name, value in options.items())
    )
    # Without keys the struct would be a constant, which Spark can't use as a hash join key.
    key_fields = keys or [(F.size("tokens") > 0).alias("has_tokens")]
    keyed_rows = rows.select(
        F.struct(*key_fields, option_fields.alias("options")).alias("model"),
        "line_id",
        "tokens",
        "click",
        "copies",
        "offset" if "offset" in rows.columns else F.lit(0.0).alias("offset"),
        *(
            ["fold"]
            if any(variant.without_fold is not None for variant in variants.values())
            else []
        ),
    )
    model_bytes = F.sum(F.octet_length(F.concat_ws(" ", "tokens")))
    max_bytes = 0 if pooled else settings.fit_bytes(spark)
    sizes, size_stats = checkpoint_with_aggregates(
        keyed_rows.groupBy("model").agg(
            model_bytes.alias("size"), (model_bytes > max_bytes).alias("too_large")
        ),
        large_models=F.count_if("too_large"),
        size_of_others=F.expr("sum(IF(too_large, 0, size))"),
    )
    results = []
    if size_stats["size_of_others"] or not size_stats["large_models"]:
        task_count = settings.num_fit_tasks(spark, size_stats["size_of_others"] or 0)
        results.append(_fit_in_tasks(keyed_rows, sizes, task_count, method, variants))
    if size_stats["large_models"]:
        min_shards = max(2, spark.sparkContext.defaultParallelism) if pooled else 1
        large_models = sizes.filter("too_large").drop("too_large")
        results.append(
            ShardedFit(large_models, method, min_shards, variants).run(keyed_rows)
        )
    return reduce(DataFrame.union, results).select(
        *(f"model.{key}" for key in keys), "token", *variants, "converged"
    )


def _fit_in_tasks(
    rows: DataFrame,
    sizes: DataFrame,
    task_count: int,
    method: type[Optimizer],
    variants: Variants,
) -> DataFrame:
    """Fit each model that isn't ``too_large`` in a single task.

    The ``task_count`` largest models get dedicated tasks, which start first. The rest are
    hash-partitioned across another ``task_count`` tasks.
    """
    largest_models = (
        sizes.filter("NOT too_large").orderBy(F.desc("size")).limit(task_count)
    )
    dedicated_tasks = largest_models.withColumn(
        "own_task", F.monotonically_increasing_id() % task_count
    )
    model_routing = dedicated_tasks.unionByName(
        sizes.filter("too_large"), allowMissingColumns=True
    )
    small_model_rows = lookup_join(rows, model_routing, ["model"]).filter(
        "too_large IS NOT TRUE"
    )
    partition_id = F.coalesce(
        "own_task", task_count + F.pmod(F.hash("model"), task_count)
    ).cast("int")
    task_rows = small_model_rows.select(
        *rows.drop("line_id").columns, partition_id.alias("task")
    )
    by_model = task_rows.repartitionById(2 * task_count, "task").groupBy(
        "model", "task"
    )

    def fit_unsharded(
        key: tasks.Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return tasks.fit_unsharded(method, key[0], batches, variants)

    return by_model.applyInArrow(
        fit_unsharded, tasks.spark_schema(rows, tasks.coefficient_schema(variants))
    )
