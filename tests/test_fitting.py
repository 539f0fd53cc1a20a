"""Test that single-task and sharded fitting produce the same model and agree with Spark ML."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.fitting import (
    central,
    descend,
    fit_models,
    sharded,
    try_fit_models,
)
from clickloom.storage import checkpoint
from tests import brute_force
from tests.brute_force import Example
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def examples() -> list[Example]:
    rng = random.Random(0)

    def make_example(creative: str | None, click_rates: tuple[float, ...]) -> Example:
        device = rng.randrange(3)
        tokens = (f"dev_{device}", f"ref_{rng.randrange(12)}", "adv_1")
        return Example(tokens, int(rng.random() < click_rates[device]), creative)

    uniform_rates = (0.5, 0.5, 0.5)
    creative_specs = [
        ("large", 600, (0.2, 0.5, 0.7)),
        ("unclicked", 300, (0, 0, 0)),
        ('sm"all', 40, uniform_rates),
        (None, 40, uniform_rates),
    ]
    return [
        make_example(creative, click_rates)
        for creative, count, click_rates in creative_specs
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def rows(spark, examples):
    records = [
        (i, example.creative, example.tokens, example.click, 1)
        for i, example in enumerate(examples)
    ]
    schema = (
        "line_id long, creative string, tokens array<string>, click int, copies long"
    )
    return checkpoint(spark.createDataFrame(records, schema))


@pytest.fixture(params=["broadcast weights", "sliced weights"])
def either_weights(request, configure):
    if request.param == "sliced weights":
        configure(settings.OPTIMIZER_BYTES, 0)


@pytest.fixture
def small_tasks(configure, either_weights):
    """Limit tasks to 150 rows so the two larger models need multiple shards, and multiple slices if weights are sliced."""
    configure(settings.FIT_BYTES, 2_600)


def test_sharded_gradient_descent_matches_single_task(rows, configure, either_weights):
    single_task_result = descend(rows, steps=3, rate=0.25).collect()
    configure(settings.FIT_BYTES, 2_600)
    assert_same_rows(
        descend(rows, steps=3, rate=0.25), single_task_result, tolerance=1e-12
    )


def test_handles_more_shards_than_rows(rows, configure, either_weights):
    small_df = rows.filter("line_id < 3")
    single_task_result = descend(small_df, steps=1, rate=0.25).collect()
    configure(settings.FIT_BYTES, 12)
    assert_same_rows(
        descend(small_df, steps=1, rate=0.25), single_task_result, tolerance=1e-12
    )


def test_pooled_model_rows_are_distributed_across_tasks_by_default(
    rows, examples, monkeypatch
):
    original_fit, task_row_counts = central.fit, []

    def count_and_fit(shards, *args):
        task_row_counts.extend(
            count
            for _, count in shards.groupBy(F.spark_partition_id()).sum("rows").collect()
        )
        return original_fit(shards, *args)

    monkeypatch.setattr(central, "fit", count_and_fit)
    model = dict(fit_models(rows, keys=(), l2=0.01).collect())
    assert model == pytest.approx(brute_force.fit_ridge(examples, 0.01), abs=5e-4)
    assert sum(task_row_counts) == len(examples) and max(task_row_counts) < 0.6 * len(
        examples
    )


def test_sharded_fit_flags_unconverged_model(rows, small_tasks):
    max_iterations = F.when(F.col("creative") == "large", 2).otherwise(1000)
    convergence_df = (
        try_fit_models(rows, max_iterations=max_iterations)
        .select("creative", "converged")
        .distinct()
    )
    assert_same_rows(convergence_df, [("large", False), ('sm"all', True), (None, True)])


def test_fit_models_raises_error_naming_unconverged_model(rows):
    with pytest.raises(Exception, match="did not converge: large"):
        fit_models(rows.filter("creative = 'large'"), max_iterations=2).collect()


def test_sharded_ridge_fit_matches_reference(rows, examples, small_tasks):
    models = brute_force.rows_to_models(fit_models(rows, l2=0.01).collect())
    assert set(models) == {"large", 'sm"all', None}
    for creative, model in models.items():
        assert model == pytest.approx(
            brute_force.fit_ridge(brute_force.group(examples)[creative], 0.01), abs=5e-4
        )


def test_sharded_unregularized_fit_is_optimal(rows, examples, small_tasks):
    model = dict(fit_models(rows, keys=()).collect())
    brute_force.assert_optimal_unregularized_fit(model, examples)


def test_sharded_l1_fit_is_optimal_and_sparse(rows, examples, small_tasks):
    model = dict(fit_models(rows, keys=(), l1=0.002).collect())
    brute_force.assert_optimal_l1_fit(model, examples, 0.002)
    assert 1 < list(model.values()).count(0) < len(model) - 1


def test_sharded_fit_with_offsets_matches_reference(rows, examples, small_tasks):
    prior_weights = {"bias": -1.0, "dev_0": 3.0}
    offset = F.expr("IF(array_contains(tokens, 'dev_0'), 2D, -1D)")
    deltas_df = fit_models(
        rows.withColumn("offset", offset), keys=(), l2=0.1, penalize_bias=True
    )
    updated_weights = {
        token: prior_weights.get(token, 0) + delta
        for token, delta in deltas_df.collect()
    }
    assert updated_weights == pytest.approx(
        brute_force.fit_ridge(examples, 0.1, prior_weights), abs=5e-4
    )


def test_cache_eviction_between_iterations_does_not_change_result(
    spark, rows, configure, monkeypatch
):
    configure(settings.OPTIMIZER_BYTES, 0)
    configure(settings.FIT_BYTES, 2_600)
    expected = descend(rows, steps=2, rate=0.25).collect()
    original_store = sharded.LoopState.store

    def store_and_clear_cache(loop, state):
        stored = original_store(loop, state)
        spark.catalog.clearCache()
        return stored

    monkeypatch.setattr(sharded.LoopState, "store", store_and_clear_cache)
    assert_same_rows(descend(rows, steps=2, rate=0.25), expected, tolerance=1e-15)


def test_probabilities_agree_with_spark_ml(rows, examples):
    training_df = rows.filter("creative = 'large'")
    encoded_df = (
        CountVectorizer(inputCol="tokens", outputCol="features")
        .fit(training_df)
        .transform(training_df)
    )
    predictions = (
        LogisticRegression(labelCol="click")
        .fit(encoded_df)
        .transform(encoded_df)
        .orderBy("line_id")
        .collect()
    )

    model = dict(fit_models(training_df, keys=()).collect())
    probabilities = brute_force.sigmoid(
        brute_force.logits(model, brute_force.group(examples)["large"])
    )
    assert probabilities == pytest.approx(
        [row.probability[1] for row in predictions], abs=1e-3
    )
