"""Model variants share one copy of the training data, and each matches the result of fitting it independently."""

import random

import pytest

from clickloom import settings
from clickloom.operators.fitting import (
    Variant,
    central,
    fit_models,
    sharded,
    try_fit_models,
)
from clickloom.storage import checkpoint
from tests import brute_force
from tests.brute_force import Example

VARIANTS = {
    "whole": Variant(),
    "no_page": Variant(without_places=(1,)),
    "two_folds": Variant(0.1, without_fold=0),
}


@pytest.fixture(scope="module")
def examples() -> list[Example]:
    rng = random.Random(0)
    page_views = [(i % 2, rng.randrange(300) * (i % 5 > 0)) for i in range(600)]
    return [
        Example((f"dev_{dev}", f"ref_{page}"), int(rng.random() < 0.2 + 0.4 * dev))
        for dev, page in page_views
    ]


@pytest.fixture(scope="module")
def rows(spark, examples):
    labelled_rows = [
        (i, "c1", example.tokens, example.click, 1, i % 3)
        for i, example in enumerate(examples)
    ]
    unclicked_rows = [
        (i, "unclicked", example.tokens, 0, 1, i % 3)
        for i, example in enumerate(examples)
    ]
    schema = "line_id long, creative string, tokens array<string>, click int, copies long, fold int"
    return checkpoint(spark.createDataFrame(labelled_rows + unclicked_rows, schema))


def column_by_token(model_rows: list, column: str) -> dict:
    return {row.token: row[column] for row in model_rows if row[column] is not None}


@pytest.mark.parametrize(
    "pooled, optimizer_bytes", [(False, 10**8), (True, 10**8), (True, 100_000)]
)
def test_each_variant_matches_independent_fit(
    rows, examples, configure, monkeypatch, pooled, optimizer_bytes
):
    configure(settings.OPTIMIZER_BYTES, optimizer_bytes)
    monkeypatch.delattr(sharded, "LoopState")
    monkeypatch.setattr(central, "_SAMPLED_ROWS", 200)
    model_rows = fit_models(rows, variants=VARIANTS, l2=0.02, pooled=pooled).collect()
    expected = {
        "whole": brute_force.fit_ridge(examples, 0.02),
        "no_page": brute_force.fit_ridge(
            [Example(example.tokens[:1], example.click) for example in examples], 0.02
        ),
        "two_folds": brute_force.fit_ridge(
            [example for i, example in enumerate(examples) if i % 3], 0.1
        ),
    }
    assert sorted(row[:2] for row in model_rows) == sorted(
        ("c1", token) for token in expected["whole"]
    )
    for name, model in expected.items():
        assert column_by_token(model_rows, name) == pytest.approx(model, abs=5e-4)


def test_variant_iterations_with_partitioned_weights_match_single_task(rows, configure):
    variants = {"whole": Variant(), "part": Variant(0.1, (0,), 0)}
    single_task_fit = try_fit_models(
        rows, variants=variants, l2=0.02, max_iterations=2
    ).collect()
    configure(settings.OPTIMIZER_BYTES, 0)
    partitioned_fit = try_fit_models(
        rows, variants=variants, l2=0.02, max_iterations=2, pooled=True
    ).collect()
    for name in variants:
        assert column_by_token(partitioned_fit, name) == pytest.approx(
            column_by_token(single_task_fit, name), abs=1e-9
        )
