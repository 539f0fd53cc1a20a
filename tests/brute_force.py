"""Brute-force reference implementations of the jobs: examples built in DuckDB and a dense Newton solver."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

import numpy as np

from clickloom.functions.tokens import FEATURE_COLUMNS, FEATURES
from clickloom.plans.artifacts_sql import CURRENT_MODELS
from clickloom.plans.daily_sql import DAILY_EXAMPLES
from clickloom.plans.examples_sql import LABELLED_EXAMPLES
from tests.compare import sql_rows

Model = dict[str, float]

_FEATURE_SELECT_LIST = ", ".join(f"e.{column}" for column in FEATURE_COLUMNS)


@dataclass(frozen=True)
class Example:
    tokens: tuple[str, ...]
    click: int
    creative: str | None = None
    request: str | None = None
    line_id: int | None = None
    createdtime: int | None = None
    log_hour: datetime | None = None

    @property
    def split(self) -> str | None:
        if self.creative is None or self.request is None:
            return None
        return "train" if digest("42", self.request) < "b3333333" else "test"


def digest(salt: str, request_id: str) -> str:
    return hashlib.md5(f"{salt}#{request_id}".encode()).hexdigest()


@cache
def loaded_examples(data_dir: str) -> list[Example]:
    columns = "click, maindsrowid, e.adrequestid, line_id, e.createdtime, log_hour"
    from_clause = f"({LABELLED_EXAMPLES}) e JOIN ad_impressions USING (line_id)"
    return _query_examples(
        f"SELECT [{_FEATURE_SELECT_LIST}], {columns} FROM {from_clause}", data_dir
    )


@cache
def daily_examples(data_dir: str, day: str = "2023-12-14") -> list[Example]:
    query = DAILY_EXAMPLES.replace("2023-12-14", day)
    return _query_examples(
        f"SELECT [{_FEATURE_SELECT_LIST}], click, maindsrowid, adrequestid FROM ({query}) e",
        data_dir,
    )


def current_models(data_dir: str) -> dict[str, Model]:
    return rows_to_models(
        sql_rows(f"SELECT creative, token, coeff FROM ({CURRENT_MODELS})", data_dir)
    )


def model_times(data_dir: str) -> dict[str, int]:
    return dict(
        sql_rows(
            f"SELECT creative, epoch_ms(model_time) FROM ({CURRENT_MODELS})", data_dir
        )
    )


def rows_to_models(rows: Iterable[tuple]) -> dict[str, Model]:
    """Group ``(name, token, coeff)`` rows into one coefficient dictionary per model name."""
    models = defaultdict(dict)
    for name, token, coeff in rows:
        assert token not in models[name]
        models[name][token] = coeff
    return dict(models)


def group(
    examples: Iterable[Example], key: Callable = lambda example: example.creative
) -> dict:
    groups = defaultdict(list)
    for example in examples:
        groups[key(example)].append(example)
    return dict(groups)


def filter_by_split(examples: Iterable[Example], split: str) -> list[Example]:
    return [example for example in examples if example.split == split]


def has_both_labels(examples: Iterable[Example]) -> bool:
    return {example.click for example in examples} == {0, 1}


def group_trainable_examples(examples: Iterable[Example]) -> dict[str, list[Example]]:
    """Group the training split by creative, keeping only groups that contain both labels."""
    return {
        creative: rows
        for creative, rows in group(filter_by_split(examples, "train")).items()
        if has_both_labels(rows)
    }


def distinct_tokens(examples: Iterable[Example]) -> set[str]:
    return {token for example in examples for token in example.tokens}


def logits(model: Model, examples: Iterable[Example]) -> np.ndarray:
    return np.array(
        [
            sum(model.get(token, 0.0) for token in ("bias", *example.tokens))
            for example in examples
        ]
    )


def sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))


def log_loss(logit: np.ndarray, examples: list[Example]) -> float:
    return float(
        np.logaddexp(0, logit * [1 - 2 * example.click for example in examples]).mean()
    )


def mean_residuals(probabilities: np.ndarray, examples: list[Example]) -> Model:
    """Return each token's summed residuals (click minus probability), divided by the total number of examples."""
    residuals = defaultdict(float)
    for example, probability in zip(examples, probabilities):
        for token in ("bias", *example.tokens):
            residuals[token] += (example.click - probability) / len(examples)
    return residuals


def fit_ridge(
    examples: list[Example], reg_strength: float, prior_model: Model | None = None
) -> Model:
    """Minimize mean log-loss plus an L2 penalty.

    If ``prior_model`` is given, all weights, including the bias, are regularized toward it.
    """
    feature_names = ["bias", *sorted(distinct_tokens(examples))]
    features = np.array(
        [
            [name == "bias" or name in example.tokens for name in feature_names]
            for example in examples
        ],
        float,
    )
    labels = np.array([example.click for example in examples])
    penalties = np.full(len(feature_names), reg_strength)
    penalties[0] *= prior_model is not None
    weights = prior_weights = np.array(
        [(prior_model or {}).get(name, 0.0) for name in feature_names]
    )

    def objective(candidate: np.ndarray) -> float:
        return (
            log_loss(features @ candidate, examples)
            + penalties @ (candidate - prior_weights) ** 2 / 2
        )

    for _ in range(500):
        p = sigmoid(features @ weights)
        gradient = features.T @ (p - labels) / len(labels) + penalties * (
            weights - prior_weights
        )
        if np.abs(gradient).max() < 1e-9:
            return dict(zip(feature_names, weights))
        step = np.linalg.solve(
            features.T * (p * (1 - p)) @ features / len(labels) + np.diag(penalties),
            gradient,
        )
        while objective(weights - step) > objective(weights) + 1e-12:
            step /= 2
        weights = weights - step
    raise ArithmeticError("The dense fit did not converge.")


def assert_optimal_unregularized_fit(model: Model, examples: list[Example]) -> None:
    """Check optimality through the model's predictions, since unregularized coefficients aren't unique."""
    assert set(model) == {"bias"} | distinct_tokens(examples)
    assert np.isfinite(list(model.values())).all()
    min_loss = log_loss(logits(fit_ridge(examples, 1e-8), examples), examples)
    assert log_loss(logits(model, examples), examples) < min_loss + 0.003
    assert (
        max(
            map(
                abs, mean_residuals(sigmoid(logits(model, examples)), examples).values()
            )
        )
        < 0.002
    )
    constant_tokens = set.intersection(*(set(example.tokens) for example in examples))
    assert all(model[token] == 0 for token in constant_tokens)


def assert_optimal_l1_fit(
    model: Model, examples: list[Example], reg_strength: float
) -> None:
    """Check the KKT conditions: the gradient offsets the L1 penalty at nonzero weights and is bounded by it at zero."""
    assert {"bias"} <= set(model) <= {"bias"} | distinct_tokens(examples)
    for token, residual in mean_residuals(
        sigmoid(logits(model, examples)), examples
    ).items():
        if token == "bias" or model.get(token):
            assert (
                abs(residual - (token != "bias") * reg_strength * np.sign(model[token]))
                < reg_strength / 8
            ), token
        else:
            assert abs(residual) < reg_strength * 9 / 8, token


def _query_examples(query: str, data_dir: str) -> list[Example]:
    return [
        Example(
            tuple(f"{feature}_{value}" for feature, value in zip(FEATURES, values)),
            *rest,
        )
        for values, *rest in sql_rows(query, data_dir)
    ]
