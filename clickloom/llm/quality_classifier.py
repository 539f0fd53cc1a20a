"""A semi-supervised quality classifier, co-trained on a few labels and a large unlabelled corpus.

One logistic regression model uses content features and another uses metadata features. In each round, both
score all unlabelled documents, and each trains on a sample of the other's high-confidence pseudo-labels.
Their scores are calibrated on held-out labels and combined by a final stacking model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import from_binary, slice_by_text_size, to_binary
from clickloom.llm.documents import draw, unwrap_rows, wrap_rows
from clickloom.llm.quality_views import (
    VIEWS,
    VIEW_DIMENSIONS,
    features,
    has_words,
    page,
)
from clickloom.storage import LoopState

_NUM_FOLDS = 3
_RIDGE = 0.1
_CALIBRATION_RIDGE = 1e-3
_PSEUDO_LABEL_WEIGHT = 0.5
_MAX_STEPS = 50
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")


@dataclass(frozen=True)
class QualityModel:
    """Weights for each view's calibrated log-odds and for the model that combines them, with the bias term last."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: dict[str, int]

    def scores(self, pages: pa.RecordBatch) -> np.ndarray:
        """Return the per-view and combined probabilities that each page is high quality."""
        view_features = features(pages)
        view_log_odds = np.column_stack(
            [_log_odds(view_features[view], self.views[view]) for view in VIEWS]
        )
        probs = _sigmoid(
            np.column_stack([view_log_odds, _log_odds(view_log_odds, self.combination)])
        )
        return probs * has_words(view_features)[:, None]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 8000,
    rounds: int = 2,
    exchanged: int = 500,
    confidence: float = 0.95,
) -> QualityModel:
    """Train a model to predict the 0/1 column ``label`` of ``labels`` from ``text``, ``source`` and ``lang``.

    Labels are joined on ``doc_id``, and the models are fitted to a random sample of at most ``max_labelled``
    labelled documents. Each of the ``rounds`` scores all unlabelled documents and pseudo-labels those that a
    view classifies with a probability of at least ``confidence``. About ``exchanged`` of these per view and
    class, and at most four times that in total, are sampled to train the other view. Only the features of
    sampled rows are collected to the driver, so the corpus can be any size.

    Multiple labels for a document are resolved by majority vote. Ties, nulls, other values and null ids are
    treated as unlabelled. With only one class, the model is biased towards it; with no labels, it predicts 0.5.
    """
    positive_ratio = F.avg(
        F.when(F.col(label).cast("int").isin(0, 1), F.col(label).cast("int"))
    )
    majority_labels = labels.groupBy("doc_id").agg(
        F.when(positive_ratio != 0.5, positive_ratio > 0.5).alias("good")
    )
    pages = docs.select(
        F.col("doc_id").cast("long"),
        draw("doc_id", "text").alias("draw"),
        page().alias("page"),
    )
    doc_features = pages.select("doc_id", "draw", "page.*").mapInArrow(
        _extract_view_features,
        "doc_id long, draw double, content binary, metadata binary",
    )
    state = LoopState(docs.sparkSession)
    corpus = state.store(
        doc_features.join(majority_labels, "doc_id", "left").drop("doc_id")
    )

    labelled = _sample_per_group(
        corpus.filter(F.isnotnull("good")).withColumn("group", F.lit(0)),
        1,
        max_labelled,
    )
    targets = labelled["good"].to_numpy().astype(np.float64)
    classifiers = {
        view: _ViewClassifier(_deserialize_features(labelled[view], view), targets)
        for view in VIEWS
    }
    for round_idx in range(rounds):
        weights = {view: classifier.weights for view, classifier in classifiers.items()}
        unlabelled = corpus.filter(F.isnull("good")).select(
            draw("draw", F.lit(round_idx)).alias("draw"), *VIEWS
        )
        candidates = unlabelled.mapInArrow(
            partial(_generate_pseudo_labels, weights, confidence),
            "group long, draw double, features binary",
        )
        sampled = _sample_per_group(candidates, 2 * len(VIEWS), exchanged)
        student_indices, classes = np.divmod(sampled["group"].to_numpy(), 2)
        for student_idx, view in enumerate(VIEWS):
            view_mask = student_indices == student_idx
            classifiers[view].learn(
                _deserialize_features(sampled["features"].filter(view_mask), view),
                classes[view_mask],
            )
    state.close()

    held_out = np.column_stack([classifiers[view].held_out for view in VIEWS])
    return QualityModel(
        {view: classifier.weights for view, classifier in classifiers.items()},
        _calibrate(held_out, targets),
        {view: classifier.pseudo_labels for view, classifier in classifiers.items()},
    )


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, the combined ``score``, and ``kept`` (``score >= threshold``).

    Runs in a single pass with no shuffle. Null texts and texts without words score 0, and long texts are not
    truncated. A null source or language is treated as another category. All rows are returned, including
    duplicates. Input columns are preserved unless an added column has the same name. Empty input gives empty output.
    """

    @F.arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
    def score_pages(pages: pa.Array) -> pa.Array:
        slices = slice_by_text_size([pa.RecordBatch.from_struct_array(pages)])
        scores = np.vstack(
            [np.empty((0, len(_SCORE_COLUMNS))), *map(model.scores, slices)]
        )
        return pa.StructArray.from_arrays(list(scores.T), _SCORE_COLUMNS)

    scored = wrap_rows(docs, scores=score_pages(page())).select("row", "scores.*")
    return unwrap_rows(
        scored.withColumn("kept", F.col("score") >= threshold), *_SCORE_COLUMNS, "kept"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`with_quality_scores` marks as ``kept``, with their original columns."""
    wrapped = wrap_rows(
        docs, text=F.col("text"), source=F.col("source"), lang=F.col("lang")
    )
    return unwrap_rows(with_quality_scores(wrapped, model, threshold).filter("kept"))


class _ViewClassifier:
    """Classifier for one view: the average of k cross-validation models, calibrated on out-of-fold predictions."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self._rows = rows
        self._targets = labels
        self._labelled = len(labels)
        self._models = np.zeros((_NUM_FOLDS, rows.shape[1] + 1))
        self._refit()

    def learn(self, rows: np.ndarray, pseudo_labels: np.ndarray) -> None:
        self._rows, self._targets = np.vstack([self._rows, rows]), np.append(
            self._targets, pseudo_labels
        )
        self._refit()

    def _refit(self) -> None:
        self.pseudo_labels = len(self._targets) - self._labelled
        folds = np.arange(self._labelled) % _NUM_FOLDS
        raw_log_odds = np.zeros((self._labelled, 1))
        for fold, initial_weights in enumerate(self._models):
            sample_weights = np.append(
                folds != fold, np.full(self.pseudo_labels, _PSEUDO_LABEL_WEIGHT)
            )
            self._models[fold] = _fit_logistic_regression(
                self._rows, self._targets, sample_weights, _RIDGE, initial_weights
            )
            raw_log_odds[folds == fold, 0] = _log_odds(
                self._rows[: self._labelled][folds == fold], self._models[fold]
            )
        slope, intercept = calibration = _calibrate(
            raw_log_odds, self._targets[: self._labelled]
        )
        self.held_out = _log_odds(raw_log_odds, calibration)
        self.weights = slope * self._models.mean(axis=0)
        self.weights[-1] += intercept


def _extract_view_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches):
        view_features = {
            view: _serialize_features(rows) for view, rows in features(batch).items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "draw": batch["draw"]} | view_features
        )


def _generate_pseudo_labels(
    weights: dict, confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the student view's features for rows that the teacher view classifies with high confidence.

    ``group`` encodes the student view and the pseudo-label as ``2 * student_idx + label``.
    """
    for batch in batches:
        for student_idx, teacher_view in enumerate(reversed(VIEWS)):
            probs = _sigmoid(
                _log_odds(
                    _deserialize_features(batch[teacher_view], teacher_view),
                    weights[teacher_view],
                )
            )
            candidates = {
                "group": 2 * student_idx + (probs > 0.5),
                "draw": batch["draw"],
                "features": batch[VIEWS[student_idx]],
            }
            yield pa.record_batch(candidates).filter(
                np.maximum(probs, 1 - probs) >= confidence
            )


def _sample_per_group(rows: DataFrame, num_groups: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` rows per ``group`` by ``draw``, up to ``num_groups * sample_size`` in total."""
    counts = rows.agg(
        *(F.count_if(F.col("group") == group) for group in range(num_groups))
    ).first()
    approx_rank = F.col("draw") * F.get(
        F.lit([float(count) for count in counts]), F.col("group").cast("int")
    )
    return (
        rows.filter(approx_rank < sample_size)
        .orderBy(approx_rank, "group")
        .limit(num_groups * sample_size)
        .toArrow()
    )


def _serialize_features(rows: np.ndarray) -> pa.Array:
    return to_binary(rows.ravel(), rows.shape[1] * np.arange(len(rows) + 1))


def _deserialize_features(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return (
        from_binary(column, np.float16)[0]
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _log_odds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.einsum("ij,j->i", rows.astype(np.float64, copy=False), weights[:-1])
        + weights[-1]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights. Smoothing the labels by class count keeps scores finite on separable data."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return _fit_logistic_regression(
        log_odds,
        smoothed_labels,
        np.ones(len(labels)),
        _CALIBRATION_RIDGE,
        np.zeros(log_odds.shape[1] + 1),
    )


def _fit_logistic_regression(
    rows: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with backtracking line search."""
    design_matrix = np.column_stack([rows, np.ones(len(rows))])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * weights @ weights / 2
        )

    weights = initial_weights
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (sample_weights * (probs - targets)) + ridge * weights
        )
        weighted_design = (
            design_matrix * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
