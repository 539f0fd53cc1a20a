"""Compare model training and adjustment jobs with dense reference fits on the same edge-case rows."""

import math
from dataclasses import replace

import numpy as np
import pytest

from clickloom.operators import adjusting
from clickloom.operators.adjusting import compute_calibration_shifts
from clickloom.plans.vocabulary_sql import SHARED_VOCABULARY
from tests.brute_force import (
    Example,
    rows_to_models,
    assert_optimal_l1_fit,
    assert_optimal_unregularized_fit,
    current_models,
    fit_ridge,
    group,
    logits,
    sigmoid,
)
from tests.compare import assert_same_rows


def collect_models(df) -> dict:
    return rows_to_models(df.select("creative", "token", "coeff").collect())


def excess_clicks(logit: np.ndarray, actual_clicks: int) -> float:
    """Return predicted minus actual clicks, without rounding probabilities within 1e-16 of 1 up to 1."""
    return math.fsum(
        [
            np.sum(logit > 0) - actual_clicks,
            *np.where(logit > 0, -sigmoid(-logit), sigmoid(logit)),
        ]
    )


def test_logit_overflow_does_not_block_recalibration_of_other_models(spark):
    rows = [
        ("sound", 0.0, 1, 3),
        ("sound", 0.0, 0, 1),
        ("overflowing", math.inf, 0, 1),
        ("overflowing", 0.0, 1, 1),
    ]
    shifts = compute_calibration_shifts(
        spark.createDataFrame(
            rows, "creative string, logit double, click int, copies long"
        )
    )
    assert_same_rows(
        shifts.select("creative", "shift"),
        [("sound", math.log(3)), ("overflowing", None)],
        1e-6,
    )


def test_extreme_logit_needs_no_extra_iterations(spark, monkeypatch):
    original_narrow, calls = adjusting._narrow, []
    monkeypatch.setattr(
        adjusting, "_narrow", lambda *args: calls.append(1) or original_narrow(*args)
    )
    rows = [("extreme", 1e30, 1, 1), ("extreme", 0.0, 1, 3), ("extreme", 0.0, 0, 1)]
    rows += [("far", 700.0, 1, 1), ("far", 100.0, 0, 1)]
    shifts = compute_calibration_shifts(
        spark.createDataFrame(
            rows, "creative string, logit double, click int, copies long"
        )
    )
    assert_same_rows(
        shifts.select("creative", "shift"),
        [("extreme", math.log(3)), ("far", -400.0)],
        1e-6,
    )
    assert len(calls) == 3
