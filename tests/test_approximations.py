"""Test that approximate jobs stay within their error bounds, using enough rows to trigger sketch compression."""

import random

import numpy as np
import pytest
from clickloom.operators.evaluation import approximate_auc
from tests.brute_force import current_models, group, logits, sigmoid


def exact_auc(scores, clicks) -> float | None:
    scores, clicks = np.round(scores, 6), np.array(clicks, bool)
    if clicks.all() or not clicks.any():
        return None
    negative_scores = scores[~clicks]
    return np.mean(
        [
            np.mean(negative_scores < score) + np.mean(negative_scores == score) / 2
            for score in scores[clicks]
        ]
    )


def test_auc_is_exact_when_all_scores_fall_in_one_bin(spark):
    rows = [("day", i * 1e-6, int(i >= 40 or i == 3), 1) for i in range(50)]
    scored_df = spark.createDataFrame(
        rows, "day string, logit double, click int, copies long"
    )
    [result] = approximate_auc(scored_df, ["day"], max_error=0.004).collect()
    assert result.auc == pytest.approx(
        exact_auc([row[1] for row in rows], [row[2] for row in rows])
    )
