"""A restarted stream rebuilds its models only if the model lines have changed."""

import math
from unittest.mock import Mock

import pytest

from clickloom.operators import stored_models
from clickloom.streaming import jobs
from tests import made_up

WEIGHTS = (1.0, 1.0, -2.0)
PROBABILITIES = [1 / (1 + math.exp(-0.5 - weight)) for weight in WEIGHTS]


@pytest.fixture
def restart(spark, tmp_path, monkeypatch):
    """Return a runner that starts a job once per weight, each time adding an impression and varying only that weight."""
    current_models_spy = Mock(wraps=stored_models.current_models)
    monkeypatch.setattr(stored_models, "current_models", current_models_spy)

    def run(job):
        build_counts = []
        made_up.write_table(tmp_path / "inbox/ad_clicks/0.parquet", "ad_clicks", [])
        for batch_id, weight in enumerate(WEIGHTS):
            lines = made_up.make_model_lines(
                "c1", "RUN", made_up.START, {"bias": 0.5, "dev_Desk": weight}
            )
            made_up.write_table(tmp_path / "model_lines.parquet", "model_lines", lines)
            rows = [made_up.make_impression(batch_id, devicename="Desk")]
            made_up.write_table(
                tmp_path / f"inbox/ad_impressions/{batch_id}.parquet",
                "ad_impressions",
                rows,
            )
            result = job(
                spark, str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path)
            )
            build_counts.append(current_models_spy.call_count)
        return result, build_counts

    return run


def test_scoring_reuses_models_until_they_change(restart):
    scores_df, build_counts = restart(jobs.stream_score_impressions)
    assert [
        row.probability for row in scores_df.orderBy("line_id").collect()
    ] == pytest.approx(PROBABILITIES)
    assert build_counts == [1, 1, 2]


def test_monitor_reuses_models_until_they_change(restart):
    windows_df, build_counts = restart(jobs.stream_model_monitor)
    assert [row.expected_clicks for row in windows_df.collect()] == pytest.approx(
        [sum(PROBABILITIES)] * 2
    )
    assert build_counts == [1, 1, 2]
