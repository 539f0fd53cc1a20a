"""Tests for storing intermediate results in the shared folder and waiting for concurrent steps to finish."""

import time
from contextlib import closing
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently


def test_checkpoints_and_outputs_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.resolve_output_folder(spark, None, "job").startswith(
        f"{shared_dir}/job-"
    )
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(yarn_session)


@pytest.mark.parametrize(
    "condition, expected",
    [("TRUE", (5, 10)), ("id < 0", (0, None)), ("FALSE", (0, None))],
)
def test_checkpoint_with_aggregates(spark, condition, expected):
    df = spark.range(20).selectExpr("id % 5 AS id").filter(condition).distinct()
    _, aggregates = storage.checkpoint_with_aggregates(
        df, rows=F.count("*"), ids=F.sum("id")
    )
    assert (aggregates["rows"], aggregates["ids"]) == expected


def test_loop_retains_only_latest_state(spark, tmp_path, monkeypatch):
    # Use an isolated folder: the session's also holds other loops' final states, which their results still read.
    shared_dir = tmp_path
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(shared_dir))
    with closing(storage.LoopState(spark)) as loop:
        state_df = loop.store(spark.range(1))
        assert loop.store(state_df.selectExpr("id + 1 AS id")).collect() == [(1,)]
        assert len(list(shared_dir.glob("loop-state-*"))) == 1
    assert not list(shared_dir.glob("loop-state-*"))


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
