"""Each streaming job matches the batch result despite crashing after writing its second micro-batch."""

import math
import os
import time
import zlib
from collections.abc import Callable
from pathlib import Path

import pytest
from clickloom.plans.ingest_sql import CLICK_RECORDS
from clickloom.streaming import jobs
from clickloom.streaming.models import OnlineModelUpdater
from tests import brute_force, made_up
from tests.compare import assert_same_rows
from tests.made_up import HOUR, START, click, make_impression

NUM_BATCHES = 3


def batch_by_log_hour(row: dict) -> int:
    return min((row["log_hour"] - START) // (19 * HOUR), NUM_BATCHES - 1)


def batch_by_hash(row: dict) -> int:
    return zlib.crc32(repr(row).encode()) % NUM_BATCHES


def write_input_batch(
    input_dir: Path, tables: dict, assign_batch: Callable[[dict], int], batch_id: int
) -> None:
    for table_name in ("ad_impressions", "ad_clicks"):
        rows = [row for row in tables[table_name] if assign_batch(row) == batch_id]
        made_up.write_table(
            input_dir / table_name / f"{batch_id}.parquet", table_name, rows
        )


def replay_with_failure(
    write_batch: Callable[[int], None], run_job: Callable, failure_context
):
    """Replay all batches and return the final result. ``failure_context`` makes the second batch fail once."""
    for batch_id in range(NUM_BATCHES):
        write_batch(batch_id)
        if batch_id == 1:
            with failure_context:
                run_job()
        result = run_job()
    return result


def test_backlog_files_are_read_regardless_of_age(spark, tmp_path):
    for request_id, age_seconds in (("fresh", 0), ("old", 30 * 86_400)):
        file = tmp_path / f"inbox/ad_clicks/{request_id}.parquet"
        made_up.write_table(file, "ad_clicks", [click(request_id)])
        os.utime(file, (time.time() - age_seconds,) * 2)
        result = jobs.stream_first_clicks(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
    assert {row.adrequestid for row in result.collect()} == {"fresh", "old"}


def test_late_click_is_attributed_to_model_that_scored_its_impression(spark, tmp_path):
    def run_batch(batch_id: int, bias: float, **tables):
        lines = made_up.make_model_lines("c1", "RUN", START, {"bias": bias})
        write_input_batch(tmp_path / "inbox", tables, lambda row: batch_id, batch_id)
        data_dir = made_up.write_data_dir(
            tmp_path / f"models-{batch_id}", model_lines=lines
        )
        return jobs.stream_model_monitor(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out"), data_dir
        )

    run_batch(0, bias=0, ad_impressions=[make_impression(1)], ad_clicks=[])
    result = run_batch(
        1, bias=5, ad_impressions=[], ad_clicks=[click("r1", START + HOUR)]
    )
    assert_same_rows(
        result, [(start, "c1", 1, 1, 0.5, 0.25) for start in (START - 3 * HOUR, START)]
    )


def test_online_update_matches_ridge_fit_with_weak_regularization(spark, tmp_path):
    samples = [("dev_a", 1)] * 30 + [("dev_a", 0)] * 60 + [("dev_b", 1)] * 10
    prior_weights = {"bias": -1.0, "dev_b": 0.5}
    inertia = 1e-3
    updater = OnlineModelUpdater(spark, str(tmp_path), stored=None, inertia=inertia)
    updater.models.replace(
        spark.sql(
            f"SELECT 'c1' AS creative, 'OLD' AS run_id, TIMESTAMP_NTZ '{START}' AS model_time, 0L AS learnt"
        ),
        spark.createDataFrame(
            [("c1", *weight) for weight in prior_weights.items()],
            ["creative", "token", "coeff"],
        ),
    )
    rows = [
        (i, "c1", made_up.to_epoch_millis(START), [token], label, 1)
        for i, (token, label) in enumerate(samples)
    ]
    schema = "line_id long, creative string, createdtime long, tokens array<string>, click int, copies long"
    assert updater._update(spark.createDataFrame(rows, schema), batch=0, run_id="NEW")

    examples = [brute_force.Example((token,), label) for token, label in samples]
    expected = brute_force.fit_ridge(examples, inertia / len(examples), prior_weights)
    assert dict(updater.read().select("token", "coeff").collect()) == pytest.approx(
        expected, abs=5e-4
    )
