"""Entry points that run the streaming jobs on landing folders.

Each function processes the available files, writes to ``output_dir`` and returns the job's output table.
Calling it again with the same folders resumes from the checkpoint. Given a trigger interval ``every``, such as
'5 minutes', it keeps running instead. ``inbox_dir`` has the subfolders ``ad_impressions`` and
``ad_clicks``, which receive Parquet files; ``data_dir`` holds the table of stored model lines.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.operators.scoring import CurrentModels
from clickloom.plans import inputs
from clickloom.sources.logs import CLICKS, IMPRESSIONS, LogKind
from clickloom.sources.tables import stream_table
from clickloom.streaming.clicks import FirstClicks, HourlyClickRate
from clickloom.streaming.ingest import LogIngest
from clickloom.streaming.labels import LabelJoin
from clickloom.streaming.models import (
    StreamingScorer,
    ModelMonitor,
    OnlineModelUpdater,
    load_current_coefficients,
)
from clickloom.streaming.vocabulary import IncrementalVocabulary


def stream_log_ingest(
    spark: SparkSession,
    impression_dir: str,
    click_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest each raw impression and click log file exactly once, and return per-file statistics."""

    def ingest(kind: LogKind, log_dir: str) -> DataFrame:
        return _run_streaming_job(
            LogIngest(spark, f"{output_dir}/{kind.name}", kind), [log_dir], every
        )

    tasks = partial(ingest, IMPRESSIONS, impression_dir), partial(
        ingest, CLICKS, click_dir
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def stream_first_clicks(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate retries and double clicks into one up-to-date row per clicked request."""
    return _run_streaming_job(
        FirstClicks(spark, output_dir),
        _read_streams(spark, inbox_dir, "ad_clicks"),
        every,
    )


def stream_label_join(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Label each on-time impression by whether a click follows within an hour."""
    return _run_streaming_job(
        LabelJoin(spark, output_dir),
        _read_streams(spark, inbox_dir, "ad_impressions", "ad_clicks"),
        every,
    )


def stream_hourly_click_rate(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly counts of impressions and clicked requests for each ad."""
    return _run_streaming_job(
        HourlyClickRate(spark, output_dir),
        _read_streams(spark, inbox_dir, "ad_impressions", "ad_clicks"),
        every,
    )


def stream_growing_vocabulary(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update the vocabulary and token counts from incoming impressions, keeping existing indices stable."""
    return _run_streaming_job(
        IncrementalVocabulary(spark, output_dir),
        _read_streams(spark, inbox_dir, "ad_impressions"),
        every,
    )


def stream_score_impressions(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    data_dir: str,
    every: str | None = None,
    impression_files: str | None = None,
) -> DataFrame:
    """Score incoming impressions with the current models, writing those without a model to a separate table.

    To read impressions stored outside the inbox without copying them, set ``impression_files`` to a folder
    or a glob. The glob may be widened on restart; no file is scored twice.
    """
    model_lines = inputs.model_lines(spark, data_dir)
    job = StreamingScorer(
        spark,
        output_dir,
        CurrentModels(model_lines, load_current_coefficients(model_lines, output_dir)),
    )
    impressions = stream_table(
        spark, impression_files or f"{inbox_dir}/ad_impressions", "ad_impressions"
    )
    return _run_streaming_job(job, [impressions], every)


def stream_model_monitor(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Monitor predicted versus actual clicks for each current model over sliding windows."""
    job = ModelMonitor(
        spark,
        output_dir,
        load_current_coefficients(inputs.model_lines(spark, data_dir), output_dir),
    )
    return _run_streaming_job(
        job, _read_streams(spark, inbox_dir, "ad_impressions", "ad_clicks"), every
    )


def stream_online_model_update(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally train the current models as labels are finalized, and publish the updated models."""
    job = OnlineModelUpdater(spark, output_dir, inputs.current_models(spark, data_dir))
    return _run_streaming_job(
        job, _read_streams(spark, inbox_dir, "ad_impressions", "ad_clicks"), every
    )


def _read_streams(spark: SparkSession, inbox_dir: str, *names: str) -> list[DataFrame]:
    return [stream_table(spark, f"{inbox_dir}/{name}", name) for name in names]


def _run_streaming_job(job, sources: list, every: str | None) -> DataFrame:
    job.start(*sources, every=every).awaitTermination()
    return job.read()
