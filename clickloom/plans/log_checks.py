"""Data quality checks on archived raw logs, to review before training on a day's data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.strict_json import field_types, is_blank, is_json
from clickloom.sources.logs import LOG_KINDS, LogArchive, locate_lines
from clickloom.storage import checkpoint

_HOURLY_COUNTS = {
    "files": "count_if(what = 'file')",
    "ignored_files": "count_if(what = 'ignored_file')",
    "records": "sum(IF(what = 'record', count, 0))",
    "blank_lines": "sum(IF(what = 'blank', count, 0))",
    "malformed_lines": "sum(IF(what = 'malformed', count, 0))",
    "repeated_records": "sum(IF(what = 'record', count - 1, 0))",
}


def log_hour_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and lines per log kind and hour, including empty hours between the first and last folder.

    Duplicate records are detected by SHA-256 digest to avoid shuffling the raw text.
    """
    status = (
        F.when(~F.col("is_log"), "ignored")
        .when(_is_json_object(), "record")
        .when(is_blank("line_text"), "blank")
        .otherwise("malformed")
    )
    # Unpivot each line into two rows: one keyed by its file, the other by its status and record digest.
    unpivoted = (
        _union_logs(spark, data_dir)
        .withColumn("status", status)
        .selectExpr(
            "log_kind",
            "log_hour",
            """stack(2, IF(is_log, 'file', 'ignored_file'), file_path,
                    status, IF(status = 'record', sha2(line_text, 256), NULL)) AS (what, name)""",
        )
    )
    key_counts = unpivoted.groupBy("log_kind", "log_hour", "what", "name").count()
    hourly = checkpoint(
        key_counts.groupBy("log_kind", "log_hour").agg(*aliased_exprs(**_HOURLY_COUNTS))
    )

    hour_range = hourly.agg(
        *aliased_exprs(
            first="min(log_hour)",
            hours="(max(log_hour) - min(log_hour)) DIV INTERVAL '1' HOUR",
        )
    )
    calendar = hour_range.selectExpr(
        "first", "explode(sequence(0, hours)) AS step"
    ).selectExpr(
        f"explode(array{tuple(kind.name for kind in LOG_KINDS)}) AS log_kind",
        "first + step * INTERVAL '1' HOUR AS log_hour",
    )
    all_hours = hourly.unionByName(calendar, allowMissingColumns=True).groupBy(
        "log_kind", "log_hour"
    )
    inventory = all_hours.agg(
        *aliased_exprs(
            **{metric: f"coalesce(sum({metric}), 0)" for metric in _HOURLY_COUNTS}
        )
    )
    return inventory.selectExpr("*", "records = 0 AS missing")


def log_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each top-level field and JSON type with its first and last hour; ``mixed`` flags inconsistent types."""
    fields = F.inline(F.when(_is_json_object(), field_types("line_text")))
    observed_fields = (
        _union_logs(spark, data_dir)
        .filter("is_log")
        .select("log_kind", "log_hour", fields)
    )
    profile = observed_fields.groupBy("log_kind", "field", "json_type").agg(
        *aliased_exprs(
            records="count(*)", first_hour="min(log_hour)", last_hour="max(log_hour)"
        )
    )
    return profile.selectExpr(
        "*",
        "count_if(json_type != 'null') OVER (PARTITION BY log_kind, field) > 1 AS mixed",
    )


def _union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = (
        locate_lines(LogArchive(data_dir).lines(spark, kind), kind).withColumn(
            "log_kind", F.lit(kind.name)
        )
        for kind in LOG_KINDS
    )
    return reduce(DataFrame.union, logs)


def _is_json_object() -> Column:
    return F.col("line_text").rlike(r"\A\s*+\{") & is_json("line_text")
