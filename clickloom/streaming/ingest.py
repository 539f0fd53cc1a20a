"""Continuously ingest log files as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.sources import logs
from clickloom.sources.logs import HOURLY_LAYOUT, LogKind
from clickloom.sources.stored import BatchTable
from clickloom.storage import checkpoint
from clickloom.streaming.batches import start_foreach_batch


class LogIngest:
    """Appends a log's records to ``records`` and malformed lines to ``quarantine``, partitioned by date and hour."""

    def __init__(self, spark: SparkSession, folder: str, kind: LogKind):
        self.spark = spark
        self.folder = folder
        self.kind = kind

        def create_table(name: str, columns_ddl: str) -> BatchTable:
            schema = f"file_path string, log_hour timestamp_ntz, {columns_ddl}, log_date date, hour int"
            return BatchTable(spark, f"{folder}/{name}", schema, HOURLY_LAYOUT)

        self.records = create_table("records", kind.table_schema)
        self.quarantine = create_table("quarantine", "line_text string")

    def start(self, log_dir: str, every: str | None = None) -> StreamingQuery:
        parsed_lines = logs.parse_lines(
            logs.stream_log_folders(self.spark, log_dir, self.kind), self.kind
        )
        return start_foreach_batch(
            logs.without_sound_text(parsed_lines), self.folder, self._store, every
        )

    def read(self) -> DataFrame:
        """Return the record count, quarantined line count and event-time range for each ingested file."""
        valid_records = self.records.read().selectExpr(
            "file_path", "log_hour", "createdtime", "TRUE AS is_record"
        )
        lines = valid_records.union(
            self.quarantine.read().selectExpr(
                "file_path", "log_hour", "NULL", "FALSE AS is_record"
            )
        )
        return lines.groupBy(
            F.lit(self.kind.name).alias("log_kind"), "file_path", "log_hour"
        ).agg(
            *aliased_exprs(
                records="count_if(is_record)", quarantined="count_if(NOT is_record)"
            ),
            *aliased_exprs(first_time="min(createdtime)", last_time="max(createdtime)"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = checkpoint(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.records.write(
                logs.in_hourly_layout(logs.records(parsed_lines)), batch_id
            ),
            lambda: self.quarantine.write(
                logs.in_hourly_layout(logs.malformed_lines(parsed_lines)), batch_id
            ),
        )
