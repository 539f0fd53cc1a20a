"""Load raw logs and dumps into typed Parquet tables, quarantining malformed input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions.times import log_date
from clickloom.sources import logs
from clickloom.sources.logs import CLICKS, HOURLY_LAYOUT, IMPRESSIONS, LogKind
from clickloom.sources.tables import SCHEMAS


def ingest_logs(
    spark: SparkSession,
    log_dir: str,
    kind: LogKind,
    output_dir: str,
    day: date | None = None,
) -> DataFrame:
    """Ingest a log's hourly directories, optionally for a single day, and return the full records table.

    Records go to ``<output_dir>/<kind>_records`` and malformed lines, with their file path, to
    ``<kind>_quarantine``. Both are partitioned by day and hour. Reloading an hour overwrites its partition in
    both tables and leaves other partitions unchanged.
    """
    partition_path_expr = (
        "concat('log_date=', CAST(log_hour AS DATE), '/hour=', hour(log_hour))"
    )
    parsed_df, aggregates = storage.checkpoint_with_aggregates(
        logs.without_sound_text(
            logs.parse_lines(logs.read_log_folders(spark, log_dir, kind, day), kind)
        ),
        hours=F.expr(f"collect_set(array({partition_path_expr}, status))"),
    )
    loaded_partitions = {partition for partition, _ in aggregates["hours"]}

    def overwrite_partitions(
        df: DataFrame, status: str, table_suffix: str
    ) -> DataFrame:
        table_dir = f"{output_dir}/{kind.name}_{table_suffix}"
        storage.make_folder(spark, table_dir)
        partitioned_df = logs.in_hourly_layout(df)
        writer = partitioned_df.write.partitionBy(*HOURLY_LAYOUT).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(table_dir)
        # Dynamic overwrite skips reloaded partitions that now have no rows, so clear their stale data explicitly.
        for partition in loaded_partitions - {
            partition
            for partition, line_status in aggregates["hours"]
            if line_status == status
        }:
            if storage.exists(spark, f"{table_dir}/{partition}"):
                df.limit(0).write.mode("overwrite").parquet(f"{table_dir}/{partition}")
        return spark.read.schema(partitioned_df.schema).parquet(table_dir)

    records_df, _ = run_concurrently(
        spark,
        lambda: overwrite_partitions(logs.records(parsed_df), "record", "records"),
        lambda: overwrite_partitions(
            logs.malformed_lines(parsed_df), "malformed", "quarantine"
        ),
    )
    return records_df


def load_tables(
    spark: SparkSession, impression_dir: str, click_dir: str, data_dir: str
) -> DataFrame:
    """Create the ``ad_impressions`` and ``ad_clicks`` tables in a new data directory from the raw logs.

    Returns the record count per log kind and day.
    """

    def load_table(kind: LogKind, log_dir: str, table_name: str) -> DataFrame:
        records_df = ingest_logs(spark, log_dir, kind, data_dir).withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        stored_df = storage.write_table(
            records_df.to(StructType.fromDDL(SCHEMAS[table_name])),
            f"{data_dir}/{table_name}.parquet",
        )
        return stored_df.groupBy(F.lit(kind.name).alias("log_kind"), log_date()).agg(
            F.count("*").alias("records")
        )

    impression_counts_df, click_counts_df = run_concurrently(
        spark,
        lambda: load_table(IMPRESSIONS, impression_dir, "ad_impressions"),
        lambda: load_table(CLICKS, click_dir, "ad_clicks"),
    )
    return impression_counts_df.union(click_counts_df)


def ingest_dumps(spark: SparkSession, dump_dir: str, output_dir: str) -> DataFrame:
    """Read impression records from JSON files that each contain one object or one array of objects.

    Any other non-blank file produces no records and is written to ``<output_dir>/dump_quarantine``.
    """
    parsed_df = storage.checkpoint(
        logs.parse_dumps(logs.read_dump_folder(spark, dump_dir))
    )
    malformed_df = parsed_df.filter("records IS NULL").selectExpr(
        "file_path", "unreadable_text AS file_text"
    )
    malformed_df.write.parquet(f"{output_dir}/dump_quarantine")
    return parsed_df.selectExpr("file_path", "inline(records)")
