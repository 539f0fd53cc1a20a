"""Schemas and readers for the input tables, each stored in a data folder as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, a file stream silently skips files modified more than a week before the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_LOG_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
_RUN_LINES_SCHEMA = f"{_LOG_LINES_SCHEMA}, run_id string, written_at timestamp_ntz"

SCHEMAS = {
    "ad_impressions": """
        line_id bigint, log_hour timestamp_ntz, adrequestid string, createdtime bigint, tzo string,
        adid bigint, exconfig string, dsdata string, dsmetadata_v2 string, modeltype string,
        referer string, zipcode string, city string, region string, campaignid string,
        devicename string, browser string, os string, advertiserid string, adformatid string,
        contenthash string, zoneid string""",
    "ad_clicks": "adrequestid string, createdtime bigint, adid bigint, log_hour timestamp_ntz",
    "impression_lines": _LOG_LINES_SCHEMA,
    "click_lines": _LOG_LINES_SCHEMA,
    "impression_dumps": "file_path string, file_text string",
    "model_lines": _RUN_LINES_SCHEMA,
    "vocab_lines": _RUN_LINES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has the wrong type."""


def validate_table_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Check the stored table against its declared schema, raising a ``SchemaError`` that lists any mismatches."""
    actual_types = {
        column.lower(): dtype
        for column, dtype in spark.read.parquet(
            f"{data_dir}/{table_name}.parquet"
        ).dtypes
    }
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Table {table_name}: {'; '.join(mismatches)}.")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream a table's Parquet files recursively from ``folder``, with no file age limit."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(folder)
    )


def source_path() -> Column:
    """Return each row's source path as ``file_path``, decoded because Spark percent-encodes it."""
    return F.expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path")


def repartition_for_parsing(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by a unique key to parallelize expensive parsing if the scan would leave most cores idle.

    JSON compresses so well that a single input split can take a long time to parse. A scan that
    already has enough splits, as any large one does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_columns)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
