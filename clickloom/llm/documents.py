"""Helpers for reading documents, building column expressions, and joining results back to any document schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def words(text: Column | str = "text") -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 for null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key, with a content hash to distinguish documents with missing or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("digest"),
    )


def draw(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's own columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any columns of the same name."""
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return wrapped_df.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_cols
    )
