"""Size thresholds for selecting execution strategies. They never affect job results.

All are ordinary Spark settings, for example ``--conf spark.clickloom.fitBytes=268435456``.
"""

import math

from pyspark.sql import SparkSession

LOOKUP_BYTES = "spark.clickloom.lookupBytes"
HOT_KEY_ROWS = "spark.clickloom.hotKeyRows"
FIT_BYTES = "spark.clickloom.fitBytes"
OPTIMIZER_BYTES = "spark.clickloom.optimizerBytes"

_MIB = 1 << 20


def lookup_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the hash table that one task may build for a join."""
    return int(spark.conf.get(LOOKUP_BYTES, str(64 * _MIB)))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table's measured size is within the lookup limit and broadcast joins are enabled."""
    return size_bytes <= lookup_bytes(spark) and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per join key that one task may process before the key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS, "250000"))


def fit_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of token text per fitting task; models with more data use distributed fitting."""
    return int(spark.conf.get(FIT_BYTES, str(512 * _MIB)))


def optimizer_bytes(spark: SparkSession) -> int:
    """Return the driver memory budget for optimizer state in distributed fits; larger state is distributed too."""
    return int(spark.conf.get(OPTIMIZER_BYTES, str(256 * _MIB)))


def num_fit_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of fitting tasks, targeting half of :func:`fit_bytes` each and at least one task per core."""
    return max(
        math.ceil(2 * size_bytes / fit_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
