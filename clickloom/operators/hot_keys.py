"""Detect skewed join keys and salt them to distribute their rows across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.storage import checkpoint_with_aggregates

SALT = "_salt"

# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of the rows and is
# joined without salting.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_TASK = 100

# Returns approximately the requested fraction of a dataset. Spark samples a DataFrame only after computing
# it, so for expensive DataFrames, provide a sampler that samples the source before transforming it.
Sampler = Callable[[float], DataFrame]


def as_sampler(source: DataFrame | Sampler) -> Sampler:
    return (
        (lambda fraction: source.sample(fraction, seed=0))
        if isinstance(source, DataFrame)
        else source
    )


class HotKeys:
    """The hot values of the ``join_keys`` columns and the number of salt buckets for each.

    Detecting them from a sample is safe: it only affects partitioning, never the join result.
    """

    def __init__(self, spark: SparkSession, sampler: Sampler, join_keys: Sequence[str]):
        self._key = F.xxhash64(*join_keys)
        rows_per_task = settings.hot_key_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
        key_counts_df = sampler(fraction).groupBy(self._key.alias("_key")).count()
        hot_keys_df = (
            key_counts_df.filter(F.col("count") > fraction * rows_per_task)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        num_salts = F.least(
            F.ceil(F.col("count") / (fraction * rows_per_task)),
            F.lit(settings.shuffle_partitions(spark)),
        )
        self._ways, stats = checkpoint_with_aggregates(
            hot_keys_df.select("_key", num_salts.alias("_ways")), keys=F.count("*")
        )
        self.count = stats["keys"]

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        # Salts derived from the row content and input partition ID are stable across task retries.
        # Including the partition ID also distributes duplicate rows.
        hashable_cols = [
            f"`{name}`"
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        hash_inputs = (
            ["line_id"]
            if "line_id" in df.columns
            else [*hashable_cols, F.spark_partition_id()]
        )
        return self._salted(
            df,
            F.when(F.col("_ways") > 1, F.pmod(F.hash(*hash_inputs), "_ways")).otherwise(
                0
            ),
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(df, explode_range(F.col("_ways")))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.count:
            return df.withColumn(SALT, F.lit(0))
        joined_df = df.withColumn("_key", self._key).join(
            F.broadcast(self._ways), "_key", "left"
        )
        return (
            joined_df.fillna({"_ways": 1}).withColumn(SALT, salt).drop("_key", "_ways")
        )


def explode_range(count: Column) -> Column:
    """Generate one row for each integer in ``[0, count)``."""
    return F.explode(F.sequence(F.lit(0), count - 1))
