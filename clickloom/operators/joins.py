"""Equi-joins that tolerate heavily skewed join keys.

The right side is checkpointed and its size estimated first. If it is small it is broadcast, so skew
is harmless. Otherwise both sides are shuffled, with every hot key salted across several tasks.
Adaptive query execution alone is not enough: it does not split a skewed join when one side comes
directly from an aggregation or when a later step reuses the partitioning, and both are common here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.hot_keys import (
    SALT,
    HotKeys,
    Sampler,
    explode_range,
    as_sampler,
)
from clickloom.storage import checkpoint_with_aggregates


class Lookup:
    """A lookup table that is checkpointed and sized once, then reused across joins."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table, stats = checkpoint_with_aggregates(
            table, rows=F.count("*"), size=F.sum(estimate_row_bytes(table))
        )
        self.on = list(join_keys)
        self.rows = stats["rows"]
        self.size = stats["size"] or 0
        self.is_small = settings.can_broadcast(table.sparkSession, self.size)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        where: str = "TRUE",
        keys_like: DataFrame | Sampler | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table on the join keys and the ``where`` condition (inner, left, semi or anti).

        ``df`` may be arbitrarily skewed, but the table should have few rows per key. Hot keys are detected
        from ``df``; pass ``keys_like`` if data with a similar key distribution is cheaper to sample.
        """
        if self.is_small:
            return _join(df, self.table, self.on, how, where, "broadcast")
        hot_keys = HotKeys(df.sparkSession, as_sampler(keys_like or df), self.on)
        return _join(
            hot_keys.spread(df),
            hot_keys.repeat(self.table),
            [*self.on, SALT],
            how,
            where,
            "merge",
        ).drop(SALT)

    def join_distinct(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Like :meth:`join`, for a ``df`` with unique keys. Skips hot key detection, which would recompute ``df``."""
        return _join(
            df,
            self.table,
            self.on,
            how,
            "TRUE",
            "broadcast" if self.is_small else "merge",
        )


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with few rows per key; see :class:`Lookup`."""
    return Lookup(table, join_keys).join(df, how)


class AsOfLookup:
    """An as-of join that matches each row to the record in ``terms`` valid for its key at ``time_col``, if any.

    A record is valid from ``since`` (inclusive) to ``until`` (exclusive, null for a key's latest version).
    Time is bucketed into about as many periods as there are versions per key. A row is only compared
    with the versions that overlap its period, regardless of the length of the history.
    """

    def __init__(self, terms: DataFrame, key: str, time_col: str):
        terms, stats = checkpoint_with_aggregates(
            terms,
            first=F.min("since"),
            last=F.max("since"),
            terms=F.count("*"),
            keys=F.count_if(F.isnull("until")),
        )
        self._time = time_col
        self._first = stats["first"] or 0
        self._last = stats["last"] or 0
        self._length = (self._last - self._first) * stats["keys"] // max(
            stats["terms"], 1
        ) + 1
        start = self._period("since")
        end = self._period(f"coalesce(until, {self._last}L)")
        self._spans = Lookup(
            terms.selectExpr("*", f"explode(sequence({start}, {end})) AS _period"),
            [key, "_period"],
        )

    def join(self, df: DataFrame, keys_like: Sampler | None = None) -> DataFrame:
        """Left join ``df`` to the valid versions, detecting hot keys as in :meth:`Lookup.join`."""
        is_valid = f"{self._time} >= since AND (until IS NULL OR {self._time} < until)"
        sampler = as_sampler(keys_like or df)
        joined_df = self._spans.join(
            self._placed(df),
            "left",
            is_valid,
            lambda fraction: self._placed(sampler(fraction)),
        )
        return joined_df.drop("_period", "since", "until")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self._period(self._time)} AS _period")

    def _period(self, time_expr: str) -> str:
        return f"(least(greatest({time_expr}, {self._first}L), {self._last}L) - {self._first}L) DIV {self._length}L"


def skewed_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Left join on a key that may be skewed on both sides. ``row_id_col`` must be unique in ``left_df``."""
    right_lookup = Lookup(right_df.filter(F.col(key).isNotNull()), [key])
    tile_size = max(1, int(settings.hot_key_rows(left_df.sparkSession) ** 0.5))
    if not right_lookup.is_small:
        return _tiled_left_join(left_df, right_lookup.table, key, row_id_col, tile_size)
    if (
        right_lookup.table.groupBy(key)
        .count()
        .filter(F.col("count") > tile_size)
        .count()
    ):
        # Repartition so that rows with a high join fan-out are spread across tasks.
        left_df = left_df.repartition(
            settings.shuffle_partitions(left_df.sparkSession), row_id_col
        )
    return right_lookup.join(left_df)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table in bytes, erring on the high side."""
    size_exprs = [f"{16 * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            size_exprs.append(f"coalesce(octet_length(CAST(`{name}` AS STRING)), 0)")
    return F.expr(" + ".join(size_exprs))


def _tiled_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, row_id_col: str, tile_size: int
) -> DataFrame:
    """Left join by partitioning each hot key's matches into tiles of at most about ``tile_size ** 2`` output rows.

    Each left record is assigned to one row of the tile grid and each right record to one column.
    ``right_df`` must be checkpointed.
    """
    keys_df = left_df.select(key, F.lit(True).alias("_left")).union(
        right_df.select(key, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))

    def count_splits(row_count: Column, other_count: Column) -> Column:
        matches_per_row = F.greatest(F.least(other_count, F.lit(tile_size)), F.lit(1))
        return F.greatest(F.ceil(row_count * matches_per_row / tile_size**2), F.lit(1))

    grids_df = keys_df.groupBy(key).agg(
        count_splits(left_count, right_count).alias("_rows"),
        count_splits(right_count, left_count).alias("_columns"),
    )
    hot_key_lookup = Lookup(
        grids_df.filter(F.col("_rows") * F.col("_columns") > 1), [key]
    )
    single_tile = {"_rows": 1, "_columns": 1}
    row_hash = F.xxhash64(row_id_col)
    left_tiles_df = (
        hot_key_lookup.join(left_df)
        .fillna(single_tile)
        .select(
            *left_df.columns,
            "_columns",
            F.when(F.col(key).isNull(), row_hash)
            .otherwise(F.pmod(row_hash, "_rows"))
            .alias("_row"),
            explode_range(F.col("_columns")).alias("_column"),
        )
    )
    # The right side is read from a checkpoint, so the generated IDs are stable across retries.
    right_with_id_df = right_df.withColumn("_number", F.monotonically_increasing_id())
    right_tiles_df = (
        hot_key_lookup.join(right_with_id_df)
        .fillna(single_tile)
        .select(
            *right_with_id_df.columns,
            explode_range(F.col("_rows")).alias("_row"),
            F.pmod(F.xxhash64("_number"), "_columns").alias("_column"),
        )
    )
    joined_df = left_tiles_df.join(
        right_tiles_df.hint("merge"), [key, "_row", "_column"], "left"
    )
    # A key with multiple grid columns always has matches, so drop the unmatched rows produced by its empty tiles.
    result_df = joined_df.filter(
        F.col("_number").isNotNull() | (F.col("_columns") == 1)
    )
    return result_df.drop("_row", "_column", "_columns", "_number")


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: list[str],
    how: str,
    where: str,
    strategy: str,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        [
            *(f"`{key}` = `{right_key}`" for key, right_key in right_keys.items()),
            f"({where})",
        ]
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys).hint(strategy), F.expr(condition), how
    )
    return joined_df.drop(*right_keys.values())
