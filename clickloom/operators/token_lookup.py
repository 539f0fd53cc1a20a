"""Join example tokens to a lookup table of coefficients or vocabulary indices.

If the table is too large to broadcast, exploding the tokens before the join would shuffle and sort
two dozen rows per example. Instead, each example is shuffled as one row to the partition that holds
its model's entries, then exploded and hash joined there. The exception is *wide* (high-cardinality)
features, such as the page URL, with too many entries for one task: their tokens are shuffled individually.
If a single model is too large only because of these, the rest is broadcast and only wide tokens are shuffled.

Models tend to share most of their tokens. If the distinct tokens can be broadcast, examples that only need
aggregating are dictionary-encoded before the shuffle, replacing token strings with indices packed into bytes.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.functions.tokens import explode_tokens
from clickloom.operators.hot_keys import SALT, HotKeys, Sampler, as_sampler
from clickloom.operators.joins import Lookup, estimate_row_bytes
from clickloom.storage import checkpoint

# A feature is wide if its entries for one model exceed this fraction of the hash table size limit.
_WIDE_SHARE = 0.25


class _TokenEncoder:
    """Encodes tokens as indices into the ``known`` dictionary, using the smallest byte width that fits its length."""

    def __init__(self, known: Broadcast):
        self._width = max(1, math.ceil(len(known.value).bit_length() / 8))
        self.pack = _make_token_indexer(known, self._width)

    def unpacked(self, examples: DataFrame) -> DataFrame:
        """Explode packed ``tokens`` into one row each; an example with none yields one row with a null ``token``."""
        start_offsets = F.expr(
            f"explode_outer(sequence(1, coalesce(length(tokens), 1), {self._width})) AS _start"
        )
        token = F.expr(f"substr(tokens, _start, {self._width}) AS token")
        return (
            examples.select("*", start_offsets)
            .select("*", token)
            .drop("tokens", "_start")
        )


class TokenLookup(Lookup):
    """A lookup table with one row per model and ``token``, where ``keys`` identify the model."""

    def __init__(self, table: DataFrame, keys: Sequence[str] = ()):
        super().__init__(table, [*keys, "token"])
        self.keys = list(keys)

    def join_tokens(
        self, examples: DataFrame, keys_like: Sampler | None = None
    ) -> DataFrame:
        """Explode the examples' ``tokens`` and left join them to the lookup table.

        Hot models and tokens are detected by sampling ``keys_like``, which defaults to the examples.
        """
        if self.is_small:
            return self.join(_explode_tokens(examples))

        if self.wide_features and not keys_like:
            # Hot token detection scans the examples a second time, so checkpoint to avoid reparsing them.
            examples = checkpoint(examples)
            if not self.keys and self._narrow.is_small:
                narrow_joined = self._narrow.join(
                    _explode_tokens(examples).filter(
                        self._if_wide(F.col("token")).isNull()
                    )
                )
                wide_examples = examples.withColumn(
                    "tokens", F.array_compact(F.transform("tokens", self._if_wide))
                )
                return narrow_joined.unionByName(
                    self._join_shuffled(wide_examples, None)
                )
        return self._join_shuffled(examples, keys_like)

    def aggregate(
        self,
        examples: DataFrame,
        agg_exprs: Sequence[Column],
        keys_like: Sampler | None = None,
    ) -> DataFrame:
        """Replace each example's ``tokens`` with ``agg_exprs`` computed over the matching lookup rows.

        The aggregates must ignore nulls, and the remaining columns must uniquely identify each example.
        """
        group_cols = [column for column in examples.columns if column != "tokens"]
        if self.is_small or not self.keys or not self._numbering:
            return (
                self.join_tokens(examples, keys_like)
                .groupBy(*group_cols)
                .agg(*agg_exprs)
            )

        # No model has more tokens than the dictionary, so none is too wide and each example stays in one partition.
        hot_keys = HotKeys(
            examples.sparkSession, as_sampler(keys_like or examples), self.keys
        )
        encoded = examples.withColumn("tokens", self._numbering.pack(F.col("tokens")))
        lookup = self._numbered
        joined = _join_in_tasks(
            encoded, self._numbering.unpacked, lookup.table, lookup, hot_keys, self.keys
        )
        return joined.groupBy("_task", *group_cols).agg(*agg_exprs).drop("_task")

    def _join_shuffled(
        self, examples: DataFrame, keys_like: Sampler | None
    ) -> DataFrame:
        spark = examples.sparkSession
        partition_cols = [*self.keys, "_wide_token"]
        sampler = as_sampler(keys_like or examples)
        token_groups = self._parcels(examples)
        hot_keys = HotKeys(
            spark, lambda fraction: self._parcels(sampler(fraction)), partition_cols
        )
        entries = self.table.withColumn("_wide_token", self._if_wide(F.col("token")))
        return _join_in_tasks(
            token_groups, _explode_tokens, entries, self, hot_keys, partition_cols
        ).drop("_task")

    @cached_property
    def _numbering(self) -> _TokenEncoder | None:
        """The dictionary encoder for token arrays, or None if the distinct tokens can't be broadcast."""
        spark = self.table.sparkSession
        if not settings.can_broadcast(spark, 0):
            return None
        distinct_tokens = Lookup(
            self.table.select("token").dropna().distinct(), ["token"]
        )
        if not distinct_tokens.is_small:
            return None
        return _TokenEncoder(
            spark.sparkContext.broadcast(
                distinct_tokens.table.toArrow()["token"].combine_chunks().sort()
            )
        )

    @cached_property
    def _numbered(self) -> Lookup:
        return Lookup(
            self.table.withColumn("token", self._numbering.pack(F.array("token"))),
            self.on,
        )

    @cached_property
    def wide_features(self) -> list[str]:
        max_bytes = _WIDE_SHARE * settings.lookup_bytes(self.table.sparkSession)
        by_feature = self.table.groupBy(
            *self.keys, _token_feature(F.col("token")).alias("feature")
        )
        oversized = by_feature.agg(
            F.sum(estimate_row_bytes(self.table)).alias("size")
        ).filter(F.col("size") > max_bytes)
        return sorted(
            row.feature for row in oversized.select("feature").distinct().collect()
        )

    @cached_property
    def _narrow(self) -> Lookup:
        return Lookup(
            self.table.filter(self._if_wide(F.col("token")).isNull()), self.on
        )

    def _if_wide(self, token: Column) -> Column:
        return F.when(_token_feature(token).isin(self.wide_features), token)

    def _parcels(self, examples: DataFrame) -> DataFrame:
        """Split each example into one row per ``_wide_token`` and one row with all remaining ``tokens``."""
        null_token = F.lit(None).cast("string")
        if not self.wide_features:
            return examples.withColumn("_wide_token", null_token)
        wide_tokens = F.array_compact(F.transform("tokens", self._if_wide))
        narrow_tokens = F.filter("tokens", lambda token: self._if_wide(token).isNull())
        exploded = examples.withColumn(
            "_wide_token", F.explode(F.array_append(wide_tokens, null_token))
        )
        row_tokens = F.when(F.col("_wide_token").isNull(), narrow_tokens).otherwise(
            F.array("_wide_token")
        )
        return exploded.withColumn("tokens", row_tokens).filter(F.size("tokens") > 0)


def _join_in_tasks(
    token_groups: DataFrame,
    explode_fn: Callable[[DataFrame], DataFrame],
    entries: DataFrame,
    lookup: Lookup,
    hot_keys: HotKeys,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Co-partition ``token_groups`` and the lookup ``entries`` by a salted ``_task`` id, then explode and hash join."""
    spark = token_groups.sparkSession
    entries = hot_keys.repeat(entries)
    size_bytes = (
        entries.agg(F.sum(estimate_row_bytes(lookup.table))).first()[0]
        if hot_keys.count and lookup.rows
        else lookup.size
    )
    num_partitions = max(
        settings.shuffle_partitions(spark),
        math.ceil(size_bytes / settings.lookup_bytes(spark)),
    )

    def repartition_by_key(df: DataFrame) -> DataFrame:
        partition_id = F.pmod(
            F.hash(*partition_cols).cast("long") + F.col(SALT), num_partitions
        ).cast("int")
        return (
            df.withColumn("_task", partition_id)
            .drop("_wide_token")
            .repartitionById(num_partitions, "_task")
        )

    exploded = explode_fn(repartition_by_key(hot_keys.spread(token_groups)))
    return exploded.join(
        repartition_by_key(entries).hint("shuffle_hash"),
        ["_task", SALT, *lookup.on],
        "left",
    ).drop(SALT)


def _make_token_indexer(
    known: Broadcast, byte_width: int
) -> Callable[[Column], Column]:
    """Build a UDF that packs an array's ``known`` token indices into ``byte_width`` bytes each; null if none match."""

    @F.arrow_udf("binary")
    def pack_token_indices(tokens: pa.Array) -> pa.Array:
        batch_tokens = tokens.flatten().dictionary_encode(null_encoding="encode")
        # This argument order builds the hash table on the batch's few distinct tokens, not the full dictionary.
        global_to_batch = (
            pc.index_in(known.value, batch_tokens.dictionary).fill_null(-1).to_numpy()
        )
        batch_to_global = np.full(len(batch_tokens.dictionary), -1, np.int32)
        batch_to_global[global_to_batch[global_to_batch >= 0]] = np.flatnonzero(
            global_to_batch >= 0
        )
        token_indices = batch_to_global[batch_tokens.indices.to_numpy()]
        matched_positions = np.flatnonzero(token_indices >= 0)
        row_ends = np.searchsorted(
            matched_positions, np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())
        )
        index_bytes = (
            token_indices[matched_positions]
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)[:, -byte_width:]
        )
        offsets = (np.append(0, row_ends) * byte_width).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(index_bytes.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(tokens), buffers)
        return pc.if_else(np.diff(offsets) > 0, packed, None)

    return pack_token_indices


def _token_feature(token: Column) -> Column:
    return F.substring_index(token, "_", 1)


def _explode_tokens(examples: DataFrame) -> DataFrame:
    return examples.select("*", explode_tokens()).drop("tokens")
