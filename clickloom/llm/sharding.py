"""Cut a corpus into shards of equal size that keep similar documents together, with a k-d tree.

All nodes of one level are split in the same jobs. Their medians come from running totals over range
partitions, so they are exact, and neither a node nor the tree is ever held in one place.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.copies import with_duplicate_salt
from clickloom.llm.documents import draw, text_bytes, unwrap_rows, wrap_rows
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.operators.ordering import with_row_number, with_running_totals
from clickloom.storage import LoopState, checkpoint, checkpoint_with_aggregates

TARGET_BYTES = 1 << 30

# The share of a shard up to which a group of equal texts is never divided.
_GROUP_SHARE = 0.02


def stored_size() -> Column:
    """The bytes that a document takes in a shard: its text and one separator."""
    return text_bytes() + 1


def default_dimensions() -> list[Column]:
    """Language and source, each hashed into [0, 1), and the length, on a scale where 100,000 characters are 1."""
    return [draw("lang"), draw("source"), F.log10(F.greatest("n_chars", F.lit(1))) / 5]


def with_shard(
    docs: DataFrame,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    dimensions: Sequence[Column] | None = None,
) -> DataFrame:
    """Add each document's ``shard``, a number from 0, and its ``turn``, a hash that orders it there.

    A node is split along the widest of its numeric ``dimensions``, at the median weighted by bytes, until
    leaves have ``target_bytes``, or an equal share if ``shards`` is given. A node that is to have an odd
    number of leaves is split in proportion. Equal texts stay together, at the least of their coordinates,
    unless a median falls among them and they exceed a fiftieth of a shard. They are then divided by id, in
    parts of about that size. A cut so misses its median by at most half of such a part, or of one document.

    A null text takes one byte, and a long one is never cut. Null and NaN coordinates count as 0, and ties
    go by a hash of the text. A few rows that repeat both id and text share a shard; many are divided like
    other equal texts. Every row is returned with its other columns, except for any named like the added
    ones. No rows give no rows.
    """
    dimensions = dimensions or default_dimensions()
    place = F.array(
        *(
            F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
            for value in dimensions
        )
    )
    numbered = with_duplicate_salt(
        wrap_rows(docs, digest=F.xxhash64("text"), size=stored_size(), place=place),
        "digest",
    )
    wrapped = numbered.withColumn("member", F.xxhash64("row.doc_id", "copy")).drop(
        "copy"
    )
    rows, found = checkpoint_with_aggregates(wrapped.drop("row"), size=F.sum("size"))
    total = found["size"] or 1
    shards = shards or math.ceil(total / target_bytes)

    parts = F.ceil(F.sum("size") / (_GROUP_SHARE * total / shards)).alias("parts")
    groups = rows.groupBy("digest").agg(parts, F.min("place").alias("group_place"))
    large_groups = Lookup(groups.filter("parts > 1"), ["digest"])
    point = F.struct(
        "digest", F.coalesce(F.pmod("member", "parts"), F.lit(0)).alias("part")
    ).alias("point")
    points = (
        large_groups.join(rows)
        .groupBy(point)
        .agg(
            F.sum("size").alias("size"),
            F.min(F.coalesce("group_place", "place")).alias("place"),
        )
    )

    state = LoopState(docs.sparkSession)
    points = points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = _split_tree_level(state.store(points), len(dimensions))
    leaves = checkpoint(points.select("point", "shard"))
    state.close()

    turn = F.xxhash64("member", "digest").alias("turn")
    located = large_groups.join(wrapped, keys_like=rows).select("row", point, turn)
    return unwrap_rows(located.join(leaves, "point"), "shard", "turn")


def with_slot(sharded: DataFrame) -> DataFrame:
    """Add each document's ``slot``, its place in its shard from 0. The rows are stored, so leave out their texts."""
    entries = checkpoint(wrap_rows(sharded, shard=F.col("shard"), turn=F.col("turn")))
    return unwrap_rows(with_row_number(entries, ["shard"], ["turn"], "slot"), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, in the order of its slots, to the new folders ``<path>/shard=<n>``."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "turn")
    ordered.drop("turn").write.partitionBy("shard").parquet(path)


def _split_tree_level(points: DataFrame, dimensions: int) -> DataFrame:
    """Go one level down. A node is named by its first ``shard`` and has ``leaves`` of them; a leaf stays as it is."""
    values = [F.col("place")[axis] for axis in range(dimensions)]
    widths = F.array(*(F.max(value) - F.min(value) for value in values))
    axes = points.groupBy("shard").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis")
    )
    projected = lookup_join(points, axes, ["shard"]).withColumn(
        "along", F.element_at("place", F.col("axis"))
    )
    weighed = with_running_totals(
        projected, ["shard"], ["along", "point"], below=F.col("size")
    )

    lower = F.shiftright("leaves", 1)
    is_upper = (F.col("below") - F.col("size") / 2) / F.col(
        "below_total"
    ) > lower / F.col("leaves")
    return weighed.select(
        "point",
        "size",
        "place",
        F.when(is_upper, F.col("shard") + lower)
        .otherwise(F.col("shard"))
        .alias("shard"),
        F.when(is_upper, F.col("leaves") - lower).otherwise(lower).alias("leaves"),
    )
