"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints so no match is missed.

Distinct fingerprints are grouped into tiles by popcount (number of set bits). Tile pairs whose popcounts
differ by more than the Hamming radius cannot contain a match and are pruned. Each remaining pair is one unit
of work: NumPy computes Hamming distances by XOR and popcount, and a spanning forest of the matches is emitted.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.llm.arrays import TokenizedTexts, concat_ranges, slice_by_text_size
from clickloom.llm.components import find_connected_components
from clickloom.llm.copies import with_duplicate_salt
from clickloom.llm.documents import document_key, unwrap_rows, wrap_rows
from clickloom.operators.hot_keys import explode_range
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.storage import checkpoint_with_aggregates

SHINGLE_WORDS = 4
RADIUS = 4
TILE_ROWS = 1 << 13
LANE_ROWS = 1 << 16

_SHINGLE_SEED = 42
# Comparisons per vectorised chunk, sized so that the operands fit in the CPU cache.
_STRIP_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (64 bits as a long), ``component_id`` and ``group_size``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. Fingerprints within Hamming distance ``radius`` are connected, and
    ``component_id`` is the smallest id in the connected component. ``tile_rows`` and ``lane_rows`` size
    the units of work and don't affect the result.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint 0 and are
    matched like any other; long texts are not truncated. Tied bits are 0. Duplicate rows are all returned.
    Rows with null ids are grouped as usual, and ``component_id`` is null only if every id in the group is.
    Other columns are ignored. Empty input gives empty output.
    """
    grouped = _with_group_representative(
        docs, shingle_words, radius, tile_rows, lane_rows
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns."""
    keyed_docs = (
        with_duplicate_salt(wrap_rows(docs, key=document_key("text")), "key")
        .filter("copy IS NULL OR copy = 0")
        .drop("copy")
    )
    representatives = (
        _with_group_representative(docs, shingle_words, radius, TILE_ROWS, LANE_ROWS)
        .filter("key = leader")
        .select("key")
    )
    return unwrap_rows(
        keyed_docs.join(representatives, "key", "semi").dropDuplicates(["key"])
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int, lane_rows: int
) -> DataFrame:
    texts = docs.select(document_key("text").alias("key"), "text")
    # Preserve the join key's exact type so that joins need no cast and can reuse its partitioning.
    schema = texts.select("key").schema.add("node", "long")
    fingerprints, stats = checkpoint_with_aggregates(
        texts.mapInArrow(partial(_compute_fingerprints, shingle_words), schema),
        distinct=F.approx_count_distinct("node"),
    )
    lanes = _assign_lanes(stats["distinct"], radius, lane_rows)
    edges = _find_edges(
        fingerprints.select("node").distinct().withColumn("lane", F.explode(lanes)),
        radius,
        tile_rows,
    )
    doc_components = lookup_join(
        fingerprints, find_connected_components(edges), ["node"]
    ).withColumn("root", F.coalesce("root", "node"))

    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    groups = doc_components.groupBy("root").agg(
        min_key.alias("leader"), F.count("*").alias("group_size")
    )
    return lookup_join(
        doc_components, groups.filter("group_size > 1"), ["root"]
    ).select(
        "key",
        F.col("node").alias("fingerprint"),
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches):
        tokens = TokenizedTexts(pc.ascii_lower(batch["text"]))
        shingle_sizes = np.minimum(tokens.counts, shingle_words)
        shingle_counts = np.where(
            shingle_sizes > 0, tokens.counts - shingle_sizes + 1, 0
        )
        shingles = tokens.phrases(
            concat_ranges(tokens.bounds[:-1], shingle_counts),
            np.repeat(shingle_sizes, shingle_counts),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
            "<u8",
            shingle_counts.sum(),
        )

        # A histogram of each byte's values gives the counts for eight bits in one pass.
        row_offsets = np.repeat(256 * np.arange(len(batch)), shingle_counts)
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(row_offsets + values, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            for values in hash_bytes
        )
        majority_bits = (
            2 * np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
            > shingle_counts[:, None]
        )
        fingerprints = (
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield pa.record_batch({"key": batch["key"], "node": fingerprints})


def _assign_lanes(num_fingerprints: int, radius: int, lane_rows: int) -> Column:
    """Return a fingerprint's lanes (LSH buckets). Any two within the radius share a lane, so no match is missed.

    Pruning by popcount removes less than half of the tile pairs, so on its own the work stays quadratic.
    When split into bit blocks, two matching fingerprints differ in at most ``radius`` blocks, so they agree
    on some combination of all but ``radius`` blocks. Each combination is hashed into lanes of about
    ``lane_rows`` rows. The block count is chosen to minimise work; the lowest, ``radius``, gives a single lane.
    """

    def count_lanes(num_blocks: int) -> int:
        matching_bits = (num_blocks - radius) * (64 // num_blocks)
        return max(1, min(num_fingerprints // lane_rows, 1 << matching_bits))

    candidate_block_counts = range(max(radius, 1), radius + 6)
    num_blocks = min(
        candidate_block_counts, key=lambda n: math.comb(n, radius) / count_lanes(n)
    )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
        np.uint64,
    ).view(np.int64)
    lanes_per_mask = count_lanes(num_blocks)
    lanes = [
        F.pmod(F.xxhash64(F.col("node").bitwiseAND(int(mask))), F.lit(lanes_per_mask))
        for mask in masks
    ]
    return F.array(
        *(lane + mask_idx * lanes_per_mask for mask_idx, lane in enumerate(lanes))
    )


def _find_edges(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return enough edges (``node``, ``parent``) to connect all fingerprints in a lane that are within the radius."""
    popcounts = fingerprints.withColumn("ones", F.bit_count("node"))
    tile_counts = popcounts.groupBy("lane", "ones").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    tile_count_lookup = Lookup(tile_counts, ["lane", "ones"])
    tile_key = F.struct(
        "ones", F.pmod(F.xxhash64("node"), "parts").alias("part")
    ).alias("tile")
    tiles = (
        tile_count_lookup.join(popcounts)
        .groupBy("lane", tile_key)
        .agg(F.collect_list("node").alias("nodes"))
    )

    tile_ids = tile_count_lookup.table.select(
        "lane", "ones", explode_range(F.col("parts")).alias("part")
    )
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "reach"
    )
    lower_tiles = tile_ids.select(
        "lane", F.struct("ones", "part").alias("lower"), candidate_popcount
    )
    upper_tiles = tile_ids.select(
        "lane", F.struct("ones", "part").alias("upper"), F.col("ones").alias("reach")
    )
    tile_pairs = (
        lower_tiles.join(upper_tiles, ["lane", "reach"])
        .filter("lower <= upper")
        .drop("reach")
    )

    exploded_pairs = tile_pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("lower", "upper")))
    )
    pair_nodes = exploded_pairs.join(tiles, ["lane", "tile"]).repartition(
        settings.shuffle_partitions(fingerprints.sparkSession), *tile_pairs.columns
    )
    return pair_nodes.groupBy(*tile_pairs.columns).applyInArrow(
        lambda pair: _compare_tiles(pair, radius), "node long, parent long"
    )


def _compare_tiles(pair: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles, or one with itself, and link each fingerprint to the smallest in its local component."""
    left = pair["nodes"][0].values.to_numpy()
    right = pair["nodes"][-1].values.to_numpy()
    nodes = np.union1d(left, right)
    left_indices = np.searchsorted(nodes, left)
    right_indices = np.searchsorted(nodes, right)
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    roots = np.arange(len(nodes))
    chunk_rows = max(1, _STRIP_SIZE // len(right))
    for left_start in range(0, len(left), chunk_rows):
        right_start = left_start if len(pair) == 1 else 0
        distances = np.bitwise_count(
            left[left_start : left_start + chunk_rows, None] ^ right[right_start:]
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            roots = _union_components(
                roots,
                left_indices[left_start + rows],
                right_indices[right_start + columns],
            )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the edges (``left``, ``right``) and return each node's root, the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
