"""Mix sources to target weights by pivotal dependent rounding.

All documents in a source have the same expected copy count, which is usually fractional. Rounding each
independently would miss the target by about the square root of the source's size. Instead, pairs of documents
randomly transfer fractional mass, measured in words, until one has an integer count. This preserves each
document's expected copy count and the source's total. Fractional residuals propagate up a reduction tree.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.llm.copies import with_duplicate_salt
from clickloom.llm.documents import document_key, draw, unwrap_rows, words, wrap_rows
from clickloom.operators.joins import lookup_join
from clickloom.operators.ordering import with_row_number
from clickloom.storage import checkpoint, checkpoint_with_aggregates

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

FAN_IN = 512

_ROWS_PER_GROUP = 100_000


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFn:
    """Assign weights by source name. Unlisted sources and the null source default to ``others``."""

    def with_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return with_weights


def cycled_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "number")
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("number") % len(weights)).cast("int"),
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return with_weights


def with_copy_counts(
    docs: DataFrame,
    weigh: WeightFn,
    volume: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size``, its source's ``target`` and its ``copies``.

    A budget of ``volume`` times the total word count is allocated to sources by weight. Each target is capped
    at ``max_copies`` times the source size; the excess is redistributed, or dropped if no source has capacity.
    A source's output differs from its target by at most half of one document. Sampling depends only on content
    and ``seed``, not on partitioning. Each reduction tree node combines about ``fan_in`` documents, so large
    sources are spread across tasks. Heavily duplicated rows are spread out as well.

    Null and empty texts have size 0 and are rounded independently; long texts are not truncated. A null source
    is treated as its own source. Null and duplicate ids are allowed, and copies are split evenly among duplicate
    rows. Every row is returned with its other columns, except those whose names collide with the added ones.
    Empty input produces empty output.
    """
    return unwrap_rows(
        _build_mix_plan(docs, weigh, volume, max_copies, seed, fan_in),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(
    docs: DataFrame, weigh: WeightFn, volume: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Replicate each row, unchanged, by the copy count from :func:`with_copy_counts`."""
    plan = _build_mix_plan(docs, weigh, volume, max_copies, seed, FAN_IN)
    return unwrap_rows(
        plan.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _build_mix_plan(
    docs: DataFrame,
    weigh: WeightFn,
    volume: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    content = F.struct(F.isnull("row.source"), "row.source", "row.text")
    salted = with_duplicate_salt(wrap_rows(docs, doc_id=F.col("doc_id")), content)
    keyed = salted.select("row", document_key(content, "copy").alias("key"))
    word_count = F.size(words("row.text")).cast("long")
    doc_sizes = keyed.select(
        "key", F.struct("row.source").alias("origin"), word_count.alias("size")
    )
    distinct_docs = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )

    sources = distinct_docs.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"), F.count("*")
    )
    sources, stats = checkpoint_with_aggregates(
        weigh(
            checkpoint(
                sources.toDF("origin", "source_size", "units").withColumn(
                    "source", F.col("origin.source")
                )
            )
        ),
        size=F.sum("source_size"),
        units=F.sum("units"),
        most_units=F.max("units"),
    )
    targets = _with_source_targets(sources, volume * (stats["size"] or 0), max_copies)
    docs_with_targets = lookup_join(
        distinct_docs,
        targets.select("origin", "source_size", "units", "target"),
        ["origin"],
    )
    copy_counts = _round_copies(
        docs_with_targets, stats["units"] or 0, stats["most_units"] or 0, seed, fan_in
    )

    duplicate_index = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    return keyed.join(copy_counts, "key").withColumn(
        "copies", F.floor((F.col("copies") + duplicate_index) / F.col("repeats"))
    )


def _with_source_targets(
    sources: DataFrame, word_budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess from capped sources by weight."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _round_copies(
    docs: DataFrame, num_docs: int, max_docs_per_source: int, seed: int, fan_in: int
) -> DataFrame:
    """Compute an integer ``copies`` count for each distinct document, totalled over all its duplicates."""
    expected_copies = F.col("repeats") * F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    )
    fraction = expected_copies - F.floor(expected_copies)
    leaf = F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("units") / fan_in))
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    num_groups = max(
        math.ceil(num_docs / _ROWS_PER_GROUP),
        settings.shuffle_partitions(docs.sparkSession),
    )

    rounded_parts = []
    residuals = docs.withColumn("mass", fraction * F.col("size"))
    leaves_per_node = 1
    while leaves_per_node < max_docs_per_source:
        node = F.xxhash64(
            F.isnull("origin.source"), "origin", F.floor(leaf / leaves_per_node)
        )
        assigned = residuals.withColumns(
            {"node": node, "draw": draw("key", F.lit(seed), F.lit(leaves_per_node))}
        )
        grouped = assigned.groupBy(F.pmod("node", F.lit(num_groups)).alias("group"))
        level_result = checkpoint(
            grouped.applyInArrow(_round_pairwise, assigned.schema)
        )
        rounded_parts.append(level_result.filter(~is_fractional).drop("node", "draw"))
        residuals = level_result.filter(is_fractional).drop("node", "draw")
        leaves_per_node *= fan_in

    # At most one residual per source remains at the root; round it to the nearest integer count.
    round_up = F.when(F.col("size") > 0, 2 * F.col("mass") > F.col("size")).otherwise(
        draw("key", F.lit(seed)) < fraction
    )
    copies = (F.floor(expected_copies) + round_up.cast("long")).alias("copies")
    combined = reduce(DataFrame.unionByName, rounded_parts, residuals)
    return combined.select("key", "size", "repeats", "source_size", "target", copies)


def _round_pairwise(rows: pa.Table) -> pa.Table:
    """Transfer mass between pairs of documents until at most one per node has a fractional copy count."""
    rows = rows.sort_by(
        [(column, "ascending") for column in ("node", ".key.digest", ".key.doc_id")]
    )
    nodes, sizes, masses, draws = (
        rows[name].to_numpy().tolist() for name in ("node", "size", "mass", "draw")
    )
    pivot = None
    for current in range(len(rows)):
        if not 0 < masses[current] < sizes[current]:
            continue
        if pivot is None or nodes[pivot] != nodes[current]:
            pivot = current
            continue
        gain = min(sizes[pivot] - masses[pivot], masses[current])
        loss = min(sizes[current] - masses[current], masses[pivot])
        # Choosing the pivot with probability loss / (gain + loss) preserves both expected masses.
        receiver, donor = (
            (pivot, current)
            if draws[current] * (gain + loss) < loss
            else (current, pivot)
        )
        total = masses[pivot] + masses[current]
        masses[receiver] = min(total, float(sizes[receiver]))
        masses[donor] = total - masses[receiver]
        pivot = next(
            (row for row in (receiver, donor) if 0 < masses[row] < sizes[row]), None
        )
    return rows.set_column(
        rows.column_names.index("mass"),
        rows.field("mass"),
        pa.array(masses, pa.float64()),
    )
