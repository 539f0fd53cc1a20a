"""Build the vocabulary shared by all creatives and use it to one-hot encode examples.

Example DataFrames store their tokens in the array column ``tokens``.
"""

from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions import aliased_exprs
from clickloom.functions.tokens import (
    FEATURES,
    explode_tokens,
    token_feature,
    feature_index,
    token_value,
)
from clickloom.operators.joins import lookup_join
from clickloom.operators.ordering import with_row_number
from clickloom.operators.token_lookup import TokenLookup
from clickloom.storage import checkpoint, checkpoint_with_aggregates


def count_tokens(examples: DataFrame, *group_cols: str, **extra_aggs: str) -> DataFrame:
    """Compute the example count ``n`` and any ``extra_aggs`` by ``group_cols`` and ``token``.

    All features are counted in one pass, with partial aggregation before the shuffle.
    """
    exploded = examples.select("*", explode_tokens())
    return exploded.groupBy(*group_cols, "token").agg(
        *aliased_exprs(n="sum(copies)", **extra_aggs)
    )


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Assign each token a vocabulary index, ordered by feature and then by descending frequency.

    The indices match a Spark ML pipeline of ``StringIndexer``, ``OneHotEncoder(dropLast=False)`` and
    ``VectorAssembler``, but are computed without collecting the values on a single node.
    """
    with_position, aggregates = checkpoint_with_aggregates(
        counts.select("token", "n", feature_index()),
        sizes=F.expr(
            f"array({', '.join(f'count_if(position = {i})' for i in range(len(FEATURES)))})"
        ),
    )
    feature_offsets = ", ".join(
        f"{offset}L" for offset in accumulate(aggregates["sizes"], initial=0)
    )
    numbered = with_row_number(
        with_position, ["position"], [F.desc("n"), "token"], "local_index"
    )
    index = F.expr(f"array({feature_offsets})[position] + local_index AS index")
    return numbered.select(
        index, token_feature(), token_value(), "token", "local_index", "n"
    )


def assign_token_indices(counts: DataFrame, first_index: int) -> DataFrame:
    """Assign tokens consecutive ``index`` values in vocabulary order, starting at ``first_index``."""
    numbered = with_row_number(
        counts.select("*", feature_index()),
        [],
        ["position", F.desc("n"), "token"],
        "offset",
    )
    return numbered.selectExpr(f"offset + {first_index} AS index", *counts.columns)


def encode(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the one-hot vector's sorted ``indices`` and its ``vector_size``.

    Out-of-vocabulary tokens are dropped. The remaining columns must uniquely identify each example.
    """
    index_lookup = TokenLookup(vocabulary.select("token", "index", feature_index()))
    group_cols = [column for column in examples.columns if column != "tokens"]
    # Using one aggregate per feature instead of collect_list lets Spark aggregate without sorting.
    feature_aggs = ", ".join(
        f"max(IF(position = {i}, index, NULL))" for i in range(len(FEATURES))
    )
    indices = aliased_exprs(indices=f"sort_array(array_compact(array({feature_aggs})))")
    encoded = index_lookup.join_tokens(examples).groupBy(*group_cols).agg(*indices)
    return encoded.withColumn("vector_size", F.expr(f"{index_lookup.rows}L"))


def to_ml_vector(indices_col: str = "indices", size_col: str = "vector_size") -> Column:
    """Convert the output of :func:`encode` to a sparse ``pyspark.ml`` vector within the JVM."""
    fields = f"'type', 0, 'size', int({size_col}), 'indices', {indices_col}, 'values', array_repeat(1D, size({indices_col}))"
    vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def nonzero_indices(vector: Column) -> Column:
    """Return the indices of the non-zero entries of a sparse or dense ``pyspark.ml`` vector."""
    fields = F.unwrap_udt(vector)
    indices = F.transform(
        fields["values"],
        lambda value, i: F.when(value != 0, F.coalesce(F.get(fields["indices"], i), i)),
    )
    return F.array_compact(indices)


def with_vocabulary_index(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each token's vocabulary ``index``, using -1 for unmatched tokens such as the bias."""
    return lookup_join(df, vocabulary.select("token", "index"), ["token"]).fillna(
        {"index": -1}
    )


def deduplicate_vocabulary_entries(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate valid vocabulary file entries, recording their occurrence counts in ``copies``.

    ``conflict`` flags an index mapped to multiple tokens within a run, or a token mapped to multiple indices.
    """
    valid_lines = parsed_lines.filter("is_valid")
    entries = checkpoint(
        valid_lines.groupBy("run_id", "index", "token").agg(
            F.count("*").alias("copies")
        )
    )
    flagged = entries
    for key in ("index", "token"):
        key_counts = entries.groupBy("run_id", key).agg(
            F.count("*").alias(f"{key}_uses")
        )
        flagged = lookup_join(
            flagged, key_counts.filter(f"{key}_uses > 1"), ["run_id", key]
        )
    has_conflict = F.expr("coalesce(index_uses, token_uses) IS NOT NULL AS conflict")
    return flagged.select(
        "run_id",
        "index",
        "token",
        token_feature(),
        token_value(),
        "copies",
        has_conflict,
    )
