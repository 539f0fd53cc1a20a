"""Jobs that build, export and extend the shared vocabulary, and encode examples with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.tokens import FEATURES
from clickloom.operators.joins import lookup_join
from clickloom.operators.sampling import in_training
from clickloom.operators.vocabulary import (
    nonzero_indices,
    assign_token_indices,
    build_vocabulary,
    count_tokens,
    encode,
    deduplicate_vocabulary_entries,
    to_ml_vector,
    with_vocabulary_index,
)
from clickloom.plans import inputs
from clickloom.sources import run_files
from clickloom.sources.stored import StepJournal


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature value in the loaded logs with its count ``n`` and its shared vocabulary index."""
    return build_vocabulary(count_tokens(inputs.examples(spark, data_dir)))


def encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled example as the nonzero indices of its one-hot vector."""
    labelled = inputs.load_labelled_examples(spark, data_dir)
    examples = storage.checkpoint(
        labelled.select("line_id", "creative", "click", "copies", "tokens")
    )
    return encode(examples.drop("copies"), build_vocabulary(count_tokens(examples)))


def feature_vector_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the examples to ``feature_vectors`` as one-hot vectors compatible with ``pyspark.ml`` estimators.

    Returns the nonzero indices of each stored vector.
    """
    folder = (
        f"{storage.resolve_output_folder(spark, output_dir, 'vectors')}/feature_vectors"
    )
    example_columns = ["line_id", "creative", "click"]
    vectors = encode_examples(spark, data_dir).select(
        *example_columns, to_ml_vector().alias("features")
    )
    stored = storage.write_table(vectors, folder)
    return stored.select(
        *example_columns,
        nonzero_indices(F.col("features")).cast("array<bigint>").alias("indices"),
    )


def active_training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that each creative's model will be trained on.

    ``is_constant`` flags tokens present in every training row, whose weights are not identifiable.
    ``separates`` flags tokens that occur with only one label, whose weights diverge.
    """
    # Count tokens once for both the vocabulary (all examples) and the per-creative counts (training rows only).
    examples = inputs.load_labelled_examples(spark, data_dir).withColumn(
        "creative", F.when(in_training(), F.col("creative"))
    )
    counts = storage.checkpoint(
        count_tokens(examples, "creative", clicks="sum(copies * click)")
    )
    vocabulary = build_vocabulary(
        counts.groupBy("token").agg(*aliased_exprs(n="sum(n)"))
    )
    active_tokens = counts.filter("creative IS NOT NULL")
    row_counts = active_tokens.groupBy("creative").agg(
        *aliased_exprs(training_rows=f"sum(n) DIV {len(FEATURES)}")
    )
    return lookup_join(
        with_vocabulary_index(active_tokens, vocabulary), row_counts, ["creative"]
    ).selectExpr(
        "creative",
        "index",
        "token",
        "n",
        "clicks",
        "n = training_rows AS is_constant",
        "clicks IN (0, n) AS separates",
    )


def vocabulary_tsv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the vocabulary losslessly to ``vocabulary_tsv``, then read it back and return it."""
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'vocabulary')}/vocabulary_tsv"
    run_files.write_tsv(
        shared_vocabulary(spark, data_dir).select("index", "token"), folder
    )
    return run_files.read_tsv(spark, folder, "index bigint, features string")


def extend_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new tokens from the loaded logs to the latest run's vocabulary, preserving existing indices.

    The table is stored in ``extended_vocabulary``, and later calls resume from it. Conflicting entries
    are excluded, but neither their indices nor gaps in the sequence are reused. ``n`` is the
    token's count in the loaded logs.
    """
    journal = StepJournal(
        spark,
        f"{storage.resolve_output_folder(spark, output_dir, 'vocabulary')}/extended_vocabulary",
    )
    vocabulary, counts = run_concurrently(
        spark,
        lambda: journal.latest()
        or journal.append(
            _latest_run_vocabulary(inputs.load_vocabulary_lines(spark, data_dir))
        ),
        lambda: storage.checkpoint(count_tokens(inputs.examples(spark, data_dir))),
    )
    known_tokens = vocabulary.filter("token IS NOT NULL")
    new_tokens = lookup_join(
        counts, known_tokens.select("token"), ["token"], "left_anti"
    )
    if not new_tokens.isEmpty():
        next_index = vocabulary.agg(F.expr("coalesce(max(index) + 1, 0)")).first()[0]
        new_entries = assign_token_indices(new_tokens, next_index).selectExpr(
            "index", "token", "TRUE AS is_new"
        )
        known_tokens = journal.append(vocabulary.union(new_entries)).filter(
            "token IS NOT NULL"
        )
    return lookup_join(known_tokens, counts, ["token"]).selectExpr(
        "index", "token", "is_new", "coalesce(n, 0) AS n"
    )


def _latest_run_vocabulary(lines: DataFrame) -> DataFrame:
    """Return ``(index, token, is_new)`` for the most recently written run; conflicting entries get a null token."""
    run_id = lines.agg(F.expr("max(struct(written_at, run_id)).run_id")).first()[0]
    entries = deduplicate_vocabulary_entries(lines.filter(F.col("run_id") == run_id))
    return entries.selectExpr(
        "index", "IF(conflict, NULL, token) AS token", "FALSE AS is_new"
    )
