"""Import and inspect model and vocabulary artifacts from previous runs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.tokens import explode_tokens, token_feature, token_value
from clickloom.operators import stored_models
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.operators.ordering import top_rows
from clickloom.operators.stored_models import MODEL_KEY
from clickloom.operators.vocabulary import deduplicate_vocabulary_entries
from clickloom.plans import inputs
from clickloom.sources import run_files


def archive_run_files(spark: SparkSession, runs_dir: str, data_dir: str) -> DataFrame:
    """Store the model and vocabulary files under ``runs_dir`` as the tables ``model_lines`` and ``vocab_lines``.

    Returns file and line counts per run and table.
    """
    readers = {
        "model_lines": run_files.read_model_files,
        "vocab_lines": run_files.read_vocabulary_files,
    }
    written_tables = (
        storage.write_table(
            read(spark, runs_dir), f"{data_dir}/{name}.parquet"
        ).withColumn("table", F.lit(name))
        for name, read in readers.items()
    )
    count_exprs = aliased_exprs(files="count_if(line_no = 1)", lines="count(*)")
    return (
        reduce(DataFrame.union, written_tables)
        .groupBy("run_id", "table")
        .agg(*count_exprs)
    )


def import_model_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid model lines to the ``coefficients`` table and invalid ones to ``rejected_model_lines``.

    ``in_model`` is false for entries whose run and creative have no bias and so can't be used for scoring.
    """
    lines = inputs.model_lines(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir, "import")

    def build_coefficients() -> DataFrame:
        entries = lookup_join(
            stored_models.coefficients(lines),
            stored_models.get_model_versions(lines),
            MODEL_KEY,
        )
        in_model = F.expr("bias IS NOT NULL AS in_model")
        return entries.select(
            "run_id",
            "creative",
            "token",
            token_feature(),
            token_value(),
            "coeff",
            "written_at",
            in_model,
        )

    return _import_lines(
        lines, build_coefficients, folder, "coefficients", "rejected_model_lines"
    )


def import_vocabulary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid vocabulary lines to the ``vocabularies`` table and invalid ones to ``rejected_vocab_lines``."""
    lines = inputs.load_vocabulary_lines(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir, "import")
    return _import_lines(
        lines,
        lambda: deduplicate_vocabulary_entries(lines),
        folder,
        "vocabularies",
        "rejected_vocab_lines",
    )


def run_artifact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues and out-of-vocabulary model tokens in each stored run's files."""
    model_lines = inputs.model_lines(spark, data_dir)
    vocab_lines = inputs.load_vocabulary_lines(spark, data_dir)
    weights = model_lines.filter("is_valid")
    vocab_entries = deduplicate_vocabulary_entries(vocab_lines)

    files = model_lines.groupBy("run_id", "file_path").agg(
        *aliased_exprs(rejected="count_if(NOT is_valid)")
    )
    creatives = weights.groupBy(*MODEL_KEY).agg(
        *aliased_exprs(has_bias="bool_or(token = 'bias')")
    )
    indices = vocab_entries.groupBy("run_id", "index").agg(
        *aliased_exprs(conflicts="count_if(conflict)")
    )
    model_tokens = weights.filter("token != 'bias'").selectExpr(
        "run_id", "token", "FALSE AS listed"
    )
    vocab_tokens = vocab_lines.filter("is_valid").selectExpr(
        "run_id", "token", "TRUE AS listed"
    )
    tokens = (
        model_tokens.union(vocab_tokens)
        .groupBy("run_id", "token")
        .agg(*aliased_exprs(listed="bool_or(listed)"))
    )

    def aggregate_by_run(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("run_id").agg(*aliased_exprs(**agg_exprs))

    run_metrics = [
        aggregate_by_run(
            files, model_files="count(*)", rejected_model_lines="sum(rejected)"
        ),
        aggregate_by_run(vocab_lines, rejected_vocab_lines="count_if(NOT is_valid)"),
        aggregate_by_run(
            creatives, models="count_if(has_bias)", biasless="count_if(NOT has_bias)"
        ),
        aggregate_by_run(
            indices,
            vocabulary_size="count(*)",
            index_gaps="max(index) + 1 - count(*)",
            conflicts="sum(conflicts)",
        ),
        aggregate_by_run(tokens, unknown_tokens="count_if(NOT listed)"),
    ]
    return reduce(
        lambda left, right: left.join(right, "run_id", "full"), run_metrics
    ).fillna(0)


def index_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current model to a sparse vector over its run's vocabulary.

    ``unmatched`` counts tokens with no index. Each row holds 16 bytes per matched line of one model file.
    """
    vocab_entries, models = run_concurrently(
        spark,
        lambda: deduplicate_vocabulary_entries(
            inputs.load_vocabulary_lines(spark, data_dir)
        ).filter("NOT conflict"),
        lambda: inputs.current_models(spark, data_dir),
    )
    indexed = lookup_join(
        models,
        vocab_entries.filter("token != 'bias'").select("run_id", "token", "index"),
        ["run_id", "token"],
    )
    vectors = indexed.groupBy(*MODEL_KEY).agg(
        *aliased_exprs(
            bias="max(IF(token = 'bias', coeff, NULL))",
            entries="sort_array(collect_list(IF(index IS NULL, NULL, struct(index, coeff))))",
            unmatched="count_if(index IS NULL) - 1",
        )
    )
    return vectors.selectExpr(
        *MODEL_KEY,
        "bias",
        "entries.index AS indices",
        "entries.coeff AS coeffs",
        "unmatched",
    )


def model_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each creative's model drift between consecutive runs."""
    return stored_models.compute_model_drift(inputs.model_lines(spark, data_dir))


def top_model_coefficients(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each current model's top ``k`` positive and negative coefficients, with their example counts."""
    join_keys = ["creative", "token"]

    def build_top_k_lookup() -> Lookup:
        weights = inputs.current_models(spark, data_dir).filter(
            "token != 'bias' AND coeff != 0"
        )
        with_direction = weights.selectExpr(
            "creative", "IF(coeff > 0, 'up', 'down') AS direction", "token", "coeff"
        )
        return Lookup(
            top_rows(
                with_direction,
                ["creative", "direction"],
                [F.abs("coeff").desc(), "token"],
                k,
            ),
            join_keys,
        )

    top_k, examples = run_concurrently(
        spark, build_top_k_lookup, lambda: inputs.examples(spark, data_dir)
    )
    sampler = inputs.build_example_sampler(spark, data_dir)
    key_exprs = ["creative", explode_tokens()]
    matched = top_k.join(
        examples.select(key_exprs),
        "left_semi",
        keys_like=lambda fraction: sampler(fraction).select(key_exprs),
    )
    return top_k.table.join(
        matched.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        "creative",
        "direction",
        "rank",
        "token",
        "coeff",
        "coalesce(count, 0) AS support",
    )


def _import_lines(
    lines: DataFrame,
    build_table: Callable[[], DataFrame],
    folder: str,
    table: str,
    rejects_table: str,
) -> DataFrame:
    written_table, _ = run_concurrently(
        lines.sparkSession,
        lambda: storage.write_table(build_table(), f"{folder}/{table}"),
        lambda: run_files.rejected_lines(lines).write.parquet(
            f"{folder}/{rejects_table}"
        ),
    )
    return written_table
