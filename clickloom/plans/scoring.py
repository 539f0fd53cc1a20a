"""Apply the stored models to the loaded impressions. None of these jobs needs labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import sigmoid
from clickloom.functions.times import to_epoch_ms
from clickloom.functions.tokens import token_feature
from clickloom.operators import stored_models
from clickloom.operators.joins import AsOfLookup
from clickloom.operators.scoring import CurrentModels, Scorer
from clickloom.operators.segments import get_top_creatives
from clickloom.operators.stored_models import MODEL_KEY
from clickloom.operators.vocabulary import count_tokens
from clickloom.plans import inputs
from clickloom.sources.run_files import rejected_lines

SCORE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def score_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each example with its creative's current model and write the results to the ``scores`` table.

    Scores are null if there is no model. Invalid model lines are skipped and written to ``rejected_model_lines``.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "scoring")
    lines = inputs.model_lines(spark, data_dir)
    models, examples, _ = run_concurrently(
        spark,
        lambda: CurrentModels(lines),
        lambda: inputs.examples(spark, data_dir),
        lambda: rejected_lines(lines).write.parquet(f"{folder}/rejected_model_lines"),
    )
    scored = models.score(
        examples.select("line_id", "creative", "tokens"),
        inputs.build_example_sampler(spark, data_dir),
    )
    scores = scored.selectExpr(
        "line_id", "creative", "run_id", "matched", "logit", "probability", "prediction"
    )
    return storage.write_table(scores, f"{folder}/scores")


def score_as_of_serving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with the model version active at serving time, to avoid leakage from later models."""
    lines = inputs.model_lines(spark, data_dir)
    validity_intervals = stored_models.with_adjacent_versions(
        stored_models.get_model_versions(lines)
    ).select(
        *MODEL_KEY,
        "model_time",
        to_epoch_ms("model_time").alias("since"),
        to_epoch_ms("replaced_at").alias("until"),
    )
    examples = inputs.examples(spark, data_dir).select(
        "line_id", "creative", "createdtime", "tokens"
    )
    version_lookup, scorer = run_concurrently(
        spark,
        lambda: AsOfLookup(validity_intervals, "creative", "createdtime"),
        lambda: Scorer(stored_models.coefficients(lines), MODEL_KEY),
    )
    output_columns = ["line_id", *MODEL_KEY, "model_time"]
    sampler = inputs.build_example_sampler(spark, data_dir)
    scoring_input = version_lookup.join(examples, sampler).select(
        *output_columns, "tokens"
    )
    scored = scorer.score(
        scoring_input, lambda fraction: version_lookup.join(sampler(fraction), sampler)
    )
    return scored.selectExpr(*output_columns, f"{sigmoid('logit')} AS probability")


def best_creatives_per_segment(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Build a serving table of the top ``k`` creatives by score for each observed ad, device and region."""
    models, examples = run_concurrently(
        spark,
        lambda: inputs.current_models(spark, data_dir),
        lambda: inputs.examples(spark, data_dir),
    )
    return get_top_creatives(examples, models, ["dev", "reg"], k).selectExpr(
        "adid", "dev", "reg", "rank", "creative", f"{sigmoid('logit')} AS probability"
    )


def model_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute logit contribution and unseen-value counts per current model and feature."""
    models, examples = _load_models_and_examples(spark, data_dir)
    sampler = inputs.build_example_sampler(spark, data_dir)
    counts = models.runs.join(
        count_tokens(examples, "creative"), "left_semi", keys_like=sampler
    )
    return (
        models.scorer.coefficients.join_distinct(counts)
        .groupBy("creative", token_feature())
        .agg(
            *aliased_exprs(
                n="sum(n)",
                unseen_rows="sum(IF(coeff IS NULL, n, 0))",
                unseen_values="count_if(coeff IS NULL)",
                mean_abs_contribution="sum(n * abs(coalesce(coeff, 0))) / sum(n)",
            )
        )
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate probability percentiles per current model using mergeable sketches with rank error ``1 / accuracy``."""
    models, examples = _load_models_and_examples(spark, data_dir)
    scoring_input = examples.select("line_id", "creative", "tokens")
    scored = models.scorer.score(
        scoring_input, inputs.build_example_sampler(spark, data_dir)
    ).filter("logit IS NOT NULL")
    quantiles = F.percentile_approx(
        F.expr(sigmoid("logit")),
        [percent / 100 for percent in SCORE_PERCENTILES],
        accuracy,
    )
    summaries = scored.groupBy("creative").agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )
    explode_expr = f"explode(map_from_arrays(array{SCORE_PERCENTILES}, quantiles)) AS (percent, probability)"
    return summaries.selectExpr("*", explode_expr).select(
        "creative", "percent", "n", "probability"
    )


def _load_models_and_examples(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: CurrentModels(inputs.model_lines(spark, data_dir)),
        lambda: inputs.examples(spark, data_dir),
    )
