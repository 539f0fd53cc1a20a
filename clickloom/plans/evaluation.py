"""Evaluate the stored models against the clicks in the loaded logs."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import log_loss
from clickloom.functions.times import log_date, to_epoch_ms
from clickloom.operators import evaluation, stored_models
from clickloom.operators.joins import Lookup
from clickloom.operators.scoring import Scorer, build_variant_scorer
from clickloom.plans import inputs

# A challenger has to beat the champion's log-loss by more than floating-point noise.
_MIN_LOSS_IMPROVEMENT = 1e-9


def evaluate_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's confusion counts and summary-file metrics, including the non-standard recall."""
    return evaluation.with_summary_metrics(_compute_confusion_counts(spark, data_dir))


def weighted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's standard precision, recall and F1, for clicks and weighted over both classes."""
    return _compute_confusion_counts(spark, data_dir).select(
        "creative", "n", *evaluation.class_metrics()
    )


def ranked_auc_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's AUC, average precision and log-loss from scores rather than 0/1 predictions."""
    return evaluation.ranking_metrics(
        inputs.load_scored_examples(spark, data_dir), ["creative"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str, step_pct: int = 5) -> DataFrame:
    """Evaluate each current model at thresholds ``step_pct`` percent apart and flag the threshold with the best F1."""
    return evaluation.threshold_metrics(
        inputs.load_scored_examples(spark, data_dir),
        ["creative"],
        range(step_pct, 100, step_pct),
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration, lift and gains of the current models over all traffic, by exact score decile."""
    return evaluation.decile_lift(inputs.load_scored_examples(spark, data_dir))


def approx_daily_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.004
) -> DataFrame:
    """Estimate the AUC of the current models on each day's traffic, to within ``max_error``."""
    return evaluation.approximate_auc(
        inputs.load_scored_examples(spark, data_dir, log_date()),
        ["log_date"],
        max_error,
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each creative's latest model with its previous one, on traffic since the latest was written."""
    (model_pairs, scorer), labelled_df = run_concurrently(
        spark,
        lambda: _build_champion_challenger_pairs(inputs.model_lines(spark, data_dir)),
        lambda: inputs.load_labelled_examples(spark, data_dir),
    )
    sampler = inputs.build_example_sampler(spark, data_dir)
    evaluation_df = model_pairs.join(
        labelled_df, "left_semi", where="createdtime >= from_ms", keys_like=sampler
    )
    losses_df = (
        scorer.score(
            evaluation_df.select("line_id", "creative", "click", "tokens"), sampler
        )
        .groupBy("creative")
        .agg(
            *aliased_exprs(
                n="count(*)",
                **{
                    f"{role}_log_loss": f"avg({log_loss(role)})"
                    for role in scorer.logits
                },
            )
        )
    )
    return model_pairs.table.join(losses_df, "creative", "left").selectExpr(
        "creative",
        "champion_run",
        "challenger_run",
        "coalesce(n, 0) AS n",
        "champion_log_loss",
        "challenger_log_loss",
        f"IF(champion_log_loss - challenger_log_loss > {_MIN_LOSS_IMPROVEMENT}, challenger_run, champion_run) AS winner_run",
    )


def _build_champion_challenger_pairs(lines: DataFrame) -> tuple[Lookup, Scorer]:
    """Return a lookup of the latest two runs per creative with at least two, and a scorer that applies both at once."""
    history_df = stored_models.with_adjacent_versions(
        stored_models.get_model_versions(lines)
    )
    latest_df = history_df.filter("next_run_id IS NULL AND previous_run_id IS NOT NULL")
    run_columns = aliased_exprs(champion_run="previous_run_id", challenger_run="run_id")
    model_pairs = Lookup(
        latest_df.select(
            "creative", *run_columns, to_epoch_ms("model_time").alias("from_ms")
        ),
        ["creative"],
    )
    paired_lines_df = model_pairs.join(
        lines, "inner", where="run_id IN (champion_run, challenger_run)"
    )
    coefficients_df = stored_models.coefficients(paired_lines_df, "champion_run")
    role_conditions = {
        "champion": "run_id = champion_run",
        "challenger": "run_id != champion_run",
    }
    return model_pairs, build_variant_scorer(
        coefficients_df, ["creative"], **role_conditions
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.load_scored_examples(spark, data_dir)
        .groupBy("creative")
        .agg(*aliased_exprs(n="sum(copies)"), *evaluation.confusion_counts())
    )
