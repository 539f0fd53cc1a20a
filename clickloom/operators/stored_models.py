"""Build models from parsed model file lines and resolve each creative's current version.

The entries for a run and creative form a model only if they include a bias. A model's timestamp is
the time its bias was written, with ties broken by run id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.tokens import BIAS
from clickloom.operators.joins import lookup_join

MODEL_KEY = ["creative", "run_id"]


def coefficients(parsed_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid lines by run, creative and token, keeping the last by file path and line number."""
    last_entry = F.expr(
        "max_by(struct(coeff, written_at), struct(file_path, line_no)) AS last"
    )
    group_cols = [*MODEL_KEY, "token", *extra_cols]
    return (
        parsed_lines.filter("is_valid")
        .groupBy(*group_cols)
        .agg(last_entry)
        .select(*group_cols, "last.*")
    )


def get_model_versions(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per model: ``(creative, run_id, model_time, bias)``."""
    # Prefilter on the raw text to skip parsing for nearly all lines.
    bias_lines = parsed_lines.filter(rf"contains(line_text, '#{BIAS}\t')").filter(
        f"token = '{BIAS}'"
    )
    return coefficients(bias_lines).selectExpr(
        *MODEL_KEY, "written_at AS model_time", "coeff AS bias"
    )


def newest(model_versions: DataFrame) -> DataFrame:
    """Return the latest model version for each creative."""
    value_cols = [column for column in model_versions.columns if column != "creative"]
    latest_version = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct(model_time, run_id)) AS last"
    )
    return (
        model_versions.groupBy("creative")
        .agg(latest_version)
        .select("creative", "last.*")
    )


def with_adjacent_versions(model_versions: DataFrame) -> DataFrame:
    """Add each version's previous and next run ids and the time it was replaced.

    Each window partition has one row per retraining of a creative, regardless of its traffic volume.
    """
    version_window = Window.partitionBy("creative").orderBy("model_time", "run_id")
    return model_versions.withColumns(
        {
            "previous_run_id": F.lag("run_id").over(version_window),
            "next_run_id": F.lead("run_id").over(version_window),
            "replaced_at": F.lead("model_time").over(version_window),
        }
    )


def get_model_coefficients(parsed_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the coefficients of ``versions``, keeping its columns. Other runs aren't shuffled."""
    extra_cols = [column for column in versions.columns if column not in MODEL_KEY]
    return coefficients(
        lookup_join(parsed_lines, versions, MODEL_KEY, "inner"), *extra_cols
    ).drop("written_at")


def current_models(parsed_lines: DataFrame) -> DataFrame:
    """Return ``(creative, token, coeff, run_id, model_time)`` for each creative's latest model."""
    current_coeffs = get_model_coefficients(
        parsed_lines, newest(get_model_versions(parsed_lines).drop("bias"))
    )
    return current_coeffs.selectExpr(
        "creative", "token", "coeff", "run_id", "model_time"
    )


def compute_model_drift(parsed_lines: DataFrame) -> DataFrame:
    """Compute drift metrics between consecutive model versions of each creative.

    Each coefficient is emitted for both the previous and next version comparisons, avoiding a self-join.
    """
    versions = with_adjacent_versions(get_model_versions(parsed_lines)).select(
        *MODEL_KEY, "previous_run_id", "next_run_id"
    )
    stacked = get_model_coefficients(parsed_lines, versions).selectExpr(
        "creative",
        "token",
        "stack(2, run_id, previous_run_id, coeff, NULL, next_run_id, run_id, NULL, coeff)"
        " AS (run_id, previous_run_id, new, old)",
    )
    pair_key = [*MODEL_KEY, "previous_run_id"]
    coeff_pairs = (
        stacked.dropna(subset=pair_key)
        .groupBy(*pair_key, "token")
        .agg(*aliased_exprs(new="max(new)", old="max(old)"))
    )
    is_weight = f"token != '{BIAS}'"
    return coeff_pairs.groupBy(*pair_key).agg(
        *aliased_exprs(
            bias_change=f"max(IF({is_weight}, NULL, new - old))",
            added="count_if(old IS NULL)",
            removed="count_if(new IS NULL)",
            shared=f"count_if({is_weight} AND new IS NOT NULL AND old IS NOT NULL)",
            sign_flips=f"count_if({is_weight} AND sign(new) * sign(old) < 0)",
            distance=f"sqrt(sum(IF({is_weight}, pow(coalesce(new, 0) - coalesce(old, 0), 2), 0)))",
        )
    )
