"""Model registry jobs: merge runs, promote new models, and publish each creative's current model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import log_loss
from clickloom.operators import stored_models
from clickloom.operators.joins import Lookup, lookup_join
from clickloom.operators.scoring import build_variant_scorer
from clickloom.plans import inputs
from clickloom.sources import run_files

# Publishing alternates between these two folders (blue-green deployment).
_PUBLISH_FOLDERS = ("current-a", "current-b")


def publish_current_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one cleaned model file per creative, then read the files back and return their lines.

    ``models_current.txt`` points to the active folder. New files overwrite the inactive folder and the pointer
    is switched last, so a complete set of models is always available. The write is skipped if nothing changed.
    """
    output_dir = storage.resolve_output_folder(spark, output_dir, "publish")
    models = storage.checkpoint(inputs.current_models(spark, data_dir))
    pointer_path = f"{output_dir}/models_current.txt"
    slot = (
        storage.read_text_file(spark, pointer_path).removeprefix("models_")
        if storage.exists(spark, pointer_path)
        else None
    )
    if (
        not slot
        or not run_files.verify_model_files(models, output_dir, slot)
        .filter("NOT is_written")
        .isEmpty()
    ):
        slot = next(name for name in _PUBLISH_FOLDERS if name != slot)
        run_files.write_models(models, output_dir, slot)
        storage.replace_text_atomic(spark, pointer_path, f"models_{slot}")
    folder = run_files.run_folder(output_dir, "models", slot)

    # Creative ids in the lines may have been sanitized, so map each file to its creative by model name.
    creative_lookup = models.filter("token = 'bias'").select(
        run_files.model_name(), "creative"
    )
    lines = run_files.read_model_files(spark, folder).select(
        run_files.model_name_from_path(), "line_no", "line_text"
    )
    return lookup_join(lines, creative_lookup, ["model"]).selectExpr(
        "creative",
        "line_no",
        r"substring_index(line_text, '\t', 1) AS entry",
        r"double(substring_index(line_text, '\t', -1)) AS coeff",
        "line_text AS line",
    )


def _decide_promotions(
    candidates: DataFrame, incumbents: DataFrame, holdout: DataFrame, day: date
) -> DataFrame:
    """Return each creative's log losses, promotion decision, and a ``model_time`` later than its incumbent's."""
    columns = ["creative", "token", "coeff"]
    models = incumbents.select(*columns, "model_time").unionByName(
        candidates.select(columns), allowMissingColumns=True
    )
    scorer = build_variant_scorer(
        models,
        ["creative"],
        candidate="model_time IS NULL",
        incumbent="model_time IS NOT NULL",
    )
    losses = {
        f"{variant}_log_loss": f"sum(copies * {log_loss(variant)}) / sum(copies)"
        for variant in scorer.logits
    }
    metrics = (
        scorer.score(holdout)
        .groupBy("creative")
        .agg(*aliased_exprs(test_rows="sum(copies)", **losses))
    )
    creatives = (
        models.filter("token = 'bias'")
        .groupBy("creative")
        .agg(*aliased_exprs(serving_since="max(model_time)"))
    )
    return creatives.join(metrics, "creative", "left").selectExpr(
        "creative",
        "coalesce(test_rows, 0) AS test_rows",
        *losses,
        """CASE WHEN serving_since IS NULL THEN 'first'
                WHEN candidate_log_loss < incumbent_log_loss THEN 'promoted'
                ELSE 'kept' END AS decision""",
        f"greatest(TIMESTAMP_NTZ '{day + timedelta(days=1)}', serving_since + INTERVAL 1 MICROSECOND) AS model_time",
    )
