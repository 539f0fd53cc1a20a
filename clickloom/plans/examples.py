"""Label, sample, split and audit the training examples built from the loaded logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.strict_json import is_json
from clickloom.functions.times import log_date
from clickloom.functions.tokens import FEATURE_COLUMNS
from clickloom.operators import sampling
from clickloom.operators.examples import (
    REQUIRED_FEATURES,
    extract_features,
    fill_features,
    has_payloads,
    identify_creatives,
    label_examples,
)
from clickloom.plans import inputs


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression that has all payloads, with its creative (``maindsrowid``), 23 features and label."""
    return inputs.load_labelled_examples(spark, data_dir).selectExpr(
        "line_id",
        "creative AS maindsrowid",
        "rowid",
        "adrequestid",
        "createdtime",
        *FEATURE_COLUMNS,
        "click",
    )


def negative_downsample(
    spark: SparkSession, data_dir: str, sample_size: int = sampling.SAMPLE_SIZE
) -> DataFrame:
    """Downsample negatives by dropping ``sample_size`` unclicked requests, capped at half of all unclicked requests."""
    labelled_df = inputs.load_labelled_examples(spark, data_dir).select(
        "line_id", "adrequestid", "creative", "click"
    )
    return sampling.drop_negatives(labelled_df, sample_size)


def downsampling_losses(
    spark: SparkSession, data_dir: str, sample_size: int = sampling.SAMPLE_SIZE
) -> DataFrame:
    """Count the negatives that downsampling removes per creative and compute the resulting model ``bias_shift``.

    The sample is drawn over all requests, so creatives lose different fractions of their negatives.
    Subtracting the shift from a fitted bias recalibrates probabilities to the true click rate. The shift is
    null for a creative with no remaining negatives.
    """
    labelled_df = inputs.load_labelled_examples(spark, data_dir).filter(
        "adrequestid IS NOT NULL"
    )
    flagged_df = labelled_df.withColumn(
        "removed", sampling.in_negative_sample(labelled_df, sample_size)
    )
    counts_df = (
        flagged_df.filter("creative IS NOT NULL")
        .groupBy("creative")
        .agg(
            *aliased_exprs(
                clicks="sum(click)",
                negatives="count_if(click = 0)",
                removed="count_if(removed)",
            )
        )
    )
    return counts_df.selectExpr(
        "*", "ln(try_divide(negatives, negatives - removed)) AS bias_shift"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable example to the train or test set using a deterministic 70/30 split."""
    return inputs.load_split_examples(spark, data_dir).select(
        "line_id", "adrequestid", "creative", "click", "split"
    )


def creative_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each creative's examples by split and label, and flag whether a model can be trained on them."""
    counts_df = (
        inputs.load_split_examples(spark, data_dir)
        .groupBy("creative")
        .agg(*sampling.split_counts())
    )
    return counts_df.withColumn("trainable", sampling.is_trainable())


def example_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the impressions and clicks that each rule excludes from training and those that are usable."""
    outcome_expr = """
        CASE WHEN exconfig IS NULL THEN 'no_exconfig'
             WHEN dsdata IS NULL THEN 'no_dsdata'
             WHEN dsmetadata_v2 IS NULL THEN 'no_dsmetadata'
             WHEN adrequestid IS NULL THEN 'no_request_id'
             WHEN creative IS NULL THEN 'no_creative'
             ELSE 'usable' END"""
    impressions_df = identify_creatives(inputs.impressions(spark, data_dir))
    outcomes_df = impressions_df.select(
        log_date(), "adrequestid", *aliased_exprs(outcome=outcome_expr)
    )
    labelled_df = label_examples(outcomes_df, inputs.clicks(spark, data_dir))
    counts_df = labelled_df.groupBy("log_date", "outcome").agg(
        *aliased_exprs(impressions="count(*)", clicked="sum(click)")
    )
    return counts_df.selectExpr(
        "*", "impressions / sum(impressions) OVER (PARTITION BY log_date) AS share"
    )


def quarantine_incomplete_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine examples with invalid JSON or a missing required feature, and return them with the failure reasons.

    They are written to ``quarantined_examples``. All others go to ``accepted_examples`` with null features filled.
    """
    validation_dir = storage.resolve_output_folder(spark, output_dir, "validation")
    # A payload with a non-null extracted value is valid JSON, so only the few others need to be validated.
    payload_to_column = {
        "exconfig": "li",
        "dsdata": "html",
        "dsmetadata_v2": "creative",
    }
    validation_columns = {
        "bad_json": _matching_condition_names(
            {
                payload: F.isnull(column) & ~is_json(payload)
                for payload, column in payload_to_column.items()
            }
        ),
        "null_features": _matching_condition_names(
            {feature: F.isnull(feature.lower()) for feature in REQUIRED_FEATURES}
        ),
    }
    examples_df = extract_features(
        inputs.impressions(spark, data_dir).filter(has_payloads()), *payload_to_column
    )
    validated_df = storage.checkpoint(
        examples_df.withColumns(validation_columns).drop("copies", *payload_to_column)
    )
    is_invalid = "size(bad_json) + size(null_features) > 0"
    invalid_df = validated_df.filter(is_invalid).select(
        "line_id", "creative", "bad_json", "null_features"
    )
    accepted_df = fill_features(
        validated_df.filter(f"NOT {is_invalid}").drop("bad_json", "null_features")
    )
    quarantined_df, _ = run_concurrently(
        spark,
        lambda: storage.write_table(
            invalid_df, f"{validation_dir}/quarantined_examples"
        ),
        lambda: accepted_df.write.parquet(f"{validation_dir}/accepted_examples"),
    )
    return quarantined_df


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
