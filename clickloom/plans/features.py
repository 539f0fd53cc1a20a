"""Reports on the 23 features: value distributions, importance and drift."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import binary_entropy, log_odds
from clickloom.functions.times import log_date
from clickloom.functions.tokens import (
    FEATURES,
    contains_delimiter,
    token_feature,
    token_value,
)
from clickloom.operators.examples import MISSING
from clickloom.operators.joins import lookup_join
from clickloom.operators.value_pairs import compute_cooccurrence_stats
from clickloom.operators.vocabulary import build_vocabulary, count_tokens, encode
from clickloom.plans import inputs
from clickloom.storage import checkpoint

_MERGE_GROUPS = 256


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature, including its cardinality, filled nulls, singletons and values containing delimiters."""
    counts_df = count_tokens(inputs.examples(spark, data_dir))
    values_df = counts_df.select(
        token_feature(), token_value(), "n", contains_delimiter("token").alias("unsafe")
    )
    return values_df.groupBy("feature").agg(
        *aliased_exprs(
            distinct_values="count(*)",
            singletons="count_if(n = 1)",
            null_rows=f"sum(IF(value = '{MISSING}', n, 0))",
            empty_rows="sum(IF(value = '', n, 0))",
            unsafe_rows="sum(IF(unsafe, n, 0))",
            top_value="min(struct(-n, value)).value",
            top_rows="max(n)",
            max_length="max(length(value))",
        )
    )


def single_feature_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creative's exact single-feature models: the click rate and log-odds per feature value."""
    labelled_df = inputs.load_labelled_examples(spark, data_dir).filter(
        "creative IS NOT NULL"
    )
    counts_df = count_tokens(labelled_df, "creative", clicks="sum(copies * click)")
    rate_columns = aliased_exprs(click_rate="clicks / n", logit=log_odds("clicks", "n"))
    return counts_df.select(
        "creative", token_feature(), token_value(), "n", "clicks", *rate_columns
    )


def feature_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each creative's features by information gain, the reduction in label entropy from that feature alone."""
    entropies_df = (
        single_feature_models(spark, data_dir)
        .groupBy("creative", "feature")
        .agg(
            *aliased_exprs(
                distinct_values="count(*)",
                label_entropy=binary_entropy("sum(clicks) / sum(n)"),
                conditional_entropy=f"sum(n * {binary_entropy('click_rate')}) / sum(n)",
            )
        )
    )
    gains_df = entropies_df.selectExpr(
        "*", "greatest(round(label_entropy - conditional_entropy, 9), 0) AS gain"
    )
    rank_window = Window.partitionBy("creative").orderBy(F.desc("gain"), "feature")
    return gains_df.withColumn("rank", F.row_number().over(rank_window))


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the functional dependency of each ``other`` feature on each ``feature``.

    Redundant features inflate the vocabulary and make the weights harder to interpret. ``exceptions`` is the
    minimum number of examples to remove for the dependency to hold exactly. ``unexplained`` is the entropy
    ratio H(other | feature) / H(other), or null if ``other`` has only one value.
    """
    examples_df = checkpoint(
        inputs.examples(spark, data_dir).select("line_id", "copies", "tokens")
    )
    # Pair values by vocabulary index, which is collision-free and much smaller than the string.
    vocabulary_df = checkpoint(build_vocabulary(count_tokens(examples_df)))
    feature_totals = (
        vocabulary_df.groupBy("feature")
        .agg(*aliased_exprs(size="count(*)", examples="sum(n)"))
        .collect()
    )
    cardinalities = {row.feature: row.size for row in feature_totals}
    example_count = max((row.examples for row in feature_totals), default=0)
    encoded_df = encode(examples_df.drop("copies"), vocabulary_df)
    cooccurrence_df = compute_cooccurrence_stats(
        encoded_df,
        [cardinalities.get(feature, 0) for feature in FEATURES],
        example_count,
    )
    feature_pairs_df = cooccurrence_df.groupBy("feature", "other").agg(
        *aliased_exprs(
            feature_values="count(*)",
            value_pairs="sum(partners)",
            exceptions="sum(n - commonest)",
        ),
        *aliased_exprs(entropy="ln(sum(n)) - sum(n * ln(n)) / sum(n)"),
        *aliased_exprs(
            remaining="sum(IF(partners = 1, 0, n * ln(n) - of_pairs)) / sum(n)"
        ),
    )
    # Read the entropy of `other` from the row for the reversed pair.
    other_entropy_template = """max_by(IF(feature_values > 1, entropy, NULL), {}feature)
                  OVER (PARTITION BY least(feature, other), greatest(feature, other))"""
    return feature_pairs_df.selectExpr(
        f"array{FEATURES}[feature] AS feature",
        f"array{FEATURES}[other] AS other",
        "feature_values",
        "value_pairs",
        "exceptions",
        f"remaining / IF(other > feature, {other_entropy_template.format('')}, {other_entropy_template.format('-')}) AS unexplained",
    )


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each feature's distribution; ``distance`` is the total variation distance."""
    counts_df = checkpoint(
        count_tokens(
            inputs.examples(spark, data_dir).select("*", log_date()), "log_date"
        )
    )
    daily_totals_df = counts_df.groupBy("log_date").agg(
        *aliased_exprs(examples=f"sum(n) DIV {len(FEATURES)}")
    )
    # Emit each share twice: for its own day and as the baseline for the next day.
    stacked_df = lookup_join(counts_df, daily_totals_df, ["log_date"]).selectExpr(
        "token",
        "stack(2, log_date, n / examples, 0D, date_add(log_date, 1), 0D, n / examples) AS (log_date, now, before)",
    )
    shares_df = stacked_df.groupBy("log_date", "token").agg(
        *aliased_exprs(now="sum(now)", before="sum(before)")
    )
    drift_df = shares_df.groupBy("log_date", token_feature()).agg(
        *aliased_exprs(
            new_values="count_if(before = 0)",
            lost_values="count_if(now = 0)",
            new_row_share="least(sum(IF(before = 0, now, 0)), 1)",
            distance="least(sum(greatest(now - before, 0)), 1)",
            has_both_days="max(now) > 0 AND max(before) > 0",
        )
    )
    return drift_df.filter("has_both_days").drop("has_both_days")


def approx_feature_cardinality(
    spark: SparkSession, data_dir: str, precision_bits: int = 15
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct values per feature.

    Tasks keep one HyperLogLog sketch per day and feature, and only sketches are shuffled. At the
    default precision, the standard error is 0.6%.
    """
    sketches_expr = _sketch_per_feature("hll_sketch_agg", precision_bits)
    daily_sketches_df = (
        inputs.examples(spark, data_dir)
        .groupBy(log_date())
        .agg(*aliased_exprs(sketches=sketches_expr))
    )
    cumulative_sketch_expr = (
        "hll_union_agg(sketch) OVER (PARTITION BY feature ORDER BY log_date)"
    )
    return daily_sketches_df.selectExpr(
        "log_date", "explode(sketches) AS (feature, sketch)"
    ).selectExpr(
        "log_date",
        "feature",
        "hll_sketch_estimate(sketch) AS day_values",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS cumulative_values",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return every feature value occurring in at least ``share`` of the examples, and none below ``share / 2``.

    Tasks keep one frequent-items sketch per feature, with a count error under ``share / 4`` of
    the examples. Sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    examples_df = inputs.examples(spark, data_dir).withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches_df = examples_df.groupBy("merge_group").agg(
        *aliased_exprs(
            examples="count(*)",
            sketches=_sketch_per_feature("approx_top_k_accumulate", max_items_tracked),
        )
    )
    merged_sketches_df = (
        partial_sketches_df.selectExpr(
            "examples", "explode(sketches) AS (feature, sketch)"
        )
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                examples="sum(examples)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
    )
    estimates_df = merged_sketches_df.selectExpr(
        "*",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (token, estimated_rows)",
    )
    frequent_df = estimates_df.filter(f"estimated_rows >= {0.75 * share} * examples")
    return frequent_df.select("feature", token_value(), "estimated_rows")


def _sketch_per_feature(agg_function: str, size: int) -> str:
    """Build a SQL map from each feature to a sketch of its tokens, which unlike raw values are never empty."""
    entries = (
        f"'{feature}', {agg_function}(tokens[{i}], {size})"
        for i, feature in enumerate(FEATURES)
    )
    return f"map({', '.join(entries)})"
