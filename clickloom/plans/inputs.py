"""Common job inputs, loaded from the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions.tokens import pooled_tokens, tokens
from clickloom.operators import stored_models
from clickloom.operators.examples import build_examples, label_examples
from clickloom.operators.hot_keys import Sampler, as_sampler
from clickloom.operators.sampling import split_examples
from clickloom.operators.scoring import Scorer
from clickloom.sources.run_files import parse_model_lines, parse_vocabulary_lines
from clickloom.sources.tables import read_table, repartition_for_parsing
from clickloom.storage import checkpoint


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impressions, repartitioned for parsing their JSON payloads."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "ad_impressions"), "line_id"
    )


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unlabelled examples with their features both as columns and as ``tokens``."""
    return build_examples(impressions(spark, data_dir)).select("*", tokens())


def build_example_sampler(spark: SparkSession, data_dir: str) -> Sampler:
    """Build a sampler for :func:`examples` that parses only the sampled impressions."""
    sampler = as_sampler(read_table(spark, data_dir, "ad_impressions"))
    return lambda fraction: build_examples(sampler(fraction)).select("*", tokens())


def load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    source = read_table(spark, data_dir, "ad_impressions")
    return label_examples(
        examples(spark, data_dir), clicks(spark, data_dir), source=source
    )


def load_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and test examples with only the columns needed for fitting and scoring."""
    split = split_examples(load_labelled_examples(spark, data_dir))
    return split.selectExpr(
        "line_id", "adrequestid", "creative", "split", "click", "copies", "tokens"
    )


def load_pooled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the train and test examples, with tokens for a model pooled across all creatives."""
    return checkpoint(
        load_split_examples(spark, data_dir)
        .drop("adrequestid")
        .withColumn("tokens", pooled_tokens())
    )


def model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_model_lines(read_table(spark, data_dir, "model_lines"))


def load_vocabulary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vocabulary_lines(read_table(spark, data_dir, "vocab_lines"))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_models.current_models(model_lines(spark, data_dir))


def load_scored_examples(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    """Load the labelled examples whose creative has a current model, and add that model's ``logit``."""
    scorer, labelled = run_concurrently(
        spark,
        lambda: Scorer(current_models(spark, data_dir)),
        lambda: load_labelled_examples(spark, data_dir),
    )
    scoring_input = labelled.select(
        "line_id", "creative", "click", "copies", "tokens", *extra_columns
    )
    return scorer.score(scoring_input, build_example_sampler(spark, data_dir)).filter(
        "logit IS NOT NULL"
    )
