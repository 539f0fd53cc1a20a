"""Deterministic sampling and train/test splitting.

Every assignment is based on a hash of the request ID. Results are therefore independent of row order,
partitioning and retries, and examples from the same request always stay together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.operators.examples import count_copies
from clickloom.storage import checkpoint

# Daily job defaults: number of unclicked requests to drop, training fraction and split seed.
SAMPLE_SIZE = 100_000
TRAIN_SHARE = 0.7
SPLIT_SEED = 42

# Length of the hex prefix used to bucket digests, which gives at most 4,096 buckets.
_BUCKET_DIGITS = 3


def _request_digest(salt: str) -> Column:
    return F.expr(f"md5(concat('{salt}#', adrequestid))")


def drop_negatives(examples_df: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Drop the examples selected by :func:`in_negative_sample` and those without a request ID."""
    valid_df = examples_df.filter(F.col("adrequestid").isNotNull())
    return valid_df.filter(~in_negative_sample(valid_df, sample_size))


def in_negative_sample(
    examples_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Return a predicate selecting exactly ``sample_size`` unclicked requests, capped at half of them.

    The sample consists of the requests with the smallest digests. A histogram of digest prefixes
    locates the cutoff without a global sort, so membership is a comparison and needs no join.
    Only the ``adrequestid`` and ``click`` columns are read.
    """
    if sample_size < 0:
        raise ValueError("The sample size can't be negative.")
    sort_key = F.concat(_request_digest("drop"), F.col("adrequestid"))
    bucket = F.substring("position", 1, _BUCKET_DIGITS)
    unclicked_df = (
        examples_df.filter("click = 0 AND adrequestid IS NOT NULL")
        .select("adrequestid")
        .distinct()
    )
    negatives_df = checkpoint(unclicked_df.select(sort_key.alias("position")))

    histogram = sorted(negatives_df.groupBy(bucket).count().collect())
    remaining = min(sample_size, sum(count for _, count in histogram) // 2)
    if remaining == 0:
        return F.lit(False)
    for cutoff_bucket, count in histogram:
        if remaining <= count:
            break
        remaining -= count
    bucket_sample_df = (
        negatives_df.filter(bucket == cutoff_bucket)
        .orderBy("position")
        .limit(remaining)
    )
    return (F.col("click") == 0) & (
        sort_key <= bucket_sample_df.agg(F.max("position")).first()[0]
    )


def in_training(train_fraction: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """Return whether an example's request is in the training split, or null if it has no request ID."""
    if not 0 < train_fraction < 1:
        raise ValueError("The share of training rows must lie between 0 and 1.")
    return (
        F.substring(_request_digest(str(seed)), 1, 8)
        < f"{int(train_fraction * 16**8):08x}"
    )


def split_examples(
    examples_df: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return the examples that have a creative and a request ID, with ``split`` set to 'train' or 'test'."""
    valid_df = examples_df.filter("creative IS NOT NULL AND adrequestid IS NOT NULL")
    return valid_df.withColumn(
        "split", F.when(in_training(train_fraction, seed), "train").otherwise("test")
    )


def filter_train_split(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter("split = 'train'")


def fold(num_folds: int) -> Column:
    """Return an example's zero-based cross-validation fold."""
    return (
        F.conv(F.substring(_request_digest("fold"), 1, 8), 16, 10).cast("long")
        % num_folds
    ).cast("int")


def split_counts() -> list[Column]:
    """Return aggregates that count the total, unclicked and clicked examples in each split."""
    label_conditions = {"dp": "TRUE", "non_click": "click = 0", "click": "click = 1"}
    return aliased_exprs(
        **{
            f"{split}_{name}": count_copies(f"split = '{split}' AND {condition}")
            for split in ("train", "test")
            for name, condition in label_conditions.items()
        }
    )


def is_trainable() -> Column:
    """Return whether the training split contains both labels, based on :func:`split_counts`."""
    return F.expr("train_click > 0 AND train_non_click > 0")
