"""Model tables too large to broadcast give identical scores without shuffling token strings."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.scoring import Scorer
from tests.shuffles import shuffled_bytes, shuffled_rows

NUM_EXAMPLES = 1_200


def page(id_expr: str) -> str:
    return f"concat('ref_', repeat('x', 300), {id_expr})"


@pytest.fixture
def models(spark) -> DataFrame:
    token = f"CASE id DIV 40 WHEN 0 THEN 'bias' WHEN 1 THEN 'dev_é' WHEN 2 THEN NULL ELSE {page('id % 13')} END"
    return spark.range(400).selectExpr(
        "concat('c', id % 40) AS creative", f"{token} AS token", "sin(id) AS coeff"
    )


@pytest.fixture
def examples(spark) -> DataFrame:
    """Return skewed examples, half of which share one creative.

    Some have a null creative or no matching model, and some tokens are unknown, null or duplicated.
    """
    creative = "CASE WHEN id % 2 = 0 THEN 'c0' WHEN id % 9 > 0 THEN concat('c', id % 47) END AS creative"
    tokens = f"array({page('id % 17')}, {page('id % 5')}, array('dev_é', 'dev_É', NULL)[id % 3])"
    ids = spark.range(0, NUM_EXAMPLES, numPartitions=3)
    return ids.selectExpr(
        "id AS line_id", creative, f"IF(id % 101 > 0, {tokens}, NULL) AS tokens"
    )


def test_examples_are_shuffled_once_without_token_strings(models, examples, configure):
    expected = sorted(Scorer(models).score(examples).collect())
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.LOOKUP_BYTES, 12_000)
    configure(settings.HOT_KEY_ROWS, 36)
    scored_df = Scorer(models).score(examples)
    assert sorted(scored_df.collect()) == expected
    assert shuffled_bytes(scored_df, "line_id") < 120 * NUM_EXAMPLES
    assert shuffled_rows(scored_df, "line_id") == NUM_EXAMPLES
    assert (
        max(
            size
            for _, size in scored_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < NUM_EXAMPLES / 4
    )


def test_scores_match_when_vocabulary_is_too_large_to_broadcast(
    models, examples, configure
):
    expected = sorted(Scorer(models).score(examples).collect())
    configure(settings.LOOKUP_BYTES, 12_000)
    unused_models_df = examples.selectExpr(
        "concat('d', line_id)", page("line_id"), "1D"
    ).limit(100)
    assert (
        sorted(Scorer(models.union(unused_models_df)).score(examples).collect())
        == expected
    )


@pytest.mark.parametrize(("known", "width"), [(255, 1), (257, 2), (65_537, 3)])
def test_shuffled_token_ids_use_minimal_byte_width(spark, configure, known, width):
    def token_sql(id_expr: str) -> str:
        return f"IF({id_expr} = 0, 'bias', format_string('t_%05d', {id_expr}))"

    weight_exprs = (
        "concat('c', id % 3) AS creative",
        f"{token_sql('id DIV 3')} AS token",
        "sin(id) AS coeff",
    )
    models_df = spark.range(3 * known).selectExpr(*weight_exprs)
    tokens = f"transform(sequence(0, 22), i -> {token_sql(f'{known - 1} - (id * 101 + i) % {known - 1}')}) AS tokens"
    examples_df = spark.range(NUM_EXAMPLES).selectExpr(
        "id AS line_id", "concat('c', id % 4) AS creative", tokens
    )
    expected = sorted(Scorer(models_df).score(examples_df).collect())
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.LOOKUP_BYTES, 40 * known)
    scored_df = Scorer(models_df).score(examples_df)
    assert sorted(scored_df.collect()) == expected
    assert shuffled_rows(scored_df, "line_id") == NUM_EXAMPLES
    assert shuffled_bytes(scored_df, "line_id") <= (64 + 24 * width) * NUM_EXAMPLES
