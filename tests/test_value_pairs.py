"""Co-occurrence counts are exact regardless of how examples are split into blocks and buckets."""

import math
from collections import Counter, defaultdict
from itertools import permutations

from clickloom import settings
from clickloom.operators import value_pairs
from clickloom.operators.token_lookup import TokenLookup
from tests.compare import assert_same_rows
from tests.shuffles import shuffled_rows


def test_cooccurrence_counts_aggregate_across_blocks_and_buckets(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    monkeypatch.setattr(value_pairs, "_BLOCK_ROWS", 70)
    monkeypatch.setattr(value_pairs, "_BUCKET_ROWS", 200)
    cardinalities = [3, 100_000, 90_000]
    offsets = [0, 3, 100_003]
    examples = [(i % 3, i * i % 41 * 2_003, i % 7 * 11_003) for i in range(600)]
    cooccurrences = defaultdict(Counter)
    for values in examples:
        for feature, other in permutations(range(3), 2):
            cooccurrences[feature, other, values[feature]][values[other]] += 1
    expected = [
        (
            *key,
            counts.total(),
            len(counts),
            max(counts.values()),
            sum(n * math.log(n) for n in counts.values()),
        )
        for key, counts in cooccurrences.items()
    ]
    index_rows = [
        ([offset + value for offset, value in zip(offsets, values)],)
        for values in examples
    ]
    encoded_df = spark.createDataFrame(index_rows, "indices array<long>").coalesce(2)
    assert_same_rows(
        value_pairs.compute_cooccurrence_stats(
            encoded_df, cardinalities, len(examples)
        ),
        expected,
    )


def test_large_vocabulary_join_shuffles_only_high_cardinality_features(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.LOOKUP_BYTES, 12_000)
    tokens = "array(concat('dev_', id % 3), IF(id % 10 = 0, concat('ref_', id), 'os_1')) AS tokens"
    examples_df = spark.range(600).selectExpr("id", tokens)
    vocabulary_df = spark.range(400).selectExpr(
        "concat(IF(id < 2, 'dev_', 'ref_'), id) AS token", "id AS index"
    )
    expected_df = examples_df.selectExpr("id", "explode(tokens) AS token").join(
        vocabulary_df, "token", "left"
    )
    joined_df = (
        TokenLookup(vocabulary_df).join_tokens(examples_df).select(expected_df.columns)
    )
    assert_same_rows(joined_df, expected_df)
    assert shuffled_rows(joined_df, "tokens") == 60
