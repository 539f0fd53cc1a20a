"""Pooled models whose tokens exceed the optimizer's memory limit give the same scores without persisting every pass."""

import pytest

from clickloom import settings
from clickloom.operators.fitting import central, fit_models, sharded
from tests.compare import assert_same_rows
from tests.shuffles import shuffled_rows


@pytest.fixture
def held_centrally(monkeypatch) -> list[int]:
    """Record the number of tokens held by the central optimizers in each fit."""
    original_fit, token_counts = central.fit, []

    def fit_spy(shards, common, *args):
        token_counts.append(common.count())
        return original_fit(shards, common, *args)

    monkeypatch.setattr(central, "fit", fit_spy)
    return token_counts


@pytest.mark.parametrize("lies_together", [False, True])
def test_large_pool_is_shuffled_only_when_underpartitioned(
    spark, configure, monkeypatch, lies_together
):
    tokens = "array(concat('dev_', id % 3), concat('zip_', id % 50)) AS tokens"
    ids = spark.range(0, 1_200, numPartitions=1 if lies_together else 8)
    df = ids.selectExpr(
        "id AS line_id", tokens, "int(id % 7 < id % 3) AS click", "1L AS copies"
    )
    expected = fit_models(df, keys=(), l2=0.1).collect()
    packed_dfs = []
    original_pack = sharded.ShardedFit._pack_shards

    def pack_shards_spy(sharded_fit, training):
        sharded_fit.min_shards = 8
        packed_dfs.append(original_pack(sharded_fit, training))
        return packed_dfs[-1]

    monkeypatch.setattr(sharded.ShardedFit, "_pack_shards", pack_shards_spy)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    configure(settings.FIT_BYTES, 8_000)
    assert_same_rows(fit_models(df, keys=(), l2=0.1), expected, tolerance=1e-6)
    assert shuffled_rows(packed_dfs[0], "tokens") == (1_200 if lies_together else 0)
    shard_ids, shard_sizes = zip(*packed_dfs[0].select("shard", "rows").collect())
    assert (
        len(set(shard_ids)) == len(shard_ids)
        and sum(shard_sizes) == 1_200
        and max(shard_sizes) < 200
    )
