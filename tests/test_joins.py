"""Test that every join strategy matches a standard join and that hot keys are distributed across tasks."""

from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.attribution import with_next_click_delay
from clickloom.operators.joins import AsOfLookup, Lookup, skewed_left_join, lookup_join
from clickloom.operators.scoring import Scorer
from clickloom.operators.token_lookup import TokenLookup
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where half of the rows share one join key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'k0' WHEN id % 3 > 0 THEN concat('k', id % 97) END AS key"
    return spark.range(0, 3_000, numPartitions=24).selectExpr("id", key_expr)


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.range(60).selectExpr(
        "nullif(concat('k', id), 'k59') AS key", "id AS value"
    )


@pytest.fixture
def many_tasks(shuffled_joins, configure):
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.adaptive.enabled", "false")


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(rows, table, either_join, how):
    expected_df = rows.join(table, "key", how)
    assert_same_rows(
        lookup_join(rows, table, ["key"], how).select(expected_df.columns), expected_df
    )


def test_only_tables_measured_as_small_are_broadcast(table, configure):
    configure(settings.LOOKUP_BYTES, 10_000)
    assert Lookup(table, ["key"]).is_small
    assert not Lookup(
        table.withColumn("value", F.expr("repeat('x', 1000)")), ["key"]
    ).is_small


def test_lookup_join_distributes_hot_key_with_duplicate_rows(rows, table, many_tasks):
    assert largest_task_share(lookup_join(rows.drop("id"), table, ["key"])) < 0.15


@pytest.mark.parametrize("identity", ["line_id", "other"])
def test_lookup_join_distributes_hot_key_from_single_partition(
    rows, table, many_tasks, identity
):
    assert (
        largest_task_share(
            lookup_join(
                rows.coalesce(1).withColumnRenamed("id", identity), table, ["key"]
            )
        )
        < 0.15
    )


def test_skewed_join_handles_hot_key_on_both_sides(spark, rows, many_tasks):
    key_expr = "IF(id < 60, 'k0', nullif(concat('k', id % 9), 'k2')) AS key"
    right_df = spark.range(90).selectExpr(key_expr, "id % 7 AS value")
    joined_df = skewed_left_join(rows, right_df, "key", "id")
    expected_df = rows.join(right_df, "key", "left")
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)
    assert largest_task_share(joined_df) < 0.15


def test_skewed_join_distributes_fan_out_from_small_table(spark, rows):
    right_df = spark.range(600).selectExpr("'k0' AS key", "id AS value")
    joined_df = skewed_left_join(rows.coalesce(1), right_df, "key", "id")
    assert joined_df.count() == rows.join(right_df, "key", "left").count()
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("pages, wide_features", [(5, []), (400, ["ref"])])
def test_token_lookup_matches_standard_join(
    spark, rows, many_tasks, keys, pages, wide_features
):
    page_expr = "IF(id % 4 = 0, id % 500, 0)"
    examples_df = rows.selectExpr(
        "*", f"array(concat('dev_', id % 3), concat('ref_', {page_expr})) AS tokens"
    )
    known_tokens = ["dev_0", "dev_1", *(f"ref_{page}" for page in range(pages))]
    entries = [("k0", token, i) for i, token in enumerate(known_tokens)] + [
        ("k1", "dev_2", -1)
    ]
    lookup_df = spark.createDataFrame(
        entries, "key string, token string, value int"
    ).select(*keys, "token", "value")

    token_lookup = TokenLookup(lookup_df, keys)
    expected_df = examples_df.selectExpr("id", "key", "explode(tokens) AS token").join(
        lookup_df, [*keys, "token"], "left"
    )
    joined_df = token_lookup.join_tokens(examples_df)
    assert token_lookup.wide_features == wide_features
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)
    assert largest_task_share(joined_df) < 0.15


def test_score_is_independent_of_token_order(spark, either_join):
    weights = {
        "bias": 0.1,
        **{f"f{i}_x": (-1) ** i * 10.0 ** (i % 7 - 3) / 3 for i in range(20)},
    }
    examples_df = spark.range(200).withColumn(
        "tokens", F.shuffle(F.lit(list(weights)[1:]))
    )
    scored_df = Scorer(
        spark.createDataFrame(weights.items(), "token string, coeff double"), keys=()
    ).score(examples_df)
    assert scored_df.select("matched", "logit").distinct().collect() == [
        (20, pytest.approx(sum(weights.values())))
    ]


def test_as_of_join(spark, either_join):
    start_times = {
        "regular": list(range(0, 100, 5)),
        "bursty": [-7, 40, 40, 41, 42, 99],
        "once": [50],
    }
    versions = [
        (key, i, *interval)
        for key, times in start_times.items()
        for i, interval in enumerate(pairwise([*times, None]))
    ]
    events = [
        (key, time)
        for key in (*start_times, "never", None)
        for time in (None, -(2**63), *range(-10, 110), 2**63 - 1)
    ]

    def get_version_as_of(key: str | None, time: int | None) -> int | None:
        candidates = [
            i
            for i, valid_from in enumerate(start_times.get(key, []))
            if time is not None and valid_from <= time
        ]
        return max(candidates, default=None)

    events_df = spark.createDataFrame(events, "key string, time long")
    history_df = spark.createDataFrame(
        versions, "key string, term int, since long, until long"
    )
    joined_df = AsOfLookup(history_df, "key", "time").join(events_df)
    assert_same_rows(
        joined_df, [(*event, get_version_as_of(*event)) for event in events]
    )


def test_next_click_delay(spark, either_join):
    impressions = [
        (request_id, time)
        for request_id in ("hot", "cold", None)
        for time in (*range(-25, 60), 3, None)
    ]
    clicks = [("hot", time) for time in (-12, 0, 0, 10, 19, 20, 45, None)] + [
        (None, 5),
        ("other", 5),
    ]

    def get_expected_delay(request_id: str | None, time: int | None) -> int | None:
        delays = (
            click_time - time
            for click_request_id, click_time in clicks
            if click_request_id == request_id
            and None not in (click_request_id, click_time, time)
        )
        return min((delay for delay in delays if 0 <= delay <= 10), default=None)

    input_dfs = (
        spark.createDataFrame(events, "adrequestid string, createdtime long")
        for events in (impressions, clicks)
    )
    assert_same_rows(
        with_next_click_delay(*input_dfs, within_ms=10),
        [(*event, get_expected_delay(*event)) for event in impressions],
    )
