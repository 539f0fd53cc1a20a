"""Test that running totals over range partitions match standard window functions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordering import with_row_number, with_running_totals, top_rows
from tests.compare import assert_same_rows

ORDER = "PARTITION BY part ORDER BY score DESC, id"


@pytest.fixture
def rows(spark, configure) -> DataFrame:
    """Return rows skewed toward one group, with partition coalescing disabled so that it spans multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = [
        "id",
        "IF(id % 4 > 0, 5, id % 11) AS part",
        "nullif(hash(id) % 50, 0) AS score",
    ]
    return spark.range(2_000).selectExpr(*columns)


def test_running_totals(rows):
    totals_df = with_running_totals(
        rows, ["part"], [F.desc("score"), "id"], ids=F.col("id")
    )
    expected_df = rows.selectExpr(
        "id", f"sum(id) OVER ({ORDER})", "sum(id) OVER (PARTITION BY part)"
    )
    assert_same_rows(totals_df.select("id", "ids", "ids_total"), expected_df)


def test_row_number_without_partition_keys(rows):
    numbered_df = with_row_number(rows, [], [F.desc("id")], "place")
    assert_same_rows(
        numbered_df.select("id", "place", "place_total"),
        [(i, 1_999 - i, 2_000) for i in range(2_000)],
    )


def test_top_rows(rows):
    expected = rows.selectExpr("*", f"row_number() OVER ({ORDER}) AS rank").collect()
    assert_same_rows(
        top_rows(rows, ["part"], [F.desc("score"), "id"], 3),
        [row for row in expected if row.rank <= 3],
    )
