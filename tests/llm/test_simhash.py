"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from clickloom.llm import simhash
from clickloom.llm.components import find_connected_components
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, prose


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents of which a third are duplicates or cumulatively edited near duplicates of one text."""
    rng = random.Random(0)
    words = prose(0, 300).split()
    near_duplicates = []
    for i in range(60):
        words[rng.randrange(len(words))] = f"edit{i}"
        near_duplicates.append(make_document(500 - i, " ".join(words)))
    uppercase_copies = [
        make_document(600 + i, prose(0, 300).upper().replace(" ", "\t "))
        for i in range(20)
    ]
    return [
        *(make_document(seed, prose(seed, 40)) for seed in range(1, 140)),
        *near_duplicates,
        *uppercase_copies,
        *corpora.edge_case_documents(),
    ]


def collect_unsigned_groups(groups_df) -> list[tuple]:
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
        for row in groups_df.collect()
    ]


def test_groups_match_reference(spark, rows):
    expected = plain.simhash_groups(rows)
    assert_same_rows(
        collect_unsigned_groups(
            simhash.find_near_duplicate_groups(corpora.make_dataframe(spark, rows))
        ),
        expected,
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, _, group_size in expected
                if group_size > 20
            }
        )
        > 10
    )
    assert {
        component_id for _, fingerprint, component_id, _ in expected if fingerprint == 0
    } == {1000}


def test_groups_match_reference_with_small_tiles_and_lanes(spark, rows, shuffled_joins):
    groups_df = simhash.find_near_duplicate_groups(
        corpora.make_dataframe(spark, rows), tile_rows=8, lane_rows=10
    )
    assert_same_rows(collect_unsigned_groups(groups_df), plain.simhash_groups(rows))


@pytest.mark.parametrize("fingerprints", [10**3, 10**7, 10**11, 10**14])
@pytest.mark.parametrize("radius", [0, 4])
def test_fingerprints_within_hamming_radius_share_lane_at_any_scale(
    spark, fingerprints, radius
):
    rng = random.Random(fingerprints)
    values = [rng.getrandbits(64) for _ in range(300)]
    flipped = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in values
    ]
    nodes_df = spark.createDataFrame(
        [(value - 2**63,) for value in values + flipped], "node long"
    )
    lanes = [
        set(node_lanes)
        for (node_lanes,) in nodes_df.select(
            simhash._assign_lanes(fingerprints, radius, simhash.LANE_ROWS)
        ).collect()
    ]
    assert all(left & right for left, right in zip(lanes, lanes[len(values) :]))


def test_dense_group_yields_spanning_forest_instead_of_all_pairs(spark):
    nodes_df = spark.range(1024).select(
        F.col("id").alias("node"), F.lit(0).alias("lane")
    )
    edges_df = simhash._find_edges(nodes_df, radius=4, tile_rows=1000)
    assert edges_df.count() < 9 * 1024
    assert_same_rows(
        find_connected_components(edges_df), [(node, 0) for node in range(1, 1024)]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 560)
    ]
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 500) for node in [*range(501, 560), 999]
    ]
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, shuffled_joins, capsys):
    docs_df = corpora.make_dataframe(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, plain.simhash_groups(rows))
        if doc_id == component_id
    }
    assert_same_rows([row[:5] for row in deduplicated_df.collect()], representatives)

    deduplicated_df.explain()
    post_join_plan, _ = capsys.readouterr().out.split("Join", 1)
    assert "Exchange" not in post_join_plan
