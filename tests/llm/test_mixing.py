"""Test that mixing meets each source's target size and samples documents without bias."""

from collections import Counter, defaultdict

import pytest

from clickloom.llm import mixing
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document

SETTINGS = {"weigh": mixing.cycled_weights([3, 1, 2]), "volume": 1.5, "max_copies": 2}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["hot"] * 5 + [
        "Z",
        "a",
        "a",
        "é",
        "\uffff",
        "\U0001f381",
        "\U0001f381",
        None,
    ]
    regular_rows = [
        make_document(i, "word " * (5 + i * 37 % 90), sources[i % len(sources)])
        for i in range(900)
    ]
    edge_cases = [
        row for row in corpora.edge_case_documents() if (row[4] or 0) < 10_000
    ]
    return [
        *regular_rows,
        *edge_cases,
        make_document(950, "", "empty"),
        *[make_document(951, "same row", "a")] * 200,
    ]


@pytest.fixture(scope="module")
def planned(spark, rows) -> list:
    return mixing.with_copy_counts(
        corpora.make_dataframe(spark, rows), **SETTINGS, fan_in=8
    ).collect()


def test_each_source_is_within_half_a_document_of_target(rows, planned):
    assert_same_rows(
        [(*row[:5], row.size) for row in planned],
        [(*row, len(plain.words(row[1]))) for row in rows],
    )
    by_source = defaultdict(list)
    for row in planned:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.source_target_sizes(
        sizes,
        {source: [3, 1, 2][i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    for source, source_rows in by_source.items():
        assert_same_rows(
            {(row.source_size, row.target) for row in source_rows},
            [(sizes[source], float(targets[source]))],
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} in ({0}, {1}, {2}, {0, 1}, {1, 2})


def test_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, rows, planned, shuffled_joins, configure
):
    configure("spark.sql.shuffle.partitions", 3)
    actual = mixing.with_copy_counts(
        corpora.make_dataframe(spark, rows[::-1]).repartition(5), **SETTINGS, fan_in=8
    )
    assert_same_rows(actual, planned)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [make_document(i, "word " * (1, 40)[i % 2]) for i in range(4000)]
    planned = mixing.with_copy_counts(
        corpora.make_dataframe(spark, rows), mixing.named_weights({"web": 1}), 0.3, 1
    )
    assert dict(planned.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 40: 0.3}, abs=0.03
    )


def test_mix_upsamples_whole_rows(spark):
    rows = [*corpora.edge_case_documents(), make_document(1, "not wanted", "spam")]
    docs = corpora.make_dataframe(spark, rows)
    mixed = mixing.mix(
        docs, mixing.named_weights({"spam": 0}, others=1), volume=9, max_copies=3
    )
    assert mixed.columns == docs.columns
    assert Counter(row[:5] for row in mixed.collect()) == Counter(rows[:-1] * 3)
