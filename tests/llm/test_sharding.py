"""Test that shards are balanced, are partitioned by metadata and contain every row."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm import sharding
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_document, prose


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def reference_shard_assignments(
    points: list[tuple], first_shard: int, n_shards: int
) -> dict:
    """Map each point's id to a shard using weighted k-d tree splits. Points are ``(id, weight, x, y)`` tuples."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}
    axis = max(
        (2, 3),
        key=lambda axis: max(p[axis] for p in points) - min(p[axis] for p in points),
    )
    sorted_points = sorted(points, key=lambda point: point[axis])
    n_left = n_shards // 2
    target_weight = sum(point[1] for point in points) * n_left / n_shards
    split = min(
        range(len(points)),
        key=lambda i: abs(sum(point[1] for point in sorted_points[:i]) - target_weight),
    )
    return reference_shard_assignments(
        sorted_points[:split], first_shard, n_left
    ) | reference_shard_assignments(
        sorted_points[split:], first_shard + n_left, n_shards - n_left
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, shuffled_joins):
    rows = [make_document(i, prose(i, 3 + i % 50)) for i in range(300)]
    points = [(i, size(text), i, i * 89 % 307 * 0.7) for i, text, *_ in rows]
    dimensions = [F.col("doc_id"), F.col("doc_id") * 89 % 307 * 0.7]
    target_bytes = sum(point[1] for point in points) // 5 + 1
    sharded = sharding.with_shard(
        corpora.make_dataframe(spark, rows),
        target_bytes=target_bytes,
        dimensions=dimensions,
    )
    assert dict(
        sharded.select("doc_id", "shard").collect()
    ) == reference_shard_assignments(points, 0, 5)


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    duplicate_pairs = [
        make_document(i, prose(i // 2, 20), f"source{i % 5}") for i in range(2000)
    ]
    rows = duplicate_pairs + [
        make_document(i, prose(-1, 20) + "!") for i in range(2000, 3000)
    ]
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in sharding.with_shard(
        corpora.make_dataframe(spark, rows), shards=4
    ).collect():
        shard_bytes[row.shard] += size(row.text)
        shards_by_text[row.text].add(row.shard)
    assert shard_bytes == pytest.approx(
        dict.fromkeys(range(4), shard_bytes.total() / 4), rel=0.02
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        rows[-1][1]
    ]


def test_shard_files_store_every_row_at_its_indexed_slot(spark, tmp_path):
    rows = [
        *(make_document(i, prose(i, 300)) for i in range(100)),
        *corpora.edge_case_documents(),
    ]
    docs = corpora.make_dataframe(spark, rows)
    sharded = sharding.with_shard(docs, shards=2)
    corpora.assert_preserves_columns(sharded, docs, "shard", "turn")

    sharding.write_shards(sharded, str(tmp_path / "shards"))
    written_rows = []
    for shard in range(2):
        [file] = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        written_rows += [
            (*row.values(), shard, slot)
            for slot, row in enumerate(pq.ParquetFile(file).read().to_pylist())
        ]
    assert_same_rows([row[:5] for row in written_rows], rows)
    index = sharding.with_slot(sharded).select("doc_id", "text", "shard", "slot")
    assert_same_rows(index, [row[:2] + row[-2:] for row in written_rows])
