"""Data skew tests: work stays balanced and results correct when one null-id row makes up a third of the corpus."""

from collections import Counter

import pytest

from clickloom.llm import jobs, mixing, packing, sharding, simhash, substrings
from clickloom.llm.copies import MAX_ROWS_PER_KEY, with_duplicate_salt
from clickloom.llm.documents import wrap_rows
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, prose

DUPLICATE_COUNT = 300
ROWS = [make_document(i, prose(i, 40)) for i in range(2 * DUPLICATE_COUNT)] + [
    make_document(None, prose(0, 40))
] * DUPLICATE_COUNT


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crowded") / "documents")
    corpora.make_dataframe(spark, ROWS).write.parquet(path)
    return spark.read.parquet(path)


def test_salts_only_hot_keys(spark, either_join):
    expected = [
        *[(1, "few", None)] * MAX_ROWS_PER_KEY,
        *((2, "many", salt) for salt in range(MAX_ROWS_PER_KEY)),
        (2, "another", 0),
        *((None, None, salt) for salt in range(100)),
    ]
    docs = corpora.make_dataframe(
        spark, [make_document(doc_id, text) for doc_id, text, _ in expected]
    )
    assert_same_rows(
        with_duplicate_salt(wrap_rows(docs), "row.text").select(
            "row.doc_id", "row.text", "copy"
        ),
        expected,
    )


def test_substring_dedup_spreads_hot_key_across_batches(docs):
    batched, n_batches = substrings._assign_batches(docs, batch_bytes=40_000)
    assert (
        max(
            Counter(
                batched.filter("doc_id IS NULL").select("receiver").collect()
            ).values()
        )
        < 2 * DUPLICATE_COUNT / n_batches
    )

    cleaned = substrings.remove_duplicate_substrings(docs, batch_bytes=40_000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.words(row.text))
        for row in cleaned
    ]
    assert_same_rows(actual, plain.remove_duplicate_spans(ROWS))


def test_shards_stay_balanced_under_skew(docs):
    by_shard = (
        sharding.with_shard(docs, shards=4)
        .withColumn("bytes", sharding.stored_size())
        .groupBy("shard")
    )
    total_bytes = sum(len(text) + 1 for _, text, *_ in ROWS)
    assert dict(by_shard.sum("bytes").collect()) == pytest.approx(
        dict.fromkeys(range(4), total_bytes / 4), rel=0.03
    )


def test_mixing_meets_target_under_skew(docs):
    planned = mixing.with_copy_counts(docs, **jobs.MIX_CONFIG).collect()
    assert_same_rows([row[:5] for row in planned], ROWS)
    assert Counter(row.copies for row in planned) == {
        1: len(ROWS) / 2,
        2: len(ROWS) / 2,
    }


def test_packing_is_independent_of_partitioning_under_skew(docs):
    packed, packed_coalesced = (
        packing.pack(df, **jobs.PACKING_CONFIG, group_bytes=40_000)
        for df in (docs, docs.coalesce(1))
    )
    chunks = jobs.with_checksum(packed).drop("ids").collect()
    assert Counter(row.doc_id for row in chunks) == Counter(row[0] for row in ROWS)
    assert_same_rows(jobs.with_checksum(packed_coalesced).drop("ids"), chunks)


def test_near_dedup_keeps_one_copy_of_duplicated_row(docs):
    deduplicated = simhash.drop_near_duplicates(
        docs.filter("doc_id IS DISTINCT FROM 0")
    )
    assert_same_rows([row[:5] for row in deduplicated.collect()], set(ROWS[1:]))
