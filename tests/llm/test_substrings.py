"""Test substring deduplication against a reference that indexes every word n-gram."""

import random
from collections import Counter, defaultdict

import pytest

from clickloom.llm.substrings import _assign_batches, remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, prose


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return duplicate spans of varied length and offset (one in a third of the rows) and texts with a two-word vocabulary."""
    rng = random.Random(0)
    source_words = prose(0, 400).split()
    excerpts = {
        seed: " ".join(source_words[seed * 4 :][: 5 + seed % 14])
        for seed in range(1, 90)
    }
    excerpt_docs = [
        make_document(
            rng.randrange(-50, 400), f"{prose(seed, seed % 9)} {excerpts[seed]} end"
        )
        for seed in excerpts
    ]
    shared_span_docs = [
        make_document(
            seed, f"{prose(seed, seed % 8)}\n{prose(7, 30)} {prose(-seed, 5)}"
        )
        for seed in range(500, 570)
    ]
    binary_vocab_docs = [
        make_document(seed, " ".join(rng.choices("ab", k=80)))
        for seed in range(600, 630)
    ]
    # The fast word hash skips the middle of a word, so these distinct texts collide in the index.
    collision_docs = [
        make_document(700 + middle, f"{'x' * 8}{middle}{'x' * 8} " * 20)
        for middle in range(3)
    ]
    return [
        make_document(100, " ".join(source_words)),
        *excerpt_docs,
        *shared_span_docs,
        *binary_vocab_docs,
        *collision_docs,
        *corpora.edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "min_words, batch_bytes", [(13, 1 << 20), (13, 4000), (8, 20_000), (1, 20_000)]
)
def test_removes_duplicate_spans_and_reports_sources(
    spark, rows, min_words, batch_bytes
):
    result = remove_duplicate_substrings(
        corpora.make_dataframe(spark, rows), min_words, batch_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.words(row.text))
        for row in result
    ]
    assert_same_rows(actual, plain.remove_duplicate_spans(rows, min_words))

    def get_ngrams_at(doc_id: int | None, start: int) -> set[tuple]:
        return {
            tuple(words[start : start + min_words]) for words in words_by_doc_id[doc_id]
        }

    words_by_doc_id = defaultdict(list)
    for doc_id, text, *_ in rows:
        words_by_doc_id[doc_id].append(plain.words(text))
    for row in result:
        for start, length, source_id, source_start in row.repeats:
            assert length >= min_words and (
                row.doc_id is None or source_id < row.doc_id
            )
            for offset in range(length - min_words + 1):
                assert get_ngrams_at(row.doc_id, start + offset) & get_ngrams_at(
                    source_id, source_start + offset
                )


def test_removes_maximal_span_and_preserves_remaining_whitespace(spark):
    passage = prose(1, 60)
    texts = [
        f"Once {passage} upon",
        f" Öne\ttwo\n\n{passage}\n three  \n",
        f"{prose(2, 20)}\n" * 2,
        None,
        "",
    ]
    docs_df = corpora.make_dataframe(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    deduplicated_df = remove_duplicate_substrings(docs_df)
    expected = [(text, []) for text in texts]
    expected[1] = " Öne\ttwo\n\nthree  \n", [(2, 60, 0, 1)]
    assert (
        deduplicated_df.orderBy("doc_id").select("text", "repeats").collect()
        == expected
    )
    corpora.assert_preserves_columns(
        deduplicated_df, docs_df, "n_words", "n_removed", "repeats"
    )


def test_near_duplicates_share_batch_unless_it_causes_skew(spark):
    texts = [prose(seed, 400) for seed in range(200)]
    rows = [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    rows += [
        make_document(200 + seed, f"{prose(-seed, seed % 7)} {text}")
        for seed, text in enumerate(texts)
    ]
    rows += [make_document(400 + i, prose(999, 400)) for i in range(200)]
    docs_df = corpora.make_dataframe(spark, rows)

    batched_df, num_batches = _assign_batches(docs_df, batch_bytes=100_000)
    batch_by_doc_id = dict(batched_df.select("doc_id", "receiver").collect())
    assert (
        sum(batch_by_doc_id[seed] == batch_by_doc_id[200 + seed] for seed in range(200))
        > 160
    )
    assert (
        max(Counter(batch_by_doc_id[400 + i] for i in range(200)).values())
        < 2 * 200 / num_batches
    )

    result = remove_duplicate_substrings(docs_df, batch_bytes=100_000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.words(row.text))
        for row in result
    ]
    assert_same_rows(actual, plain.remove_duplicate_spans(rows))


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1
