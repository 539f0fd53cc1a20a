"""Test token counting and sequence packing against the ``tokenizers`` library. The fuzzed texts are synthetic."""

import json
import random
from collections import defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import chunks, packing, token_counts
from clickloom.llm.arrays import segment_sums
from clickloom.llm.chunks import ChunkCache, read_tokenizer_json
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, prose

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

TEXT_FRAGMENTS = (
    *"aastZ19 \n\t\r'.,!<>|_-",
    "  ",
    "'s",
    "'ll",
    "the",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u1680",
    "\x85",
    "\x1c",
    "\x00",
    "é",
    "\u0301",
    "\u0338",
    "Σ",
    "İ",
    "日本",
    "、",
    "\U0001f381",
    "\u0558",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
)
fuzzed_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    max_size=6,
)
deterministic_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json(file))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library(file).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def count():
    merges = token_counts.MergeTable(json.loads(read_tokenizer_json(BYTE_LEVEL)))
    chunk_cache = ChunkCache(
        partial(token_counts._count_chunk_tokens, merges), merges.special
    )

    def count_tokens(texts: list[str]) -> list[int]:
        counts, chunk_indices, offsets = chunk_cache.apply(pa.array(texts, pa.string()))
        return segment_sums(np.array(counts, np.int64)[chunk_indices], offsets).tolist()

    return count_tokens


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def encoder(request) -> tuple:
    return request.param, packing._Encoder(read_tokenizer_json(request.param), end_id=2)


@deterministic_settings
@given(fuzzed_texts)
def test_bpe_token_counts_match_reference(count, texts):
    assert count(texts) == [
        len(reference_token_ids(BYTE_LEVEL, text)) for text in texts
    ]


def test_token_counts_for_repeated_characters_with_full_cache(count, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 0)
    for character in "a=. \n0é":
        texts = [character * length for length in (*range(40), 1000)]
        assert count(texts) == [
            len(reference_token_ids(BYTE_LEVEL, text)) for text in texts
        ]


@deterministic_settings
@given(fuzzed_texts)
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    file, chunk_encoder = encoder
    ids, offsets = chunk_encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        [*reference_token_ids(file, text), 2] for text in texts
    ]


@pytest.mark.parametrize(
    "max_bytes, forgets", [(0, True), (2000, True), (1 << 20, False)]
)
def test_cache_eviction_does_not_change_results(max_bytes, forgets):
    cache_misses = []

    def uppercase_chunks(chunks: list[str]) -> pa.Array:
        cache_misses.extend(chunks)
        return pa.array([chunk.upper() for chunk in chunks], pa.string())

    chunk_cache = ChunkCache(uppercase_chunks, [], max_bytes)
    for text in [prose(seed % 3, 200) for seed in range(6)]:
        chunk_results, chunk_indices, _ = chunk_cache.apply(pa.array([text]))
        assert "".join(chunk_results.take(chunk_indices).to_pylist()) == text.upper()
    assert (len(set(cache_misses)) < len(cache_misses)) == forgets


def test_token_counts_for_edge_case_documents(spark):
    rows = corpora.edge_case_documents()
    docs_df = corpora.make_dataframe(spark, rows)
    counts_df = token_counts.with_token_counts(docs_df, BYTE_LEVEL)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTE_LEVEL, text)))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    corpora.assert_preserves_columns(counts_df, docs_df, "n_bytes", "n_tokens")


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    docs_df = corpora.make_dataframe(spark, [])
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_token_counts(docs_df, WORD_LEVEL)
    unsupported_config = json.loads(read_tokenizer_json(WORD_LEVEL)) | {
        "pre_tokenizer": None
    }
    (tmp_path / "unsplit.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="must split words"):
        packing.pack(docs_df, str(tmp_path / "unsplit.json"), 64, 2)


@deterministic_settings
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_reference(lengths):
    assert packing.first_fit(lengths, 20) == plain.first_fit(lengths, 20)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    regular_docs = [
        make_document(seed, prose(seed, int(rng.lognormvariate(3, 1))))
        for seed in range(600)
    ]
    exact_capacity_doc = make_document(700, "a " * 255)
    return [
        *regular_docs,
        exact_capacity_doc,
        *[make_document(701, "one row, often")] * 300,
        *corpora.edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def pack(spark):
    return lambda rows: packing.pack(
        corpora.make_dataframe(spark, rows),
        WORD_LEVEL,
        capacity=256,
        end_id=2,
        group_bytes=90_000,
    )


def test_packing_emits_each_token_exactly_once(pack, rows):
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*reference_token_ids(WORD_LEVEL, text), 2]
        segments_by_start = {
            start: ids[start : start + 256] for start in range(0, len(ids), 256)
        }
        expected += [
            (doc_id, start, len(segment), len(ids), segment)
            for start, segment in segments_by_start.items()
        ]
    segments = pack(rows).collect()
    assert_same_rows(
        [(*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in segments],
        expected,
    )
    assert len({row.sequence_id >> 32 for row in segments if row.doc_id == 701}) > 3


def test_sequences_are_contiguous_and_nearly_full(pack, rows):
    segments_df = pack(rows)
    bytes_by_sequence = defaultdict(bytes)
    for row in sorted(segments_df.collect(), key=lambda row: row.offset):
        assert 4 * row.offset == len(bytes_by_sequence[row.sequence_id])
        bytes_by_sequence[row.sequence_id] += row.ids
    assert max(map(len, bytes_by_sequence.values())) == 1024 and sum(
        map(len, bytes_by_sequence.values())
    ) > 0.98 * 1024 * len(bytes_by_sequence)

    padding = b"\7\0\0\0" * 256
    expected = {
        sequence_id: ids if len(ids).bit_count() == 1 else (ids + padding)[:1024]
        for sequence_id, ids in bytes_by_sequence.items()
    }
    sequences = packing.build_padded_sequences(segments_df, 256, pad_id=7).collect()
    assert {row.sequence_id: row.ids for row in sequences} == expected
    assert all(
        4 * sum(row.lengths) == len(bytes_by_sequence[row.sequence_id])
        for row in sequences
    )


def test_packing_is_independent_of_document_order(pack, rows):
    assert_same_rows(pack(rows[:600]), pack(rows[599::-1]))
