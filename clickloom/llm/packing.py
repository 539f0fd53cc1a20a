"""Pack tokenized documents into fixed-capacity sequences using first-fit decreasing bin packing.

Documents are tokenized map-side and shuffled once into random groups of bounded size. Each group is a
representative sample of lengths, so packing it independently wastes little more than its last sequence.
"""

import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    from_binary,
    concat_ranges,
    slice_by_text_size,
    to_binary,
)
from clickloom.llm.chunks import ChunkCache, read_tokenizer_json
from clickloom.llm.copies import with_duplicate_salt
from clickloom.llm.documents import text_bytes, wrap_rows

GROUP_BYTES = 8 << 20

_ROW_BYTES = 100
_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = "It's one thing,  and  another:\n\n\tTwo (2) things-in-all. Three!"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.

    A document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds ``capacity``,
    into full-length pieces and a remainder. ``ids`` holds a piece's token ids as little-endian uint32 values,
    ``start`` is its token offset in the document, and ``offset`` is its token offset in the sequence. Sequence
    ids are unique but not consecutive. Each group holds about ``group_bytes`` of text.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library. Raises ``ValueError`` if its tokens span
    whitespace or the boundary between letters and punctuation.

    A null or empty text is encoded as just ``end_id``, and long texts are not truncated. Pieces of equal length
    are ordered deterministically by content and ``seed``. Duplicate rows and rows with null ids are all packed.
    Other columns are ignored, and empty input produces empty output.
    """
    definition = read_tokenizer_json(tokenizer_file)
    encoder = _Encoder(definition, end_id)
    encoder.check()
    dtype = encoder.dtype
    num_groups = max(
        1,
        math.ceil(
            (docs.agg(F.sum(text_bytes() + _ROW_BYTES)).first()[0] or 0) / group_bytes
        ),
    )

    salted = with_duplicate_salt(
        wrap_rows(docs.select("doc_id", "text")), "row.text"
    ).select("row.*", "copy")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text", "copy").alias("draw")
    hashed = salted.select(F.col("doc_id").cast("long"), "text", doc_hash)
    pieces = hashed.mapInArrow(
        partial(_encode_and_split, definition, end_id, capacity),
        f"{_PIECE_SCHEMA}, draw long, copy long",
    )
    assigned = pieces.withColumn(
        "group", F.pmod(F.xxhash64("draw", "copy", "start"), F.lit(num_groups))
    )
    return assigned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, dtype),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into rows of ``sequence_id``, ordered piece ``lengths`` and ``ids``.

    Sequences are padded to ``capacity``, except for those whose length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded.alias("ids")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin it fits in, and return the bin indices and offsets.

    The leaves of a tournament tree store each bin's free space, and each internal node stores the maximum
    of its subtree, so finding a bin and updating the tree take logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


class _Encoder:
    """Encodes texts as token ids in the narrowest dtype that fits, tokenizing each distinct chunk once."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = _load_tokenizer(definition)
        self._end_id = end_id
        self.dtype = np.dtype(
            np.uint16
            if max(self._tokenizer.get_vocab_size(), end_id) < 1 << 16
            else np.uint32
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        encode = partial(_encode_chunks, self._tokenizer, self.dtype)
        self._memo = ChunkCache(encode, [token.content for token in added_tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the texts' boundary offsets."""
        encoded_chunks, chunk_indices, chunk_bounds = self._memo.apply(texts)
        ids, bounds = from_binary(
            pa.array(encoded_chunks, pa.large_binary()).take(chunk_indices), self.dtype
        )
        bounds = bounds[chunk_bounds]
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def check(self) -> None:
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != [
            *expected_ids,
            self._end_id,
        ]:
            raise ValueError(
                "The tokenizer must split words from white space and punctuation."
            )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per worker; building one per task would keep increasing the worker's memory use."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_chunks(
    tokenizer: Tokenizer, dtype: np.dtype, chunks: list[str]
) -> pa.Array:
    ids, bounds = array(dtype.char), [0]
    for batch in batched(chunks, _ENCODE_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            bounds.append(len(ids))
    return to_binary(np.array(ids, dtype), np.array(bounds))


def _encode_and_split(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _Encoder(definition, end_id)
    # Salt the few rows that still share a hash so they also spread across groups, regardless of input order.
    hash_counts = Counter()
    for batch in slice_by_text_size(batches):
        ids, bounds = encoder.encode(batch["text"])
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
        salts = []
        for doc_hash in batch["draw"].to_numpy().tolist():
            salts.append(hash_counts[doc_hash])
            hash_counts[doc_hash] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_bounds),
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary(ids, piece_bounds),
                "draw": batch["draw"].take(doc_indices),
                "copy": np.array(salts)[doc_indices],
            }
        )


def _pack_group(pieces: pa.Table, capacity: int, dtype: np.dtype) -> pa.Table:
    base_sequence_id = pieces["group"][0].as_py() << 32
    pieces = pieces.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("start", "ascending")]
    )
    bins, offsets = first_fit(pieces["length"].to_numpy().tolist(), capacity)
    ids, bounds = from_binary(pieces["ids"], dtype)
    packed_columns = {
        "ids": to_binary(ids.astype("<u4"), bounds),
        "sequence_id": base_sequence_id + np.array(bins),
        "offset": np.array(offsets),
    }
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
        | packed_columns
    )
