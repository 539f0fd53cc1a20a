"""Split texts at pre-token boundaries and cache results, so that a task doesn't reprocess repeated chunks."""

import os
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import from_binary, is_whitespace

# Per-task memory budget for cached chunks and their results.
_MEMO_BYTES = 24 << 20


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set.

    The file is read on the driver and serialized with the tasks, so executors don't need a local copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class ChunkCache:
    """Splits texts into chunks and memoizes ``compute_fn``, which maps a list of chunks to an array of results.

    A chunk starts at the last whitespace character before a word, and at ASCII punctuation after an ASCII
    letter, except inside ``protected_strings``. Tokenizers that split on whitespace and punctuation start a
    new pre-token at these positions anyway, so tokenizing by chunk is equivalent to tokenizing the whole text.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.Array],
        protected_strings: Iterable[str],
        max_bytes: int = _MEMO_BYTES,
    ):
        self._work = compute_fn
        self._max_bytes = max_bytes
        self._uncut = [
            256 * left + right
            for text in protected_strings
            for left, right in pairwise(text.encode())
        ]
        self._known = self._worked_out(pa.array([], pa.large_binary()))

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the results for the distinct chunks, each chunk's result index, and each text's chunk offsets."""
        data, text_offsets = from_binary(texts)
        boundaries = self._cuts(data, text_offsets)
        encoded = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        ).dictionary_encode()
        return (
            self._results(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def _results(self, distinct: pa.Array) -> pa.Array:
        # Frequent chunks tend to appear early, so evict the newer half of the cache.
        while len(self._known) and self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) // 2]
        input_indices = pc.index_in(self._known["chunk"], distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        self._known = pa.concat_batches(
            [self._known, self._worked_out(distinct.take(miss_indices))]
        )
        return self._known["result"].take(cache_indices)

    def _worked_out(self, chunks: pa.Array) -> pa.RecordBatch:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return pa.record_batch({"chunk": chunks, "result": self._work(texts)})

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_letter = (data | 0x20) - ord("a") < 26
        is_punctuation = (
            (data - 0x21 <= 0x7E - 0x21) & ~is_letter & (data - ord("0") > 9)
        )
        # In UTF-8, non-ASCII whitespace has a leading byte of C2 or E1 to E3.
        is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace(data[:-1]) & is_visible[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        left_indices = np.flatnonzero(is_boundary[1:])
        is_boundary[
            1
            + left_indices[
                np.isin(
                    256 * data[left_indices].astype(np.uint16) + data[left_indices + 1],
                    self._uncut,
                )
            ]
        ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)
