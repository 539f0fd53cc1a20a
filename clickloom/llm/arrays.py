"""Executor-side helpers for processing text as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text bytes per slice. A task's working memory is a few dozen times the larger of this and its longest text.
_SLICE_BYTES = 2 << 20
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def slice_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with roughly equal ``text`` sizes."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(cumulative_bytes // _SLICE_BYTES)):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat array and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche bit mixer to unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes. Unsigned wraparound excludes bytes below the tab character."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``spaced`` holds each word followed by one space, and ``starts`` holds each word's offset in ``spaced``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        data, self._text_starts = from_binary(space_terminated)
        whitespace_mask = is_whitespace(data)
        extra_whitespace_mask = whitespace_mask.copy()
        extra_whitespace_mask[1:] &= whitespace_mask[:-1]
        self._text_ends = np.flatnonzero(whitespace_mask ^ extra_whitespace_mask)
        data = data.copy()
        data[self._text_ends] = 0x20
        self.spaced = data[~extra_whitespace_mask]
        self.starts = np.concatenate([[0], np.flatnonzero(self.spaced == 0x20) + 1])
        self.bounds = np.searchsorted(self._text_ends, self._text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def offsets(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in the original text at ``text_index``."""
        start, end = self.bounds[text_index : text_index + 2]
        return (
            self._text_ends[start:end]
            + 1
            - np.diff(self.starts[start : end + 1])
            - self._text_starts[text_index]
        )

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the word n-grams with the given start indices and lengths, joined by single spaces."""
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + lengths] - 1
        return map(
            self.spaced.tobytes().__getitem__,
            map(slice, memoryview(starts), memoryview(ends)),
        )

    def rolling_hashes(self, window_size: int) -> np.ndarray:
        """Compute a fast hash of the ``window_size`` words starting at each word.

        Hashes of windows that extend past the end of a text are meaningless. Only each word's length and its
        first and last eight bytes are hashed, so equal hashes don't guarantee equal words.
        """
        padded = np.concatenate([self.spaced, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.spaced), "<u8", padded, strides=1)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        read_lengths = np.minimum(lengths, 8)
        shifts = (64 - 8 * read_lengths).view(np.uint64)
        prefixes = uint64_view[starts] << shifts
        suffixes = uint64_view[starts + lengths - read_lengths] << shifts
        word_hashes = mix_hash64(
            mix_hash64(prefixes) + suffixes + lengths.view(np.uint64)
        )
        window_hashes = word_hashes.copy()
        for offset in range(1, window_size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes[:-offset] += word_hashes[offset:]
        return window_hashes
