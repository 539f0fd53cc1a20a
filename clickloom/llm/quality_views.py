"""Feature extraction for the quality classifier's two views. All features are between 0 and 1.

The content view uses only a document's words. The metadata view ignores what the words are and uses the
page's source, language, sizes and line layout.
"""

import string

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.arrays import TokenizedTexts, run_bounds

VIEWS = ("content", "metadata")

_WORD_SLOTS = 128
_SOURCE_SLOTS = 32
_LANGUAGE_SLOTS = 16
_KNOTS = 9
# Character classes for bytes. Unmatched bytes, such as those of non-ASCII letters, form one extra class.
_SYMBOLS = "\"#$%&'()*+-/<=>@[\\]^_`{|}~"
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    _SYMBOLS,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_idx
            for class_idx, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

VIEW_DIMENSIONS = {
    "content": _NUM_CHAR_CLASSES**2 + _WORD_SLOTS + 2 * _KNOTS,
    "metadata": _SOURCE_SLOTS + _LANGUAGE_SLOTS + 6 * _KNOTS,
}


def page() -> Column:
    """Build the input struct for :func:`features`."""
    return F.struct(
        "text",
        F.pmod(F.xxhash64("source"), F.lit(_SOURCE_SLOTS)).alias("source"),
        F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)).alias("lang"),
    )


def features(pages: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return each view's feature matrix as float16, which saves space and is precise enough for ratios."""
    tokens = TokenizedTexts(pages["text"])
    return {
        "content": _content(tokens).astype(np.float16),
        "metadata": _metadata(pages, tokens).astype(np.float16),
    }


def has_words(view_features: dict[str, np.ndarray]) -> np.ndarray:
    """Return a mask of texts that contain words. Only texts without words have all-zero character bigram features."""
    return view_features["content"][:, : _NUM_CHAR_CLASSES**2].any(axis=1)


def _content(tokens: TokenizedTexts) -> np.ndarray:
    """Compute character-class bigram frequencies, a hashed bag of words, and duplicate word and trigram ratios."""
    num_rows = len(tokens.counts)
    row_indices = tokens.owners()
    hashes = tokens.rolling_hashes(1)
    char_classes = np.frombuffer(
        tokens.spaced.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    byte_row_indices = np.repeat(
        np.arange(num_rows), np.diff(tokens.starts[tokens.bounds])
    )
    trigram_starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    return np.hstack(
        [
            _sqrt_frequencies(
                byte_row_indices,
                _NUM_CHAR_CLASSES * np.roll(char_classes, 1) + char_classes,
                num_rows,
                _NUM_CHAR_CLASSES**2,
            ),
            _sqrt_frequencies(
                row_indices,
                (hashes % _WORD_SLOTS).view(np.int64),
                num_rows,
                _WORD_SLOTS,
            ),
            _linear_spline_basis(_duplicate_ratio(row_indices, hashes, num_rows), 1),
            _linear_spline_basis(
                _duplicate_ratio(
                    row_indices[trigram_starts],
                    tokens.rolling_hashes(3)[trigram_starts],
                    num_rows,
                ),
                1,
            ),
        ]
    )


def _metadata(pages: pa.RecordBatch, tokens: TokenizedTexts) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=1)

    def compute_layout_stats(text: bytes) -> tuple[int, ...]:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(text), len(compressor.compress(text)), len(lines), len(set(lines))

    layout_stats = np.array(
        [
            compute_layout_stats(text or b"")
            for text in pages["text"].cast(pa.large_binary()).to_pylist()
        ]
    )
    size, compressed_size, num_lines, num_distinct_lines = np.maximum(layout_stats, 1).T
    return np.hstack(
        [
            np.eye(_SOURCE_SLOTS)[pages["source"].to_numpy()],
            np.eye(_LANGUAGE_SLOTS)[pages["lang"].to_numpy()],
            _linear_spline_basis(np.log2(size), 20),
            _linear_spline_basis(np.log2(num_lines), 12),
            _linear_spline_basis(np.log2(size / num_lines), 14),
            _linear_spline_basis(size / np.maximum(tokens.counts, 1), 12),
            _linear_spline_basis(num_distinct_lines / num_lines, 1),
            _linear_spline_basis(compressed_size / size, 1),
        ]
    )


def _sqrt_frequencies(
    row_indices: np.ndarray, buckets: np.ndarray, num_rows: int, num_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency per row, so non-empty rows have unit L2 norm."""
    counts = np.bincount(
        num_buckets * row_indices + buckets, minlength=num_rows * num_buckets
    ).reshape(num_rows, num_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_ratio(
    row_indices: np.ndarray, hashes: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the fraction of each row's hashes that duplicate an earlier one."""
    sorted_keys = np.sort(row_indices << 40 | (hashes >> 24).view(np.int64))
    total_counts = np.bincount(row_indices, minlength=num_rows)
    distinct_counts = np.bincount(
        sorted_keys[run_bounds(sorted_keys)[:-1]] >> 40, minlength=num_rows
    )
    return (total_counts - distinct_counts) / np.maximum(total_counts, 1)


def _linear_spline_basis(values: np.ndarray, max_value: float) -> np.ndarray:
    """Encode values in a linear spline basis over [0, ``max_value``], so a linear model can fit nonlinear effects."""
    positions = np.clip(values / max_value, 0, 1) * (_KNOTS - 1)
    return np.maximum(1 - np.abs(positions[:, None] - np.arange(_KNOTS)), 0)
