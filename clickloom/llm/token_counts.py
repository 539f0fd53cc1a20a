"""Count byte-level BPE tokens with vectorized, rank-synchronous merging.

Each task concatenates its uncached pre-tokens into one ragged array of symbols. On each pass, every
pre-token merges its own lowest-ranked pair, and those with no merges left are removed from the array.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from clickloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    run_bounds,
    segment_sums,
    slice_by_text_size,
)
from clickloom.llm.chunks import ChunkCache, read_tokenizer_json
from clickloom.llm.documents import text_bytes

# The pre-tokenization regex used by byte-level tokenizers.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside Latin, Greek, Cyrillic and common punctuation, Unicode versions disagree on which characters are letters.
_UNSTABLE_CHAR_PATTERN = r"[^\x00-\u052f\u2000-\u206f]"
_NO_MERGE = np.iinfo(np.int32).max


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` without a shuffle. Token counts match the ``tokenizers`` library.

    ``tokenizer_file`` is the JSON file of a plain byte-level BPE; any other kind raises a ``ValueError``.
    Special tokens are not added, but each one that appears in a text counts as a single token.

    Null and empty texts count as 0, and long texts are not truncated. When pairs of equal rank overlap, the
    leftmost is merged. All input rows and columns are preserved, including duplicate rows, except that added
    columns replace any of the same name. Empty input returns an empty DataFrame.
    """
    merges = MergeTable(json.loads(read_tokenizer_json(tokenizer_file)))

    @F.arrow_udf("long")
    def count_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(partial(_count_chunk_tokens, merges), merges.special)
        for texts in text_batches:
            results = (
                cache.apply(batch["text"])
                for batch in slice_by_text_size([pa.record_batch({"text": texts})])
            )
            totals = [
                segment_sums(counts.to_numpy()[chunk_indices], bounds)
                for counts, chunk_indices, bounds in results
            ]
            yield pa.chunked_array(totals, pa.int64()).combine_chunks()

    return docs.withColumns({"n_bytes": text_bytes(), "n_tokens": count_tokens("text")})


class MergeTable:
    """Byte-level BPE merges stored as arrays. A symbol is a token id, and a rank is an index into the merge list."""

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                "Tokens can only be counted for a plain byte-level BPE tokenizer."
            )

        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.special = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._of_byte = np.array(
            [vocab[char] for char in _bytes_to_unicode()], np.int32
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._rank_order = np.argsort(pairs).astype(np.int32)
        self._sorted_pairs = pairs[self._rank_order]

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token count after merging for each non-empty byte sequence delimited by ``bounds``."""
        symbols = self._of_byte[data]
        lengths = np.diff(bounds)
        ranks = self._ranks(symbols, np.arange(len(symbols)), bounds)
        counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        while len(active_indices):
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_starts = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_starts] = self._merged[ranks[merge_starts]]
            keep_mask[merge_starts + 1] = False
            lengths = (lengths - np.diff(np.searchsorted(merge_starts, bounds)))[
                can_merge
            ]
            active_indices = active_indices[can_merge]
            counts[active_indices] = lengths

            # Only the pairs on either side of a merge need their ranks looked up again.
            ranks[merge_starts] = ranks[np.maximum(merge_starts - 1, 0)] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            bounds = lengths_to_offsets(lengths)
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, stale_positions, bounds)
        return counts

    def _ranks(
        self, symbols: np.ndarray, positions: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each position. A sequence's last symbol gets ``_NO_MERGE``."""
        is_last = np.zeros(len(symbols), bool)
        is_last[bounds[1:] - 1] = True
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        encoded_pairs = pc.dictionary_encode(pa.array(pairs))
        pairs = encoded_pairs.dictionary.to_numpy()
        lookup_indices = np.minimum(
            np.searchsorted(self._sorted_pairs, pairs), len(self._sorted_pairs) - 1
        )
        ranks = np.where(
            self._sorted_pairs[lookup_indices] == pairs,
            self._rank_order[lookup_indices],
            _NO_MERGE,
        )
        return np.where(
            is_last[positions], _NO_MERGE, ranks[encoded_pairs.indices.to_numpy()]
        )


def _count_chunk_tokens(merges: MergeTable, chunks: list[str]) -> pa.Array:
    special_token_regex = regex.compile(
        "|".join(map(regex.escape, merges.special)) or "(?!)"
    )
    fallback_regex = regex.compile(
        f"{_UNSTABLE_CHAR_PATTERN}|{special_token_regex.pattern}"
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def split_with_pre_tokenizer(chunk: str) -> list[str]:
        parts = special_token_regex.split(chunk)
        regular_tokens = [
            part[start:end]
            for part in parts
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
        ]
        # Use a single-byte placeholder for each special token, since both count as one token.
        return regular_tokens + ["."] * (len(parts) - 1)

    pre_tokens = [
        (
            split_with_pre_tokenizer(chunk)
            if fallback_regex.search(chunk)
            else _PRE_TOKEN_PATTERN.findall(chunk)
        )
        for chunk in chunks
    ]
    counts = merges.count(
        *from_binary(pa.array(list(chain.from_iterable(pre_tokens)), pa.large_string()))
    )
    return pa.array(
        segment_sums(counts, lengths_to_offsets(list(map(len, pre_tokens))))
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the leftmost."""
    indices = np.arange(len(positions))
    bounds = run_bounds(positions - indices)
    return positions[(indices - np.repeat(bounds[:-1], np.diff(bounds))) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    alphabet = sorted(ByteLevel.alphabet())
    replacements = (char for char in alphabet if ord(char) > 0xFF)
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]
