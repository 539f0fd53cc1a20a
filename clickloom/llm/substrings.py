"""Deduplicate substrings across documents by seed-and-extend matching on fixed-block anchors.

A passage of ``min_words`` always contains one whole block of half that length, wherever it starts. So:

1. Every document's non-overlapping blocks are indexed as anchors, and every rolling window of a
   block's length probes that index.
2. Hits and their anchors are extended to every enclosing span of ``min_words``. Extensions are grouped by a
   digest of all their bytes, which avoids pairing a frequent anchor with each of its hits. With 96 bits
   in addition to the bucket bits, the probability of any false match in 100 TB is below one in a billion.
3. Consecutive matches from the same source are merged into maximal repeats and removed.

Texts are shuffled once, into size-bounded batches that all three steps read. Duplicates and near-duplicates
mostly share a batch and are resolved locally; only blocks found in several batches are extended across them.
A batch emits each block or extension once, so even a passage in a third of all documents creates no hot key.
Entries are shuffled as one row of packed arrays per sender and receiver, at about four bytes per probe.
"""

import math
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import settings
from clickloom.llm.arrays import (
    TokenizedTexts,
    from_binary,
    concat_ranges,
    run_bounds,
    segment_sums,
    to_binary,
)
from clickloom.llm.copies import with_duplicate_salt
from clickloom.llm.documents import text_bytes, unwrap_rows, wrap_rows
from clickloom.operators.joins import lookup_join
from clickloom.storage import checkpoint_with_aggregates

MIN_WORDS = 13
BATCH_BYTES = 6 << 20

_ROW_BYTES = 100
_BATCHES_PER_TASK = 32
# A family of similar texts is split across batches once it exceeds this fraction of a batch.
_FAMILY_SHARE = 1 / 8
_DIGEST = np.dtype([("bucket", np.uint32), ("rest", "S12")])
_ROUTING_DDL = "receiver int, sender long"
_PROBES_SCHEMA = f"{_ROUTING_DDL}, codes binary, anchored boolean"
_HITS_SCHEMA = f"{_ROUTING_DDL}, codes binary"
_EXTENSIONS_SCHEMA = (
    f"{_ROUTING_DDL}, digests binary, ids binary, starts binary, first_number long"
)
_SOURCES_SCHEMA = f"{_ROUTING_DDL}, numbers binary, ids binary, starts binary"
_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    repeats array<struct<start:long,length:long,source_id:long,source_start:long>>"""


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Spans are matched against the original input. Each word is removed with its trailing whitespace, and the
    rest of the text is unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``: each repeat's
    word offset, its length, and the id and word offset of its first occurrence. Repeats can overlap where the
    source changes. ``batch_bytes`` is the amount of text a task loads at once, using about 30 times as much
    memory; it doesn't affect the result, and larger batches shuffle fewer rows.

    Null and empty texts have no words and are unchanged; long texts are not truncated. Repeats within a
    document are kept, as are those between rows with the same id, which count as one source. Null ids sort
    last. All input rows and columns are preserved, except that added columns replace any of the same name.
    Empty input returns an empty DataFrame.
    """
    assigned_docs, num_batches = _assign_batches(docs, batch_bytes)
    num_partitions = min(
        num_batches,
        max(
            settings.shuffle_partitions(docs.sparkSession),
            num_batches // _BATCHES_PER_TASK,
        ),
    )

    def group_by_receiver(rows: DataFrame):
        return rows.repartitionById(num_partitions, "receiver").groupBy("receiver")

    batches = group_by_receiver(assigned_docs)
    probes = batches.applyInArrow(
        lambda batch: _DocumentBatch(batch, min_words, num_batches).probes(),
        _PROBES_SCHEMA,
    )
    hits = group_by_receiver(probes).applyInArrow(_find_hits, _HITS_SCHEMA)
    extensions = batches.cogroup(group_by_receiver(hits)).applyInArrow(
        lambda batch, mail: _DocumentBatch(batch, min_words, num_batches).extensions(
            mail
        ),
        _EXTENSIONS_SCHEMA,
    )
    sources = group_by_receiver(extensions).applyInArrow(_find_sources, _SOURCES_SCHEMA)
    cleaned = batches.cogroup(
        group_by_receiver(hits.unionByName(sources, allowMissingColumns=True))
    ).applyInArrow(
        lambda batch, mail: _DocumentBatch(batch, min_words, num_batches).cleaned(mail),
        StructType([assigned_docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    restored = cleaned.withColumn("row", F.col("row").withField("text", F.col("text")))
    return unwrap_rows(restored, "n_words", "n_removed", "repeats")


def _assign_batches(docs: DataFrame, batch_bytes: int) -> tuple[DataFrame, int]:
    """Return the wrapped documents with their batch id in ``receiver``, and the number of batches.

    Texts with the same minimum line hash form a family; small edits rarely change that hash. Large
    families are salted across consecutive batches, even if all their rows are identical. The assignment
    affects only where repeats are detected, not the result.
    """
    min_line_hash = F.array_min(
        F.transform(
            F.array_remove(F.split("text", "\n"), ""), lambda line: F.xxhash64(line)
        )
    )
    salted = with_duplicate_salt(
        wrap_rows(docs, doc_id=F.col("doc_id").cast("long")), "row.text"
    ).select("*", "row.text")
    wrapped = salted.withColumn("family", F.coalesce(min_line_hash, F.lit(0)))
    family_sizes = wrapped.groupBy("family").agg(
        F.sum(text_bytes() + _ROW_BYTES).alias("size")
    )
    family_sizes, stats = checkpoint_with_aggregates(family_sizes, size=F.sum("size"))
    total_bytes = stats["size"] or 1
    num_batches = max(
        math.ceil(total_bytes / batch_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    family_parts = family_sizes.select(
        "family",
        F.ceil(F.col("size") / (_FAMILY_SHARE * total_bytes / num_batches)).alias(
            "parts"
        ),
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id", "text", "copy"), "parts"), F.lit(0))
    receiver = (
        ((F.pmod("family", F.lit(num_batches)) + salt) % num_batches)
        .cast("int")
        .alias("receiver")
    )
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    return (
        lookup_join(wrapped, family_parts.filter("parts > 1"), ["family"]).select(
            row_without_text, "doc_id", "text", receiver
        ),
        num_batches,
    )


class _Extensions(NamedTuple):
    """Start positions of a batch's extensions and their indices into the distinct extensions, ordered by bucket."""

    places: np.ndarray
    numbers: np.ndarray
    first_places: np.ndarray
    buckets: np.ndarray
    digests: np.ndarray


class _DocumentBatch:
    """A batch of documents, sorted by id and text so that word positions are stable across steps and retries."""

    def __init__(self, rows: pa.Table, min_words: int, buckets: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["receiver"][0].as_py()
        self.ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.min_words = min_words
        self.block_words = (min_words + 1) // 2
        self.buckets = buckets
        self.words = TokenizedTexts(self.rows["text"])
        self.owner = self.words.owners().astype(np.int32)
        self.position = (
            np.arange(len(self.owner)) - self.words.bounds[self.owner]
        ).astype(np.int32)
        self.remaining = self.words.counts.astype(np.int32)[self.owner] - self.position
        self.keys, is_full_block = (
            self._block_keys(),
            self.remaining >= self.block_words,
        )
        self.is_window, self.is_anchor = is_full_block, is_full_block & (
            self.position % self.block_words == 0
        )

    def probes(self) -> pa.Table:
        """Return the distinct anchors and remaining distinct rolling windows, routed to their index buckets."""
        anchors = _distinct(self.keys[self.is_anchor])
        windows = _distinct(self.keys[self.is_window])
        tables = []
        for is_anchor, keys in (
            (True, anchors),
            (False, windows[~_is_in(windows, anchors)]),
        ):
            messages = _parcels(keys >> 32, self.number, codes=keys.astype(np.uint32))
            tables.append(
                messages.append_column(
                    "anchored", pa.array(np.full(len(messages), is_anchor))
                )
            )
        return pa.concat_tables(tables)

    def extensions(self, hits: pa.Table) -> pa.Table:
        """Return the distinct extensions of cross-batch hits, each with its first occurrence in this batch."""
        extensions = self._extend(self._holds(_hit_keys(hits)))
        ids = self.ids[self.owner[extensions.first_places]]
        starts = self.position[extensions.first_places]
        messages = _parcels(
            extensions.buckets,
            self.number,
            digests=extensions.digests,
            ids=ids,
            starts=starts,
        )
        return messages.append_column(
            "first_number", pa.array(run_bounds(extensions.buckets)[:-1])
        )

    def cleaned(self, mail: pa.Table) -> pa.Table:
        """Return the documents with repeats removed, given the cross-batch hits and sources in ``mail``."""
        positions, source_ids, source_starts = self._matches(mail)
        is_removed = _coverage_mask(positions, self.min_words, len(self.owner))
        n_removed = segment_sums(is_removed, self.words.bounds)
        texts = self.rows["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(n_removed):
            is_boundary = np.diff(
                is_removed[self.words.bounds[row] : self.words.bounds[row + 1]],
                prepend=False,
                append=False,
            )
            cut_offsets = np.append(self.words.offsets(row), len(texts[row]))[
                is_boundary
            ]
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in batched([0, *cut_offsets, None], 2)
            )
        return pa.table(
            {
                "row": self.rows["row"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": self.words.counts,
                "n_removed": n_removed,
                "repeats": self._maximal_repeats(positions, source_ids, source_starts),
            }
        )

    def _block_keys(self) -> np.ndarray:
        """Hash the block starting at each word to a bucket and a 32-bit code. Collisions only cost extra extensions."""
        hashes = self.words.rolling_hashes(self.block_words)
        return (
            ((hashes >> 32) * self.buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)
        ).view(np.int64)

    def _matches(self, mail: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted positions, source ids and source offsets of ``min_words`` spans found under a smaller id.

        Whether a span contains a cross-batch hit depends only on its words. A span without one is in no other batch.
        """
        has_shared_hit = self._holds(_hit_keys(mail))
        matches = []
        for start_mask, remote_sources in (
            (has_shared_hit, mail),
            (self._holds(self._own_hits()) & ~has_shared_hit, mail[:0]),
        ):
            positions, extension_ids, first_positions, *_ = self._extend(start_mask)
            source_ids = self.ids[self.owner[first_positions]]
            source_starts = self.position[first_positions].astype(np.int64)
            remote_indices = _decode_column(remote_sources, "numbers", np.int32)
            source_ids[remote_indices], source_starts[remote_indices] = _decode_column(
                remote_sources, "ids", np.int64
            ), _decode_column(remote_sources, "starts", np.int32)
            is_duplicate = source_ids[extension_ids] < self.ids[self.owner[positions]]
            matches.append(
                (
                    positions[is_duplicate],
                    source_ids[extension_ids[is_duplicate]],
                    source_starts[extension_ids[is_duplicate]],
                )
            )
        positions, source_ids, source_starts = map(np.concatenate, zip(*matches))
        order = np.argsort(positions, kind="stable")
        return positions[order], source_ids[order], source_starts[order]

    def _own_hits(self) -> np.ndarray:
        """Return the anchor keys that match another window in this batch."""
        windows = np.sort(self.keys[self.is_window])
        anchors = self.keys[self.is_anchor]
        return anchors[_is_in(anchors, windows[1:][windows[1:] == windows[:-1]])]

    def _holds(self, hits: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a ``min_words`` span containing a block in ``hits``."""
        max_offset = self.min_words - self.block_words
        contains_hit = _coverage_mask(
            np.flatnonzero(_is_in(self.keys, hits)),
            max_offset + 1,
            len(self.owner) + max_offset,
        )[max_offset:]
        return contains_hit & (self.remaining >= self.min_words)

    def _extend(self, start_mask: np.ndarray) -> _Extensions:
        """Hash, deduplicate and bucket the ``min_words`` spans that start where ``start_mask`` is set."""
        positions = np.flatnonzero(start_mask)
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, self.words.phrases(positions, self.min_words)),
            "S16",
        )
        digest_ids, first_indices = _factorize_digests(digests)
        distinct_digests = digests[first_indices].view(_DIGEST)
        buckets = distinct_digests["bucket"] % self.buckets
        order = _stable_argsort(buckets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return _Extensions(
            positions,
            inverse_order[digest_ids],
            positions[first_indices[order]],
            buckets[order],
            distinct_digests["rest"][order],
        )

    def _maximal_repeats(
        self, positions: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray
    ) -> pa.Array:
        """Merge matches that are consecutive in both the document and its source, returning one list per document."""
        doc_indices = self.owner[positions]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(positions) != 1)
            | (np.diff(source_starts) != 1)
            | (np.diff(source_ids) != 0)
            | (np.diff(doc_indices) != 0)
        )
        bounds = np.flatnonzero(is_boundary)
        first_indices = bounds[:-1]
        fields = {
            "start": self.position[positions[first_indices]].astype(np.int64),
            "length": np.diff(bounds) + self.min_words - 1,
            "source_id": source_ids[first_indices],
            "source_start": source_starts[first_indices],
        }
        offsets = np.searchsorted(
            doc_indices[first_indices], np.arange(len(self.ids) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def _find_hits(mail: pa.Table) -> pa.Table:
    """Probe one index bucket. Anchors also act as probes, so an anchor emitted by two batches is a hit."""
    anchors = np.sort(_decode_column(mail.filter(mail["anchored"]), "codes", np.uint32))
    probes = _decode_column(
        mail.filter(pc.invert(mail["anchored"])), "codes", np.uint32
    )
    hits = np.concatenate(
        [probes[_is_in(probes, anchors)], anchors[1:][anchors[1:] == anchors[:-1]]]
    )
    codes = _decode_column(mail, "codes", np.uint32)
    is_hit = _is_in(codes, hits)
    return _parcels(
        _sender_per_entry(mail, "codes")[is_hit],
        mail["receiver"][0].as_py(),
        codes=codes[is_hit],
    )


def _find_sources(mail: pa.Table) -> pa.Table:
    """For each batch, return the first occurrence of every extension found in another batch under a smaller id."""
    ids = _decode_column(mail, "ids", np.int64)
    starts = _decode_column(mail, "starts", np.int32)
    order = np.lexsort((starts, ids))
    digest_ids, first_indices = _factorize_digests(
        _decode_column(mail, "digests", _DIGEST["rest"])[order]
    )
    source_indices = order[first_indices][digest_ids]
    is_duplicate = ids[source_indices] < ids[order]
    duplicate_indices = order[is_duplicate]
    source_indices = source_indices[is_duplicate]
    return _parcels(
        _sender_per_entry(mail, "starts")[duplicate_indices],
        mail["receiver"][0].as_py(),
        numbers=concat_ranges(
            mail["first_number"].to_numpy(), _entry_counts(mail, "starts")
        )[duplicate_indices].astype(np.int32),
        ids=ids[source_indices],
        starts=starts[source_indices],
    )


def _parcels(receivers: np.ndarray, sender: int, **entries: np.ndarray) -> pa.Table:
    """Build one message row per receiver, packing its entries from each array into a binary column."""
    order = _stable_argsort(receivers)
    bounds = run_bounds(receivers[order])
    routing_columns = {
        "receiver": receivers[order[bounds[:-1]]].astype(np.int32),
        "sender": np.full(len(bounds) - 1, sender),
    }
    return pa.table(
        routing_columns
        | {name: to_binary(values[order], bounds) for name, values in entries.items()}
    )


def _decode_column(mail: pa.Table, name: str, dtype) -> np.ndarray:
    return from_binary(mail[name], dtype)[0]


def _entry_counts(mail: pa.Table, name: str) -> np.ndarray:
    """Count the entries per message in a binary column of packed 32-bit integers."""
    return pc.binary_length(mail[name]).fill_null(0).to_numpy() // 4


def _sender_per_entry(mail: pa.Table, name: str) -> np.ndarray:
    return np.repeat(mail["sender"].to_numpy(), _entry_counts(mail, name))


def _hit_keys(mail: pa.Table) -> np.ndarray:
    return _sender_per_entry(mail, "codes") << 32 | _decode_column(
        mail, "codes", np.uint32
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting to the narrowest dtype so NumPy can radix sort small integers."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by spans of ``length`` at ``starts``, which must be distinct."""
    deltas = np.zeros(size + length, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def _factorize_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode digests in order of appearance, returning their ids and the first index of each id."""
    digest_ids = (
        to_binary(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return digest_ids, run_bounds(np.maximum.accumulate(digest_ids))[:-1]
