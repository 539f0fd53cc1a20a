"""Pure-Python reference implementations of the operators."""

import re
import string
from collections import Counter

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(items[offset:] for offset in range(width))))


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    doc_words = words((text or "").translate(_LOWER))
    shingles = windows(doc_words, min(shingle_size, len(doc_words)))
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def connected_components(nodes, is_adjacent) -> dict:
    """Map each node to the smallest node in its component, using brute-force pairwise comparison."""
    roots, unvisited = {}, set(nodes)
    for root in sorted(unvisited):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                candidate
                for candidate in unvisited
                if any(is_adjacent(node, candidate) for node in frontier)
            }
    return roots


def simhash_groups(docs: list[tuple], max_distance: int = 4) -> list[tuple]:
    """Return (id, unsigned fingerprint, smallest id in the group, group size) for each document."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in docs]
    roots = connected_components(
        {value for _, value in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    members = {}
    for doc_id, value in fingerprints:
        members.setdefault(roots[value], []).append(doc_id)
    min_ids = {
        root: min((i for i in ids if i is not None), default=None)
        for root, ids in members.items()
    }
    return [
        (doc_id, value, min_ids[roots[value]], len(members[roots[value]]))
        for doc_id, value in fingerprints
    ]


def remove_duplicate_spans(docs: list[tuple], width: int = 13) -> list[tuple]:
    """Return (id, word count, removed word count, remaining words) for each document."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, words(text))
        for doc_id, text, *_ in docs
    ]
    min_ranks = {}
    for rank, doc_words in ranked:
        for window in windows(doc_words, width):
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    result = []
    for (doc_id, *_), (rank, doc_words) in zip(docs, ranked):
        starts = [
            start
            for start, window in enumerate(windows(doc_words, width))
            if min_ranks[window] < rank
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        result.append(
            (
                doc_id,
                len(doc_words),
                len(removed),
                [word for i, word in enumerate(doc_words) if i not in removed],
            )
        )
    return result


def text_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(doc_words, 3))
    repeated = {
        i + offset
        for i, window in enumerate(windows(doc_words, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def source_target_sizes(
    sizes: dict, weights: dict, volume: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: weight and remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(
            next(i for i, load in enumerate(bin_loads) if load + length <= capacity)
        )
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    return bins, offsets
