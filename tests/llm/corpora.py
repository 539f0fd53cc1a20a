"""Builders for small test corpora. All texts, clean or corrupted, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "\x0bform\x0cfeed\rand\ttab\n",
    "no\u00a0break\u2003space\x85here\x1cnow",
    "ÄÖÜ İ ΣΑΣ straße",
    "cafe\u0301 \U0001f381\U0001f381 \x00 日本語。",
    "same same same same same same",
    "x" * 5000,
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "root",
    "size",
    "count",
    "draw",
    "group",
    "receiver",
    "token",
    "words",
    "lines",
    "score",
    "kept",
    "copies",
    "repeats",
    "n_words",
    "n_tokens",
    "shard",
    "point",
    "host",
    "ids",
    "copy",
    "_id",
    "_key",
    "_salt",
    "_block",
    "a.b",
)


def prose(seed: int, count: int) -> str:
    """Generate ``count`` random pseudo-words, formatted as a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra te vo pi da ful gen".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(count)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, count).split()
    return (
        " ".join([words[0]] * count),
        " ".join(f"{word.upper()}!!" for word in words[:20] * (count // 20)),
        " ".join(f"{word}###" for word in words),
        "\n".join([" ".join(words[:11])] * (count // 11)),
    )[seed % 4]


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return edge-case documents with ids starting at 1000.

    They cover unusual texts, a very long text, nulls in every column, a duplicate id and a duplicate row.
    """
    duplicate = make_document(1100, prose(1100, 60))
    return [
        *(make_document(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate,
        duplicate,
        make_document(1100, prose(1101, 60)),
        make_document(None, prose(1102, 60)),
        make_document(None, prose(1100, 60)),
        make_document(1103, prose(1103, 30_000), source=None, lang=None),
        (None,) * 5,
    ]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each name in :data:`CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(
    result: DataFrame, source: DataFrame, *added_columns: str
) -> None:
    """Assert that ``result`` has the source and added columns, and extra columns keep their value unless replaced."""
    preserved_columns = [name for name in source.columns if name not in added_columns]
    assert sorted(result.columns) == sorted([*preserved_columns, *added_columns])
    first_row = result.first()
    assert {
        first_row[name] for name in preserved_columns if name in CONFLICTING_COLUMNS
    } == {"extra"}
