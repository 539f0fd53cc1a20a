"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, never truncates its input texts, and returns an empty
result for empty input. All stages but the last preserve their input columns, including extra columns of any
name. See the underlying operators for details on null handling and tie-breaking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import jobs, mixing, packing, quality_classifier, simhash, substrings
from clickloom.llm.documents import read, unwrap_rows, wrap_rows
from clickloom.storage import resolve_output_folder, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the ``labels`` table in ``sf_dir``.

    Null and blank texts are dropped, and a score of exactly 0.5 passes. Duplicate rows and rows with a null
    id, source or language are scored like any other.
    """
    return quality_classifier.filter_by_quality(
        docs, quality_classifier.co_train(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts form one group. Null ids sort last, ties on id are broken by a hash of the text,
    and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that lose every word.

    Null and blank texts pass through unchanged. Null ids sort last, and rows that share an id are not
    deduplicated against each other.
    """
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned = substrings.remove_duplicate_substrings(
        wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return unwrap_rows(
        cleaned.filter("n_removed = 0 OR n_removed < n_words").select(
            updated_row.alias("row")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights, preserving document ids.

    The null source sorts last. Null and blank texts have zero size, and duplicate rows are counted separately.
    """
    return mixing.mix(docs, **jobs.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or blank text yields only the EOS token. Every upsampled copy is packed under the same ``doc_id``.
    """
    return jobs.with_checksum(packing.pack(docs, **jobs.PACKING_CONFIG))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes Parquet to a directory named after it, which the next stage reads. These directories
    are created under ``output_dir``, which defaults to a new directory on shared storage.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
