"""Jobs that run the operators with production settings on the Parquet tables in a data directory.

Input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    mixing,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substrings,
    token_counts,
    url_filter,
)
from clickloom.llm.documents import read, words

MIX_CONFIG = {"weigh": mixing.cycled_weights([3, 1, 2]), "volume": 1.5, "max_copies": 2}
PACKING_CONFIG = {"tokenizer_file": "word_bpe_49k.json", "capacity": 4096, "end_id": 2}
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words that mark a host as spam when no site rule matches.
SPAM_WORDS = ("bets", "casino", "pills", "porn", "xxx")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document (``taken``) for a mix 1.5 times the corpus size."""
    mix_df = mixing.with_copy_counts(read(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's probability of being high quality and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    scored_df = quality_classifier.with_quality_scores(
        docs, quality_classifier.co_train(docs, read(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether it passes the combined quality rules."""
    verdicts_df = quality_rules.apply_quality_rules(read(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining words."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(words(), " "), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the token limit."""
    counts_df = token_counts.with_token_counts(
        read(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    ``law`` names the sharding guarantee: shards are roughly equal in bytes. Adding a shard rebuilds the
    partitioning tree, so assignments may change and ``grown_shard`` is null.
    """
    metadata_cols = {
        "size": sharding.stored_size(),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    }
    sharded_df = sharding.with_shard(
        read(spark, data_dir, "documents").withColumns(metadata_cols), shards=NUM_SHARDS
    )
    index_df = sharding.with_slot(
        sharded_df.select("doc_id", *metadata_cols, "shard", "turn")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return index_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``rule`` is the matching site rule; ``pattern`` may also be a spam word pattern."""
    spam_rules = url_filter.create_url_rules(
        spark, {f"*^{word}^*": "block" for word in SPAM_WORDS}, priority=-1
    )
    verdicts_df = url_filter.apply_url_rules(
        read(spark, data_dir, "pages"),
        url_filter.create_url_rules(spark, SITE_RULES).union(spam_rules),
    )
    site_rule = F.when(F.col("pattern").isin(*SITE_RULES), F.col("pattern")).alias(
        "rule"
    )
    return verdicts_df.select(
        "page_id", "host", "path", site_rule, "verdict", "pattern"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed training sequences and a checksum of its token ids."""
    return with_checksum(
        packing.pack(read(spark, data_dir, "documents"), **PACKING_CONFIG)
    ).drop("ids")


def with_checksum(segments: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
