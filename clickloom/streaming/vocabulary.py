"""Incrementally update the vocabulary and its token counts from the impression stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.tokens import tokens
from clickloom.operators.examples import build_examples
from clickloom.operators.joins import Lookup
from clickloom.operators.vocabulary import assign_token_indices, count_tokens
from clickloom.sources.stored import BatchTable, StepJournal
from clickloom.storage import checkpoint_with_aggregates
from clickloom.streaming.batches import start_foreach_batch


class IncrementalVocabulary:
    """Counts tokens in a stateful aggregation and indexes each token in the micro-batch where it first appears.

    Indices are stable, and are contiguous from 0 after every batch. A journal tracks the next available
    index, so each batch needs only the stored rows for its own tokens.
    """

    SCHEMA = "token string, index bigint, n bigint, first_hour timestamp_ntz, last_hour timestamp_ntz, is_new boolean"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder, self.table = output_dir, BatchTable(
            spark, f"{output_dir}/vocabulary", self.SCHEMA
        )
        self.sizes = StepJournal(spark, f"{output_dir}/sizes")

    def start(self, impressions: DataFrame, every: str | None = None) -> StreamingQuery:
        examples = build_examples(impressions).select("log_hour", "copies", tokens())
        token_counts = count_tokens(
            examples, first_hour="min(log_hour)", last_hour="max(log_hour)"
        )
        return start_foreach_batch(
            token_counts, self.folder, self._store, every, "update"
        )

    def read(self) -> DataFrame:
        return self.table.latest(["token"]).drop("is_new")

    def _store(self, token_counts: DataFrame, batch_id: int) -> None:
        vocab_size = self.sizes.facts(str(batch_id - 1))["size"] if batch_id else 0
        batch_tokens = Lookup(token_counts, ["token"])
        existing_indices = batch_tokens.join(
            self.table.read(before=batch_id).filter("is_new").select("token", "index"),
            "left_semi",
        )
        joined, aggregates = checkpoint_with_aggregates(
            batch_tokens.table.join(existing_indices, "token", "left"),
            known=F.count("index"),
        )

        inserts = assign_token_indices(
            joined.filter("index IS NULL").drop("index"), vocab_size
        )
        updates = joined.filter("index IS NOT NULL").selectExpr("*", "FALSE AS is_new")
        self.table.write(
            updates.unionByName(inserts.selectExpr("*", "TRUE AS is_new")), batch_id
        )
        if not self.sizes.has(str(batch_id)):
            self.sizes.record(
                str(batch_id), size=vocab_size + batch_tokens.rows - aggregates["known"]
            )
