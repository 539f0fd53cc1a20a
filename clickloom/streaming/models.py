"""Streaming jobs for scoring with the stored models, monitoring them and updating them online."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.logistic import sigmoid
from clickloom.functions.times import HOUR_MS, dates_between, from_epoch_ms, to_epoch_ms
from clickloom.functions.tokens import tokens
from clickloom.operators import stored_models
from clickloom.operators.adjusting import refresh_models
from clickloom.operators.examples import build_examples
from clickloom.operators.hot_keys import as_sampler
from clickloom.operators.joins import Lookup
from clickloom.operators.scoring import CurrentModels, Scorer
from clickloom.sources import run_files
from clickloom.sources.model_store import ModelStore
from clickloom.sources.stored import BatchTable, StepJournal
from clickloom.storage import checkpoint
from clickloom.streaming.batches import MAX_LOG_DELAY_MS, start_foreach_batch
from clickloom.streaming.labels import MATCH_WINDOW_MS, LabelBatch, LabelJoin

_MODEL_INPUT_COLUMNS = ("creative", "tokens")


def _build_tokenized_examples(impressions: DataFrame) -> DataFrame:
    return build_examples(impressions).select(
        "line_id", "log_hour", "adrequestid", "createdtime", "creative", tokens()
    )


def load_current_coefficients(parsed_lines: DataFrame, folder: str) -> DataFrame:
    """Return ``(creative, token, coeff)`` for each creative's latest model, cached in the job's ``folder``.

    A job may restart for every batch and would otherwise parse and shuffle all models each time. The cache
    key is a digest of all model lines, so any change to them takes effect on the next start.
    """
    journal = StepJournal(parsed_lines.sparkSession, f"{folder}/coefficients")
    line_hash = F.xxhash64(
        "file_path", "line_no", "line_text", "written_at", "run_id"
    ).cast("decimal(38, 0)")
    line_count, digest = parsed_lines.agg(F.count("*"), F.sum(line_hash)).first()
    cache_key = f"{line_count}_{digest or 0}"
    if journal.has(cache_key):
        return journal.table(cache_key)
    return journal.record_table(
        cache_key,
        stored_models.current_models(parsed_lines).select("creative", "token", "coeff"),
    )


class StreamingScorer:
    """Appends each incoming example's score to ``scores``. Examples without a model go to ``unscored``."""

    def __init__(self, spark: SparkSession, folder: str, models: CurrentModels):
        self.folder, self.models = folder, models
        example_schema = "line_id bigint, creative string"
        score_schema = "run_id string, probability double, prediction int"
        self.scores = BatchTable(
            spark, f"{folder}/scores", f"{example_schema}, {score_schema}"
        )
        self.unscored = BatchTable(spark, f"{folder}/unscored", example_schema)

    def start(self, impressions: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(impressions, self.folder, self._store, every)

    def read(self) -> DataFrame:
        return self.scores.read().drop("batch")

    def _store(self, impressions: DataFrame, batch: int) -> None:
        examples = _build_tokenized_examples(impressions).select(
            "line_id", *_MODEL_INPUT_COLUMNS
        )
        sampler = as_sampler(impressions)
        scored = checkpoint(
            self.models.score(
                examples, lambda fraction: _build_tokenized_examples(sampler(fraction))
            )
        )
        run_concurrently(
            examples.sparkSession,
            lambda: self.scores.write(scored.filter("run_id IS NOT NULL"), batch),
            lambda: self.unscored.write(scored.filter("run_id IS NULL"), batch),
        )


class ModelMonitor:
    """Tracks predicted versus actual clicks per model over six-hour windows that slide every three hours.

    An impression is scored once, on arrival, and keeps that probability even if the job is later
    restarted with newer models. All stored metrics are additive, so each batch adds its new impressions
    and newly attributed clicks to the totals of their windows without recomputing any window.
    """

    SLIDE_MS, WINDOW_MS = 3 * HOUR_MS, 6 * HOUR_MS
    _KEY = ("window_date", "window_start", "creative")
    _SUMS = ("n", "clicks", "expected_clicks", "squared_error")

    def __init__(self, spark: SparkSession, folder: str, models: DataFrame):
        self.scorer = Scorer(models)
        self.join = LabelJoin(
            spark, folder, {"creative": "string", "p": "double"}, prepare=self._score
        )
        schema = """window_date date, window_start timestamp_ntz, creative string,
                    n bigint, clicks bigint, expected_clicks double, squared_error double"""
        self.windows = BatchTable(spark, f"{folder}/windows", schema, ["window_date"])

    def start(
        self, impressions: DataFrame, clicks: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return self.join.start(
            _build_tokenized_examples(impressions),
            clicks,
            every,
            _MODEL_INPUT_COLUMNS,
            then=self._add,
        )

    def read(self) -> DataFrame:
        return self.windows.latest(self._KEY).selectExpr(
            "window_start",
            "creative",
            "n",
            "clicks",
            "expected_clicks",
            "greatest(squared_error / n, 0) AS brier",
        )

    def _score(self, examples: DataFrame) -> DataFrame:
        scoring_input = examples.select(
            "line_id", "adrequestid", "createdtime", "event_date", *_MODEL_INPUT_COLUMNS
        )
        scored = self.scorer.score(scoring_input).filter("logit IS NOT NULL")
        return checkpoint(scored.selectExpr("*", f"{sigmoid('logit')} AS p"))

    def _add(self, batch: LabelBatch) -> None:
        changes = batch.changes.filter("is_new OR became_click")
        windowed_changes = changes.selectExpr(
            "*",
            f"explode(sequence(0, {self.WINDOW_MS - 1}, {self.SLIDE_MS})) AS earlier",
        )
        window_start = from_epoch_ms(
            f"createdtime - pmod(createdtime, {self.SLIDE_MS}) - earlier"
        )
        increments = windowed_changes.select(
            window_start.cast("date").alias("window_date"),
            window_start.alias("window_start"),
            "creative",
            *aliased_exprs(
                n="bigint(is_new)",
                clicks="bigint(became_click)",
                expected_clicks="IF(is_new, p, 0)",
            ),
            *aliased_exprs(
                squared_error="pow(int(became_click) - p, 2) - IF(is_new, 0, p * p)",
                touched="TRUE",
            ),
        )
        dates = dates_between(batch.first_ms - self.WINDOW_MS, batch.last_ms)
        previous_totals = self.windows.latest(
            self._KEY, batch.number, dates
        ).selectExpr("*", "FALSE AS touched")
        totals = (
            increments.unionByName(previous_totals)
            .groupBy(*self._KEY)
            .agg(
                *aliased_exprs(
                    touched="bool_or(touched)",
                    **{name: f"sum({name})" for name in self._SUMS},
                )
            )
        )
        self.windows.write(totals.filter("touched"), batch.number)


class OnlineModelUpdater:
    """Trains incrementally on finalized labels and publishes each batch's updated models as a new run.

    A label is final once the click stream, which must arrive in ``log_hour`` order, has advanced so far
    that no on-time click can still match the impression. Each update minimizes the summed log-loss of the
    finalized examples plus an L2 penalty of ``inertia / 2`` times the squared change in coefficients.
    Small batches therefore have little effect, while large ones can change a model substantially. Each example
    is used for training once, and only if it was served after the ``stored`` model was written. Skipped examples
    go to ``unlearnt`` with a reason: 'no_model', 'before_model', or 'unconverged' if the fit failed.
    """

    # A click is at most an hour past the start of its log hour, and on-time clicks in later log hours
    # can be no older than the maximum log delay allows.
    SETTLING_MS = HOUR_MS + MAX_LOG_DELAY_MS + MATCH_WINDOW_MS

    def __init__(
        self, spark: SparkSession, folder: str, stored: DataFrame, inertia: float = 25.0
    ):
        self.folder = folder
        self.stored = stored
        self.inertia = inertia
        self.join = LabelJoin(
            spark, folder, {"creative": "string", "tokens": "array<string>"}
        )
        self.models = ModelStore(
            spark,
            f"{folder}/current",
            "run_id string, model_time timestamp_ntz, learnt bigint",
        )
        self.unlearnt = BatchTable(
            spark,
            f"{folder}/unlearnt",
            "line_id bigint, creative string, reason string",
        )
        self.journal = StepJournal(spark, f"{folder}/settled")

    def start(
        self, impressions: DataFrame, clicks: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        if not self.models.facts():
            initial_models = checkpoint(self.stored)
            model_metadata = initial_models.filter("token = 'bias'").selectExpr(
                "creative", "run_id", "model_time", "0L AS learnt"
            )
            self.models.replace(model_metadata, initial_models, run_id=None)
        return self.join.start(
            _build_tokenized_examples(impressions),
            clicks,
            every,
            _MODEL_INPUT_COLUMNS,
            then=self._learn,
        )

    def read(self) -> DataFrame:
        """Return each current model's coefficients, latest run ID and online training example count (``learnt``)."""
        return self.models.read().drop("model_time")

    def _learn(self, batch: LabelBatch) -> None:
        run_id = f"online-{batch.number:08d}"
        if self.journal.has(run_id):
            return
        previous_run_id = max(self.journal.steps(), default=None)
        previous_cutoff_ms = (
            self.journal.facts(previous_run_id)["settled_ms"]
            if previous_run_id
            else batch.first_ms
        )
        cutoff_ms = max(
            previous_cutoff_ms, (batch.last_click_ms or 0) - self.SETTLING_MS
        )
        # If a batch is replayed after its models were committed, they only need to be published.
        is_committed = self.models.facts()["run_id"] == run_id
        if is_committed or self._update(
            self._settled_examples(batch, previous_cutoff_ms, cutoff_ms),
            batch.number,
            run_id,
        ):
            updated_models = self.models.read(
                self.models.heads().filter(F.col("run_id") == run_id)
            )
            run_files.write_models(updated_models, self.folder, run_id)
        self.journal.record(run_id, settled_ms=cutoff_ms)

    def _settled_examples(
        self, batch: LabelBatch, previous_cutoff_ms: int, cutoff_ms: int
    ) -> DataFrame:
        """Return the examples finalized in this batch, including new arrivals older than the previous cutoff."""
        recent_labels = self.join.labels.read(
            partitions=dates_between(previous_cutoff_ms, cutoff_ms)
        )
        changes = recent_labels.filter(
            f"createdtime >= {previous_cutoff_ms} AND createdtime < {cutoff_ms}"
        ).unionByName(
            batch.changes.filter(f"is_new AND createdtime < {previous_cutoff_ms}")
        )
        # Only the few updated labels have multiple rows. Merge just those to avoid shuffling the other rows' tokens.
        changes = changes.withColumn("id_hash", F.xxhash64("line_id"))
        duplicate_ids = Lookup(
            changes.groupBy("id_hash").count().filter("count > 1").drop("count"),
            ["id_hash"],
        )
        example_columns = ["line_id", "creative", "createdtime", "tokens"]
        merged = (
            duplicate_ids.join(changes, "left_semi")
            .groupBy(*example_columns)
            .agg(*aliased_exprs(became_click="bool_or(became_click)"))
        )
        labelled = (
            duplicate_ids.join(changes, "left_anti")
            .select(merged.columns)
            .union(merged)
        )
        return labelled.selectExpr(
            *example_columns, "int(became_click) AS click", "1L AS copies"
        )

    def _update(self, examples: DataFrame, batch: int, run_id: str) -> bool:
        """Train on ``examples``, store the updated models and return whether any were updated."""
        model_metadata = Lookup(self.models.heads(), ["creative"])
        skip_reason = F.when(F.isnull("model_time"), "no_model").when(
            F.col("createdtime") < to_epoch_ms("model_time"), "before_model"
        )
        tagged_examples = checkpoint(
            model_metadata.join(examples).select(
                *examples.columns, skip_reason.alias("reason")
            )
        )
        training_examples = tagged_examples.filter("reason IS NULL")
        skipped_examples = tagged_examples.filter("reason IS NOT NULL")
        models_to_update = Lookup(
            model_metadata.join(
                training_examples.groupBy("creative").agg(
                    *aliased_exprs(rows="count(*)")
                )
            ),
            ["creative"],
        )
        if models_to_update.rows:
            current_models = self.models.read(models_to_update.table)
            l2_penalty = self.inertia / F.col("rows")
            refreshed_models = checkpoint(
                refresh_models(
                    current_models, models_to_update.join(training_examples), l2_penalty
                )
            )
            unconverged = Lookup(
                refreshed_models.filter("token = 'bias' AND NOT converged").select(
                    "creative"
                ),
                ["creative"],
            )
            if unconverged.rows:
                skipped_examples = skipped_examples.unionByName(
                    unconverged.join(training_examples, "left_semi").fillna(
                        {"reason": "unconverged"}
                    )
                )
                models_to_update = Lookup(
                    unconverged.join(models_to_update.table, "left_anti"), ["creative"]
                )
        self.unlearnt.write(skipped_examples, batch)
        if models_to_update.rows:
            metadata_exprs = (
                "creative",
                f"'{run_id}' AS run_id",
                "model_time",
                "learnt + rows AS learnt",
            )
            self.models.replace(
                models_to_update.table.selectExpr(*metadata_exprs),
                models_to_update.join(refreshed_models, "left_semi"),
                run_id=run_id,
            )
        return models_to_update.rows > 0
