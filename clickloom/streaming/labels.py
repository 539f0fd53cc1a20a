"""Label streaming impressions by matching clicks within a one-hour attribution window."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.times import HOUR_MS, dates_between, from_epoch_ms
from clickloom.operators.attribution import with_next_click_delay
from clickloom.sources.stored import BatchTable
from clickloom.storage import checkpoint_with_aggregates
from clickloom.streaming.batches import is_on_time, start_foreach_batch

MATCH_WINDOW_MS = HOUR_MS

_EVENT_SCHEMA = "adrequestid string, createdtime bigint, event_date date"
_CHANGE_SCHEMA = "delay_ms bigint, is_new boolean, became_click boolean"
_UNTIMELY_EVENT_SCHEMA = "is_click boolean, line_id bigint, adrequestid string, createdtime bigint, log_hour timestamp_ntz"


@dataclass(frozen=True)
class LabelBatch:
    """The labels a batch inserted or updated, an event-time range covering them, and the batch's latest click time."""

    number: int
    changes: DataFrame
    first_ms: int
    last_ms: int
    last_click_ms: int | None


class LabelJoin:
    """Upserts a label for each on-time impression as it arrives, and updates it when a click follows.

    Spark's stream-stream join would compare every impression and click pair for a request ID in a single
    task, and placeholder IDs are hot keys. Instead, each batch uses sort-based matching against the
    stored rows in the surrounding time range. Output is not delayed by a watermark, and the result
    is independent of arrival order. Records that are not on time go to the ``untimely`` table.

    ``payload`` maps extra impression columns to their types; these columns are stored with the labels.
    ``prepare`` is applied to each batch's on-time impressions first; it may add those columns or drop rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        payload: dict[str, str] | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda impressions: impressions,
    ):
        self.folder = folder
        self.payload = payload or {}
        self.prepare = prepare
        impression_schema = ", ".join(
            [
                "line_id bigint",
                _EVENT_SCHEMA,
                *(f"{name} {dtype}" for name, dtype in self.payload.items()),
            ]
        )
        self.labels = BatchTable(
            spark,
            f"{folder}/labels",
            f"{impression_schema}, {_CHANGE_SCHEMA}",
            ["event_date"],
        )
        self.clicks = BatchTable(
            spark, f"{folder}/clicks", _EVENT_SCHEMA, ["event_date"]
        )
        self.untimely = BatchTable(spark, f"{folder}/untimely", _UNTIMELY_EVENT_SCHEMA)

    def start(
        self,
        impressions: DataFrame,
        clicks: DataFrame,
        every: str | None = None,
        extra_columns: Sequence[str] = (),
        then: Callable[[LabelBatch], None] | None = None,
    ) -> StreamingQuery:
        """Start the query. The ``then`` callback runs after each batch with on-time events, including replays.

        Only the IDs, the timestamps and ``extra_columns`` are read from the impressions.
        """
        common_columns = ["adrequestid", "createdtime", "log_hour"]
        impression_events = impressions.selectExpr(
            "FALSE AS is_click", "line_id", *common_columns, *extra_columns
        )
        events = impression_events.unionByName(
            clicks.selectExpr("TRUE AS is_click", *common_columns),
            allowMissingColumns=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label_batch = self._store(batch_df, batch_id)
            if then and label_batch:
                then(label_batch)

        return start_foreach_batch(
            events.withColumn("timely", is_on_time()), self.folder, process_batch, every
        )

    def read(self) -> DataFrame:
        labels = self.labels.latest(["line_id"])
        return labels.selectExpr(
            "line_id", "adrequestid", "int(delay_ms IS NOT NULL) AS click", "delay_ms"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> LabelBatch | None:
        events, time_bounds = checkpoint_with_aggregates(
            batch_df,
            first=F.expr("min(IF(timely, createdtime, NULL))"),
            last=F.expr("max(IF(timely, createdtime, NULL))"),
            last_click=F.expr("max(IF(timely AND is_click, createdtime, NULL))"),
        )
        write_untimely = partial(
            self.untimely.write, events.filter("NOT timely"), batch_id
        )
        if time_bounds["first"] is None:
            write_untimely()
            return None

        on_time_events = events.filter("timely").withColumn(
            "event_date", from_epoch_ms("createdtime").cast("date")
        )
        new_clicks = on_time_events.filter(
            "is_click AND adrequestid IS NOT NULL"
        ).select(self.clicks.columns)
        first_ms = time_bounds["first"] - MATCH_WINDOW_MS
        last_ms = time_bounds["last"] + MATCH_WINDOW_MS
        dates = dates_between(first_ms, last_ms)

        def read_time_range(table: BatchTable) -> DataFrame:
            return (
                table.read(batch_id, dates)
                .filter(f"createdtime BETWEEN {first_ms} AND {last_ms}")
                .drop("batch")
            )

        def upsert_labels() -> None:
            new_impressions = self.prepare(on_time_events.filter("NOT is_click"))
            clicks = new_clicks.unionByName(read_time_range(self.clicks))
            self.labels.write(
                self._changes(new_impressions, read_time_range(self.labels), clicks),
                batch_id,
            )

        run_concurrently(
            batch_df.sparkSession,
            upsert_labels,
            write_untimely,
            lambda: self.clicks.write(new_clicks.distinct(), batch_id),
        )
        changes = self.labels.read(partitions=dates).filter(f"batch = {batch_id}")
        return LabelBatch(
            batch_id, changes, first_ms, last_ms, time_bounds["last_click"]
        )

    def _changes(
        self, new_impressions: DataFrame, stored_labels: DataFrame, clicks: DataFrame
    ) -> DataFrame:
        """Return labels for ``new_impressions`` and updates for ``stored_labels`` whose first click has changed."""
        impression_columns = ["line_id", *self.clicks.columns, *self.payload]
        candidates = stored_labels.selectExpr(
            *impression_columns, "delay_ms AS known_delay", "FALSE AS is_new"
        ).union(
            new_impressions.selectExpr(
                *impression_columns, "NULL AS known_delay", "TRUE AS is_new"
            )
        )
        matched = with_next_click_delay(candidates, clicks, MATCH_WINDOW_MS)
        # Delays can only decrease, so an impression's minimum stored delay is its current one.
        clicked_groups = matched.filter("NOT is_new AND delay_ms IS NOT NULL").groupBy(
            *impression_columns, "is_new", "delay_ms"
        )
        updated_labels = clicked_groups.agg(
            *aliased_exprs(known_delay="min(known_delay)")
        ).filter("NOT delay_ms <=> known_delay")
        changes = matched.filter("is_new").unionByName(updated_labels)
        return changes.selectExpr(
            "*", "delay_ms IS NOT NULL AND known_delay IS NULL AS became_click"
        )
