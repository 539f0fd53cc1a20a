"""Streaming click tables, maintained with Spark's stateful deduplication and aggregation."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import aliased_exprs
from clickloom.functions.times import HOUR_MS, from_epoch_ms
from clickloom.sources.stored import BatchTable
from clickloom.streaming.batches import (
    MAX_LOG_DELAY_MS,
    is_on_time,
    start_foreach_batch,
)


class FirstClicks:
    """Maintains one up-to-date row per clicked request from a stream with retries and double clicks.

    Late clicks are always accepted, so there is no watermark. The state store holds one small entry per distinct
    click and one per request, never a list per request. The library's own session uses the RocksDB state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "adrequestid string, deliveries bigint, distinct_clicks bigint, first_time bigint, last_time bigint"
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/clicked_requests", schema)

    def start(self, clicks: DataFrame, every: str | None = None) -> StreamingQuery:
        deliveries = clicks.select("adrequestid", "createdtime").filter(
            "adrequestid IS NOT NULL"
        )
        distinct_clicks = _deduplicate_within_batches(
            deliveries.filter("createdtime IS NOT NULL")
        ).dropDuplicates()
        tagged_clicks = deliveries.selectExpr("*", "FALSE AS is_distinct").union(
            distinct_clicks.selectExpr("*", "TRUE AS is_distinct")
        )
        request_stats = tagged_clicks.groupBy("adrequestid").agg(
            *aliased_exprs(
                deliveries="count_if(NOT is_distinct)",
                distinct_clicks="count_if(is_distinct)",
            ),
            *aliased_exprs(first_time="min(createdtime)", last_time="max(createdtime)"),
        )
        return start_foreach_batch(
            request_stats, self.folder, self.table.write, every, "update"
        )

    def read(self) -> DataFrame:
        return self.table.latest(["adrequestid"])


class HourlyClickRate:
    """Counts on-time impressions and distinct clicked requests per ad and event-time hour.

    The streams must arrive in ``log_hour`` order. The watermark then stays behind every on-time record,
    so state is only evicted for hours that are complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "hour_start timestamp_ntz, adid bigint, impressions bigint, clicked_requests bigint"
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/hourly_counts", schema)

    def start(
        self, impressions: DataFrame, clicks: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        watermark = "hour", f"{MAX_LOG_DELAY_MS + 2 * HOUR_MS} milliseconds"
        impression_events = (
            _select_hourly_events(impressions)
            .withWatermark(*watermark)
            .selectExpr("hour", "adid", "1 AS shown", "0 AS clicked")
        )
        clicked_requests = (
            _deduplicate_within_batches(_select_hourly_events(clicks))
            .withWatermark(*watermark)
            .dropDuplicates()
        )
        click_events = clicked_requests.selectExpr(
            "hour", "adid", "0 AS shown", "int(adrequestid IS NOT NULL) AS clicked"
        )
        counts = (
            impression_events.union(click_events)
            .groupBy("hour", "adid")
            .agg(
                *aliased_exprs(
                    impressions="sum(shown)", clicked_requests="sum(clicked)"
                )
            )
        )
        hourly_counts = counts.withColumn(
            "hour_start", from_epoch_ms("unix_millis(hour)")
        )
        return start_foreach_batch(
            hourly_counts, self.folder, self.table.write, every, "update"
        )

    def read(self) -> DataFrame:
        counts = self.table.latest(["hour_start", "adid"])
        return counts.selectExpr(
            "*", "try_divide(clicked_requests, impressions) AS click_rate"
        )


def _select_hourly_events(records: DataFrame) -> DataFrame:
    hour_expr = f"timestamp_millis(createdtime - pmod(createdtime, {HOUR_MS})) AS hour"
    return (
        records.filter(is_on_time())
        .filter("adid IS NOT NULL")
        .selectExpr(hour_expr, "adid", "adrequestid")
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew: streaming ``dropDuplicates`` sends all copies of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
