"""Match impressions to the first click that follows them in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import aliased_exprs
from clickloom.operators.joins import Lookup


def with_next_click_delay(
    impressions: DataFrame, clicks: DataFrame, within_ms: int
) -> DataFrame:
    """Add ``delay_ms``, the time from each impression to its request's next click, if between 0 and ``within_ms``.

    To avoid a many-to-many join, distinct impression and click timestamps are sorted together in time
    buckets of ``within_ms``, with each click also replicated to the previous bucket. A window partition
    therefore has at most one row per millisecond across two buckets, even for a hot request id.
    """
    time_bucket = f"floor(createdtime / {within_ms})"
    impression_events = impressions.selectExpr(
        "adrequestid", "createdtime", f"{time_bucket} AS stretch", "FALSE AS is_click"
    )
    click_events = clicks.selectExpr(
        "adrequestid",
        "createdtime",
        f"explode(array({time_bucket}, {time_bucket} - 1))",
        "TRUE",
    )
    events = (
        impression_events.union(click_events)
        .dropna()
        .groupBy("adrequestid", "stretch", "createdtime")
        .agg(
            *aliased_exprs(
                shown="bool_or(NOT is_click)",
                click_time="max(IF(is_click, createdtime, NULL))",
            )
        )
    )
    latest_first_window = Window.partitionBy("adrequestid", "stretch").orderBy(
        F.desc("createdtime")
    )
    delays = events.withColumn(
        "delay_ms", F.min("click_time").over(latest_first_window) - F.col("createdtime")
    )
    matches = delays.filter(f"shown AND delay_ms <= {within_ms}").select(
        "adrequestid", "createdtime", "delay_ms"
    )
    return _left_join_matches(
        impressions, Lookup(matches, ["adrequestid", "createdtime"])
    )


def _left_join_matches(impressions: DataFrame, matches: Lookup) -> DataFrame:
    """Left join ``matches``. Most impressions have no click and skip the shuffle if the key hashes can be broadcast."""
    if not matches.is_small:
        key_hash = F.xxhash64(*matches.on).alias("_key_hash")
        match_hashes = Lookup(matches.table.select(key_hash), ["_key_hash"])
        hashed_impressions = impressions.select("*", key_hash)
        if match_hashes.is_small:
            joined_candidates = matches.join(
                match_hashes.join(hashed_impressions, "left_semi")
            )
            return joined_candidates.unionByName(
                match_hashes.join(hashed_impressions, "left_anti"),
                allowMissingColumns=True,
            ).drop("_key_hash")
    return matches.join(impressions)
