"""DuckDB reference queries for the output of :mod:`clickloom.streaming.jobs` once all input has been processed."""

from clickloom.plans.examples_sql import EXAMPLE_TOKENS
from clickloom.plans.ingest_sql import LOG_LINES, typed_fields_sql
from clickloom.plans.scoring_sql import SCORED_EXAMPLES

_IS_ON_TIME = "createdtime >= epoch_ms(log_hour) - 7200000 AND createdtime < epoch_ms(log_hour) + 3600000"

STREAM_LOG_INGEST = f"""
SELECT log_kind, file_path, log_hour,
       count(*) FILTER (status = 'record') AS records, count(*) FILTER (status = 'malformed') AS quarantined,
       min(createdtime) AS first_time, max(createdtime) AS last_time
FROM (SELECT *, {typed_fields_sql(("createdtime",))} FROM ({LOG_LINES}) WHERE status IN ('record', 'malformed'))
GROUP BY log_kind, file_path, log_hour"""

STREAM_FIRST_CLICKS = """
SELECT adrequestid, count(*) AS deliveries, count(DISTINCT createdtime) AS distinct_clicks,
       min(createdtime) AS first_time, max(createdtime) AS last_time
FROM ad_clicks
WHERE adrequestid IS NOT NULL
GROUP BY adrequestid"""

STREAM_LABEL_JOIN = f"""
SELECT line_id, i.adrequestid, (count(c.createdtime) > 0)::INT AS click, min(c.createdtime - i.createdtime) AS delay_ms
FROM (SELECT * FROM ad_impressions WHERE {_IS_ON_TIME}) i
LEFT JOIN (SELECT * FROM ad_clicks WHERE {_IS_ON_TIME}) c
       ON c.adrequestid = i.adrequestid AND c.createdtime BETWEEN i.createdtime AND i.createdtime + 3600000
GROUP BY line_id, i.adrequestid"""

STREAM_HOURLY_CLICK_RATE = f"""
WITH records AS (
    SELECT createdtime, log_hour, adid, TRUE AS shown, NULL AS clicked_request FROM ad_impressions
    UNION ALL
    SELECT createdtime, log_hour, adid, FALSE, adrequestid FROM ad_clicks)
SELECT make_timestamp(createdtime // 3600000 * 3600000000) AS hour_start, adid,
       count(*) FILTER (shown) AS impressions, count(DISTINCT clicked_request) AS clicked_requests,
       clicked_requests / nullif(impressions, 0) AS click_rate
FROM records
WHERE adid IS NOT NULL AND {_IS_ON_TIME}
GROUP BY hour_start, adid"""

# The incremental vocabulary without its indices, which depend on arrival order.
STREAMED_TOKEN_COUNTS = f"""
SELECT token, count(*) AS n, min(log_hour) AS first_hour, max(log_hour) AS last_hour
FROM ({EXAMPLE_TOKENS})
GROUP BY token"""

STREAM_SCORE_IMPRESSIONS = f"SELECT line_id, creative, run_id, probability, prediction FROM ({SCORED_EXAMPLES})"

STREAM_MODEL_MONITOR = f"""
WITH placed AS (
    SELECT make_timestamp((createdtime // 10800000 - unnest([0, 1])) * 10800000000) AS window_start,
           creative, labels.click, probability
    FROM ({STREAM_LABEL_JOIN}) labels JOIN ({SCORED_EXAMPLES}) USING (line_id) JOIN ad_impressions USING (line_id))
SELECT window_start, creative, count(*) AS n, count(*) FILTER (click = 1) AS clicks,
       sum(probability) AS expected_clicks, avg((click - probability) ** 2) AS brier
FROM placed
GROUP BY window_start, creative"""
