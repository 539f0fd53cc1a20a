"""DuckDB SQL equivalents of the plans in :mod:`clickloom.plans.clicks`."""

from clickloom.plans.examples_sql import LABELLED_EXAMPLES

REQUEST_ID_RECONCILIATION = """
WITH counts AS (
    SELECT adrequestid, coalesce(shown.n, 0) AS impressions, coalesce(clicked.n, 0) AS clicks
    FROM (SELECT adrequestid, count(*) AS n FROM ad_impressions GROUP BY ALL) shown
    FULL JOIN (SELECT adrequestid, count(*) AS n FROM ad_clicks GROUP BY ALL) clicked USING (adrequestid))
SELECT adrequestid,
       CASE WHEN impressions = 0 THEN 'orphan_click'
            WHEN impressions > 1 AND clicks > 1 THEN 'both_repeated'
            WHEN impressions > 1 THEN 'repeated_impression'
            WHEN clicks > 1 THEN 'repeated_click' END AS finding,
       impressions, clicks, IF(clicks = 0, 0, impressions * (clicks - 1)) AS extra_rows
FROM counts
WHERE adrequestid IS NOT NULL AND finding IS NOT NULL"""

CLICK_DELAY_PROFILE = """
WITH delays AS (
    SELECT i.log_hour::DATE AS log_date, bool_or(c.log_hour::DATE = i.log_hour::DATE) AS same_day,
           min(c.createdtime) - i.createdtime AS delay
    FROM ad_impressions i JOIN ad_clicks c USING (adrequestid)
    GROUP BY i.line_id, i.log_hour, i.createdtime),
     days AS (
    SELECT log_date, count(*) AS clicked, count(*) FILTER (NOT same_day) AS missed_same_day, count(delay) AS timed,
           count(*) FILTER (delay < 0) AS negative, list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS rising
    FROM delays GROUP BY log_date)
SELECT * EXCLUDE (rising),
       rising[(50 * timed + 99) // 100] AS p50_ms,
       rising[(90 * timed + 99) // 100] AS p90_ms,
       rising[(99 * timed + 99) // 100] AS p99_ms
FROM days"""

CLICK_RATE_ROLLUP = f"""
SELECT depth::INT AS depth,
       IF(depth >= 1, adv, '*') AS adv,
       IF(depth >= 2, camp, '*') AS camp,
       IF(depth >= 3, adid, '*') AS adid,
       IF(depth >= 4, coalesce(maindsrowid, 'null'), '*') AS creative,
       count(*) AS examples, count(*) FILTER (click = 1) AS clicks, count(DISTINCT adrequestid) AS requests,
       avg(click) AS click_rate
FROM (SELECT *, unnest(range(5)) AS depth FROM ({LABELLED_EXAMPLES}))
GROUP BY 1, 2, 3, 4, 5"""

LATE_CLICK_RELABEL = """
WITH filed AS (
    SELECT line_id, i.log_hour::DATE AS log_date, min(c.log_hour::DATE) AS clicked_on
    FROM ad_impressions i LEFT JOIN ad_clicks c USING (adrequestid)
    GROUP BY ALL)
SELECT line_id, log_date,
       IF(clicked_on <= log_date, 1, 0) AS click_at_load,
       IF(clicked_on IS NULL, 0, 1) AS click,
       IF(clicked_on > log_date, clicked_on, NULL) AS relabelled_on
FROM filed"""
