"""DuckDB SQL equivalents of the plans in :mod:`clickloom.plans.daily` that need no fitted model."""

from clickloom.functions.tokens import FEATURES
from clickloom.plans.examples_sql import LABELLED_EXAMPLES, NEGATIVE_DOWNSAMPLE
from clickloom.plans.ingest_sql import CLICK_RECORDS, IMPRESSION_RECORDS

# The CTEs shadow the loaded tables with one day's records, so queries on those tables can be reused.
DAILY_EXAMPLES = f"""
WITH ad_impressions AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, *
    FROM ({IMPRESSION_RECORDS}) WHERE log_hour::DATE = '2023-12-14' AND adid IN (7529, 7530)),
     ad_clicks AS (SELECT adrequestid FROM ({CLICK_RECORDS}) WHERE log_hour::DATE = '2023-12-14')
SELECT e.* EXCLUDE (line_id) REPLACE (createdtime::VARCHAR AS createdtime)
FROM ({LABELLED_EXAMPLES}) e LEFT JOIN ad_clicks USING (adrequestid)
WHERE line_id IN (SELECT line_id FROM ({NEGATIVE_DOWNSAMPLE}))"""

DAILY_VOCABULARY_EXPORT = rf"""
WITH held AS (
    SELECT unnest(range({len(FEATURES)})) AS place,
           unnest([{", ".join(f"'{feature}_' || e.{feature}" for feature in FEATURES)}]) AS token
    FROM ({DAILY_EXAMPLES}) e),
     numbered AS (
    SELECT row_number() OVER (ORDER BY place, count(*) DESC, token) - 1 AS index, token FROM held GROUP BY place, token)
SELECT index, index || chr(9) || regexp_replace(token, '[\t\r\n]', ' ', 'g') AS line FROM numbered"""
