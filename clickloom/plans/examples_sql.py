"""DuckDB SQL equivalents of the plans in :mod:`clickloom.plans.examples`."""

from clickloom.functions.tokens import FEATURES
from clickloom.plans.impressions_sql import (
    FLATTEN_EXCHANGE_CONFIG,
    FLATTEN_STORE_METADATA,
    LOCAL_TIME_FEATURES,
    SHOWN_CONTENT,
)

_IS_CLICKED = "EXISTS (SELECT 1 FROM ad_clicks c WHERE c.adrequestid = i.adrequestid)"
_NULL_FILLED_FEATURES = ", ".join(
    f"coalesce({feature}, 'null') AS {feature.lower()}" for feature in FEATURES[:-3]
)
_REQUIRED_FEATURES = "camp adid dev li br os adv adf content zid html adSize dayofweek heading url".split()

UNFILLED_EXAMPLES = f"""
SELECT i.line_id, store.maindsrowid, store.rowid, i.adrequestid, i.createdtime,
       i.modeltype, i.campaignid AS camp, i.adid::VARCHAR AS adid, i.devicename AS dev, auction.li_name AS li,
       nullif(i.referer, '') AS ref, i.browser AS br, i.os, i.zipcode AS zip, i.city, i.region AS reg,
       i.advertiserid AS adv, i.adformatid AS adf, i.contenthash AS content, i.zoneid AS zid,
       shown.html, shown.adsize, shown.dayofweek, shown.heading, shown.url, clock.hr, clock.minute, clock.day
FROM ad_impressions i
JOIN ({FLATTEN_EXCHANGE_CONFIG}) auction USING (line_id)
JOIN ({FLATTEN_STORE_METADATA}) store USING (line_id)
JOIN ({LOCAL_TIME_FEATURES}) clock USING (line_id)
JOIN ({SHOWN_CONTENT}) shown USING (line_id)
WHERE i.dsdata IS NOT NULL"""

LABELLED_EXAMPLES = f"""
SELECT line_id, maindsrowid, rowid, adrequestid, createdtime, {_NULL_FILLED_FEATURES},
       coalesce(hr, 21)::VARCHAR AS hr, coalesce(minute, 47)::VARCHAR AS minute, coalesce(day, 4)::VARCHAR AS day,
       ({_IS_CLICKED})::INT AS click
FROM ({UNFILLED_EXAMPLES}) i"""

EXAMPLE_TOKENS = f"""
SELECT *, feature || '_' || value AS token
FROM (SELECT line_id, maindsrowid AS creative, click, e.createdtime, log_hour, log_hour::DATE AS log_date,
             unnest(range({len(FEATURES)})) AS place,
             unnest({list(FEATURES)}) AS feature,
             unnest([{", ".join(f"e.{feature}" for feature in FEATURES)}]) AS value
      FROM ({LABELLED_EXAMPLES}) e JOIN ad_impressions USING (line_id))"""

NEGATIVE_DOWNSAMPLE = f"""
WITH examples AS ({LABELLED_EXAMPLES}),
     negatives AS (SELECT DISTINCT adrequestid FROM examples WHERE click = 0 AND adrequestid IS NOT NULL),
     chosen AS (SELECT adrequestid FROM negatives
                QUALIFY row_number() OVER (ORDER BY md5('drop#' || adrequestid), adrequestid)
                        <= least(100000, count(*) OVER () // 2))
SELECT line_id, adrequestid, maindsrowid AS creative, click
FROM examples ANTI JOIN chosen USING (adrequestid)
WHERE adrequestid IS NOT NULL"""

DOWNSAMPLING_LOSSES = f"""
SELECT maindsrowid AS creative,
       count(*) FILTER (click = 1) AS clicks,
       count(*) FILTER (click = 0) AS negatives,
       count(*) FILTER (kept IS NULL) AS removed,
       ln(negatives / nullif(negatives - removed, 0)) AS bias_shift
FROM ({LABELLED_EXAMPLES}) LEFT JOIN (SELECT line_id, TRUE AS kept FROM ({NEGATIVE_DOWNSAMPLE})) USING (line_id)
WHERE maindsrowid IS NOT NULL AND adrequestid IS NOT NULL
GROUP BY maindsrowid"""

TRAIN_TEST_SPLIT = f"""
SELECT line_id, adrequestid, maindsrowid AS creative, click,
       IF(left(md5('42#' || adrequestid), 8) < 'b3333333', 'train', 'test') AS split
FROM ({LABELLED_EXAMPLES})
WHERE maindsrowid IS NOT NULL AND adrequestid IS NOT NULL"""

TRAINING_TOKENS = f"""
SELECT * FROM ({EXAMPLE_TOKENS})
WHERE line_id IN (SELECT line_id FROM ({TRAIN_TEST_SPLIT}) WHERE split = 'train')"""

CREATIVE_SPLIT_COUNTS = f"""
SELECT creative,
       count(*) FILTER (split = 'train') AS train_dp,
       count(*) FILTER (split = 'train' AND click = 0) AS train_non_click,
       count(*) FILTER (split = 'train' AND click = 1) AS train_click,
       count(*) FILTER (split = 'test') AS test_dp,
       count(*) FILTER (split = 'test' AND click = 0) AS test_non_click,
       count(*) FILTER (split = 'test' AND click = 1) AS test_click,
       train_click > 0 AND train_non_click > 0 AS trainable
FROM ({TRAIN_TEST_SPLIT})
GROUP BY creative"""

EXAMPLE_FUNNEL = f"""
WITH judged AS (
    SELECT log_hour::DATE AS log_date, {_IS_CLICKED} AS is_clicked,
           CASE WHEN exconfig IS NULL THEN 'no_exconfig'
                WHEN dsdata IS NULL THEN 'no_dsdata'
                WHEN dsmetadata_v2 IS NULL THEN 'no_dsmetadata'
                WHEN adrequestid IS NULL THEN 'no_request_id'
                WHEN maindsrowid IS NULL THEN 'no_creative'
                ELSE 'usable' END AS outcome
    FROM ad_impressions i LEFT JOIN ({FLATTEN_STORE_METADATA}) USING (line_id))
SELECT log_date, outcome, count(*) AS impressions, count(*) FILTER (is_clicked) AS clicked,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM judged
GROUP BY log_date, outcome"""

QUARANTINE_INCOMPLETE_EXAMPLES = f"""
WITH checked AS (
    SELECT line_id, maindsrowid AS creative,
           list_where(['exconfig', 'dsdata', 'dsmetadata_v2'],
                      [NOT json_valid(exconfig), NOT json_valid(dsdata), NOT json_valid(dsmetadata_v2)]) AS bad_json,
           list_where({_REQUIRED_FEATURES}, [{", ".join(f"e.{feature} IS NULL" for feature in _REQUIRED_FEATURES)}]) AS null_features
    FROM ({UNFILLED_EXAMPLES}) e JOIN ad_impressions USING (line_id))
SELECT * FROM checked WHERE len(bad_json) + len(null_features) > 0"""
