"""DuckDB SQL equivalents of the plans in :mod:`clickloom.plans.impressions`."""

from clickloom.functions import payloads


def _json_fields_sql(path: str, fields: tuple[str, ...], prefix: str = "") -> str:
    return ", ".join(
        f"json_extract_string(doc, '{path}.{field}') AS \"{prefix}{field.lower()}\""
        for field in fields
    )


LOCAL_TIME_FEATURES = """
WITH timed AS (
    SELECT line_id,
           CASE WHEN createdtime BETWEEN 1000000000000 AND 9999999999999
                 AND regexp_full_match(tzo, ' *[+-]?[0-9]{1,4} *')
                THEN make_timestamp((createdtime // 1000 - try_cast(trim(tzo) AS BIGINT) * 60) * 1000000)
           END AS wall_clock
    FROM ad_impressions)
SELECT line_id,
       strftime(wall_clock, '%Y-%m-%d %H:%M:%S.000') AS usertime,
       hour(wall_clock)::INT AS hr,
       minute(wall_clock)::INT AS "minute",
       (dayofweek(wall_clock) + 1)::INT AS "day",
       (hour(wall_clock) * 60 + minute(wall_clock))::INT AS userminute
FROM timed"""

FLATTEN_EXCHANGE_CONFIG = f"""
SELECT line_id,
       coalesce(json_type(doc) = 'OBJECT', FALSE) AS is_object,
       {_json_fields_sql("$.pdata.intent", payloads.INTENT_FIELDS)},
       {_json_fields_sql("$.pdata", payloads.AUCTION_FIELDS)}
FROM (SELECT line_id, IF(json_valid(exconfig), exconfig, NULL) AS doc
      FROM ad_impressions WHERE exconfig IS NOT NULL)"""

FLATTEN_STORE_METADATA = f"""
SELECT line_id,
       coalesce(json_type(doc) = 'OBJECT', FALSE) AS is_object,
       {_json_fields_sql("$.ZIP", payloads.CREATIVE_FIELDS)},
       {_json_fields_sql("$.ZIP.data", payloads.STORE_FIELDS, "data_")}
FROM (SELECT line_id, IF(json_valid(dsmetadata_v2), dsmetadata_v2, NULL) AS doc
      FROM ad_impressions WHERE dsmetadata_v2 IS NOT NULL)"""

EXPLODE_CREATIVE_CONTENT = f"""
WITH valid AS (SELECT line_id, IF(json_valid(dsdata), dsdata, NULL)::JSON AS sent FROM ad_impressions),
     listed AS (SELECT line_id, IF(json_type(sent) = 'OBJECT', [sent], json_extract(sent, '$[*]')) AS docs FROM valid),
     elements AS (SELECT line_id, generate_subscripts(docs, 1) - 1 AS place, unnest(docs) AS doc FROM listed)
SELECT line_id, place::INT AS "position", {_json_fields_sql("$", payloads.CONTENT_FIELDS)}
FROM elements
QUALIFY bool_and(coalesce(json_type(doc) = 'OBJECT', FALSE)) OVER (PARTITION BY line_id)"""

SHOWN_CONTENT = f"""
WITH valid AS (SELECT line_id, IF(json_valid(dsdata), dsdata, NULL)::JSON AS sent FROM ad_impressions)
SELECT line_id, {_json_fields_sql("$", payloads.CONTENT_FIELDS)}
FROM (SELECT line_id, IF(json_type(sent) = 'ARRAY', json_extract(sent, '$[0]'), sent) AS doc FROM valid)"""

IMPRESSION_CLICK_JOIN = """
SELECT i.line_id, i.adrequestid, i.adid, i.createdtime,
       c.adrequestid AS click_req, c.createdtime AS click_time, (c.adrequestid IS NOT NULL)::INT AS click
FROM ad_impressions i LEFT JOIN ad_clicks c ON i.adrequestid = c.adrequestid"""
