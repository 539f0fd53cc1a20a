"""DuckDB reference queries for :mod:`clickloom.plans.log_checks`."""

from clickloom.plans.ingest_sql import LOG_LINES

LOG_HOUR_INVENTORY = f"""
WITH lines AS ({LOG_LINES}),
     hours AS (SELECT unnest(generate_series(min(log_hour), max(log_hour), INTERVAL 1 HOUR)) AS log_hour FROM lines),
     calendar AS (SELECT unnest(['impression', 'click']) AS log_kind, log_hour FROM hours)
SELECT log_kind, log_hour,
       count(DISTINCT file_path) FILTER (status != 'ignored') AS files,
       count(DISTINCT file_path) FILTER (status = 'ignored') AS ignored_files,
       count(*) FILTER (status = 'record') AS records,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       records - count(DISTINCT line_text) FILTER (status = 'record') AS repeated_records,
       records = 0 AS missing
FROM calendar LEFT JOIN lines USING (log_kind, log_hour)
GROUP BY log_kind, log_hour"""

LOG_SCHEMA_PROFILE = f"""
WITH fields AS (
    SELECT log_kind, log_hour, entry.key AS field, arg_max(entry.type, entry.id) AS found
    FROM ({LOG_LINES}) lines, json_each(lines.doc) entry
    WHERE status = 'record'
    GROUP BY log_kind, log_hour, file_path, line_no, entry.key),
     profile AS (
    SELECT log_kind, field,
           CASE found WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                      WHEN 'DOUBLE' THEN 'float' ELSE lower(found) END AS json_type,
           count(*) AS records, min(log_hour) AS first_hour, max(log_hour) AS last_hour
    FROM fields GROUP BY ALL)
SELECT *, count(*) FILTER (json_type != 'null') OVER (PARTITION BY log_kind, field) > 1 AS mixed FROM profile"""
