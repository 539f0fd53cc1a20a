"""DuckDB SQL equivalents of the non-approximate plans in :mod:`clickloom.plans.features`."""

from clickloom.plans.examples_sql import EXAMPLE_TOKENS
from clickloom.plans.vocabulary_sql import SHARED_VOCABULARY


def _binary_entropy_sql(rate: str) -> str:
    return f"CASE WHEN {rate} IN (0, 1) THEN 0 ELSE -({rate}) * ln({rate}) - (1 - {rate}) * ln(1 - {rate}) END"


FEATURE_PROFILE = rf"""
SELECT feature, count(*) AS distinct_values, count(*) FILTER (n = 1) AS singletons,
       sum(IF(value = 'null', n, 0))::BIGINT AS null_rows,
       sum(IF(value = '', n, 0))::BIGINT AS empty_rows,
       sum(IF(regexp_matches(value, '[\t\r\n]'), n, 0))::BIGINT AS unsafe_rows,
       arg_min(value, index) AS top_value, max(n) AS top_rows, max(length(value))::INT AS max_length
FROM ({SHARED_VOCABULARY})
GROUP BY feature"""

SINGLE_FEATURE_MODELS = f"""
SELECT creative, feature, value, count(*) AS n, count(*) FILTER (click = 1) AS clicks, clicks / n AS click_rate,
       ln(nullif(clicks, 0) / nullif(n - clicks, 0)) AS logit
FROM ({EXAMPLE_TOKENS})
WHERE creative IS NOT NULL
GROUP BY creative, feature, value"""

FEATURE_INFORMATION_GAIN = f"""
WITH gains AS (
    SELECT creative, feature, count(*) AS distinct_values,
           {_binary_entropy_sql("sum(clicks) / sum(n)")} AS label_entropy,
           sum(n * {_binary_entropy_sql("click_rate")}) / sum(n) AS conditional_entropy,
           greatest(round(label_entropy - conditional_entropy, 9), 0) + 0 AS gain
    FROM ({SINGLE_FEATURE_MODELS}) GROUP BY creative, feature)
SELECT *, row_number() OVER (PARTITION BY creative ORDER BY gain DESC, feature)::INT AS rank FROM gains"""

DAILY_FEATURE_DRIFT = f"""
WITH shares AS (
    SELECT log_date, feature, value, count(*) / sum(count(*)) OVER (PARTITION BY log_date, feature) AS share
    FROM ({EXAMPLE_TOKENS}) GROUP BY log_date, feature, value)
SELECT log_date, feature,
       count(*) FILTER (yesterday IS NULL) AS new_values,
       count(*) FILTER (share IS NULL) AS lost_values,
       coalesce(sum(share) FILTER (yesterday IS NULL), 0) AS new_row_share,
       sum(abs(coalesce(share, 0) - coalesce(yesterday, 0))) / 2 AS distance
FROM shares
FULL JOIN (SELECT log_date + 1 AS log_date, feature, value, share AS yesterday FROM shares)
     USING (log_date, feature, value)
GROUP BY log_date, feature
HAVING count(share) > 0 AND count(yesterday) > 0"""

FEATURE_REDUNDANCY = f"""
WITH held AS (SELECT line_id, feature, dense_rank() OVER (ORDER BY token) AS value FROM ({EXAMPLE_TOKENS})),
     pairs AS (SELECT one.feature, two.feature AS other, one.value, two.value AS other_value, count(*) AS n
               FROM held one JOIN held two ON one.line_id = two.line_id AND one.feature != two.feature GROUP BY ALL),
     shares AS (SELECT *, sum(n) OVER (PARTITION BY feature, other) AS total,
                       sum(n) OVER (PARTITION BY other, value) AS of_value,
                       sum(n) OVER (PARTITION BY feature, other_value) AS of_other_value,
                       row_number() OVER (PARTITION BY other, value ORDER BY n DESC) AS place
                FROM pairs)
SELECT feature, other, count(DISTINCT value) AS feature_values, count(*) AS value_pairs,
       sum(IF(place > 1, n, 0))::BIGINT AS exceptions,
       sum(n * ln(of_value / n)) / nullif(sum(n * ln(total / of_other_value)), 0) AS unexplained
FROM shares GROUP BY feature, other"""
