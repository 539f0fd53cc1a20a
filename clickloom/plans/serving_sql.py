"""DuckDB reference queries for :mod:`clickloom.plans.serving`."""

from clickloom.plans.artifacts_sql import CURRENT_MODELS
from clickloom.plans.examples_sql import LABELLED_EXAMPLES

SERVING_STRATEGY_LIFT = f"""
WITH examples AS (SELECT e.*, log_hour::DATE AS log_date
                  FROM ({LABELLED_EXAMPLES}) e JOIN ad_impressions USING (line_id)),
     cells AS (SELECT adid, zid, dev, log_date, modeltype, sum(click) AS a, sum(1 - click) AS b
               FROM examples GROUP BY ALL),
     tables AS (SELECT *, sum(a) OVER stratum - a AS c, sum(b) OVER stratum - b AS d, sum(a + b) OVER stratum AS t
                FROM cells WINDOW stratum AS (PARTITION BY adid, zid, dev, log_date)),
     pooled AS (
    SELECT adid, modeltype, sum(a + b)::BIGINT AS n, sum(a)::BIGINT AS clicks,
           sum(IF(c + d > 0, a + b, 0))::BIGINT AS compared,
           nullif(sum(a * d / t), 0) AS r, nullif(sum(b * c / t), 0) AS s,
           sqrt(sum((a + d) * a * d / t ** 2) / (2 * r * r)
                + sum(((a + d) * b * c + (b + c) * a * d) / t ** 2) / (2 * r * s)
                + sum((b + c) * b * c / t ** 2) / (2 * s * s)) AS deviation
    FROM tables GROUP BY adid, modeltype)
SELECT adid, modeltype, n, clicks, compared, r / s AS odds_ratio,
       odds_ratio * exp(-1.96 * deviation) AS ci_low, odds_ratio * exp(1.96 * deviation) AS ci_high
FROM pooled"""

REPLAY_CREATIVE_CHOICE = f"""
WITH examples AS (SELECT adid, dev, reg, maindsrowid AS creative, click FROM ({LABELLED_EXAMPLES})
                  WHERE maindsrowid IS NOT NULL),
     tried AS (SELECT *, unnest(['bias', 'adid_' || adid, 'dev_' || dev, 'reg_' || reg]) AS token
               FROM (SELECT DISTINCT adid, dev, reg, creative FROM examples)),
     scored AS (SELECT adid, dev, reg, creative, sum(coeff) AS logit
                FROM tried JOIN ({CURRENT_MODELS}) USING (creative, token) GROUP BY ALL),
     picks AS (SELECT adid, dev, reg, creative AS pick FROM scored
               QUALIFY row_number() OVER (PARTITION BY adid, dev, reg ORDER BY round(logit, 6) DESC, creative) = 1),
     weighed AS (
    SELECT *,
           IF(creative = pick, count(*) OVER segment / count(*) FILTER (creative = pick) OVER segment, NULL) AS weight
    FROM examples LEFT JOIN picks USING (adid, dev, reg) WINDOW segment AS (PARTITION BY adid, dev, reg))
SELECT adid, count(*) AS n, count(pick) AS covered, count(weight) AS "matched",
       avg(click) FILTER (pick IS NOT NULL) AS logged_rate,
       sum(weight * click) / sum(weight) AS replay_rate,
       sum(weight) ** 2 / sum(weight ** 2) AS effective_rows
FROM weighed GROUP BY adid"""
