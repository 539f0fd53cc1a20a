"""DuckDB reference queries for :mod:`clickloom.plans.scoring`."""

from clickloom.plans.artifacts_sql import (
    CURRENT_MODELS,
    IMPORT_MODEL_FILES,
    MODEL_VERSIONS,
)
from clickloom.plans.examples_sql import EXAMPLE_TOKENS, LABELLED_EXAMPLES

SCORED_EXAMPLES = f"""
SELECT line_id, creative, model.run_id, click, log_date,
       count(coeff)::INT AS matched,
       bias + coalesce(sum(coeff ORDER BY place), 0) AS logit,
       1 / (1 + exp(-logit)) AS probability,
       (logit > 0)::INT AS prediction
FROM ({EXAMPLE_TOKENS})
JOIN (SELECT * FROM ({MODEL_VERSIONS}) WHERE is_current) model USING (creative)
LEFT JOIN ({CURRENT_MODELS}) USING (creative, token)
GROUP BY line_id, creative, model.run_id, click, log_date, bias"""

SCORE_IMPRESSIONS = f"""
SELECT line_id, maindsrowid AS creative, run_id, matched, logit, probability, prediction
FROM ({LABELLED_EXAMPLES}) LEFT JOIN ({SCORED_EXAMPLES}) USING (line_id)"""

SCORE_AS_OF_SERVING_TIME = f"""
WITH in_force AS (
    SELECT line_id, run_id, model_time, bias
    FROM ({LABELLED_EXAMPLES}) e
    LEFT JOIN ({MODEL_VERSIONS}) m ON creative = maindsrowid AND epoch_us(model_time) <= createdtime::HUGEINT * 1000
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY model_time DESC, run_id DESC) = 1)
SELECT line_id, creative, run_id, model_time, 1 / (1 + exp(-bias - coalesce(sum(coeff), 0))) AS probability
FROM ({EXAMPLE_TOKENS}) JOIN in_force USING (line_id)
LEFT JOIN ({IMPORT_MODEL_FILES}) USING (creative, run_id, token)
GROUP BY line_id, creative, run_id, model_time, bias"""

BEST_CREATIVES_PER_SEGMENT = f"""
WITH examples AS ({LABELLED_EXAMPLES}),
     candidates AS (
    SELECT *, unnest(['bias', 'adid_' || adid, 'dev_' || dev, 'reg_' || reg]) AS token
    FROM (SELECT DISTINCT adid, dev, reg FROM examples)
    JOIN (SELECT DISTINCT adid, maindsrowid AS creative FROM examples) USING (adid)),
     scored AS (SELECT adid, dev, reg, creative, sum(coeff) AS logit
                FROM candidates JOIN ({CURRENT_MODELS}) USING (creative, token) GROUP BY ALL)
SELECT adid, dev, reg,
       row_number() OVER (PARTITION BY adid, dev, reg ORDER BY round(logit, 6) DESC, creative)::INT AS rank,
       creative, 1 / (1 + exp(-logit)) AS probability
FROM scored
QUALIFY rank <= 3"""

MODEL_FEATURE_COVERAGE = f"""
WITH models AS ({CURRENT_MODELS})
SELECT creative, feature, count(*) AS n,
       count(*) FILTER (coeff IS NULL) AS unseen_rows,
       count(DISTINCT token) FILTER (coeff IS NULL) AS unseen_values,
       avg(abs(coalesce(coeff, 0))) AS mean_abs_contribution
FROM ({EXAMPLE_TOKENS}) LEFT JOIN models USING (creative, token)
WHERE creative IN (SELECT creative FROM models)
GROUP BY creative, feature"""
