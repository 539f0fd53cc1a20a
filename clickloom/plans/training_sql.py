"""DuckDB reference query for gradient descent, the only fixed-iteration job in :mod:`clickloom.plans.training`."""

from clickloom.plans.examples_sql import TRAINING_TOKENS

_GRADIENT_STEP_TEMPLATE = """
    residuals_{next} AS (
        SELECT line_id,
               (click - 1 / (1 + exp(-sum(coeff)))) / count(*) OVER (PARTITION BY creative) AS share
        FROM held JOIN weights_{last} USING (creative, token) GROUP BY line_id, creative, click),
    weights_{next} AS MATERIALIZED (
        SELECT creative, token, coeff + 0.25 * sum(share) AS coeff
        FROM held JOIN residuals_{next} USING (line_id) JOIN weights_{last} USING (creative, token)
        GROUP BY creative, token, coeff)"""

GRADIENT_DESCENT_STEPS = f"""
WITH tokens AS ({TRAINING_TOKENS}),
     held AS MATERIALIZED (SELECT line_id, creative, click, token FROM tokens
                           UNION SELECT line_id, creative, click, 'bias' FROM tokens),
     weights_0 AS (SELECT DISTINCT creative, token, 0::DOUBLE AS coeff FROM held),
     {", ".join(_GRADIENT_STEP_TEMPLATE.format(last=step, next=step + 1) for step in range(10))}
SELECT creative, token, round(coeff, 10) AS coeff FROM weights_10"""
