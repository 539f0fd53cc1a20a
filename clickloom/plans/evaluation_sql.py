"""DuckDB SQL equivalents of the plans in :mod:`clickloom.plans.evaluation`."""

from clickloom.plans.artifacts_sql import IMPORT_MODEL_FILES, MODEL_VERSIONS
from clickloom.plans.examples_sql import EXAMPLE_TOKENS
from clickloom.plans.scoring_sql import SCORED_EXAMPLES

# For |logit| > 20, approximate ln(1 + x) by x: it is accurate to nine digits, which adding 1 would lose.
_LOG_LOSS_TAIL = "IF(abs(logit) > 20, exp(-abs(logit)), ln(1 + exp(-abs(logit))))"
_LOG_LOSS = f"greatest(IF(click = 1, -logit, logit), 0) + {_LOG_LOSS_TAIL}"
_CONFUSION_COUNTS = """
    count(*) FILTER (click = 1 AND prediction = 1) AS tp, count(*) FILTER (click = 0 AND prediction = 0) AS tn,
    count(*) FILTER (click = 0 AND prediction = 1) AS fp, count(*) FILTER (click = 1 AND prediction = 0) AS fn"""

EVALUATE_CURRENT_MODELS = f"""
SELECT creative, count(*) AS n, {_CONFUSION_COUNTS},
       CASE WHEN tp + fn = 0 THEN 0 WHEN tn + fp = 0 THEN 1 ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc,
       (tp + tn) / n AS accuracy,
       tn / nullif(tp + tn, 0) AS recall,
       tp / nullif(tp + fp, 0) AS "precision",
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM ({SCORED_EXAMPLES})
GROUP BY creative"""

WEIGHTED_CLASS_METRICS = f"""
WITH per_label AS (
    SELECT creative, label,
           count(*) FILTER (click = label) AS support,
           count(*) FILTER (click = label AND prediction = label) AS correct,
           coalesce(correct / nullif(count(*) FILTER (prediction = label), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({SCORED_EXAMPLES}))
    GROUP BY creative, label)
SELECT creative, sum(support)::BIGINT AS n,
       arg_max(p, label) AS click_precision, arg_max(r, label) AS click_recall, arg_max(f1, label) AS click_f1,
       sum(support * p) / n AS weighted_precision,
       sum(support * r) / n AS weighted_recall,
       sum(support * f1) / n AS weighted_f1
FROM per_label
GROUP BY creative"""

RANKED_AUC_LOG_LOSS = f"""
WITH placed AS (
    SELECT *, avg(click) OVER (PARTITION BY creative ORDER BY score DESC) AS rate_at_or_above,
           rank() OVER (PARTITION BY creative ORDER BY score)
               + (count(*) OVER (PARTITION BY creative, score) - 1) / 2 AS middle_rank
    FROM (SELECT *, round(logit, 6) AS score FROM ({SCORED_EXAMPLES})))
SELECT creative, count(*) AS n, count(*) FILTER (click = 1) AS clicks,
       (sum(middle_rank * click) - clicks * (clicks + 1) / 2) / nullif(clicks * (n - clicks), 0) AS auc,
       avg(rate_at_or_above) FILTER (click = 1) AS average_precision,
       avg({_LOG_LOSS}) AS log_loss
FROM placed
GROUP BY creative"""

THRESHOLD_SWEEP = f"""
WITH decided AS (
    SELECT creative, click, threshold_pct::INT AS threshold_pct, (probability > threshold_pct / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold_pct FROM ({SCORED_EXAMPLES}))),
     counted AS (
    SELECT creative, threshold_pct, {_CONFUSION_COUNTS}, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM decided GROUP BY creative, threshold_pct)
SELECT *, row_number() OVER (PARTITION BY creative ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM counted"""

SCORE_DECILE_LIFT = f"""
WITH placed AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY round(logit, 6) DESC, line_id) - 1) // count(*) OVER () + 1 AS tenth,
           avg(click) OVER () AS overall_rate
    FROM ({SCORED_EXAMPLES}))
SELECT tenth::INT AS decile, count(*) AS n, count(*) FILTER (click = 1) AS clicks,
       avg(probability) AS mean_probability, clicks / n AS click_rate,
       click_rate / nullif(overall_rate, 0) AS lift,
       sum(clicks) OVER (ORDER BY tenth) / nullif(sum(clicks) OVER (), 0) AS cumulative_gain
FROM placed
GROUP BY tenth, overall_rate"""

CHAMPION_CHALLENGER = f"""
WITH versions AS ({MODEL_VERSIONS}),
     contests AS (SELECT creative, previous_run_id AS champion_run, run_id AS challenger_run, model_time AS since
                  FROM versions WHERE is_current AND previous_run_id IS NOT NULL),
     scored AS (
    SELECT creative, run_id, line_id, click, bias + coalesce(sum(coeff), 0) AS logit
    FROM (SELECT *, unnest([champion_run, challenger_run]) AS run_id FROM contests)
    JOIN versions USING (creative, run_id)
    JOIN ({EXAMPLE_TOKENS}) USING (creative)
    LEFT JOIN ({IMPORT_MODEL_FILES}) USING (creative, run_id, token)
    WHERE createdtime::HUGEINT * 1000 >= epoch_us(since)
    GROUP BY creative, run_id, line_id, click, bias)
SELECT creative, champion_run, challenger_run, count(DISTINCT line_id) AS n,
       avg({_LOG_LOSS}) FILTER (run_id = champion_run) AS champion_log_loss,
       avg({_LOG_LOSS}) FILTER (run_id = challenger_run) AS challenger_log_loss,
       IF(champion_log_loss - challenger_log_loss > 1e-9, challenger_run, champion_run) AS winner_run
FROM contests LEFT JOIN scored USING (creative)
GROUP BY creative, champion_run, challenger_run"""
