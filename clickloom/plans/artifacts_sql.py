"""DuckDB reference queries for :mod:`clickloom.plans.artifacts`."""

from clickloom.plans.examples_sql import EXAMPLE_TOKENS

_FEATURE_AND_VALUE = """
    IF(contains(token, '_'), split_part(token, '_', 1), NULL) AS feature,
    IF(contains(token, '_'), substr(token, strpos(token, '_') + 1), NULL) AS value"""

VALID_MODEL_LINES = r"""
WITH parts AS (
    SELECT *, unnest(regexp_extract(line_text, '(?s)^cr_([^#]+)#(.+)\t([^\t]*)$', ['creative', 'token', 'number']))
    FROM model_lines)
SELECT *, try_cast(number AS DOUBLE) AS coeff
FROM parts
WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(coeff)"""

VALID_VOCABULARY_LINES = r"""
SELECT *, try_cast(split_part(line_text, chr(9), 1) AS BIGINT) AS index,
       substr(line_text, strpos(line_text, chr(9)) + 1) AS token
FROM vocab_lines
WHERE regexp_full_match(line_text, '(?s)[0-9]{1,18}\t.+')"""

IMPORT_MODEL_FILES = f"""
WITH last_lines AS (
    SELECT * FROM ({VALID_MODEL_LINES})
    QUALIFY row_number() OVER (PARTITION BY run_id, creative, token ORDER BY file_path DESC, line_no DESC) = 1)
SELECT run_id, creative, token, {_FEATURE_AND_VALUE}, coeff, written_at,
       bool_or(token = 'bias') OVER (PARTITION BY run_id, creative) AS in_model
FROM last_lines"""

IMPORT_VOCABULARY_FILES = f"""
SELECT run_id, index, token, {_FEATURE_AND_VALUE}, count(*) AS copies,
       count(*) OVER (PARTITION BY run_id, index) > 1 OR count(*) OVER (PARTITION BY run_id, token) > 1 AS conflict
FROM ({VALID_VOCABULARY_LINES})
GROUP BY run_id, index, token"""

MODEL_VERSIONS = f"""
SELECT creative, run_id, written_at AS model_time, coeff AS bias,
       lag(run_id) OVER history AS previous_run_id, lead(run_id) OVER history IS NULL AS is_current
FROM ({IMPORT_MODEL_FILES})
WHERE token = 'bias'
WINDOW history AS (PARTITION BY creative ORDER BY written_at, run_id)"""

CURRENT_MODELS = f"""
SELECT creative, token, coeff, run_id, model_time
FROM ({IMPORT_MODEL_FILES}) JOIN ({MODEL_VERSIONS}) USING (creative, run_id)
WHERE is_current"""

RUN_ARTIFACT_AUDIT = f"""
WITH weights AS ({VALID_MODEL_LINES}), entries AS ({IMPORT_VOCABULARY_FILES})
SELECT run_id,
       (SELECT count(DISTINCT file_path) FROM model_lines WHERE run_id = run.run_id) AS model_files,
       (SELECT count(*) FROM model_lines WHERE run_id = run.run_id)
           - (SELECT count(*) FROM weights WHERE run_id = run.run_id) AS rejected_model_lines,
       (SELECT count(*) FROM vocab_lines WHERE run_id = run.run_id)
           - (SELECT coalesce(sum(copies), 0)::BIGINT FROM entries WHERE run_id = run.run_id) AS rejected_vocab_lines,
       (SELECT count(DISTINCT creative) FROM weights WHERE run_id = run.run_id AND token = 'bias') AS models,
       (SELECT count(DISTINCT creative) - count(DISTINCT creative) FILTER (token = 'bias')
        FROM weights WHERE run_id = run.run_id) AS biasless,
       (SELECT count(DISTINCT index) FROM entries WHERE run_id = run.run_id) AS vocabulary_size,
       (SELECT coalesce(max(index) + 1 - count(DISTINCT index), 0)
        FROM entries WHERE run_id = run.run_id) AS index_gaps,
       (SELECT count(*) FROM entries WHERE run_id = run.run_id AND conflict) AS conflicts,
       (SELECT count(DISTINCT token) FROM weights ANTI JOIN entries USING (run_id, token)
        WHERE run_id = run.run_id AND token != 'bias') AS unknown_tokens
FROM (SELECT run_id FROM model_lines UNION SELECT run_id FROM vocab_lines) run"""

INDEX_MODEL_COEFFICIENTS = f"""
WITH slots AS (SELECT * FROM ({IMPORT_VOCABULARY_FILES}) WHERE NOT conflict AND token != 'bias')
SELECT creative, run_id,
       max(coeff) FILTER (token = 'bias') AS bias,
       coalesce(list(index ORDER BY index) FILTER (index IS NOT NULL), []) AS indices,
       coalesce(list(coeff ORDER BY index) FILTER (index IS NOT NULL), []) AS coeffs,
       count(*) FILTER (index IS NULL AND token != 'bias') AS unmatched
FROM ({CURRENT_MODELS}) LEFT JOIN slots USING (run_id, token)
GROUP BY creative, run_id"""

MODEL_RUN_DRIFT = f"""
WITH weights AS ({IMPORT_MODEL_FILES}),
     pairs AS (SELECT creative, run_id, previous_run_id FROM ({MODEL_VERSIONS}) WHERE previous_run_id IS NOT NULL),
     newer AS (SELECT pairs.*, token, coeff AS now FROM pairs JOIN weights USING (creative, run_id)),
     older AS (SELECT pairs.*, token, coeff AS earlier
               FROM pairs JOIN weights ON weights.creative = pairs.creative AND weights.run_id = previous_run_id)
SELECT creative, run_id, previous_run_id,
       max(now - earlier) FILTER (token = 'bias') AS bias_change,
       count(*) FILTER (earlier IS NULL) AS added,
       count(*) FILTER (now IS NULL) AS removed,
       count(*) FILTER (token != 'bias' AND now IS NOT NULL AND earlier IS NOT NULL) AS shared,
       count(*) FILTER (token != 'bias' AND sign(now) * sign(earlier) < 0) AS sign_flips,
       sqrt(coalesce(sum((coalesce(now, 0) - coalesce(earlier, 0)) ** 2) FILTER (token != 'bias'), 0)) AS distance
FROM newer FULL JOIN older USING (creative, run_id, previous_run_id, token)
GROUP BY creative, run_id, previous_run_id"""

TOP_MODEL_COEFFICIENTS = f"""
WITH ranked AS (
    SELECT creative, IF(coeff > 0, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY creative, coeff > 0 ORDER BY abs(coeff) DESC, token)::INT AS rank,
           token, coeff
    FROM ({CURRENT_MODELS}) WHERE token != 'bias' AND coeff != 0)
SELECT ranked.*, count(line_id) AS support
FROM ranked LEFT JOIN ({EXAMPLE_TOKENS}) USING (creative, token)
WHERE rank <= 10
GROUP BY ALL"""
