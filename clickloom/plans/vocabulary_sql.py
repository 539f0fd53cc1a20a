"""DuckDB reference queries for :mod:`clickloom.plans.vocabulary`."""

from clickloom.plans.artifacts_sql import IMPORT_VOCABULARY_FILES
from clickloom.plans.examples_sql import (
    CREATIVE_SPLIT_COUNTS,
    EXAMPLE_TOKENS,
    TRAINING_TOKENS,
)

SHARED_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY place, count(*) DESC, value) - 1 AS index,
       feature, value, token,
       row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, value) - 1 AS local_index,
       count(*) AS n
FROM ({EXAMPLE_TOKENS})
GROUP BY place, feature, value, token"""

VOCABULARY_TSV_ROUNDTRIP = f"SELECT index, token AS features FROM ({SHARED_VOCABULARY})"

ENCODE_EXAMPLES = f"""
WITH vocabulary AS ({SHARED_VOCABULARY})
SELECT line_id, creative, click, list(index ORDER BY place) AS indices,
       (SELECT count(*) FROM vocabulary) AS vector_size
FROM ({EXAMPLE_TOKENS}) JOIN vocabulary USING (token)
GROUP BY line_id, creative, click"""

FEATURE_VECTOR_EXPORT = (
    f"SELECT line_id, creative, click, indices FROM ({ENCODE_EXAMPLES})"
)

ACTIVE_TRAINING_TOKENS = f"""
WITH counts AS (
    SELECT creative, token, count(*) AS n, count(*) FILTER (click = 1) AS clicks
    FROM ({TRAINING_TOKENS}) GROUP BY creative, token)
SELECT creative, index, token, counts.n, clicks,
       counts.n = train_dp AS is_constant, clicks = 0 OR clicks = counts.n AS separates
FROM counts JOIN ({SHARED_VOCABULARY}) USING (token) JOIN ({CREATIVE_SPLIT_COUNTS}) USING (creative)"""

EXTEND_VOCABULARY = f"""
WITH seen AS ({SHARED_VOCABULARY}),
     base AS (SELECT * FROM ({IMPORT_VOCABULARY_FILES})
              WHERE run_id = (SELECT run_id FROM vocab_lines ORDER BY written_at DESC, run_id DESC LIMIT 1)),
     kept AS (SELECT index, token FROM base WHERE NOT conflict)
SELECT kept.index, token, FALSE AS is_new, coalesce(n, 0) AS n FROM kept LEFT JOIN seen USING (token)
UNION ALL
SELECT (SELECT coalesce(max(index), -1) FROM base) + row_number() OVER (ORDER BY index), token, TRUE, n
FROM seen ANTI JOIN kept USING (token)"""
