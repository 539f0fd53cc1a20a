"""DuckDB reference queries for :mod:`clickloom.plans.registry`."""

from clickloom.plans.artifacts_sql import CURRENT_MODELS

MODEL_REGISTRY_UPSERT = CURRENT_MODELS

# Omit the ``line`` column because number formatting can differ between engines.
PUBLISHED_ENTRIES = rf"""
SELECT creative,
       row_number() OVER (PARTITION BY creative ORDER BY token != 'bias', token) AS line_no,
       regexp_replace('cr_' || creative || '#' || token, '[\t\r\n]', ' ', 'g') AS entry,
       coeff
FROM ({CURRENT_MODELS})"""
