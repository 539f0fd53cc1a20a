"""DuckDB SQL that classifies raw log lines and parses them into typed records."""

from clickloom.sources.logs import CLICKS, IMPRESSIONS, INTEGER_FIELDS


def typed_fields_sql(fields: tuple[str, ...]) -> str:
    """Build the select list that extracts the given log fields from the JSON object ``doc``."""

    def build_field_expr(field: str) -> str:
        text = f"json_extract_string(doc, '$.{field}')"
        json_type = f"json_type(doc, '$.{field}')"
        is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT') OR regexp_full_match({text}, '[0-9]+')"
        return (
            f"IF({is_integer}, try_cast({text} AS BIGINT), NULL)"
            if field in INTEGER_FIELDS
            else text
        )

    return ", ".join(
        f"{build_field_expr(field)} AS {field.lower()}" for field in fields
    )


LOG_LINES = r"""
WITH both_logs AS (
    SELECT 'impression' AS log_kind, 'transaction.log.' AS marker, * FROM impression_lines
    UNION ALL
    SELECT 'click', 'transaction_c.log.', * FROM click_lines),
     placed AS (
    SELECT *, IF(json_valid(line_text), line_text, NULL) AS doc,
           try_strptime(regexp_extract(file_path, '(^|/)(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/[^/]*$', 2),
                        'year=%Y/month=%m/day=%d/hour=%H') AS log_hour
    FROM both_logs)
SELECT log_kind, file_path, line_no, line_text, log_hour, doc,
       CASE WHEN NOT contains(split_part(file_path, '/', -1), marker) THEN 'ignored'
            WHEN json_type(doc) = 'OBJECT' THEN 'record'
            WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
            ELSE 'malformed' END AS status
FROM placed
WHERE log_hour IS NOT NULL"""

IMPRESSION_RECORDS = f"""
SELECT file_path, log_hour, {typed_fields_sql(IMPRESSIONS.fields)}
FROM ({LOG_LINES}) WHERE log_kind = 'impression' AND status = 'record'"""

CLICK_RECORDS = f"""
SELECT file_path, log_hour, {typed_fields_sql(CLICKS.fields)}
FROM ({LOG_LINES}) WHERE log_kind = 'click' AND status = 'record'"""
