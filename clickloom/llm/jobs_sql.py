"""DuckDB reference queries for the corpus job outputs that don't depend on model fitting or random sampling."""

_WORDS_SQL = r"""SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, place + unnest(range(13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

RULE_METRICS_SQL = rf"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, place + unnest(range(3)) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
spam (word) AS (VALUES ('bets'), ('casino'), ('pills'), ('porn'), ('xxx')),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
matched AS (
    SELECT *,
           (SELECT arg_max({'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path))
            FROM rules WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS site,
           (SELECT '*^' || arg_max(word, (length(word), word)) || '^*'
            FROM spam WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS spam_pattern
    FROM located)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, IF(spam_pattern IS NULL, 'allow', 'block')) AS verdict,
       coalesce(site.rule, spam_pattern) AS pattern
FROM matched"""
