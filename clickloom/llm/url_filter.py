"""Allow or block pages by URL pattern, using only built-in Spark functions.

Each rule is indexed by its rarest literal token. An equi-join on a URL's tokens selects a few candidate
rules, and only their regular expressions are evaluated, so the filter scales to millions of rules.

A pattern is a host followed by an optional path prefix from the first ``/``, as in ``example.org/es/``. It matches
that host and its subdomains. ``*`` matches any characters within the host or within the path, and ``^`` matches
a word boundary, so ``*^bets^*`` matches ``free-bets.example.com`` but not ``alphabets.example.com``.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.documents import unwrap_rows, wrap_rows
from clickloom.operators.joins import lookup_join
from clickloom.storage import checkpoint

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token adjacent to a wildcard may be part of a longer token in the URL.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_WORD_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Every URL has this token, so rules without a literal token are evaluated against all URLs.
_WILDCARD_TOKEN = ""


def create_url_rules(
    spark: SparkSession, verdicts: Mapping[str, str], priority: int = 0
) -> DataFrame:
    """Create a rules DataFrame from a small mapping of patterns to verdicts."""
    rule_map = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<string>")
            for items in (verdicts, verdicts.values())
        )
    )
    return spark.range(1).select(
        F.explode(rule_map).alias("pattern", "verdict"),
        F.lit(priority).alias("priority"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``pattern``, if any, and its ``verdict``.

    ``rules`` has the columns ``pattern``, ``verdict`` and ``priority``. Among matching rules, the highest
    priority wins, then the longest pattern, then ``block`` over ``allow``, then the pattern that sorts last.
    If no rule matches, the verdict is ``default``. Rules with a null pattern or verdict are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and neither is
    truncated. Each distinct host and path is evaluated once. All input rows and columns are preserved, including
    duplicate rows, except that added columns replace any of the same name. Empty input returns an empty DataFrame.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_pages = wrap_rows(
        pages,
        host=_ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)),
        path=F.regexp_extract(url, _URL_PATTERN, 2),
    )
    distinct_urls = checkpoint(parsed_pages.select("host", "path").distinct())
    url_tokens = distinct_urls.withColumn(
        "token",
        F.explode(_extract_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN)),
    )

    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), ["token"], "inner"
    )
    matches = candidates.filter(
        F.regexp_like(F.concat("host", "path"), F.col("expression"))
    )
    best_rule = F.max(F.struct("priority", F.length("pattern"), "verdict", "pattern"))
    url_verdicts = matches.groupBy("host", "path").agg(
        best_rule["pattern"].alias("pattern"), best_rule["verdict"].alias("verdict")
    )
    labeled_pages = lookup_join(
        parsed_pages, url_verdicts, ["host", "path"]
    ).withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return unwrap_rows(labeled_pages, "host", "path", "pattern", "verdict")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex ``expression`` and its least frequent ``token`` in ``url_tokens``.

    Path tokens are prefixed with a slash so that they never join to host tokens.
    """
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.substr("pattern", F.length(host) + 1)
    subdomain_prefix = F.lit(r"(?s)\A(?:[^/]*\.)?")
    host_end = F.lit(r"(?=/|\z)")
    compiled_rules = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        "priority",
        F.concat(
            subdomain_prefix,
            _pattern_to_regex(host, "[^/]*"),
            host_end,
            _pattern_to_regex(path, ".*"),
        ).alias("expression"),
    )
    # Paths match by prefix, so they have an implicit trailing wildcard.
    rule_tokens = compiled_rules.withColumn(
        "token",
        F.explode(
            _extract_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
        ),
    )
    matched_tokens = lookup_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        ["token"],
        "semi",
    )
    rule_token_counts = lookup_join(
        rule_tokens, matched_tokens.groupBy("token").count(), ["token"]
    )
    sort_key = F.struct(
        F.col("token") == _WILDCARD_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    return rule_token_counts.groupBy(*compiled_rules.columns).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(host: Column, path: Column, token_pattern: str) -> Column:
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_pattern), 0) for part in (host, path)
    )
    prefixed_path_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit(_WILDCARD_TOKEN)), host_tokens, prefixed_path_tokens)
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?$|]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_WORD_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
