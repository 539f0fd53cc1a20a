"""Test token-indexed URL filtering against brute-force matching of every rule and URL. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from clickloom.llm import url_filter
from tests.compare import assert_same_rows
from tests.llm import corpora

RULES = {
    "org/": "allow",
    "example.org/en/1": "block",
    "Ads.Test": "block",
    "*^bets^*": "block",
    "*/*.exe^": "block",
    "c++.test/(a)": "block",
    "tie.test/a*": "allow",
    "tie.test/*b": "block",
}
CASES = [
    (None, "", "", None, "pass"),
    ("example.org/en/1", "", "", None, "pass"),
    ("http://example.org", "example.org", "", None, "pass"),
    (
        "HTTP://WWW.Example.ORG/en/123?x=/#y",
        "www.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    ("http://É.org:80/", "É.org:80", "/", None, "pass"),
    ("x://a.test/b.org/?to=http://c.org/", "a.test", "/b.org/", None, "pass"),
    ("://ads.test#/a", "ads.test", "", "Ads.Test", "block"),
    ("http://ads.testing/", "ads.testing", "/", None, "pass"),
    ("http://free-bets.test/", "free-bets.test", "/", "*^bets^*", "block"),
    ("http://alphabets.test/bets", "alphabets.test", "/bets", None, "pass"),
    ("http://a.test/x\n/setup.exe", "a.test", "/x\n/setup.exe", "*/*.exe^", "block"),
    ("http://c++.test/(a)b", "c++.test", "/(a)b", "c++.test/(a)", "block"),
    ("http://tie.test/ab", "tie.test", "/ab", "tie.test/*b", "block"),
    (
        "http://" + "a." * 9000 + "org/" + "b/" * 9000,
        "a." * 9000 + "org",
        "/" + "b/" * 9000,
        "org/",
        "allow",
    ),
]


def test_known_urls_match_expected_rules(spark):
    pages_df = corpora.make_dataframe(
        spark, [case[:1] for case in CASES * 2], "url string"
    )
    result_df = url_filter.apply_url_rules(
        pages_df, url_filter.create_url_rules(spark, RULES), default="pass"
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "pattern", "verdict"), CASES * 2
    )
    corpora.assert_preserves_columns(
        result_df, pages_df, "host", "path", "pattern", "verdict"
    )


def test_random_rules_match_brute_force(spark, shuffled_joins):
    rng = random.Random(0)

    def generate_host_and_path(fragments: list[str]) -> tuple[str, str]:
        host, path = (
            "".join(rng.choices(fragments + [separator] * 3, k=rng.randint(1, 4)))
            for separator in "./"
        )
        return host, f"/{path}"

    def matches_rule(rule: tuple[str, str], host: str, path: str) -> bool:
        host_regex, path_regex = (
            ".*".join(map(re.escape, part.split("*"))) for part in rule
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{host_regex}", host) and re.match(path_regex, path)
        )

    rules = {
        generate_host_and_path(["a", "b", "ab", "*"]): rng.choice(["allow", "block"])
        for _ in range(150)
    }
    urls = [generate_host_and_path(["a", "b", "ab", "-"]) for _ in range(400)] + [
        ("a", "/a")
    ] * 200
    expected = []
    for host, path in urls:
        matching_rules = [
            (len("".join(rule)), rules[rule], "".join(rule))
            for rule in rules
            if matches_rule(rule, host, path)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, "allow", None))[1:])
        )

    rule_rows = [("".join(rule), verdict, 0) for rule, verdict in rules.items()] * 2 + [
        (None, "block", 1),
        ("a", None, 1),
    ]
    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    result_df = url_filter.apply_url_rules(
        pages_df,
        spark.createDataFrame(
            rule_rows, "pattern string, verdict string, priority int"
        ),
    )
    assert_same_rows(result_df.select("host", "path", "verdict", "pattern"), expected)
    assert len({pattern for *_, pattern in expected}) > 15


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = url_filter.create_url_rules(
        spark, dict.fromkeys(["shop.com/en/rare", "com/de/", "*odd*"], "block")
    )
    tokens = ["com"] * 5 + ["shop"] * 3 + ["/en"] * 2 + ["/de"] * 9
    tokens_df = spark.range(1).select(F.explode(F.lit(tokens)).alias("token"))
    index_df = url_filter.index_rules(rules_df, tokens_df).select("pattern", "token")
    assert dict(index_df.collect()) == {
        "shop.com/en/rare": "/en",
        "com/de/": "com",
        "*odd*": "",
    }
