"""Test URL rules on hand-written cases, and the token index against brute-force matching of all rule-URL pairs."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tallyfold.llm import jobs
from tallyfold.llm.statements import URL_VERDICTS_SQL
from tallyfold.llm.tables import PAGE_SCHEMA, constant_table
from tallyfold.llm.url_filters import index_rules, apply_url_rules
from tests.llm.corpus import make_arrow_table, table
from tests.support import assert_matches_sql, collect_sorted_rows

# Maps each URL to its expected host, path, site rule and verdict under the built-in rules.
CASES = {
    "HTTP://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://casino.example.com/de/": ("casino.example.com", "/de/", "com/", "allow"),
    "https://casino.example.com?/en/": ("casino.example.com", "", None, "block"),
    "ftp://net/es/://x": ("net", "/es/://x", "net/es/", "block"),
    "https://É.internet/es/": ("É.internet", "/es/", None, "allow"),
    "https://example.org/x.net/fr/": ("example.org", "/x.net/fr/", None, "allow"),
    "https://example.org/adult-education": (
        "example.org",
        "/adult-education",
        None,
        "allow",
    ),
    "https://example.org/spills": ("example.org", "/spills", None, "allow"),
    "example.com/en/casino": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def collect_url_verdicts(spark, urls, site_rules, pattern_rules):
    pages_df = table(spark, list(enumerate(urls)), "page_id long, url string")
    site_rules_df = constant_table(spark, site_rules, "verdict", "host", "path")
    pattern_rules_df = constant_table(spark, pattern_rules, "verdict", "pattern")
    return (
        apply_url_rules(pages_df, site_rules_df, pattern_rules_df)
        .orderBy("page_id")
        .collect()
    )


def test_built_in_rules_return_expected_verdicts(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(i, url, "") for i, url in enumerate(CASES)], PAGE_SCHEMA),
        tmp_path / "pages.parquet",
    )
    result_df = jobs.url_verdicts(spark, str(tmp_path))
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(CASES.values())
    assert_matches_sql(result_df, URL_VERDICTS_SQL, str(tmp_path))


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.url_verdicts(spark, data_dir), URL_VERDICTS_SQL, data_dir)


def test_site_rule_tie_breaking(spark):
    site_rules = [
        ("block", "org", "/ab"),
        ("allow", "A.org", "/"),
        ("allow", "net", None),
        ("block", "net", ""),
        (None, "io", ""),
    ]
    rows = collect_url_verdicts(
        spark,
        ["x://a.org/abc", "x://b.org/abc", "x://a.net", "x://a.network", "x://io"],
        site_rules,
        [],
    )
    expected = [
        ("a.org/", "allow"),
        ("org/ab", "block"),
        ("net", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert [(row.rule, row.verdict) for row in rows] == expected


def matches_url_pattern(pattern: str, address: str) -> bool:
    wildcards = {"*": ".*", "^": r"([^\w.%-]|$)"}
    body = "".join(
        wildcards.get(char, re.escape(char))
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    start_anchor = (
        r"^([^/?#]*\.)?"
        if pattern.startswith("||")
        else "(?<![a-z0-9])" * pattern[0].isalnum()
    )
    end_anchor = (
        "$" if pattern.endswith("|") else "(?![a-z0-9])" * pattern[-1].isalnum()
    )
    return bool(re.search(start_anchor + body + end_anchor, address, re.IGNORECASE))


@pytest.mark.usefixtures("shuffled_joins")
def test_token_index_matches_brute_force(spark):
    rng = random.Random(0)
    words = ["ad", "ads", "Bad", "x1", "shop", "a", "img", "js"]

    def join_random_words(separators, n_separators):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_separators)
        ) + rng.choice(words)

    patterns = {
        rng.choice(["", "||", "*", "/"])
        + join_random_words("./*^+", 2)
        + rng.choice(["", "|", "*", "^"])
        for _ in range(150)
    }
    rules = [
        (rng.choice(["allow", "block", "block"]), pattern)
        for pattern in sorted(patterns)
    ]
    addresses = [join_random_words("../?+", 5) for _ in range(300)]
    addresses += addresses[:1] * 150
    expected = [
        max(
            (
                (v == "allow", len(p), v, p)
                for v, p in rules
                if matches_url_pattern(p, address)
            ),
            default=(0, 0, "allow", None),
        )[2:]
        for address in addresses
    ]
    assert len(set(expected)) > 20
    assert [
        (row.verdict, row.pattern)
        for row in collect_url_verdicts(
            spark, [f"x://{a}" for a in addresses], [], rules
        )
    ] == expected


def test_rule_is_indexed_by_least_frequent_token(spark):
    rules_df = table(
        spark,
        [("r", "d", ["example", "ads", ""])],
        "regex string, decision string, tokens array<string>",
    )
    tokens_df = table(spark, [("example",), ("",)] * 5 + [("ads",)], "token string")
    assert collect_sorted_rows(index_rules(rules_df, tokens_df), "token") == [("ads",)]
