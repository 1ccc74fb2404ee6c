"""Filter URLs against large rule lists using only Spark SQL.

Each rule is compiled to a regular expression and indexed by one token that every matching URL must contain: the least
frequent one in the input URLs. An equi-join on token retrieves a few candidate rules per URL, and only those
expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import (
    ascii_lower,
    isolate_columns,
    null_to_empty,
    restore_columns,
    split_url,
)
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize

# Added to every URL's tokens, so that rules with no complete literal token can still be indexed.
MATCH_ALL_TOKEN = ""
HOST_OR_SUBDOMAIN = r"^(?:[^/?#]*\.)?"


def apply_url_rules(
    pages: DataFrame,
    site_rules: DataFrame,
    pattern_rules: DataFrame,
    default: str = "allow",
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, winning site ``rule``, winning ``pattern`` and ``verdict``.

    A site rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the
    URL's. The longest match wins; ties go to the longer host, then to ``block``. Pattern rules (``verdict``,
    ``pattern``) apply only if no site rule matches: ``allow`` takes precedence over ``block``, then the longest wins.
    If no rule matches, the verdict is ``default``.

    Patterns match case-insensitively after the scheme, and a match never starts or ends inside a word. ``*`` matches
    any text and ``^`` a separator or the end; a leading ``||`` anchors the pattern to the start of the host or of a
    subdomain, and a trailing ``|`` anchors it to the end.

    A null URL, or one without ``://``, has an empty host and path and gets the default verdict. URLs are never
    truncated, and duplicate rows are preserved. Rules without a verdict, host or pattern are ignored.
    """
    host, path, rest = split_url("url")
    parsed = isolate_columns(pages, "url").withColumns(
        {"host": host, "path": path, "address": F.concat(host, path, rest)}
    )
    addresses = materialize(
        parsed.select("address").filter(F.col("address") != "").distinct()
    )
    tokens = addresses.withColumn(
        "token", F.explode(_tokenize(F.col("address"), "[a-z0-9]+"))
    )
    rule_index = index_rules(
        _compile_sites(site_rules).unionByName(_compile_patterns(pattern_rules)), tokens
    )
    matches = lookup(tokens, rule_index, ["token"]).filter(
        F.regexp_like("address", "regex")
    )
    decisions = materialize(
        matches.groupBy("address").agg(F.max("decision").alias("decision"))
    )

    decision = F.col("decision")
    result_cols = {
        "rule": F.when(decision.is_site, decision.rule),
        "pattern": F.when(~decision.is_site, decision.rule),
        "verdict": F.coalesce(decision.verdict, F.lit(default)),
    }
    return restore_columns(
        lookup(parsed, decisions, ["address"], "left").withColumns(result_cols),
        pages,
        "host",
        "path",
        *result_cols
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by whichever of its ``tokens`` occurs in the fewest URLs; ties go to the longest token."""
    candidates = rules.select("regex", "decision", F.explode("tokens").alias("token"))
    rule_tokens = candidates.select("token").distinct()
    token_counts = (
        lookup(url_tokens.select("token"), rule_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    with_counts = candidates.join(token_counts, "token", "left")
    return materialize(
        with_counts.groupBy("regex", "decision").agg(
            F.min_by("token", sort_key).alias("token")
        )
    )


def _compile_sites(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = null_to_empty("path")
    rule_name = F.concat(host, path)
    return rules.filter(F.col("verdict").isNotNull() & (host != "")).select(
        F.concat(
            F.lit(HOST_OR_SUBDOMAIN),
            _escape_regex(host),
            F.lit("(?![^/?#])"),
            _escape_regex(path),
        ).alias("regex"),
        _literal_tokens(
            F.concat(rule_name, F.when(path != "", "*").otherwise(""))
        ).alias("tokens"),
        _decision_struct(True, F.length(rule_name), F.length(host), rule_name),
    )


def _compile_patterns(rules: DataFrame) -> DataFrame:
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\||^\*+|\*+\z|\|\z", ""))
    for wildcard, regex in {r"\*": ".*", r"\^": r"(?:[^\w.%-]|\z)"}.items():
        body = F.replace(body, F.lit(wildcard), F.lit(regex))
    start_anchor = F.when(pattern.startswith("||"), HOST_OR_SUBDOMAIN).when(
        pattern.rlike(r"^\p{Alnum}"), r"(?<!\p{Alnum})"
    )
    end_anchor = F.when(pattern.endswith("|"), r"\z").when(
        pattern.rlike(r"\p{Alnum}\z"), r"(?!\p{Alnum})"
    )
    return rules.filter(F.col("verdict").isNotNull() & (pattern != "")).select(
        F.concat_ws("", F.lit("(?is)"), start_anchor, body, end_anchor).alias("regex"),
        _literal_tokens(pattern).alias("tokens"),
        _decision_struct(
            False, (F.col("verdict") == "allow").cast("int"), F.length(pattern), pattern
        ),
    )


def _decision_struct(
    is_site: bool, rank: Column, tie_break: Column, rule_name: Column
) -> Column:
    """Build a rule's decision struct, with fields ordered so that ``max`` picks the highest-precedence rule."""
    precedence = [
        F.lit(is_site).alias("is_site"),
        rank.alias("rank"),
        tie_break.alias("tie_break"),
    ]
    return F.struct(*precedence, "verdict", rule_name.alias("rule")).alias("decision")


def _literal_tokens(pattern: Column) -> Column:
    """Extract the tokens of a pattern that are not adjacent to a ``*`` wildcard."""
    return _tokenize(pattern, "(?<![a-z0-9*])[a-z0-9]++(?![*])")


def _tokenize(text: Column, token_regex: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(ascii_lower(text), F.lit(token_regex), 0),
        F.array(F.lit(MATCH_ALL_TOKEN)),
    )


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
