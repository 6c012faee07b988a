"""Allow or block URLs by pattern rules, using only DataFrame functions.

Each rule is a regex plus the literal tokens that any matching address must contain. Rules are indexed by the token
that is least frequent in the input URLs. An equi-join on a URL's tokens then retrieves its few candidate rules, and
only their regexes are evaluated, so the cost per URL is nearly independent of the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.joins import NUM_SALTS, salted_join, estimate_hot_keys, skew_join
from garimpo.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_COLUMNS = ["rule", "is_site_rule", "verdict", "expression"]
# Every address has this token. It is the index key for rules without a complete literal token.
_WILDCARD_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?``, ``#`` or the end. Lowercases A-Z; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?``, ``#`` or the end. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _url_after_host(url: Column) -> Column:
    """Extract everything after the host: path, query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://[^/?#]*(.*)", 1)


def _tokenize_url(address: Column) -> Column:
    """Return the distinct lowercased ASCII alphanumeric tokens of an address, plus ``_WILDCARD_TOKEN``."""
    space_delimited = F.regexp_replace(
        F.concat(address, F.lit(" ")), "[^A-Za-z0-9]+", " "
    )
    return F.array_distinct(F.split(F.lower(space_delimited), " "))


def _escape_regex(text: Column, special_chars: str = r"\p{Punct}") -> Column:
    return F.regexp_replace(text, special_chars, r"\\$0")


def _build_rules(
    df: DataFrame, rule: Column, is_site_rule: bool, expression: Column, tokens: Column
) -> DataFrame:
    columns = [rule, F.lit(is_site_rule), "verdict", expression, tokens]
    return (
        df.select(*columns)
        .toDF(*_RULE_COLUMNS, "tokens")
        .dropna(subset=["rule", "verdict"])
    )


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict`` columns, dropping rows with a null in any of them.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path, which must be empty or
    start with ``/``.
    """
    rule = F.concat(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase), "path"
    )
    is_host_only = F.col("path") == ""
    expression = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(rule),
        F.when(is_host_only, "(?![^/])").otherwise(""),
    )
    # Drop the last token of a path prefix, since it may be only part of a longer token in the URL.
    literal = F.when(is_host_only, rule).otherwise(
        F.regexp_replace(rule, r"[A-Za-z0-9]+\z", "")
    )
    return _build_rules(sites, rule, True, expression, _tokenize_url(literal))


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``pattern`` and ``verdict`` columns, dropping rows with a null in either.

    A pattern matches anywhere after the first ``://``, including the query and fragment, ignoring ASCII case. ``*``
    matches any text, and ``^`` matches the start, the end or one character that is not an ASCII letter or digit.
    """
    pattern = F.col("pattern")
    expression = F.replace(
        _escape_regex(pattern, r"[\p{Punct}&&[^*^]]"), F.lit("*"), F.lit(".*")
    )
    # A leading or trailing ^ becomes a lookaround, so that adjacent matches can share the separator character.
    for edge_caret, lookaround in (
        (r"\A\^", "(?<![a-z0-9])"),
        (r"\^\z", "(?![a-z0-9])"),
    ):
        expression = F.regexp_replace(expression, edge_caret, lookaround)
    expression = F.replace(expression, F.lit("^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    complete_tokens = F.regexp_extract_all(
        pattern, F.lit("(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"), 0
    )
    tokens = _tokenize_url(F.array_join(complete_tokens, " "))
    return _build_rules(
        patterns, pattern, False, F.concat(F.lit("(?is)"), expression), tokens
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by the ``token`` that occurs in the fewest URLs, breaking ties by the longest token."""
    rule_tokens = rules.select(*_RULE_COLUMNS, F.explode("tokens").alias("token"))
    with_counts = skew_join(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return with_counts.groupBy(*_RULE_COLUMNS).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _select_deciding_rule(matched_rules: Column, address: Column) -> Column:
    """Return the highest-precedence rule that still matches after allow patterns mask the text they match."""

    def still_matches(rule: Column) -> Column:
        def mask_exception(masked_address: Column, other_rule: Column) -> Column:
            overrides = other_rule["is_exception"] & (
                other_rule["shortness"] <= rule["shortness"]
            )
            return F.when(
                overrides,
                F.regexp_replace(masked_address, other_rule["expression"], F.lit(" ")),
            ).otherwise(masked_address)

        matches_after_masking = F.regexp_like(
            F.aggregate(matched_rules, address, mask_exception), rule["expression"]
        )
        return rule["is_site_rule"] | rule["is_exception"] | matches_after_masking

    return F.array_min(F.filter(matched_rules, still_matches))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, deciding ``rule``, ``is_site_rule`` and ``verdict``.

    Among matching rules, site rules take precedence. An allow pattern is an exception: it cancels only overlapping
    matches of patterns no longer than itself, and decides the verdict only if no other match remains. Ties are broken
    by longest rule, then allow over block, then lexicographic order. If no rule matches, the rule is null and the
    verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path. URLs may have any length. Duplicate rows
    and null ids each produce their own output row, other columns are ignored, and empty input gives empty output.

    Args:
        pages: Rows with ``page_id`` and ``url``.
        rules: Any union of ``build_site_rules`` and ``build_pattern_rules`` outputs. Spark broadcasts the rule index
            only if it is small.
    """
    url = F.col("url")
    # Salt to avoid skew when many pages share the same URL.
    salt = F.pmod(F.hash("page_id"), NUM_SALTS).alias("salt")
    parsed_urls = pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"), salt
    )
    parsed_urls = parsed_urls.withColumn(
        "address", F.concat("host", _url_after_host(url))
    )
    url_tokens = parsed_urls.select(
        "address", "salt", F.explode(_tokenize_url(F.col("address"))).alias("token")
    )

    rule_index = materialize(index_rules(rules, url_tokens))
    candidates = salted_join(
        url_tokens,
        rule_index,
        ["token"],
        estimate_hot_keys(url_tokens, "token"),
        "address",
    )
    is_pattern = ~F.col("is_site_rule")
    negated_length = (-F.length("rule")).alias("shortness")
    is_exception = (is_pattern & (F.col("verdict") == ALLOW)).alias("is_exception")
    precedence = F.struct(
        is_pattern,
        is_exception,
        negated_length,
        "verdict",
        "rule",
        "is_site_rule",
        "expression",
    )
    host_and_path = F.regexp_extract("address", "[^?#]*", 0)
    match_target = F.when(F.col("is_site_rule"), host_and_path).otherwise(
        F.col("address")
    )
    matches = candidates.filter(F.regexp_like(match_target, "expression"))
    by_address = matches.groupBy("address", "salt").agg(
        F.sort_array(F.collect_set(precedence)).alias("fitting")
    )
    decisions = by_address.withColumn(
        "best", _select_deciding_rule(F.col("fitting"), F.col("address"))
    )

    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    classified = parsed_urls.join(decisions, ["address", "salt"], "left")
    return classified.select(
        "page_id", "host", "path", "best.rule", "best.is_site_rule", verdict
    )
