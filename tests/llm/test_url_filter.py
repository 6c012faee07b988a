"""Tests for URL filtering rules. The URLs are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from garimpo.llm import queries
from garimpo.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    executed_plans,
    collect_rows,
    table,
)

PAGES_SCHEMA = "page_id long, url string"


def make_pattern_rules(spark, rows):
    return build_pattern_rules(table(spark, "pattern string, verdict string", rows))


def test_highest_precedence_rule_determines_verdict(spark):
    site_rows = [
        *queries.SITE_RULES,
        ("Whole.io", "", "block"),
        ("x.io", "/doc", "block"),
        (None, "/", "block"),
    ]
    rules = build_site_rules(
        table(spark, "host string, path string, verdict string", site_rows * 2)
    )
    rules = rules.union(
        make_pattern_rules(
            spark,
            [("^casino^", "block"), ("tie", "block"), ("tie", "allow"), ("a", None)],
        )
    )
    cases = [
        (
            "https://WWW.Example.NET/en/1?x=/de/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/#top",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/x.net/", "planet", "/x.net/", None, "allow"),
        ("http://É.org/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        ("http://m.whole.io", "m.whole.io", "", "whole.io", "block"),
        ("http://whole.io.uk/", "whole.io.uk", "/", None, "allow"),
        ("http://x.io/documents", "x.io", "/documents", "x.io/doc", "block"),
        (
            "http://x.io/" + "a/" * 50_000 + "CASINO",
            "x.io",
            "/" + "a/" * 50_000 + "CASINO",
            "^casino^",
            "block",
        ),
        ("http://casinos.io/ties", "casinos.io", "/ties", "tie", "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/")],
    ]
    rows = [*enumerate(cases), (2, cases[2]), (None, cases[3])]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in rows])
    )
    assert_same_rows(
        classify_urls(pages, rules).drop("is_site_rule"),
        [(page_id, *case[1:]) for page_id, case in rows],
    )
    assert classify_urls(pages.limit(0), rules).collect() == []
    assert set(
        collect_rows(classify_urls(pages, rules.limit(0), default="block"), "verdict")
    ) == {("block",)}


def test_only_pattern_rules_match_query_string_and_fragment(spark):
    site_rows = [("whole.io", "", "block"), ("x.io", "/doc?", "block")]
    rules = build_site_rules(
        table(spark, "host string, path string, verdict string", site_rows)
    )
    rules = rules.union(
        make_pattern_rules(
            spark, [(rule, "block") for rule in ("^casino^", "/out?*&ad=", "^https^")]
        )
    )
    cases = [
        ("https://x.io/go?to=casino", "/go", "^casino^"),
        ("https://x.io/go?to=casinos", "/go", None),
        ("https://x.io/go", "/go", None),
        ("https://x.io/go#CASINO", "/go", "^casino^"),
        ("https://x.io?a\n&to=ftp://casino\n", "", "^casino^"),
        ("https://x.io/out?a=1&ad=2", "/out", "/out?*&ad="),
        ("https://whole.io?to=casino", "", "whole.io"),
        ("https://x.io?from=m.whole.io", "", None),
        ("https://x.io/doc?a", "/doc", None),
    ]
    pages = table(spark, PAGES_SCHEMA, [(1, url) for url, _, _ in cases])
    assert_same_rows(
        classify_urls(pages, rules).select("path", "rule"), [case[1:] for case in cases]
    )


def test_query_and_reference_sql_classify_full_url(spark, tmp_path):
    cases = [
        ("https://example.com/go?to=casino", "block"),
        ("https://example.com/go?to=shop", "allow"),
        ("https://example.com#a\npoker", "block"),
        ("https://example.com/?topic=adult-education", "allow"),
        ("https://example.net/en/?to=casino", "allow"),
        ("https://casino.example.com/x#anti-spam", "block"),
        ("https://example.com/anti-spam/spam", "block"),
        ("https://example.com/anti-spam-anti-spam/young-adult", "allow"),
        ("https://example.com/buy/10k-real-followers", "block"),
        ("https://example.com/buyers/followers", "allow"),
        ("https://example.com/download/invoice.PDF.exe?now", "block"),
        ("https://example.com/download/invoice.pdf", "allow"),
        ("casino?poker", "allow"),
        (None, "allow"),
    ]
    urls, verdicts = zip(*cases)
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(classified_df.select("page_id", "verdict"), enumerate(verdicts))
    with connect_duckdb(str(tmp_path)) as connection:
        assert_same_rows(
            classified_df, connection.sql(queries.URL_RULES_SQL).fetchall()
        )


def test_indexed_matching_agrees_with_brute_force(spark, as_if_large):
    rng = random.Random(0)
    words = ["ab", "b", "cd", "A1", "x"]
    rules = {
        "".join(rng.choices([*words, *"^*./-("], k=rng.randint(4, 6)))
        for _ in range(300)
    }
    urls = ["h/" + "".join(rng.choices([*words, *"./-("], k=9)) for _ in range(400)]

    def find_longest_match(url: str) -> str | None:
        wildcards = {"*": ".*", "^": "(?:^|[^a-z0-9]|$)"}
        matches = (
            rule
            for rule in rules
            if re.search(
                "(?i)" + "".join(wildcards.get(c, re.escape(c)) for c in rule), url
            )
        )
        return min(matches, key=lambda rule: (-len(rule), rule), default=None)

    pages = table(spark, PAGES_SCHEMA, enumerate(f"http://{url}" for url in urls))
    classified_df = classify_urls(
        pages, make_pattern_rules(spark, [(rule, "block") for rule in rules])
    )
    assert_same_rows(
        classified_df.select("page_id", "rule"),
        enumerate(map(find_longest_match, urls)),
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark,
        "token string",
        [(token,) for token in ["", "com"] * 3 + ["shop"] * 2 + ["pills"]],
    )
    rules = make_pattern_rules(
        spark,
        [(rule, "block") for rule in ("^shop.pills.com/", "rare*.shop.com/x", "part")],
    )
    expected = [
        ("^shop.pills.com/", "pills"),
        ("rare*.shop.com/x", "shop"),
        ("part", ""),
    ]
    assert_same_rows(index_rules(rules, tokens_df).select("rule", "token"), expected)


def test_sample_data_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, sample_dir
):
    with connect_duckdb(sample_dir) as connection, executed_plans(spark) as plans:
        assert_same_rows(
            queries.url_verdicts(spark, sample_dir),
            connection.sql(queries.URL_RULES_SQL).fetchall(),
        )
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
