"""Tests that the range join selects the same rule for each URL as brute-force matching."""

import random
from itertools import product

from kerbtime.llm import queries
from kerbtime.llm.url_filter import classify_urls
from kerbtime.session import create_literal_df, settings
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support.sessions import NO_BROADCAST_CONF, get_physical_plan


def apply_url_rules(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        create_literal_df(spark, [(url,) for url in urls], "url string")
    )
    return classify_urls(
        pages, create_literal_df(spark, rules, "rule string, verdict string"), **options
    )


def test_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = random.Random(1)
    host_labels = ["a", "ab", "a-b", "é"]
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(host_labels, repeat=depth)
    ]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a!", "/ab", "/a/b/c", "/😀", "/\uffee"]
    host_paths = list(product(hosts, paths))
    rules = {
        host_path: rng.choice(["allow", "block"])
        for host_path in rng.sample(host_paths, 150)
    }

    def find_expected_match(host, path):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, None, "allow"))[2:]

    urls = [f"https://{host}{path}?q=/a#/b" for host, path in host_paths]
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "23"}):
        result = apply_url_rules(
            spark, urls, [("".join(host_path), rules[host_path]) for host_path in rules]
        )
        actual = {
            (row.host, row.path): (row.rule, row.verdict) for row in result.collect()
        }
    assert actual == {
        host_path: find_expected_match(*host_path) for host_path in host_paths
    }
    assert "Broadcast" not in get_physical_plan(result)


def test_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?x=/": ("a.com", "", None, "allow"),
        "http://Ä.EXAMPLE.com/en/x#y": (
            "Ä.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://net/es/y://z\n": ("net", "/es/y://z\n", "net/es/", "block"),
        "x://net/fr/" + "x" * 10**6: ("net", "/fr/" + "x" * 10**6, "net/fr/", "block"),
    }
    rows = apply_url_rules(spark, [*cases] * 2, queries.URL_RULES.items()).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert len(rows) == 2 * len(cases) and {row.key for row in rows} == {"extra"}


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [("a.b/", "allow"), ("b/xy", "block"), ("C/", "allow"), ("c/", "block")]
    invalid_rules = [
        (None, "block"),
        ("", "block"),
        ("d/", None),
        ("d/", "maybe"),
        ("d/?", "block"),
    ]
    result = apply_url_rules(
        spark, ["x://a.b/xy", "x://c/", "x://d/?"], rules + invalid_rules
    ).orderBy("url")
    verdicts = [(row.rule, row.verdict) for row in result.collect()]
    assert verdicts == [("a.b/", "allow"), ("c/", "block"), (None, "allow")]


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(spark, ["x://a/"], [], default="block").first().verdict
        == "block"
    )
    assert apply_url_rules(spark, [], [("a/", "block")]).count() == 0


def test_sample_verdicts_match_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        queries.url_verdicts(spark, str(data_dir)), "url_verdicts", data_dir
    )
