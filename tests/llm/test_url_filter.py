"""All sites and pages in these tests are synthetic."""

from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pointfold.llm import jobs, urls
from pointfold.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpus import to_multiset, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def rules(spark):
    return build_rule_table(
        spark,
        [*jobs.ALLOWED_SITES, "tie.org/"],
        [*jobs.BLOCKED_SITES, "TIE.org/", "all.org"],
    )


def html_with_canonical_link(target):
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def test_job_applies_longest_matching_rule(spark, sample_dir):
    actions = dict.fromkeys(jobs.ALLOWED_SITES, "allow") | dict.fromkeys(
        jobs.BLOCKED_SITES, "block"
    )
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        _, host, path, *_ = urlsplit(page["url"])
        suffixes = [
            ".".join(host.split(".")[start:]) + path
            for start in range(host.count(".") + 1)
        ]
        rule = max(
            (
                rule
                for rule in actions
                for suffix in suffixes
                if suffix.startswith(rule)
            ),
            key=len,
            default=None,
        )
        expected.append(
            (page["page_id"], host, path, rule, actions.get(rule, "allow"), None)
        )
    assert to_multiset(jobs.url_verdicts(spark, sample_dir)) == to_multiset(expected)


def test_edge_case_urls_when_rules_exceed_broadcast_limit(table, rules, monkeypatch):
    monkeypatch.setattr("pointfold.operators.layout.MAX_BROADCAST_BYTES", 0)
    long_path = "/es/" + "x" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://Sub.EXAMPLE.com/en/a?x=/b#c": (
            "sub.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.net?to=http://b.net/es/": ("É.net", "", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "http://all.org": ("all.org", "", "all.org", "block"),
        f"ftp://net{long_path}": ("net", long_path, "net/es/", "block"),
    }
    pages_df = with_clashing_columns(
        table([(None, url, None) for url in cases] * 2, PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(pages_df.withColumn("host", F.lit(1)), rules).select(
        "host", "path", "rule", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset([*cases.values()] * 2)


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(table, rules):
    blocked_url = "http://bad.net/es/1"
    meta_refresh = "<META HTTP-EQUIV=refresh CONTENT='0; URL=//hop0.org/'>"
    pages = [
        (
            1,
            "http://mirror.org/a",
            html_with_canonical_link("https://bad.net:443/es/1?utm_source=feed#top"),
        ),
        (2, "http://short.org/", meta_refresh),
        (3, "https://mirror.org/a#again", None),
        (4, "http://mirror.org/a?page=2", ""),
        (
            5,
            "http://forum.org/",
            f"<head><!-- {html_with_canonical_link(blocked_url)} --></head><body>{html_with_canonical_link(blocked_url)}",
        ),
        (6, "http://other.net/fr/2", html_with_canonical_link("/shared")),
        (7, "http://other.net/shared", html_with_canonical_link("http://good.com/")),
    ]
    pages += [
        (8, f"http://spam{number}.org/", html_with_canonical_link(blocked_url))
        for number in range(400)
    ]
    hops = [(f"http://hop{hop}.org", f"http://hop{hop + 1}.org") for hop in range(12)]
    redirects_df = table(
        [
            *hops,
            ("http://hop12.org", blocked_url),
            (blocked_url, blocked_url),
            (None, blocked_url),
        ],
        "a string, b string",
    )
    verdicts_df = apply_url_rules(
        table(pages, PAGES_SCHEMA), rules, redirects_df
    ).select("page_id", "verdict", "alias_rule")
    expected = [(page_id, "block", "net/es/") for page_id in (1, 2, 3, *[8] * 400)]
    expected += [
        (4, "allow", None),
        (5, "allow", None),
        (6, "block", None),
        (7, "allow", "com/"),
    ]
    assert to_multiset(verdicts_df) == to_multiset(expected)


def test_resolve_url_matches_urljoin(table):
    links = [
        "c",
        "./c/",
        "../c?d=../e",
        "../../../c",
        "/c/./d/..",
        "..",
        "//other.org/c",
        "?q",
        "#f",
        "ftp://x.org/",
    ]
    pairs = [
        (base, link)
        for base in ("https://site.org/a/b.html?x#y", "http://site.org")
        for link in links
    ]
    resolved_df = table(pairs, "base string, link string").select(
        urls.resolve_url(F.col("base"), F.col("link"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_empty_inputs_and_invalid_rules(spark, table):
    assert (
        apply_url_rules(table([], PAGES_SCHEMA), build_rule_table(spark)).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            table([], PAGES_SCHEMA),
            table([("ban", "x.org", None)], "action string, host string, path string"),
        )
