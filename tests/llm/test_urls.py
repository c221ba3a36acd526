"""All addresses here are made up for the tests."""

from itertools import product
from posixpath import normpath

from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, override_size_thresholds
from tieout.llm.bloom import BlockedBloomFilter, BloomFilterSize
from tieout.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls

URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )


def test_longest_rule_overrides_blocklist_and_edge_cases_are_classified(spark):
    long_path = "/a" * 100_000
    cases = {
        "https://WWW.Example.org/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", ALLOW),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://example.org?x=/es/": ("example.org", "", None, ALLOW),
        "http://listed.org/": ("listed.org", "/", "org/", ALLOW),
        "http://listed.net/a/?utm_source=x": ("listed.net", "/a/", None, BLOCK),
        "a://É.net#b://example.org/es/": ("É.net", "", None, ALLOW),
        f"http://long.net{long_path}": ("long.net", long_path, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = create_pages_df(
        spark,
        [
            "http://listed.org",
            *["https://www.listed.net/a"] * 2,
            None,
            "",
            "example.org/es/",
        ],
    )
    classified_df = classify_urls(
        create_pages_df(spark, list(cases)), blocklist_df, URL_RULES
    ).drop("canonical_url", "listed")
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://me:pw@WWW.Example.com.:80//a/./b/?z=1&utm_medium=m&a=2#top": "example.com/a/b?a=2&z=1",
        "https://example.com:443/?gclid=1": "example.com",
        "https://example.com:8080/.well-known/A?href=1": "example.com:8080/.well-known/A?href=1",
        "https://example.com#x?y=1": "example.com",
        "http://%45xample.com/%61%7e/b%2fc%zz%?%75tm_id=1&q=%c3%a9%26": "example.com/a~/b%2Fc%zz%?q=%C3%A9%26",
        "http://example.com/x/%2E%2e/a/%2561": "example.com/a/%2561",
        f"http://example.com{'/a' * 50_000}{'/..' * 49_999}": "example.com/a",
        "mailto:someone": None,
        None: None,
    }
    assert to_multiset(
        create_pages_df(spark, list(cases)).select("url", canonical_url(col("url")))
    ) == to_multiset(cases.items())


def test_dot_segment_resolution_matches_normpath(spark):
    paths = [
        "/".join(segments)
        for segments in product(["a", "..b", "..", ".", ""], repeat=4)
    ]
    cases = {
        f"http://a.net/{path}": f"a.net{normpath(f'/./{path}')}".rstrip("/")
        for path in paths
    }
    assert to_multiset(
        create_pages_df(spark, list(cases)).select("url", canonical_url(col("url")))
    ) == to_multiset(cases.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    passed_df = (
        BlockedBloomFilter.of(keys_df.filter("id < 10000"), "key")
        .probe(keys_df, "key", "passed")
        .filter("passed")
    )
    true_positives, false_positives = passed_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 100


def test_join_removes_false_positives_and_handles_hot_key(spark):
    urls = [f"http://site{n}.net/" for n in range(3000)]
    tiny_filter_size = BloomFilterSize(max_bytes=64)
    with override_size_thresholds(spark, 200, broadcast_rows=10):
        classified_df = classify_urls(
            create_pages_df(spark, urls + urls[:1] * 1500),
            create_pages_df(spark, urls[:1000]),
            size=tiny_filter_size,
        )
        verdicts = to_multiset(classified_df.select("page_id", "verdict"))
    assert verdicts == to_multiset(
        (n, ALLOW if 1000 <= n < 3000 else BLOCK) for n in range(4500)
    )


def test_empty_tables(spark):
    non_empty_df = create_pages_df(spark, ["http://a.net/"])
    empty_df = create_pages_df(spark, [])
    assert classify_urls(empty_df, non_empty_df, URL_RULES).count() == 0
    assert classify_urls(non_empty_df, empty_df).first().verdict == ALLOW
