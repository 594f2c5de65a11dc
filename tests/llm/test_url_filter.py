"""Test the URL filter against a brute-force evaluation of every rule on every URL."""

import hashlib
import random
import re
from itertools import count

from aislewise.llm import queries, queries_sql
from aislewise.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from aislewise.sources.memory import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import lower_ascii, with_clashes

PAGES_SCHEMA = "page_id bigint, url string"

# All URLs in this file are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/Page#top",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.network/",
    "http://example.net:8080/en/",
    "http://É..example.com/de/é?next=http://example.org/fr/",
    "http://.net/\nline",
    "http://" + "a." * 5000 + "org/fr/" + "deep/" * 5000,
]


def brute_force(
    pages: list[tuple], rules: list[tuple], default: str = ALLOW
) -> list[tuple]:
    def classify_url(url: str | None) -> tuple:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = lower_ascii(host), slash + path
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == BLOCK,
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(None, default))[-2:]

    return [(page_id, *classify_url(url)) for page_id, url in pages]


def test_handles_edge_case_urls_ids_and_columns(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (None, EDGE_CASE_URLS[7]),
        (None, None),
    ]
    rules = with_clashes(create_rule_table(spark, queries.URL_RULES))
    classified = classify_urls(
        with_clashes(create_local_df(spark, pages, PAGES_SCHEMA)), rules
    )
    assert_same_rows(classified, brute_force(pages, queries.URL_RULES))


def test_handles_many_rules_with_ties_and_host_skew(spark, no_broadcast):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host(), generate_path())
        for _ in range(300)
    ]
    pages = [
        (i, f"http://{generate_host() if i % 3 else 'a.b'}{generate_path()}")
        for i in range(3000)
    ]
    classified = classify_urls(
        create_local_df(spark, pages, PAGES_SCHEMA),
        create_rule_table(spark, rules),
        BLOCK,
    )
    assert_same_rows(classified, brute_force(pages, rules, BLOCK))


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_hash = {}
    for number in count():
        host = f"h{number}.test"
        colliding_host = hosts_by_hash.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages = create_local_df(
        spark, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")], PAGES_SCHEMA
    )
    classified = classify_urls(pages, create_rule_table(spark, [(BLOCK, host, "/")]))
    assert_same_rows(classified.select("page_id", "verdict"), [(1, BLOCK), (2, ALLOW)])


def test_incomplete_rules_and_empty_tables(spark):
    pages = create_local_df(
        spark, [(1, "http://a.test"), (2, "http://b.test/"), (3, None)], PAGES_SCHEMA
    )
    rules = [
        (BLOCK, "A.test", None),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        (None, "b.test", "/"),
    ]
    classified = classify_urls(pages, create_rule_table(spark, rules)).select(
        "page_id", "rule"
    )
    assert_same_rows(classified, [(1, "a.test"), (2, None), (3, None)])
    assert (
        rows(classify_urls(pages, create_rule_table(spark, [])).select("verdict"))
        == [(ALLOW,)] * 3
    )
    assert classify_urls(pages.limit(0), create_rule_table(spark, rules)).isEmpty()


def test_query_matches_sql(spark, sample_shop):
    verdicts = queries.url_verdicts(spark, sample_shop)
    assert_matches_sql(verdicts, sample_shop, queries_sql.URL_VERDICTS)
