"""Test URL classification against a linear scan of the rules, and its Bloom filter. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import array, col

from gridframe.llm.bloom import BlockedBloomFilter
from gridframe.llm.url_filter import classify_urls
from gridframe.llm.urls import canonicalize_url
from tests.llm.corpus import with_extra_columns, table
from tests.tables import collect_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "rule string, verdict string"
VERDICT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_verdict(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [(0, None, None)]
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(slash + rule_path):
            matching_rules.append((len(rule), verdict, rule))
    _, verdict, rule = max(matching_rules)
    return host, path, rule, verdict


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20], ids=["saturated", "roomy"])
def test_verdicts_are_exact_despite_bloom_filter_false_positives(spark, filter_bytes):
    rng = random.Random(8)

    def random_address(n_labels, path_length):
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=n_labels))
        return host + "/" + "".join(rng.choices("xy/", k=path_length))

    verdicts = rng.choices(["allow", "block"], k=150)
    rules = [
        (random_address(rng.randint(1, 3), rng.randint(2, 4)), verdict)
        for verdict in verdicts
    ]
    addresses = [
        random_address(rng.randint(1, 4), rng.randint(0, 5)) + f"p{i}"
        for i in range(3000)
    ]
    blocklist = set(rng.sample(addresses, 900))
    classified_df = classify_urls(
        table(
            spark,
            PAGES_SCHEMA,
            [
                (page_id, f"https://{address}#top")
                for page_id, address in enumerate(addresses)
            ],
        ),
        table(spark, RULES_SCHEMA, rules),
        table(
            spark, "url string", [(f"http://www.{address}/",) for address in blocklist]
        ),
        filter_bytes,
    )
    expected = []
    for page_id, address in enumerate(addresses):
        *match_fields, verdict = reference_verdict(f"https://{address}", rules)
        expected.append(
            (
                page_id,
                *match_fields,
                verdict or ("block" if address in blocklist else "allow"),
                address in blocklist,
            )
        )
    assert collect_rows(classified_df, *VERDICT_COLUMNS, "listed") == expected
    assert len({(row[3] is None, *row[4:]) for row in expected}) == 6


def test_handles_edge_case_urls_invalid_rules_and_extra_columns(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        "http://example.com",
        "http://example.com?/en/",
    ]
    urls += [
        "HTTP://ÀB.Example.COM/en/X?u=http://b.net/",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
    ]
    urls += ["http://example.com/EN/", "http://com/#/", "http://.com/\n/"]
    urls += ["http://" + "a." * 50_000 + "com/" + "b" * 10**6]
    rules = [("com/", "allow"), ("example.com/en/", "block")]
    invalid_rules = [
        (None, "block"),
        ("/en/", "block"),
        ("example.com", None),
        ("example.com", "maybe"),
    ]
    pages = [*enumerate(urls), (len(urls) - 1, urls[-1]), (None, urls[7])]
    classified_df = classify_urls(
        with_extra_columns(
            table(spark, PAGES_SCHEMA, pages), "hits", "hits", "row", "host"
        ),
        table(
            spark, RULES_SCHEMA, [*rules, ("Example.com/en/", "allow"), *invalid_rules]
        ),
        table(spark, "url string", [(None,), ("",), ("://",)]),
    )
    assert classified_df.columns == [
        "page_id",
        "url",
        "hits",
        "hits",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    reference_rows = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in pages
    ]
    assert collect_rows(classified_df, *VERDICT_COLUMNS) == [
        (*row[:-1], row[-1] or "allow") for row in reference_rows
    ]


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://example.org/a")])
    assert collect_rows(
        classify_urls(pages_df, table(spark, RULES_SCHEMA, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_rows(
        classify_urls(pages_df, blocked=pages_df), "rule", "verdict"
    ) == [(None, "block")]
    assert classify_urls(pages_df.limit(0), blocked=pages_df).collect() == []


def test_equivalent_urls_have_same_canonical_form(spark):
    canonical_by_url = {
        "HTTPS://user@WWW.Example.org.:443/a/?utm_source=x&b=2&&a=1#top": "//example.org/a?a=1&b=2",
        "http://example.org/a?a=1&b=2": "//example.org/a?a=1&b=2",
        "http://example.org:8080/A?ref=x&reference=y": "//example.org:8080/A?reference=y",
        "http://example.org/?": "//example.org",
        "example.org/a": None,
    }
    urls_df = table(spark, "url string", [(url,) for url in canonical_by_url])
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect())
        == canonical_by_url
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id < 50000 AS known"
    )
    bloom_filter = BlockedBloomFilter.of(keys_df.filter("known"), "key", 50_000)
    hit_counts = dict(
        keys_df.filter(bloom_filter.passes(array("key"))[0])
        .groupBy("known")
        .count()
        .collect()
    )
    assert hit_counts[True] == 50_000 and 0 < hit_counts[False] < 0.003 * 150_000
