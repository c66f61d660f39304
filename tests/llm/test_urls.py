import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from starcast.llm import jobs, url_filter
from starcast.llm.bloom import BlockedBloomFilter
from starcast.llm.url_filter import Rule, filter_urls
from starcast.llm.urls import canonical_url
from tests.frames import bag, make_df, get_physical_plan
from tests.llm.samples import with_conflicting_columns

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id bigint, url string"))


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_canonical_urls(spark):
    # The credentials are fake.
    expected = {
        " HTTPS://me:secret@WWW.Example.COM.:443/a/./b/../c/?z=1&utm_source=x&a=2#top": "example.com/a/c?a=2&z=1",
        "example.com": "example.com/",
        "http://example.com:8080/../A//%7e%41%2f%zz%?fbclid": "example.com:8080/A/~A%2F%zz%",
        "ftp://example.com/?next=http://other.org/": "ftp://example.com/?next=http://other.org/",
        "http:///path": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x/" * 20_000
    expected = [
        (
            1,
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/english", "example.net", "/english", "net/", "block"),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (4, "http://example.net?/en/", "example.net", "", None, "allow"),
        (5, "http://internet/", "internet", "/", None, "allow"),
        (6, "https://www.bad.org/fr/1", "www.bad.org", "/fr/1", "org/fr/", "allow"),
        (7, "https://www.bad.org/de/1#top", "www.bad.org", "/de/1", None, "block"),
        (7, "https://www.bad.org/de/1#top", "www.bad.org", "/de/1", None, "block"),
        (None, "x://ÄB.com/Path", "Äb.com", "/Path", None, "allow"),
        (8, "example.net/de/", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (11, f"http://long.com{long_path}", "long.com", long_path, None, "allow"),
    ]
    blocklist_df = make_urls_df(
        spark,
        [
            "bad.org/fr/1",
            "HTTP://bad.org/de/1/",
            "bad.org/de/1",
            "bad.org/de/10",
            None,
            "",
        ],
    )
    result_df = filter_urls(
        make_pages_df(spark, [row[:2] for row in expected]), blocklist_df, RULES
    )
    assert bag(result_df.select(result_df.columns[:5])) == Counter(
        (row[0], *row[2:]) for row in expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "'http://example.com/' || id AS url"
    )
    result_df = filter_urls(pages_df, pages_df.filter("page_id % 3 = 0"), max_blocks=1)
    assert {
        row.page_id for row in result_df.collect() if row.verdict == "block"
    } == set(range(0, 3000, 3))
    assert "ShuffledHashJoin" in get_physical_plan(result_df)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_reference_with_skewed_urls_and_many_blocklist_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_HASHED_PARTITION_BYTES", 50)
    rng = random.Random(25)

    def random_url_parts():
        host = ".".join(
            [
                *rng.choices(["a", "example", "myexample"], k=rng.randrange(3)),
                rng.choice(["net", "org"]),
            ]
        )
        return host, "/" + "/".join(
            rng.choices(["en", "fr", "english", "1"], k=rng.randint(1, 3))
        )

    pages = [random_url_parts() for _ in range(2000)] + [("a.org", "/1")] * 1000
    blocklist = {random_url_parts() for _ in range(500)}
    blocklist.add(("a.org", "/1"))
    expected = Counter()
    for page_id, (host, path) in enumerate(pages):
        host_suffixes = {
            ".".join(host.split(".")[start:]) for start in range(host.count(".") + 1)
        }
        host_rules = (rule for rule in RULES if rule.host in host_suffixes)
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        fallback = None, "block" if (host, path) in blocklist else "allow"
        expected[
            page_id,
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=fallback),
        ] += 1
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"https://{host.upper()}{path}#x")
            for page_id, (host, path) in enumerate(pages)
        ],
    )
    result_df = filter_urls(
        pages_df, make_urls_df(spark, map("".join, blocklist)), RULES
    )
    assert bag(result_df.select(result_df.columns[:5])) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "string(id) AS name")
    probed_df = BlockedBloomFilter.build(
        keys_df.filter("id < 10000"), "name", 235
    ).probe(keys_df, "name")
    hit_rates = dict(
        probed_df.groupBy(col("id") < 10_000)
        .agg(avg(col("possible_hit").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and 0 < hit_rates[False] < 0.01


def test_empty_tables(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), make_urls_df(spark, ["example.com"]), RULES
        ).count()
        == 0
    )
    assert (
        filter_urls(
            make_pages_df(spark, [(1, "http://example.com")]), make_urls_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_job_applies_site_rules_and_blocklist_file(spark, tmp_path):
    expected = {
        "https://a.net/x": ("net/", "block"),
        "https://www.example.net/en/x": ("example.net/en/", "allow"),
        "https://example.com/de/x": ("example.com/de/", "block"),
        "https://bad.org/fr/x": ("org/fr/", "allow"),
        "https://bad.org/en/x": (None, "block"),
        "https://good.org/en/x": (None, "allow"),
    }
    make_pages_df(spark, enumerate(expected)).write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "list.txt").write_text("bad.org/fr/x\n\nhttp://BAD.org/en/x\n")
    result_df = jobs.filter_urls(spark, str(tmp_path), f"{tmp_path}/list.txt").orderBy(
        "page_id"
    )
    assert result_df.select("rule", "verdict").collect() == list(expected.values())
