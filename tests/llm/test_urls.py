"""The URL filter on made-up addresses."""

import pytest

from visitflow.llm import url_filter


@pytest.fixture(scope="module")
def weights(spark):
    return url_filter.fit_url_filter(url_filter.labelled_urls(spark))


def judge(spark, weights, urls):
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.url: r for r in url_filter.judge_urls(rows, weights).collect()}


def test_parts_and_longest_rule(spark, weights):
    got = judge(spark, weights, [
        "http://A.Example.COM/en/x?y#z", "http://www.example.com/en/1", "http://sub.www.example.com/en/", "http://example.com/EN/", "https://Bücher.NET/fr/a",
        "https://x.net/de/fr/", "http://notexample.com/en/", "http://b.com?u=http://c.net/es/", "http://x.com", "x://y://z/es/",
    ])
    assert {u: (r.host, r.path, r.rule) for u, r in got.items()} == {
        "http://A.Example.COM/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://sub.www.example.com/en/": ("sub.www.example.com", "/en/", "www.example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "https://Bücher.NET/fr/a": ("bücher.net", "/fr/a", "net/fr/"),
        "https://x.net/de/fr/": ("x.net", "/de/fr/", None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://b.com?u=http://c.net/es/": ("b.com", "", None),
        "http://x.com": ("x.com", "", None),
        "x://y://z/es/": ("y:", "//z/es/", None),
    }
    verdicts = {r.rule: r.verdict for r in got.values() if r.rule}
    assert verdicts == {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}


def test_unknown_addresses_are_told_apart(spark, weights):
    bad = ["http://best-casino-games.example/de/1", "https://www.onlinepoker.example/", "http://cheap-viagra.example/x", "http://pornvideos.example/"]
    good = ["http://city-library.example/de/1", "https://www.historymuseum.example/", "http://familyrecipes.example/x", "http://qqzzk.example/"]
    got = judge(spark, weights, bad + good)
    assert [got[u].verdict for u in bad + good] == ["block"] * 4 + ["allow"] * 4


def test_odd_addresses(spark, weights):
    long = "http://library.example/" + "a/b" * 200_000
    got = judge(spark, weights, [None, None, "", "no address", "http://", "http://\n/x", long])
    assert {u: (r.host, r.path) for u, r in got.items() if u != long} == {
        None: ("", ""), "": ("", ""), "no address": ("", ""), "http://": ("", ""), "http://\n/x": ("\n", "/x"),
    }
    assert got[long].path == long[len("http://library.example"):] and got[None].verdict == "allow"
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), weights).count() == 0


def test_one_kind_of_label_blocks_nothing(spark):
    rows = spark.createDataFrame([("http://a.example/", 0), (None, 0), ("http://b.example/", None)], "url string, blocked int")
    assert not any(url_filter.fit_url_filter(rows))
