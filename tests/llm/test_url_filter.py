"""Hosts, paths and rules case by case, and reputations of planted hosts."""

from __future__ import annotations

from ridepulse.llm.queries import URL_RULES
from ridepulse.llm.url_filter import UrlRule, domain_and_suffix, filter_urls, host_reputation

URLS = {  # url: (host, path, rule, verdict)
    None: ("", "", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "http://A.Example.ORG/es/x?q=://b": ("a.example.org", "/es/x", "example.org/es/", "block"),
    "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "ftp://x.com/de/?a=b": ("x.com", "/de/", "com/de/", "block"),
    "ftp://x.com/de?a=b": ("x.com", "/de", None, "allow"),
    "http://É.com/fr/\nmore": ("É.com", "/fr/\nmore", "com/fr/", "allow"),
    "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "page_id long, bad boolean")
    rows = filter_urls(pages, none, URL_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(URLS.values()))
    assert filter_urls(pages.limit(0), none, URL_RULES).count() == 0


def test_shares_are_shrunk_towards_the_domain(spark):
    # a.one.net has no label of its own; its domain is bad, that of a.two.net is good.
    outcomes = [("bad.one.net", True)] * 180 + [("bad.one.net", False)] * 20 + [("rare.one.net", True)] + [("a.one.net", None)]
    outcomes += [("good.two.net", False)] * 400 + [("good.two.net", True)] * 8 + [("rare.two.net", True)] + [("a.two.net", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert got["bad.one.net"].lower_bound > got["bad.one.net"].overall > got["good.two.net"].bad_share
    assert got["a.one.net"].bad_share > got["a.two.net"].bad_share and got["a.one.net"].n == 0
    assert got["rare.two.net"].bad_share < 1 and got["rare.two.net"].lower_bound < got["rare.two.net"].overall


def test_only_hosts_that_are_surely_bad_are_blocked(spark):
    pages = [(i, f"http://{host}.net/p/{i}") for i, host in enumerate(["bad"] * 60 + ["good"] * 200 + ["new"])]
    outcomes = [(i, i < 55) for i in range(260)] + [(260, True), (None, True), (0, False)]
    got = filter_urls(spark.createDataFrame(pages, "page_id long, url string"),
                      spark.createDataFrame(outcomes, "page_id long, bad boolean"), [UrlRule(True, "good.net/")]).collect()
    assert {r.host for r in got if r.verdict == "block"} == {"bad.net"}


def test_sites_under_a_suffix_of_two_labels_are_told_apart(spark):
    outcomes = [(f"{i}.bad.co.uk", True) for i in range(60)] + [(f"{i}.good{i % 9}.co.uk", False) for i in range(600)]
    outcomes += [("new.bad.co.uk", None), ("new.good1.co.uk", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert got["new.bad.co.uk"].bad_share > 0.5 > 0.1 > got["new.good1.co.uk"].bad_share
    hosts = {"a.b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "a.b.uk": ("b.uk", "uk"), "x.y.z.co.uk": ("y.z.co.uk", "z.co.uk"), "": ("", "")}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", *domain_and_suffix("host", ["co.uk", "z.co.uk"])).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == hosts
