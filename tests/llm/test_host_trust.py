import re

from callcorpus.llm.host_trust import RULES, judge_urls


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c < "\x7f" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_odd_addresses(spark):
    urls = [None, "", "no scheme", "http://", "https://WWW.Example.com/en/x?y#z", "http://example.com/en/", "http://a.example.com/en/q",
            "http://example.com/EN/", "http://notexample.com/en/", "http://com/", "http://x.com", "http://x.com?a=/b", "http://net/es/1",
            "http://a.net/fr/", "ftp://a://b/c", "http://ÀB.org/p#/q", "http://x.com/" + "a" * 100000]
    df = spark.createDataFrame([(i, u, None, "r") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    got = {r.page_id: r for r in judge_urls(df).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or "allow")


def test_links_spread_trust_and_distrust(spark):
    # Pages made up for the test: one host links to a blocked one, another is linked from an allowed one.
    link = '<p><a class=x href="http://{}/">x</a>'.format
    pages = [(1, "http://bad.net/es/", None), (2, "http://farm.org/", link("bad.net") * 3), (3, "http://good.com/", link("fine.org") + link("good.com")),
             (4, "http://fine.org/a", link("bad.net")), (5, "http://far.org/", "<a href='/local'>"), (6, "http://ring.org/", link("farm.org"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(df, threshold=0.2).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_some_harmless_links_do_not_clear_a_host(spark):
    # Pages made up for the test.
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://bad.net/es/", None), (2, "http://farm.org/", link("bad.net") * 19 + link("fine.org")),
             (3, "http://blog.org/", link("bad.net") + link("fine.org") * 9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(df).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
