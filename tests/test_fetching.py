"""Fetching with a caller's fetcher; the pages and faults are made up for the tests."""

import os
import time

from callcorpus.operators.fetching import fetch_pages
from callcorpus.plans.corpus import crawl_new_articles, fetch_article_pages, pending_downloads


def test_each_url_once_with_few_requests_open(spark, scratch):
    def factory():
        def fetch(url, context):
            mine = os.path.join(scratch, f"{os.getpid()}-{time.monotonic_ns()}")
            open(mine, "w").close()
            at_once = len(os.listdir(scratch))
            time.sleep(0.02)
            os.remove(mine)
            if url == "u7":
                raise ValueError("broken")
            return f"{at_once} {context['note']}"
        return fetch
    urls = spark.createDataFrame([(f"u{i}", "n") for i in range(40)] * 2 + [("", "n"), (None, "n")], "url string, note string")
    got = fetch_pages(urls, factory, max_open=3).collect()
    assert sorted(r.url for r in got) == sorted(f"u{i}" for i in range(40))
    assert [(r.url, r.html, r.error) for r in got if not r.ok] == [("u7", None, "broken")]
    assert max(int(r.html.split()[0]) for r in got if r.ok) <= 3 and all(r.ended_at > r.started_at for r in got)
    events = sorted([(r.started_at, 1) for r in got] + [(r.ended_at, -1) for r in got])
    open_now, most = 0, 0
    for _, change in events:
        open_now += change
        most = max(most, open_now)
    assert 1 < most <= 3


def test_crawls_what_the_corpus_lacks(spark, sf001):
    got = {r.url: r for r in crawl_new_articles(spark, sf001, max_open=4).collect()}
    wanted = {r.url for r in pending_downloads(spark, sf001).collect() if r.url}
    assert set(got) == wanted
    known = {r.url: r for r in fetch_article_pages(spark, sf001).collect()}
    assert all((r.ok, r.html, r.error) == (known[u].ok, known[u].html, known[u].error) for u, r in got.items())


def test_fetcher_gets_the_values_of_its_row(spark):
    def factory():
        return lambda url, context: repr(context["n"])
    urls = spark.createDataFrame([("a", 1), ("b", None)], "url string, n int")
    assert {r.url: r.html for r in fetch_pages(urls, factory, max_open=1).collect()} == {"a": "1", "b": "None"}
