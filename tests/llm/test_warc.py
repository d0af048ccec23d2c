import hashlib

from callcorpus.llm.warc import read_archives, write_archives


def test_round_trip(spark, scratch):
    # Pages made up for the test.
    long, short = "<p>é" + "page text " * 30, "<p>short"
    html = {1: long, 2: short, 3: long, 4: None, 5: "", 6: short, 7: long, 8: "WARC/1.1\r\n\r\n" * 20, 9: "x" * 3_000_000, 10: "y" * 100, 11: "y" * 100,
            12: "z" * 99, 13: "z" * 99}
    pages = [(i, None if i == 4 else f"http://a.example/{i} b\r\n", h, 1) for i, h in html.items()]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int").repartition(3)
    got = {r.page_id: r for r in read_archives(write_archives(df, scratch + "/out")).collect()}
    assert set(got) == set(html)
    first = {3: 1, 7: 1, 11: 10}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first[i]) if i in first else ("response", None))
        assert got[i].html == (None if i in first else h or "")
    assert got[4].url is None and got[5].url == "http://a.example/5%20b%0D%0A"


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(df, scratch + "/none")).collect() == []
