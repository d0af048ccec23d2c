import duckdb
import pytest

from callcorpus.operators import companies as comp
from callcorpus.operators import links as lk
from callcorpus.plans import links as plans
from table_rows import rows

B = "https://www.callnotes.example"


def test_quote_urls_keep_dots_and_na_and_null_on_blank(spark):
    df = spark.createDataFrame([("BF.B", "NYSE"), ("NA", "NYSE"), ("X", None), ("Y", "  "), (" ", "NYSE")],
                               "symbol string, exchange string")
    got = dict((s, u) for s, _, u in rows(comp.quote_urls(df)))
    assert got["BF.B"] == f"{B}/quote/nyse/bf.b/#quote-earnings-transcripts"
    assert got["NA"] == f"{B}/quote/nyse/na/#quote-earnings-transcripts"
    assert got["X"] is None and got["Y"] is None and got[" "] is None


def test_resolve_exchanges_normalises_maps_and_reports(spark):
    # Made-up ticker requests with the kinds of dirt a hand-kept list has.
    reqs = spark.createDataFrame([(1, " aa "), (2, "AA"), (3, " bb.b"), (4, None), (5, ""), (6, "zz"),
                                  (7, "cc"), (8, "DD")], "line_no long, symbol string")
    listings = spark.createDataFrame([("AA", "NMS"), ("BB.B", "NYQ"), ("CC", " "), ("DD", "XNAS")],
                                     "symbol string, exchange_code string")
    resolved, unresolved = comp.resolve_exchanges(reqs, listings)
    assert rows(resolved) == [(1, "AA", "NASDAQ"), (2, "AA", "NASDAQ"), (3, "BB.B", "NYSE"), (8, "DD", "XNAS")]
    assert rows(unresolved) == [(6, "ZZ", "lookup_failed"), (7, "CC", "no_exchange")]


def test_read_companies_requires_columns(spark):
    with pytest.raises(comp.MissingColumnError):
        comp.read_companies(spark.createDataFrame([("A",)], "symbol string"))
    usable, bad = comp.read_companies(spark.createDataFrame([("A", None), (" ", "NYSE"), ("A", None)],
                                                           "Symbol string, Exchange string"))
    assert rows(usable) == [("A", None), ("A", None)] and bad.count() == 1


def _page(container, section, gate=True):
    c = "".join(f'<a href="{h}">x</a>' for h in container)
    s = "".join(f'<a href="{h}">x</a>' for h in section)
    tag = "section" if gate else "div"
    sid = "quote-earnings-transcripts" if gate else "other"
    return f'<div id="earnings-transcript-container">{c}</div><{tag} id="{sid}">{s}</{tag}>'


def test_discovery_orders_filters_dedupes_and_absolutizes(spark):
    companies = spark.createDataFrame([("AAA", "NYSE"), ("AAA", "NYSE"), ("BBB", "NASDAQ"), ("CCC", None)],
                                      "symbol string, exchange string")
    page_a = _page(["/b-earnings-call-transcript", "/a", "/b-earnings-call-transcript", f"{B}/a"],
                   ["/news", "/c-conference-call-transcript", "//cdn/x-earnings-call-transcript", "/a"])
    page_b = _page(["/z"], [], gate=False)
    pages = spark.createDataFrame(
        [(f"{B}/quote/nyse/aaa/#quote-earnings-transcripts", 200, page_a),
         (f"{B}/quote/nasdaq/bbb/#quote-earnings-transcripts", 200, page_b)],
        "url string, http_status int, html string")
    packed = {r.symbol: r for r in lk.discover_transcript_links(companies, pages).collect()}
    assert packed["AAA"].links == ";".join([f"{B}/b-earnings-call-transcript", f"{B}/a", f"{B}/a",
                                            f"{B}/c-conference-call-transcript",
                                            f"{B}//cdn/x-earnings-call-transcript"])
    assert packed["AAA"].n_links == 5
    assert (packed["BBB"].links, packed["BBB"].n_links) == ("", 0)
    assert (packed["CCC"].links, packed["CCC"].n_links) == ("", 0)
    assert len(packed) == 3
    gaps = dict((s, r) for s, _, r in rows(lk.quote_page_gaps(companies, pages)))
    assert gaps == {"BBB": "no_section", "CCC": "no_exchange"}


def test_explode_keeps_empty_pieces_and_one_row_without_links(spark):
    packed = spark.createDataFrame([("A", "x;y;", 3), ("B", "", 0), ("C", None, 0), ("C", None, 0)],
                                   "symbol string, links string, n_links int")
    assert rows(lk.explode_links(packed)) == [("A", "", 3, 3), ("A", "x", 3, 1), ("A", "y", 3, 2),
                                              ("B", None, 0, None), ("C", None, 0, None), ("C", None, 0, None)]


def test_periods_keep_case_and_fall_back(spark):
    exploded = spark.createDataFrame([("A", "u/a-Q5-20211-q2-2020", 1), ("A", "u/a-2021-q1", 2), ("A", None, None)],
                                     "symbol string, url string, pos int")
    got = [(r.period, r.path) for r in lk.transcript_keys(exploded).orderBy("pos").collect()]
    assert got == [("Q5-2021", "A/Q5-2021.md"), ("article_body_only", "A/article_body_only.md")]


def test_link_summary_of_empty_table(spark):
    empty = spark.createDataFrame([], "symbol string, links string, n_links int")
    assert rows(lk.link_summary(empty)) == [(0, 0)]


def test_upsert_replaces_rediscovered_companies(spark):
    old = spark.createDataFrame([("A", "a1", 1), ("A", "a1", 1), ("B", "b1", 1)], "symbol string, links string, n_links int")
    new = spark.createDataFrame([("A", "x", "a2;a3", 2), ("A", "y", "a4", 1), ("C", "z", "", 0)],
                                "symbol string, exchange string, links string, n_links int")
    once = lk.upsert_link_table(old, new)
    assert rows(once) == [("A", "a2;a3", 2), ("B", "b1", 1), ("C", "", 0)]
    assert rows(lk.upsert_link_table(once, new)) == rows(once)


def test_link_table_diff(spark):
    old = spark.createDataFrame([("A", "u1;u2;", 3), ("B", "u9", 1)], "symbol string, links string, n_links int")
    new = spark.createDataFrame([("A", "u2;u3", 2), ("C", "u7", 1)], "symbol string, links string, n_links int")
    assert rows(lk.link_table_diff(old, new)) == [("A", "u1", "removed"), ("A", "u3", "added")]


@pytest.mark.parametrize("name", ["quote_urls", "link_summary", "explode_transcript_links", "transcript_keys",
                                  "read_link_table", "unresolved_symbols", "resolve_exchanges"])
def test_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("companies", "transcript_links", "symbol_requests", "listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    sql = getattr(plans, name.upper() + "_SQL")
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
    assert rows(getattr(plans, name)(spark, sf001)) == expected


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    from callcorpus.sources.csv_tables import read_csv, write_csv
    data = [("A", ' q,"z"; ', 1), ("B", "", 0), ("C", None, None), ("D", "line\nbreak", 2)]
    df = spark.createDataFrame(data, plans.LINK_SCHEMA)
    write_csv(df, f"{scratch}/links", plans.LINK_CSV_HEADERS)
    back = read_csv(spark, f"{scratch}/links", _parse_datatype_string(plans.LINK_SCHEMA), plans.LINK_CSV_HEADERS)
    assert rows(back) == sorted(data, key=repr)
    header = spark.read.text(f"{scratch}/links").first()[0]
    assert header == "Company Symbol,Transcript Links,Number of Transcripts"


def test_quote_pages_are_read_once_and_in_small_batches(spark, sf001):
    text = plans.extract_quote_links(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("BatchEvalPython") == 1 and "MapInPandas" not in text and "ArrowEvalPython" not in text
