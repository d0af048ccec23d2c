"""Transcript links: reading quote pages, ordering, packing, exploding and keying links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from callcorpus.functions.html import quote_page_links
from callcorpus.functions.text import is_blank, piece_count, url_period
from callcorpus.operators.companies import SITE, quote_url

# Section links are kept only when the href contains one of these (case-sensitive).
TRANSCRIPT_MARKERS = ("earnings-call-transcript", "conference-call-transcript")

LINK_SCHEMA = StructType([StructField("origin", StringType()), StructField("pos", IntegerType()), StructField("href", StringType())])
PAGE_LINK_SCHEMA = StructType([StructField("has_gate", BooleanType()), StructField("links", ArrayType(LINK_SCHEMA))])


@F.udf(PAGE_LINK_SCHEMA, useArrow=False)
def _page_links(html: str) -> tuple[bool, list[tuple[str, int, str]]]:
    """Pages reach Python a hundred at a time this way, where an Arrow batch holds thousands of whole pages."""
    return quote_page_links(html)


def usable_pages(quote_pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and some HTML."""
    return quote_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def read_quote_pages(quote_pages: DataFrame) -> DataFrame:
    """One row per (page, link), plus a row with null link fields for pages without links.

    Columns: url, has_gate (the page has an element with the transcript section id),
    origin, pos, href. The HTML is dropped here, before any shuffle.
    """
    # Called non-deterministic, so that filters on the links stay above and no page is read twice.
    pages = usable_pages(quote_pages).select("url", _page_links.asNondeterministic()("html").alias("p"))
    return pages.select("url", "p.has_gate", F.explode_outer("p.links").alias("l")).select("url", "has_gate", "l.*")


def extract_quote_links(quote_pages: DataFrame) -> DataFrame:
    """url, origin, pos, href of every anchor in the transcript areas of gated pages."""
    return (read_quote_pages(quote_pages)
            .where(F.col("has_gate") & F.col("href").isNotNull())
            .select("url", "origin", "pos", "href"))


def _distinct_companies(companies: DataFrame) -> DataFrame:
    return companies.select("symbol", "exchange").distinct()


def ordered_transcript_links(companies: DataFrame, page_links: DataFrame, site: str = SITE) -> DataFrame:
    """symbol, exchange, rank, href, url: each company's kept links in final order.

    Container links come first, then section links that look like transcripts, each by
    position; the first occurrence of an href wins and is then made absolute.
    """
    comp = _distinct_companies(companies).withColumn("url", quote_url(F.col("symbol"), F.col("exchange"), site))
    links = (page_links
             .where(F.col("has_gate") & F.col("href").isNotNull())
             .where((F.col("origin") == "container")
                    | F.col("href").contains(TRANSCRIPT_MARKERS[0])
                    | F.col("href").contains(TRANSCRIPT_MARKERS[1]))
             .select("url", F.struct((F.col("origin") != "container").cast("int").alias("o"),
                                     F.col("pos").alias("p")).alias("order"), "href"))
    firsts = (comp.join(links, "url")
              .groupBy("symbol", "exchange", "href").agg(F.min("order").alias("order")))
    w = Window.partitionBy("symbol", "exchange").orderBy("order")
    return firsts.select(
        "symbol", "exchange", F.row_number().over(w).cast("int").alias("rank"), "href",
        F.when(F.col("href").startswith("/"), F.concat(F.lit(site), F.col("href")))
        .otherwise(F.col("href")).alias("url"))


def pack_links(companies: DataFrame, ordered: DataFrame) -> DataFrame:
    """symbol, exchange, links, n_links: every distinct company, links joined by ';'."""
    packed = (ordered.groupBy("symbol", "exchange")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "url"))).alias("l"))
              .select("symbol", "exchange", F.array_join(F.col("l.url"), ";").alias("links")))
    comp = _distinct_companies(companies)
    joined = comp.join(packed, comp["symbol"].eqNullSafe(packed["symbol"])
                       & comp["exchange"].eqNullSafe(packed["exchange"]), "left")
    links = F.coalesce(packed["links"], F.lit(""))
    return joined.select(comp["symbol"], comp["exchange"], links.alias("links"),
                         piece_count(links).cast("int").alias("n_links"))


def discover_transcript_links(companies: DataFrame, quote_pages: DataFrame, site: str = SITE) -> DataFrame:
    """Packed link table of all companies from their fetched quote pages."""
    ordered = ordered_transcript_links(companies, read_quote_pages(quote_pages), site)
    return pack_links(companies, ordered)


def link_summary(packed: DataFrame) -> DataFrame:
    """total_links and companies_with_links of a packed table, counted as it stands."""
    return packed.agg(
        F.coalesce(F.sum("n_links"), F.lit(0)).cast("bigint").alias("total_links"),
        F.count_if(F.col("n_links") > 0).cast("bigint").alias("companies_with_links"))


def explode_links(packed: DataFrame) -> DataFrame:
    """symbol, url, n_links, pos: one row per ';' piece; a row without links stays as one null row."""
    pieces = F.split(F.nullif(F.col("links"), F.lit("")), ";", -1)
    return (packed.select("symbol", "n_links", F.posexplode_outer(pieces).alias("p", "url"))
            .select("symbol", "url", "n_links", F.when(F.col("url").isNotNull(), F.col("p") + 1)
                    .cast("int").alias("pos")))


def transcript_keys(exploded: DataFrame) -> DataFrame:
    """symbol, url, pos, period, path for every exploded row with a URL."""
    return (exploded.where(F.col("url").isNotNull())
            .withColumn("period", url_period("url"))
            .select("symbol", "url", "pos", "period",
                    F.concat(F.col("symbol"), F.lit("/"), F.col("period"), F.lit(".md")).alias("path")))


def read_link_table(packed: DataFrame) -> DataFrame:
    """The packed table with pieces and whether the stored count agrees with them."""
    pieces = piece_count("links")
    return packed.select("symbol", "links", "n_links", pieces.cast("int").alias("pieces"),
                         F.coalesce(F.col("n_links") == pieces, F.lit(False)).alias("count_ok"))


def upsert_link_table(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored table with every rediscovered company's rows replaced by its new row.

    When the new rows hold one symbol twice, the one with more pieces wins, ties by the
    greater links string.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc(piece_count("links")), F.desc("links"))
    fresh = (new.select("symbol", "links", "n_links")
             .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))
    kept = old.select("symbol", "links", "n_links").join(fresh.select("symbol"), "symbol", "left_anti")
    return kept.unionByName(fresh)


def link_table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """symbol, url, change: URLs only in the fresh discovery (added) or only stored (removed)."""
    def urls(df, keep_empty):
        pieces = df.where(F.col("links").isNotNull() & (F.col("links") != "")).select(
            "symbol", F.explode(F.split("links", ";", -1)).alias("url"))
        if not keep_empty:
            pieces = pieces.where(F.col("url") != "")
        return pieces.distinct()

    both = old.select("symbol").distinct().join(new.select("symbol").distinct(), "symbol")
    o = urls(old, False).join(both, "symbol", "left_semi").withColumn("in_old", F.lit(True))
    n = urls(new, True).join(both, "symbol", "left_semi").withColumn("in_new", F.lit(True))
    j = o.join(n, ["symbol", "url"], "full")
    return (j.where(F.col("in_old").isNull() | F.col("in_new").isNull())
            .select("symbol", "url", F.when(F.col("in_new"), F.lit("added"))
                    .otherwise(F.lit("removed")).alias("change")))


def quote_page_gaps(companies: DataFrame, quote_pages: DataFrame, packed: DataFrame | None = None,
                    site: str = SITE) -> DataFrame:
    """symbol, exchange, reason for every company whose discovery yields no link."""
    page_links = read_quote_pages(quote_pages)
    if packed is None:
        packed = pack_links(companies, ordered_transcript_links(companies, page_links, site))
    empty = packed.where(F.col("n_links") == 0).select("symbol", "exchange")
    empty = empty.withColumn("url", quote_url(F.col("symbol"), F.col("exchange"), site))
    fetched = quote_pages.groupBy("url").agg(
        F.max(F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))).alias("usable"))
    gated = page_links.groupBy("url").agg(F.max("has_gate").alias("has_gate"))
    j = empty.join(fetched, "url", "left").join(gated, "url", "left")
    reason = (F.when(is_blank("exchange"), F.lit("no_exchange"))
              .when(F.col("url").isNull() | F.col("usable").isNull(), F.lit("not_fetched"))
              .when(~F.col("usable"), F.lit("fetch_failed"))
              .when(~F.coalesce(F.col("has_gate"), F.lit(False)), F.lit("no_section"))
              .otherwise(F.lit("no_links")))
    return j.select("symbol", "exchange", reason.alias("reason"))
