"""Building the transcript corpus: fetched articles, body text, stored keys and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from callcorpus.functions.html import article_text
from callcorpus.functions.paths import file_of, folder_of
from callcorpus.functions.text import url_period
from callcorpus.operators.links import explode_links, transcript_keys
from callcorpus.operators.sizing import broadcast_if_small

ARTICLE_SCHEMA = StructType([StructField("found", BooleanType()), StructField("text", StringType())])


@F.udf(ARTICLE_SCHEMA, useArrow=False)
def _article_body(html: str | None) -> tuple[bool, str | None]:
    """Pages reach Python a hundred at a time this way, where an Arrow batch holds thousands of whole pages."""
    return article_text(html)


def latest_pages(article_pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch by fetched_at, ties by the greater html.

    Which urls were fetched more than once is found on urls alone. Only their pages are compared; all others
    pass without a shuffle, unless the repeated urls are too many to broadcast.
    """
    repeated = broadcast_if_small(article_pages.groupBy("url").agg(F.count("*").alias("times")).where("times > 1").select("url"))
    fields, order = ["http_status", "html", "error"], F.struct("fetched_at", "html")
    latest = (article_pages.join(repeated, "url", "left_semi").groupBy("url").agg(F.max_by(F.struct(*fields), order).alias("r"))
              .select("url", *(f"r.{c}" for c in fields)))
    return article_pages.join(repeated, "url", "left_anti").select("url", *fields).union(latest)


def extract_article_text(article_pages: DataFrame) -> DataFrame:
    """url, status, text, n_chars: the body text of each url's latest fetch.

    status is ``fetch_failed`` (not 200 or no HTML), ``no_body`` (no element with the body
    class) or ``ok``. Only ok pages are parsed; the HTML is dropped right after.
    """
    latest = latest_pages(article_pages)
    fetched = (F.col("http_status") == 200) & F.col("html").isNotNull()
    parsed = latest.select("url", _article_body(F.when(fetched, F.col("html"))).alias("b"),
                           F.coalesce(fetched, F.lit(False)).alias("fetched"))
    status = (F.when(~F.col("fetched"), F.lit("fetch_failed"))
              .when(~F.col("b.found"), F.lit("no_body"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return parsed.select("url", status.alias("status"), F.when(ok, F.col("b.text")).alias("text"),
                         F.when(ok, F.length("b.text")).cast("int").alias("n_chars"))


def link_urls(packed: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty URL pieces of a packed link table."""
    return (packed.where(F.col("links").isNotNull())
            .select(F.explode(F.split("links", ";", -1)).alias("url"))
            .where(F.col("url") != "").distinct())


def fetch_article_pages(urls: DataFrame, article_pages: DataFrame) -> DataFrame:
    """url, ok, html, error for every asked URL, from the fetch snapshot."""
    good = F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))
    order = F.struct("fetched_at", "html")
    per_url = article_pages.join(urls.select("url"), "url", "left_semi").groupBy("url").agg(
        F.count("*").alias("n_rows"),
        F.max(good).alias("ok"),
        F.max_by(F.when(good, F.col("html")), F.when(good, order)).alias("good_html"),
        F.max_by(F.col("error"), order).alias("last_error"))
    j = urls.join(per_url, "url", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return j.select("url", ok.alias("ok"), F.when(ok, F.col("good_html")).alias("html"),
                    F.when(ok, F.lit(None).cast("string"))
                    .when(F.col("n_rows").isNull(), F.lit("not_fetched"))
                    .otherwise(F.col("last_error")).alias("error"))


def fetch_failure_report(urls: DataFrame, article_pages: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """outcome, n_urls: asked URLs classed by their latest fetch."""
    article_pages = article_pages.join(urls.select("url"), "url", "left_semi")
    if texts is None:
        texts = extract_article_text(article_pages)
    latest = latest_pages(article_pages).select("url", "http_status")
    j = urls.join(latest, "url", "left").join(texts.select("url", "status"), "url", "left")
    outcome = (F.when(F.col("status").isNull(), F.lit("not_fetched"))
               .when(F.col("http_status").isNull(), F.lit("network_error"))
               .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
               .otherwise(F.col("status")))
    return j.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n_urls"))


def stored_keys(transcript_files: DataFrame) -> DataFrame:
    """Distinct (folder, file) keys present in the corpus, whatever the root."""
    return (transcript_files.select(folder_of("path").alias("folder"), file_of("path").alias("file"))
            .where(F.col("folder").isNotNull()).distinct())


def pending_downloads(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Keyed link rows whose (symbol, period) is not yet stored; repeats kept."""
    s = stored.select(F.col("folder").alias("symbol"),
                      F.regexp_replace("file", r"\.md$", "").alias("period"),
                      "file").where(F.col("file").endswith(".md")).drop("file")
    return keys.join(s, ["symbol", "period"], "left_anti").select("symbol", "url", "pos", "period")


def pages_of_pending(packed: DataFrame, article_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The fetched pages that a corpus build still needs: those of links whose key isn't stored."""
    pending = pending_downloads(transcript_keys(explode_links(packed)), stored)
    return article_pages.join(pending.select("url").distinct(), "url", "left_semi")


def one_transcript_per_period(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """symbol, period, url, pos, text: per key, the ok link with the greatest pos, ties by smaller url.

    The choice is made on narrow rows; the text joins only to the winners.
    """
    ok_urls = texts.where(F.col("status") == "ok").select("url")
    candidates = keys.select("symbol", "period", "url", "pos").join(ok_urls, "url", "left_semi")
    w = Window.partitionBy("symbol", "period").orderBy(F.desc("pos"), F.asc("url"))
    winners = candidates.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    return winners.join(texts.select("url", "text"), "url").select("symbol", "period", "url", "pos", "text")


def crawl_summary(exploded: DataFrame, stored: DataFrame, texts: DataFrame) -> DataFrame:
    """successful and failed link rows of a corpus build, before per-key de-duplication.

    A row succeeds when it has a URL and either its key is stored or its page reads ok.
    """
    s = (stored.where(F.col("file").endswith(".md"))
         .select(F.col("folder").alias("symbol"),
                 F.regexp_replace("file", r"\.md$", "").alias("period"), F.lit(True).alias("stored"))
         .distinct())
    ok = texts.where(F.col("status") == "ok").select("url", F.lit(True).alias("fetched"))
    rows = exploded.select("symbol", "url", url_period("url").alias("period"))
    rows = rows.join(s, ["symbol", "period"], "left").join(ok, "url", "left")
    success = F.col("url").isNotNull() & (F.coalesce(F.col("stored"), F.lit(False))
                                          | F.coalesce(F.col("fetched"), F.lit(False)))
    return rows.agg(F.count_if(success).cast("bigint").alias("successful"),
                    F.count_if(~success).cast("bigint").alias("failed"))


def build_transcript_corpus(packed: DataFrame, article_pages: DataFrame, stored: DataFrame,
                            texts: DataFrame | None = None) -> DataFrame:
    """symbol, period, url, text: one new document per unstored key with a successful link."""
    if texts is None:
        texts = extract_article_text(article_pages)
    keys = transcript_keys(explode_links(packed))
    pending = pending_downloads(keys, stored)
    return one_transcript_per_period(pending, texts).select("symbol", "period", "url", "text")
