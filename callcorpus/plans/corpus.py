"""Jobs that turn transcript links into stored transcript text. Each takes
``(spark, data_dir)`` and returns its result; stored tables go to a new run folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.operators import corpus as cp
from callcorpus.operators import fetching
from callcorpus.operators import links as lk
from callcorpus.operators.scoring import read_transcripts as read_transcript_files
from callcorpus.session import materialize, new_run_dir
from callcorpus.session import store as store_table
from callcorpus.sources.tables import Tables, read_if_written
from callcorpus.sources.transcript_tree import pick_latest_file, safe_folder
from callcorpus.sources.transcript_tree import write_transcript_tree as write_tree


def fetch_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cp.fetch_article_pages(cp.link_urls(t.transcript_links), t.article_pages)


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.extract_article_text(Tables(spark, data_dir).article_pages)


def one_transcript_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    keys = lk.transcript_keys(lk.explode_links(t.transcript_links))
    # The text is used twice: to see which pages have one, and to attach it to the chosen links.
    return cp.one_transcript_per_period(keys, store_table(cp.extract_article_text(t.article_pages), "article-text"))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    keys = lk.transcript_keys(lk.explode_links(t.transcript_links))
    return cp.pending_downloads(keys, cp.stored_keys(t.transcript_files.select("path")))


def crawl_new_articles(spark: SparkSession, data_dir: str, max_open: int = 10, root: str | None = None) -> DataFrame:
    """Fetch the article of every link that isn't stored yet, with stored pages standing in for the site."""
    t = Tables(spark, data_dir)
    urls = pending_downloads(spark, data_dir).select("url").where("url <> ''").distinct()
    pages = cp.fetch_article_pages(urls, t.article_pages).select("url", "html", F.when(~F.col("ok"), F.col("error")).alias("problem"))
    fetched = f"{root or new_run_dir(spark, 'crawl_new_articles')}/pages"
    fetching.fetch_pages(pages, fetching.snapshot_fetcher_factory(), max_open).write.parquet(fetched)
    return spark.read.parquet(fetched)


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    stored = cp.stored_keys(t.transcript_files.select("path"))
    return cp.crawl_summary(lk.explode_links(t.transcript_links), stored,
                            cp.extract_article_text(cp.pages_of_pending(t.transcript_links, t.article_pages, stored)))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cp.fetch_failure_report(cp.link_urls(t.transcript_links), t.article_pages)


def build_corpus(spark: SparkSession, packed: DataFrame, article_pages: DataFrame, stored: DataFrame,
                 store: str) -> DataFrame:
    """Download every unstored key once and append the new documents to ``store``.

    Keys already in ``store`` count as stored too, so a rerun after a stop adds nothing.
    Writes the documents (``store``) and the crawl report (``store``_report), and returns
    the documents new in this run.
    """
    earlier = read_if_written(spark, store)
    if earlier is not None:
        stored = stored.unionByName(earlier.select(F.col("symbol").alias("folder"), F.concat(
            F.col("period"), F.lit(".md")).alias("file"))).distinct()
    texts = materialize(cp.extract_article_text(cp.pages_of_pending(packed, article_pages, stored)))
    exploded = lk.explode_links(packed)
    docs = cp.build_transcript_corpus(packed, article_pages, stored, texts)
    run_id = F.lit(uuid4().hex)
    docs.withColumn("run_id", run_id).write.mode("append").parquet(store)
    cp.crawl_summary(exploded, stored, texts).write.mode("append").parquet(f"{store}_report")
    return spark.read.parquet(store).where(F.col("run_id") == run_id).drop("run_id")


def build_transcript_corpus(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The documents new in this run; with the ``root`` of an earlier run, it goes on where that stopped."""
    t = Tables(spark, data_dir)
    store = f"{root or new_run_dir(spark, 'build_transcript_corpus')}/documents"
    return build_corpus(spark, t.transcript_links, t.article_pages,
                        cp.stored_keys(t.transcript_files.select("path")), store)


def read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transcript_files(Tables(spark, data_dir).transcript_files)


def write_transcript_tree(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each readable transcript to ``root/folder/file``; refuse unsafe folder names."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "write_transcript_tree")
    root = root or f"{out}/corpus"
    chosen = pick_latest_file(read_transcript_files(t.transcript_files, "modified_at"))
    chosen.where(~safe_folder(F.col("folder"))).select("path", "folder", "file").write.parquet(f"{out}/refused")
    write_tree(chosen.where(safe_folder(F.col("folder"))), root).write.parquet(f"{out}/written")
    return spark.read.parquet(f"{out}/written")


# Reference SQL (DuckDB).

FETCH_ARTICLE_PAGES_SQL = """
WITH urls AS (
  SELECT DISTINCT u AS url FROM transcript_links, unnest(string_split(links, ';')) t(u)
  WHERE links IS NOT NULL AND u <> ''
), agg AS (
  SELECT url,
         bool_or(http_status = 200 AND html IS NOT NULL) AS ok,
         arg_max(html, (fetched_at, html)) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS good_html,
         arg_max(error, (fetched_at, html)) AS last_error
  FROM article_pages GROUP BY url
)
SELECT u.url, coalesce(a.ok, false) AS ok,
       CASE WHEN a.ok THEN a.good_html END AS html,
       CASE WHEN a.ok THEN NULL WHEN a.url IS NULL THEN 'not_fetched' ELSE a.last_error END AS error
FROM urls u LEFT JOIN agg a ON u.url = a.url
"""
