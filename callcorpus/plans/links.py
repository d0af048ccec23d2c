"""Jobs over companies and transcript links. Each takes ``(spark, data_dir)``, where
``data_dir`` holds the input tables, and returns the job's result as a DataFrame. Jobs that
persist tables write them under a new run folder in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.operators import companies as comp
from callcorpus.operators import links as lk
from callcorpus.session import new_run_dir
from callcorpus.sources.csv_tables import read_csv, write_csv
from callcorpus.sources.tables import Tables
from callcorpus.sources.versioned import read_latest, write_version

LINK_CSV_HEADERS = ["Company Symbol", "Transcript Links", "Number of Transcripts"]
LINK_SCHEMA = "symbol string, links string, n_links int"


def resolve_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requested tickers; write the company table and the unresolved requests."""
    t = Tables(spark, data_dir)
    resolved, unresolved = comp.resolve_exchanges(t.symbol_requests, t.listings)
    out = new_run_dir(spark, "resolve_exchanges")
    resolved.write.parquet(f"{out}/resolved")
    stored = spark.read.parquet(f"{out}/resolved")
    stored.select("symbol", "exchange").write.parquet(f"{out}/companies")
    unresolved.write.parquet(f"{out}/unresolved")
    return stored


def unresolved_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return comp.resolve_exchanges(t.symbol_requests, t.listings)[1]


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable company rows; rows without a symbol are written to a quarantine table."""
    usable, quarantined = comp.read_companies(Tables(spark, data_dir).companies)
    quarantined.write.parquet(f"{new_run_dir(spark, 'read_companies')}/quarantine")
    return usable


def quote_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.quote_urls(Tables(spark, data_dir).companies)


def extract_quote_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.extract_quote_links(Tables(spark, data_dir).quote_pages)


def ordered_transcript_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lk.ordered_transcript_links(t.companies, lk.read_quote_pages(t.quote_pages))


def discovered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed table a fresh discovery gives, without writing it."""
    t = Tables(spark, data_dir)
    return lk.discover_transcript_links(t.companies, t.quote_pages)


def discover_transcript_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover links, write the packed table and its summary, return the packed table."""
    out = new_run_dir(spark, "discover_transcript_links")
    discovered_links(spark, data_dir).write.parquet(f"{out}/transcript_links")
    packed = spark.read.parquet(f"{out}/transcript_links")
    lk.link_summary(packed).write.parquet(f"{out}/summary")
    return packed


def link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.link_summary(Tables(spark, data_dir).transcript_links)


def explode_transcript_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored packed table and write the long table."""
    out = new_run_dir(spark, "explode_transcript_links")
    lk.explode_links(Tables(spark, data_dir).transcript_links).write.parquet(f"{out}/exploded")
    return spark.read.parquet(f"{out}/exploded")


def transcript_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.transcript_keys(lk.explode_links(Tables(spark, data_dir).transcript_links))


def read_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.read_link_table(Tables(spark, data_dir).transcript_links)


def export_links_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packed table as CSV with the classic headers and read it back."""
    path = f"{new_run_dir(spark, 'export_links_csv')}/transcript_links_csv"
    packed = Tables(spark, data_dir).transcript_links.select("symbol", "links", "n_links")
    write_csv(packed, path, LINK_CSV_HEADERS)
    from pyspark.sql.types import _parse_datatype_string
    return read_csv(spark, path, _parse_datatype_string(LINK_SCHEMA), LINK_CSV_HEADERS)


def upsert_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh discovery into the stored packed table as a new table version."""
    t = Tables(spark, data_dir)
    root = f"{new_run_dir(spark, 'upsert_link_table')}/transcript_links"
    old = read_latest(spark, root)
    if old is None:
        old = t.transcript_links
    merged = lk.upsert_link_table(old, discovered_links(spark, data_dir))
    write_version(merged, root)
    return read_latest(spark, root)


def link_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.link_table_diff(Tables(spark, data_dir).transcript_links, discovered_links(spark, data_dir))


def quote_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lk.quote_page_gaps(t.companies, t.quote_pages)


# Reference SQL (DuckDB) for the link jobs whose results plain SQL can state.

QUOTE_URLS_SQL = r"""
SELECT symbol, exchange,
       CASE WHEN symbol IS NULL OR exchange IS NULL
                 OR regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') = ''
                 OR regexp_replace(exchange, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') = '' THEN NULL
            ELSE 'https://www.callnotes.example/quote/' || lower(exchange) || '/' || lower(symbol)
                 || '/#quote-earnings-transcripts' END AS url
FROM companies
"""

LINK_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(n_links), 0) AS BIGINT) AS total_links,
       CAST(count(*) FILTER (WHERE n_links > 0) AS BIGINT) AS companies_with_links
FROM transcript_links
"""

EXPLODE_TRANSCRIPT_LINKS_SQL = """
SELECT symbol, NULL::VARCHAR AS url, n_links, NULL::INTEGER AS pos
FROM transcript_links WHERE links IS NULL OR links = ''
UNION ALL
SELECT symbol, u.url, n_links, CAST(u.pos AS INTEGER) AS pos
FROM transcript_links,
     LATERAL (SELECT unnest(string_split(links, ';')) AS url,
                     generate_subscripts(string_split(links, ';'), 1) AS pos) u
WHERE links IS NOT NULL AND links <> ''
"""

TRANSCRIPT_KEYS_SQL = """
WITH pieces AS (
  SELECT symbol, u.url, CAST(u.pos AS INTEGER) AS pos
  FROM transcript_links,
       LATERAL (SELECT unnest(string_split(links, ';')) AS url,
                       generate_subscripts(string_split(links, ';'), 1) AS pos) u
  WHERE links IS NOT NULL AND links <> ''
), keyed AS (
  SELECT symbol, url, pos,
         coalesce(nullif(regexp_extract(url, '[qQ][0-9]-[0-9]{4}', 0), ''), 'article_body_only') AS period
  FROM pieces
)
SELECT symbol, url, pos, period, symbol || '/' || period || '.md' AS path FROM keyed
"""

READ_LINK_TABLE_SQL = """
SELECT symbol, links, n_links,
       CAST(CASE WHEN links IS NULL OR links = '' THEN 0 ELSE len(string_split(links, ';')) END AS INTEGER) AS pieces,
       coalesce(n_links = CASE WHEN links IS NULL OR links = '' THEN 0 ELSE len(string_split(links, ';')) END,
                false) AS count_ok
FROM transcript_links
"""

# Unicode white space, as the jobs trim it.
_WS = r"[\s\x{0b}\pZ\x{85}\x{1c}-\x{1f}]"

UNRESOLVED_SYMBOLS_SQL = f"""
WITH req AS (
  SELECT line_no, upper(regexp_replace(symbol, '^{_WS}+|{_WS}+$', '', 'g')) AS symbol
  FROM symbol_requests
)
SELECT r.line_no, r.symbol,
       CASE WHEN l.symbol IS NULL THEN 'lookup_failed' ELSE 'no_exchange' END AS reason
FROM req r LEFT JOIN listings l ON r.symbol = l.symbol
WHERE r.symbol IS NOT NULL AND r.symbol <> ''
  AND (l.symbol IS NULL OR l.exchange_code IS NULL
       OR regexp_replace(l.exchange_code, '^{_WS}+|{_WS}+$', '', 'g') = '')
"""

RESOLVE_EXCHANGES_SQL = f"""
WITH req AS (
  SELECT line_no, upper(regexp_replace(symbol, '^{_WS}+|{_WS}+$', '', 'g')) AS symbol
  FROM symbol_requests
), code AS (
  SELECT symbol, regexp_replace(exchange_code, '^{_WS}+|{_WS}+$', '', 'g') AS c FROM listings
)
SELECT r.line_no, r.symbol,
       CASE WHEN c IN ('NMS', 'NGM', 'NCM') THEN 'NASDAQ' WHEN c = 'NYQ' THEN 'NYSE'
            WHEN c = 'ASE' THEN 'NYSEMKT' WHEN c = 'PCX' THEN 'NYSEARCA' WHEN c = 'BTS' THEN 'BATS'
            ELSE c END AS exchange
FROM req r JOIN code l ON r.symbol = l.symbol
WHERE r.symbol IS NOT NULL AND r.symbol <> '' AND l.c IS NOT NULL AND l.c <> ''
"""
