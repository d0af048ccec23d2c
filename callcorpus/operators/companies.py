"""Companies: resolving requested tickers to exchanges and building quote page addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from callcorpus.functions.text import is_blank, trim_unicode

SITE = "https://www.callnotes.example"

# Market-data feed codes and the exchange names the company list uses.
EXCHANGE_CODES = {
    "NMS": "NASDAQ", "NGM": "NASDAQ", "NCM": "NASDAQ",
    "NYQ": "NYSE",
    "ASE": "NYSEMKT",
    "PCX": "NYSEARCA",
    "BTS": "BATS",
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required) -> DataFrame:
    """Fail before any work when a required column is missing (names compared case-insensitively)."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing required column(s): {', '.join(missing)}")
    return df.select(*[F.col(present[c.lower()]).alias(c) for c in required])


def read_companies(companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) rows of a company list with columns symbol and exchange.

    Values are kept exactly as stored; rows with a null or blank symbol are set aside.
    """
    df = require_columns(companies, ["symbol", "exchange"])
    bad = is_blank("symbol")
    usable = df.where(~bad)
    quarantined = df.where(bad).withColumn("reason", F.lit("no_symbol"))
    return usable, quarantined


def normalize_symbol(c: Column) -> Column:
    """Ticker as typed -> trimmed (Unicode white space) and upper-cased."""
    return F.upper(trim_unicode(c))


def map_exchange_code(code: Column, code_map: dict | None = None) -> Column:
    """Feed code -> exchange name; codes outside the map are kept as they are."""
    mapping = EXCHANGE_CODES if code_map is None else code_map
    if not mapping:
        return code
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def _matched_requests(requests: DataFrame, listings: DataFrame) -> DataFrame:
    reqs = (requests.select("line_no", normalize_symbol(F.col("symbol")).alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    # listings has one row per symbol; AQE turns this into a broadcast join when the
    # listing table is measured small at runtime, and keeps a shuffle join otherwise.
    lst = listings.select(F.col("symbol").alias("l_symbol"), "exchange_code")
    return reqs.join(lst, reqs.symbol == lst.l_symbol, "left")


def resolve_exchanges(requests: DataFrame, listings: DataFrame,
                      code_map: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(resolved, unresolved) request lines.

    resolved: line_no, symbol, exchange -- one row per request line with a usable listing.
    unresolved: line_no, symbol, reason -- ``lookup_failed`` (no listing) or
    ``no_exchange`` (null or blank exchange code).
    """
    m = _matched_requests(requests, listings)
    no_listing = F.col("l_symbol").isNull()
    no_code = is_blank("exchange_code")
    resolved = (m.where(~no_listing & ~no_code)
                .select("line_no", "symbol",
                        map_exchange_code(trim_unicode("exchange_code"), code_map).alias("exchange")))
    unresolved = (m.where(no_listing | no_code)
                  .select("line_no", "symbol",
                          F.when(no_listing, F.lit("lookup_failed")).otherwise(F.lit("no_exchange"))
                          .alias("reason")))
    return resolved, unresolved


def quote_url(symbol: Column, exchange: Column, site: str = SITE) -> Column:
    """Quote page address of a company; null when symbol or exchange is null or blank."""
    url = F.concat(F.lit(f"{site}/quote/"), F.lower(exchange), F.lit("/"), F.lower(symbol),
                   F.lit("/#quote-earnings-transcripts"))
    return F.when(is_blank(symbol) | is_blank(exchange), F.lit(None).cast("string")).otherwise(url)


def quote_urls(companies: DataFrame, site: str = SITE) -> DataFrame:
    """companies + url, one row per input row."""
    return companies.select("symbol", "exchange", quote_url(F.col("symbol"), F.col("exchange"), site).alias("url"))
