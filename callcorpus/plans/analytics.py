"""Research jobs over scores and the stored corpus. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcorpus.operators import analytics as an
from callcorpus.operators import links as lk
from callcorpus.operators import scoring as sc
from callcorpus.operators import text_mining as tm
from callcorpus.operators import wording as wd
from callcorpus.sources.tables import Tables


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.read_transcripts(Tables(spark, data_dir).transcript_files.select("path", "content"))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.dedupe_analysis_results(Tables(spark, data_dir).analysis_results)


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.score_panel(_deduped(spark, data_dir))


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.score_changes(score_panel(spark, data_dir))


def exchange_quarter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.exchange_quarter_scores(score_panel(spark, data_dir), Tables(spark, data_dir).companies)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.score_distribution(_deduped(spark, data_dir))


def sample_for_review(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    return an.sample_for_review(_deduped(spark, data_dir), k, seed)


def corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    keys = lk.transcript_keys(lk.explode_links(t.transcript_links))
    return an.corpus_coverage(t.companies, keys, t.transcript_files.select("path"), t.analysis_results)


def missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.missing_quarters(Tables(spark, data_dir).transcript_files.select("path"))


def transcript_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.transcript_length_stats(_documents(spark, data_dir))


def transcript_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.transcript_length_quantiles(an.quarter_documents(_documents(spark, data_dir)))


def duplicate_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.duplicate_transcripts(_documents(spark, data_dir))


def duplicate_transcript_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.duplicate_transcript_groups(_documents(spark, data_dir))


def near_duplicate_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.near_duplicate_transcripts(_documents(spark, data_dir))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.term_document_frequency(an.quarter_documents(_documents(spark, data_dir)))


def top_terms_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.top_terms_by_company(_documents(spark, data_dir))


def wording_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.wording_changes(_documents(spark, data_dir))


def company_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.company_peers(_documents(spark, data_dir))


def transcript_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return tm.transcript_topic_clusters(_documents(spark, data_dir), k=k)


def score_surrogate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted scores for the pending (unscored) transcripts, trained on the scored ones."""
    t = Tables(spark, data_dir)
    documents = _documents(spark, data_dir)
    scores = sc.dedupe_analysis_results(t.analysis_results)
    pending = sc.pending_transcripts(documents, sc.done_keys(sc.ledger_keys(t.processed_ledger), t.analysis_results))
    return tm.score_surrogate_model(documents, scores, pending)


# Reference SQL (DuckDB).

DEDUPED_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, file ORDER BY line_no) AS rn FROM analysis_results
) WHERE rn = 1
"""

SCORE_PANEL_SQL = f"""
WITH d AS ({DEDUPED_SQL}),
q AS (
  SELECT folder AS symbol, file,
         CAST(regexp_extract(file, '^[qQ]([1-4])-([0-9]{{4}})\\.[mM][dD]$', 2) AS INTEGER) AS year,
         CAST(regexp_extract(file, '^[qQ]([1-4])-([0-9]{{4}})\\.[mM][dD]$', 1) AS INTEGER) AS quarter,
         innov_score, proact_score, risk_score, innov_present, proact_present, risk_present
  FROM d WHERE regexp_matches(file, '^[qQ]([1-4])-([0-9]{{4}})\\.[mM][dD]$')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, year, quarter ORDER BY file) AS r FROM q
)
SELECT symbol, year, quarter, innov_score, proact_score, risk_score, innov_present, proact_present, risk_present
FROM ranked WHERE r = 1
"""

SCORE_CHANGES_SQL = f"""
WITH p AS ({SCORE_PANEL_SQL}),
l AS (
  SELECT *, lag(year) OVER w AS prev_year, lag(quarter) OVER w AS prev_quarter,
         lag(innov_score) OVER w AS pi, lag(proact_score) OVER w AS pp, lag(risk_score) OVER w AS pr
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY year, quarter)
)
SELECT symbol, year, quarter, prev_year, prev_quarter,
       CAST((year - prev_year) * 4 + quarter - prev_quarter AS INTEGER) AS gap_quarters,
       CAST(innov_score - pi AS INTEGER) AS d_innov, CAST(proact_score - pp AS INTEGER) AS d_proact,
       CAST(risk_score - pr AS INTEGER) AS d_risk
FROM l WHERE prev_year IS NOT NULL
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH d AS ({DEDUPED_SQL}),
long AS (
  SELECT 'innovativeness' AS dimension, innov_score AS score, innov_present AS present FROM d
  UNION ALL SELECT 'proactiveness', proact_score, proact_present FROM d
  UNION ALL SELECT 'risk_taking', risk_score, risk_present FROM d
)
SELECT dimension, score, present, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY ALL
"""

MISSING_QUARTERS_SQL = """
WITH q AS (
  SELECT DISTINCT split_part(path, '/', -2) AS symbol,
         CAST(regexp_extract(split_part(path, '/', -1), '^[qQ]([1-4])-([0-9]{4})\\.[mM][dD]$', 2) AS INTEGER) * 4
         + CAST(regexp_extract(split_part(path, '/', -1), '^[qQ]([1-4])-([0-9]{4})\\.[mM][dD]$', 1) AS INTEGER) - 1 AS idx
  FROM transcript_files
  WHERE regexp_matches(split_part(path, '/', -1), '^[qQ]([1-4])-([0-9]{4})\\.[mM][dD]$')
    AND len(string_split(path, '/')) >= 2
), span AS (
  SELECT symbol, min(idx) AS lo, max(idx) AS hi FROM q GROUP BY symbol HAVING count(*) >= 2
), grid AS (
  SELECT symbol, unnest(range(lo + 1, hi)) AS idx FROM span
)
SELECT g.symbol, CAST(g.idx // 4 AS INTEGER) AS year, CAST(g.idx % 4 + 1 AS INTEGER) AS quarter
FROM grid g ANTI JOIN q USING (symbol, idx)
"""

CORPUS_COVERAGE_SQL = """
WITH symbols AS (SELECT DISTINCT symbol FROM companies WHERE symbol IS NOT NULL),
pieces AS (
  SELECT symbol, u AS url FROM transcript_links, unnest(string_split(links, ';')) t(u)
  WHERE links IS NOT NULL AND links <> ''
),
linked AS (
  SELECT symbol, count(DISTINCT coalesce(nullif(regexp_extract(url, '[qQ][0-9]-[0-9]{4}', 0), ''),
                                         'article_body_only')) AS n FROM pieces GROUP BY symbol
),
stored AS (
  SELECT split_part(path, '/', -2) AS symbol, count(DISTINCT split_part(path, '/', -1)) AS n
  FROM transcript_files WHERE path LIKE '%.md' AND len(string_split(path, '/')) >= 2 GROUP BY 1
),
scored AS (SELECT folder AS symbol, count(DISTINCT file) AS n FROM analysis_results GROUP BY 1)
SELECT s.symbol, CAST(coalesce(l.n, 0) AS BIGINT) AS n_linked, CAST(coalesce(st.n, 0) AS BIGINT) AS n_stored,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS n_scored
FROM symbols s LEFT JOIN linked l USING (symbol) LEFT JOIN stored st USING (symbol) LEFT JOIN scored sc USING (symbol)
"""
