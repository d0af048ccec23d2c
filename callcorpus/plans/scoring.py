"""Jobs that score transcripts and maintain the result table and the ledger. Each takes
``(spark, data_dir)`` and returns its result; stored tables go to a new run folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import _parse_datatype_string

from callcorpus.operators import scoring as sc
from callcorpus.operators.model_calls import first_recorded_answers, replay_client_factory, score_with_model as call_model
from callcorpus.session import new_run_dir
from callcorpus.sources.csv_tables import read_csv, write_csv
from callcorpus.sources.tables import Tables, read_if_written
from callcorpus.sources.versioned import add_batch, merge_batches, read_latest, write_version

RESULT_SCHEMA = ("folder string, file string, innov_score int, innov_reason string, innov_present boolean, "
                 "proact_score int, proact_reason string, proact_present boolean, "
                 "risk_score int, risk_reason string, risk_present boolean")


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    documents = sc.read_transcripts(t.transcript_files.select("path", "content"))
    ledger = sc.ledger_keys(t.processed_ledger)
    return t, documents, ledger


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.ledger_keys(Tables(spark, data_dir).processed_ledger)


def pending_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, documents, ledger = _inputs(spark, data_dir)
    return sc.pending_transcripts(documents, sc.done_keys(ledger, t.analysis_results))


def take_scoring_batch(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return sc.take_scoring_batch(pending_transcripts(spark, data_dir), n)


def build_prompts(spark: SparkSession, data_dir: str, rubric: str = sc.DEFAULT_RUBRIC) -> DataFrame:
    return sc.build_prompts(pending_transcripts(spark, data_dir), rubric)


def validate_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated answers; rejected ones are also written to a quarantine with their error."""
    checked = sc.validate_model_responses(Tables(spark, data_dir).model_responses)
    out = new_run_dir(spark, "validate_model_responses")
    checked.write.parquet(f"{out}/validated")
    stored = spark.read.parquet(f"{out}/validated")
    stored.where(~F.col("valid")).select("response_id", "path", "error", "error_kind").write.parquet(f"{out}/rejected")
    return stored.drop("error_kind")


def flatten_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.flatten_analysis(sc.validate_model_responses(Tables(spark, data_dir).model_responses))


def new_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a scoring run would add, without writing anything."""
    t, documents, ledger = _inputs(spark, data_dir)
    return sc.score_transcripts(documents, sc.done_keys(ledger, t.analysis_results), t.model_responses)


def keep_ledger(spark: SparkSession, ledger: DataFrame, scored: DataFrame, root: str) -> None:
    """Add the keys of ``scored`` that ``ledger`` lacks to the ledger stored under ``root``, which starts with both."""
    if read_latest(spark, root) is None:
        write_version(ledger.select(*sc.KEY).unionByName(scored.select(*sc.KEY)).distinct(), root)
    else:
        add_batch(scored.select(*sc.KEY).distinct().join(ledger, sc.KEY, "left_anti"), root)
        merge_batches(spark, root)


def run_scoring(spark: SparkSession, documents: DataFrame, ledger: DataFrame, results_seed: DataFrame,
                responses: DataFrame, root: str, n: int = 20) -> DataFrame:
    """One incremental scoring run against the result table and ledger kept under ``root``.

    Keys already in the kept results or ledger are done, so a rerun after a stop adds no
    row. Order of writes: result rows first, then the ledger, then the run report. The first run
    writes the whole ledger, later ones add only the keys it lacks. Returns the rows new in this run.
    """
    results_root = f"{root}/analysis_results"
    ledger_root = f"{root}/ledger"
    kept = read_if_written(spark, results_root)
    all_results = results_seed.select(*sc.RESULT_COLUMNS)
    if kept is not None:
        all_results = all_results.unionByName(kept.select(*sc.RESULT_COLUMNS))
    kept_ledger = read_latest(spark, ledger_root)
    all_ledger = ledger if kept_ledger is None else ledger.unionByName(kept_ledger.select(*sc.KEY))
    done = sc.done_keys(all_ledger, all_results)
    scored = sc.score_transcripts(documents, done, responses)
    run_id = uuid4().hex
    scored.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(results_root)
    new_rows = spark.read.parquet(results_root).where(F.col("run_id") == run_id).select(*sc.RESULT_COLUMNS)
    keep_ledger(spark, all_ledger, spark.read.parquet(results_root) if kept_ledger is not None else all_results.unionByName(new_rows), ledger_root)
    sc.scoring_summary(documents, done, new_rows, n).withColumn("run_id", F.lit(run_id)) \
        .write.mode("append").parquet(f"{root}/reports")
    return new_rows


def score_transcripts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The rows new in this run; with the ``root`` of an earlier run, it goes on where that stopped."""
    t, documents, ledger = _inputs(spark, data_dir)
    root = root or new_run_dir(spark, "score_transcripts")
    return run_scoring(spark, documents, ledger, t.analysis_results, t.model_responses, root)


def merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the old ledger, newly scored keys and result keys, written as a new version."""
    t, documents, ledger = _inputs(spark, data_dir)
    scored = new_scores(spark, data_dir)
    root = f"{new_run_dir(spark, 'merge_ledger')}/ledger"
    write_version(sc.merge_ledger(ledger, scored, t.analysis_results), root)
    return read_latest(spark, root)


def scoring_summary(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    t, documents, ledger = _inputs(spark, data_dir)
    done = sc.done_keys(ledger, t.analysis_results)
    scored = sc.score_transcripts(documents, done, t.model_responses)
    return sc.scoring_summary(documents, done, scored, n)


def dedupe_analysis_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.dedupe_analysis_results(Tables(spark, data_dir).analysis_results)


def rescore_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sc.rescore_candidates(t.transcript_files.select("path", "modified_at"), t.model_responses)


def response_rejects_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.response_rejects_by_model(Tables(spark, data_dir).model_responses)


def upsert_analysis_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing results merged with this run's new rows, written as a new table version."""
    t = Tables(spark, data_dir)
    root = f"{new_run_dir(spark, 'upsert_analysis_results')}/analysis_results"
    merged = sc.upsert_analysis_results(t.analysis_results, new_scores(spark, data_dir))
    write_version(merged, root)
    return read_latest(spark, root)


def export_analysis_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write de-duplicated results as the eleven-column CSV and read it back."""
    rows = sc.dedupe_analysis_results(Tables(spark, data_dir).analysis_results).select(*sc.RESULT_COLUMNS)
    path = f"{new_run_dir(spark, 'export_analysis_csv')}/analysis_csv"
    write_csv(rows, path, python_booleans=True)
    return read_csv(spark, path, _parse_datatype_string(RESULT_SCHEMA))


def score_with_model(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Call the model for every pending prompt, here replaying recorded answers as the model.

    The call log is written once; validation and quota accounting read it from there.
    """
    t = Tables(spark, data_dir)
    prompts = sc.build_prompts(pending_transcripts(spark, data_dir))
    prompts = prompts.join(first_recorded_answers(t.model_responses), sc.KEY, "left")
    calls = call_model(prompts, replay_client_factory(), model="recorded-answers", parallelism=parallelism,
                       context_columns=("recorded_response",))
    out = new_run_dir(spark, "score_with_model")
    calls.write.parquet(f"{out}/calls")
    return spark.read.parquet(f"{out}/calls")


# Reference SQL (DuckDB).

_KEY_OF_PATH = "split_part(path, '/', -2) AS folder, split_part(path, '/', -1) AS file"

READ_LEDGER_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_KEY_OF_PATH} FROM processed_ledger WHERE len(string_split(path, '/')) >= 2)
"""

DEDUPE_ANALYSIS_RESULTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folder, file ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY folder, file) AS copies,
         count(DISTINCT (innov_score, innov_reason, innov_present, proact_score, proact_reason, proact_present,
                         risk_score, risk_reason, risk_present)) OVER (PARTITION BY folder, file) AS variants
  FROM analysis_results
)
SELECT folder, file, line_no, innov_score, innov_reason, innov_present, proact_score, proact_reason,
       proact_present, risk_score, risk_reason, risk_present, CAST(copies AS BIGINT) AS copies,
       variants > 1 AS conflicting
FROM ranked WHERE rn = 1
"""
