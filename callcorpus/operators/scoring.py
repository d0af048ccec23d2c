"""Scoring transcripts: pending documents, prompts, answer validation and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from callcorpus.functions.paths import file_of, folder_of
from callcorpus.functions.validation import VALUE_COLUMNS, validate_responses

KEY = ["folder", "file"]
RESULT_COLUMNS = ["folder", "file", *VALUE_COLUMNS]

# The rubric sent ahead of every transcript: what to judge and the answer layout.
DEFAULT_RUBRIC = (
    "You are reading the transcript of a company's quarterly earnings call. Judge three aspects "
    "of the company's strategic posture as the managers describe it: innovativeness (new "
    "products, services, processes or markets), proactiveness (acting ahead of rivals and "
    "demand rather than reacting) and risk-taking (committing resources to ventures with "
    "uncertain outcomes). For each aspect give an integer score from 0 (no sign at all) to 10 "
    "(dominant theme), a short reason that cites what was said, and whether the aspect is "
    "present in the call. Answer with one JSON object with the keys innovativeness, "
    "proactiveness and risk_taking, each holding score, reason_description and present."
)
PROMPT_SEPARATOR = "\n\nTranscript:\n"


def read_transcripts(transcript_files: DataFrame, *also: str) -> DataFrame:
    """path, folder, file, text, error for every '.md' file read as UTF-8, and the columns named in ``also``.

    CRLF becomes LF and a byte order mark is kept. Invalid UTF-8 gives null text and the
    error ``invalid_utf8``.
    """
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    return (transcript_files.where(F.col("path").endswith(".md"))
            .select("path", folder_of("path").alias("folder"), file_of("path").alias("file"),
                    F.when(valid, F.replace(raw, F.lit("\r\n"), F.lit("\n"))).alias("text"),
                    F.when(~valid, F.lit("invalid_utf8")).alias("error"), *also))


def ledger_keys(processed_ledger: DataFrame) -> DataFrame:
    """Distinct (folder, file) keys of a ledger of processed file paths."""
    return (processed_ledger.select(folder_of("path").alias("folder"), file_of("path").alias("file"))
            .where(F.col("folder").isNotNull()).distinct())


def done_keys(ledger: DataFrame, analysis_results: DataFrame) -> DataFrame:
    """Keys already processed: in the ledger or present in the results table."""
    return ledger.select(*KEY).unionByName(analysis_results.select(*KEY)).distinct()


def pending_transcripts(documents: DataFrame, done: DataFrame) -> DataFrame:
    """path, folder, file, text of readable documents whose key is not done."""
    return (documents.where(F.col("text").isNotNull())
            .join(done, KEY, "left_anti").select("path", "folder", "file", "text"))


def take_scoring_batch(pending: DataFrame, n: int = 20) -> DataFrame:
    """folder, file, path: the first n pending keys in code-point order, each with its smallest path."""
    if n <= 0:
        return pending.select(*KEY, "path").limit(0)
    keys = pending.groupBy(*KEY).agg(F.min("path").alias("path"))
    return keys.orderBy(*KEY).limit(n)


def build_prompts(pending: DataFrame, rubric: str = DEFAULT_RUBRIC) -> DataFrame:
    """path, folder, file, prompt, prompt_chars: the rubric, a separator and the whole text."""
    prompt = F.concat(F.lit(rubric), F.lit(PROMPT_SEPARATOR), F.col("text"))
    return pending.select("path", "folder", "file", prompt.alias("prompt"),
                          F.length(prompt).cast("bigint").alias("prompt_chars"))


def validate_model_responses(responses: DataFrame) -> DataFrame:
    """One row per answer: response_id, path, valid, the nine values, error, error_kind."""
    return validate_responses(responses.select("response_id", "path", "response")).drop("response")


def flatten_analysis(validated: DataFrame) -> DataFrame:
    """response_id, folder, file and the nine values of each valid answer."""
    return (validated.where("valid")
            .select("response_id", folder_of("path").alias("folder"), file_of("path").alias("file"),
                    *VALUE_COLUMNS))


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Per (folder, file), the earliest valid answer by responded_at, then response_id.

    Columns: folder, file, response_id, responded_at and the nine values.
    """
    validated = validate_model_responses(responses).where("valid")
    meta = responses.select("response_id", "responded_at")
    valid = validated.join(meta, "response_id").select(
        folder_of("path").alias("folder"), file_of("path").alias("file"),
        F.struct("responded_at", "response_id").alias("order"),
        F.struct("response_id", "responded_at", *VALUE_COLUMNS).alias("row"))
    best = valid.groupBy(*KEY).agg(F.min_by("row", "order").alias("row"))
    return best.select(*KEY, "row.*")


def score_transcripts(documents: DataFrame, done: DataFrame, responses: DataFrame) -> DataFrame:
    """The eleven result columns for each pending key with an accepted answer."""
    pending_keys = (documents.where(F.col("text").isNotNull()).select(*KEY).distinct()
                    .join(done, KEY, "left_anti"))
    # Only answers for pending keys go on to the check in Python.
    asked = (responses.withColumns({"folder": folder_of("path"), "file": file_of("path")})
             .join(pending_keys, KEY, "left_semi").select(responses.columns))
    return accepted_responses(asked).select(*RESULT_COLUMNS)


def scoring_summary(documents: DataFrame, done: DataFrame, scored: DataFrame, n: int = 20) -> DataFrame:
    """scored, skipped, unreadable, failed and short_of_target of a scoring run."""
    d = documents.join(done.withColumn("_done", F.lit(True)), KEY, "left")
    d = d.join(scored.select(*KEY).withColumn("_scored", F.lit(True)), KEY, "left")
    is_done = F.coalesce(F.col("_done"), F.lit(False))
    readable = F.col("text").isNotNull()
    is_scored = F.coalesce(F.col("_scored"), F.lit(False))
    key = F.struct(*KEY)
    counts = d.agg(
        F.count_distinct(F.when(~is_done & readable & is_scored, key)).alias("scored"),
        F.count_if(is_done).alias("skipped"),
        F.count_if(~is_done & ~readable).alias("unreadable"),
        F.count_distinct(F.when(~is_done & readable & ~is_scored, key)).alias("failed"))
    return counts.select(*[F.col(c).cast("bigint") for c in ("scored", "skipped", "unreadable", "failed")],
                         (F.col("scored") < F.lit(n)).alias("short_of_target"))


def dedupe_analysis_results(results: DataFrame) -> DataFrame:
    """One row per key: the first written row, its copy count and whether copies disagree."""
    values = F.struct(*VALUE_COLUMNS)
    agg = results.groupBy(*KEY).agg(
        F.min(F.struct("line_no", *VALUE_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"))
    return agg.select(*KEY, "first.line_no", *[f"first.{c}" for c in VALUE_COLUMNS],
                      F.col("copies").cast("bigint"), "conflicting")


def rescore_candidates(transcript_files: DataFrame, responses: DataFrame) -> DataFrame:
    """path, folder, file, modified_at, responded_at of files changed after their accepted answer."""
    accepted = accepted_responses(responses).select(*KEY, "responded_at")
    files = transcript_files.select("path", folder_of("path").alias("folder"), file_of("path").alias("file"),
                                    "modified_at")
    return (files.join(accepted, KEY).where(F.col("modified_at") > F.col("responded_at"))
            .select("path", "folder", "file", "modified_at", "responded_at"))


def response_rejects_by_model(responses: DataFrame) -> DataFrame:
    """model, error_kind, n: answers counted by model and validation outcome."""
    checked = validate_responses(responses.select("model", "response"))
    kind = F.coalesce(F.col("error_kind"), F.lit("valid"))
    return checked.groupBy("model", kind.alias("error_kind")).agg(F.count("*").alias("n"))


def upsert_analysis_results(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per key: existing keys keep their first written row, new keys their new row."""
    first = dedupe_analysis_results(existing).select(*RESULT_COLUMNS)
    fresh = new_rows.select(*RESULT_COLUMNS).join(first.select(*KEY), KEY, "left_anti")
    return first.unionByName(fresh)


def merge_ledger(ledger: DataFrame, scored: DataFrame, analysis_results: DataFrame) -> DataFrame:
    """Union of old ledger keys, newly scored keys and keys in the results table."""
    return (ledger.select(*KEY).unionByName(scored.select(*KEY))
            .unionByName(analysis_results.select(*KEY)).distinct())

