"""Streaming versions of the incremental jobs.

* ``score_transcripts_stream``: new transcript files are scored as they arrive. Each
  micro-batch runs the same incremental scoring as the batch job against one result
  table and ledger, so a key is scored once across batches, retries and restarts.
* ``ingest_request_log_stream``: the request log is cleaned as it arrives. The first copy
  of a request is kept; copies arriving within the de-duplication window are dropped.
  The emitted table is the de-duplication state, read back for recent days only.
* ``quota_usage_stream``: running minute and day usage per (account, model) over the
  cleaned stream. Late requests are applied in their place, by replaying their key from
  the day they belong to.

All three use ``trigger(availableNow=True)`` here, so a run processes what has arrived
and stops; a service would use a processing-time trigger with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from callcorpus.functions.text import utc_date
from callcorpus.operators import quota as qt
from callcorpus.operators import scoring as sc
from callcorpus.operators.sizing import broadcast_if_small
from callcorpus.session import store
from callcorpus.sources.files import is_folder
from callcorpus.sources.tables import read_if_written

LOG_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("account", StringType()),
    StructField("model", StringType()), StructField("ts", TimestampType()),
    StructField("ingested_at", TimestampType()), StructField("outcome", StringType()),
    StructField("prompt_chars", IntegerType()), StructField("latency_ms", IntegerType()),
])
FILES_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int) -> DataFrame:
    """A Parquet file stream over ``source``: a folder, whatever its name, or a file or ``folder/name`` glob of files."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not is_folder(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


# -- scoring --------------------------------------------------------------------------------

def score_transcripts_stream(spark: SparkSession, files_source: str, ledger: DataFrame,
                             results_seed: DataFrame, responses: DataFrame, root: str,
                             max_files_per_trigger: int = 100) -> DataFrame:
    """Score transcript files arriving under ``files_source``; returns all rows added.

    The checkpoint lives in ``root``/checkpoint, so a restart resumes where it stopped,
    and keys already in the kept result table or ledger are never scored again.
    """
    from callcorpus.plans.scoring import run_scoring

    stream = file_stream(spark, files_source, FILES_SCHEMA, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        documents = sc.read_transcripts(batch.select("path", "content"))
        run_scoring(spark, documents, ledger, results_seed, responses, root)

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    added = read_if_written(spark, f"{root}/analysis_results")
    return (results_seed.limit(0) if added is None else added).select(*sc.RESULT_COLUMNS)


# -- request log ------------------------------------------------------------------------------

def ingest_request_log_stream(spark: SparkSession, log_source: str, catalog: DataFrame, root: str,
                              dedupe_window: str = "1 hour", max_files_per_trigger: int = 100) -> DataFrame:
    """Clean the request log as it arrives; returns the clean rows written so far.

    Each micro-batch classifies rows, keeps the earliest-ingested copy of every valid
    request in the batch, and drops requests already emitted within ``dedupe_window``
    before them. The emitted table, partitioned by ingest day, is the de-duplication
    state: only its recent days are read. A batch that runs again after a failure finds the
    clean rows it had written there and adds only the missing ones. Invalid rows go to
    ``root``/quarantine with their reason.
    """
    stream = file_stream(spark, log_source, LOG_SCHEMA, max_files_per_trigger)
    names = broadcast_if_small(catalog.select(F.col("name").alias("_m")))
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    window = F.expr(f"INTERVAL {dedupe_window}")
    columns = [f.name for f in LOG_SCHEMA.fields]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        judged = batch.join(names, F.col("model") == F.col("_m"), "left")
        reason = (F.when(F.col("request_id").isNull() | F.col("account").isNull() | F.col("model").isNull()
                         | F.col("ts").isNull() | F.col("ingested_at").isNull() | F.col("outcome").isNull(),
                         F.lit("missing_field"))
                  .when(~F.col("outcome").isin(*qt.OUTCOMES), F.lit("unknown_outcome"))
                  .when(F.col("_m").isNull(), F.lit("unknown_model")))
        judged = store(judged.withColumn("reason", reason).drop("_m").withColumn("batch_id", F.lit(batch_id)), "log-batch")
        quarantined = read_if_written(spark, quarantine_path)
        if quarantined is None or quarantined.where(F.col("batch_id") == batch_id).isEmpty():
            judged.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
        valid = judged.where(F.col("reason").isNull())
        firsts = (valid.groupBy("request_id")
                  .agg(F.min_by(F.struct(*columns), F.struct("ingested_at")).alias("r"))
                  .select("r.*"))
        earliest = valid.agg(F.min("ingested_at")).first()[0]
        if earliest is None:
            return
        emitted = read_if_written(spark, clean_path)
        if emitted is not None:
            recent = (emitted
                      .where(F.col("ingest_day") >= F.to_date(F.lit(earliest) - window - F.expr("INTERVAL 1 DAY")))
                      .where(F.col("ingested_at") >= F.lit(earliest) - window)
                      .select("request_id"))
            firsts = firsts.join(recent, "request_id", "left_anti")
        (firsts.withColumn("batch_id", F.lit(batch_id)).withColumn("ingest_day", F.to_date("ingested_at"))
         .repartitionByRange("ingest_day", "ingested_at").write.mode("append").partitionBy("ingest_day").parquet(clean_path))

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(clean_path).select(*columns)


# -- quota usage ------------------------------------------------------------------------------

USAGE_COLUMNS = ("request_id", "account", "model", "ts", "outcome", "minute_start", "minute_used", "day_start", "day_used")
USAGE_TABLE = ("request_id long, account string, model string, ts timestamp, outcome string, minute_start timestamp, minute_used int, "
               "day_start timestamp, day_used int, batch_id long, day date")


def current_usage(written: DataFrame) -> DataFrame:
    """The newest usage of every request: a late request changes the usage of those after it."""
    newest = F.max_by(F.struct(*USAGE_COLUMNS), "batch_id").alias("u")
    return written.groupBy("request_id").agg(newest).select("u.*")


def quota_usage_stream(spark: SparkSession, clean_source: str, catalog: DataFrame, root: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Running window usage of every request in a stream of clean log rows, in any order of arrival.

    Each micro-batch replays only the keys it touches, from the day of their earliest new request on. Where they stood
    before is kept as one state for each key and day, so no older usage is read. The replayed rows are added
    under the batch's number, and the newest row of a request, or state of a day, counts.
    """
    usage_path, state_path, key = f"{root}/usage", f"{root}/states", ["account", "model"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = store(batch.select("request_id", *key, "ts", "outcome"), "usage-batch")
        since = store(rows.groupBy(*key).agg(F.min(utc_date("ts")).alias("since")), "usage-since")
        first_day = since.agg(F.min("since")).first()[0]
        written, states, earlier = read_if_written(spark, usage_path, USAGE_TABLE), read_if_written(spark, state_path), None
        if first_day is None:
            return
        if written is not None:
            older = F.col("batch_id") < batch_id
            again = current_usage(written.where((F.col("day") >= F.lit(first_day)) & older).join(since, key).where("day >= since")).select(rows.columns)
            rows = rows.join(again.select("request_id"), "request_id", "left_anti").union(again)
        if states is not None:
            earlier = (states.where(older).join(since, key).where("day < since").groupBy(*key)
                       .agg(F.max_by("state", F.struct("day", "batch_id")).alias("s")).select(*key, "s.*"))
        number = F.lit(batch_id).cast("long").alias("batch_id")
        usage = store(qt.quota_usage(rows, catalog, earlier=earlier).select(*USAGE_COLUMNS, number, utc_date("ts").alias("day")), "usage-replayed")
        usage.repartitionByRange("day", *key, "ts").write.mode("append").partitionBy("day").parquet(usage_path)
        state = F.struct("ts", "minute_start", "minute_used", "day_start", "day_used")
        usage.groupBy(*key, "day").agg(F.max_by(state, F.struct("ts", "request_id")).alias("state")).select("*", number).write.mode("append").parquet(state_path)

    query = (file_stream(spark, clean_source, LOG_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{root}/checkpoint_usage").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_usage(spark.read.schema(USAGE_TABLE).parquet(usage_path))
