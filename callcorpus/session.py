"""Session construction and the shared working folder used for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "callcorpus",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC and AQE on.

    ``shuffle_partitions`` is for small local runs; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    partitions = {} if shuffle_partitions is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    for key, value in {**SESSION_DEFAULTS, **partitions, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A cluster must name it. Only a local session without the setting gets a fresh
    temporary folder, which also becomes its checkpoint directory.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="callcorpus-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder.

    The result keeps the partitioning of ``df``, and a lost executor is recovered by
    re-reading the checkpoint, not by recomputing the plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the written table.

    Cuts the lineage like a checkpoint, but each row is computed only once, later reads
    take only the columns they need, and a lost executor re-reads the files.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_in_buckets(df: DataFrame, job: str, *keys: str) -> DataFrame:
    """Like ``store``, but laid out by ``keys``, so that joins and aggregates by them need not move the rows again."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", new_run_dir(spark, job)).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay where they are
    return stored


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, under the shared folder, for one job run's outputs."""
    return f"{shared_dir(spark)}/callcorpus/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Zips the package into a temporary file of the driver, once per session, and hands it to
    ``addPyFile``, which sends it to the executors. Not needed when the package is installed
    on every executor.
    """
    if spark.conf.get("callcorpus.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="callcorpus-"), "callcorpus-package.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(os.path.realpath(target))
    spark.conf.set("callcorpus.shipped", "true")
