"""Tables replaced atomically, and grown by batches that are merged now and then.

A version is written as ``<root>/version=<id>`` and holds the whole table; a batch, as ``<root>/added=<id>``, holds
new rows only. Spark adds the file ``_SUCCESS`` when a whole write has succeeded. Readers take the newest version
that has it and all such batches since, so they see every finished write and never a part of one. Ids sort by
creation time, so one writer at a time may change a table. A merge writes a new version; a stop
during it loses nothing, as the old version and its batches still count. Old files stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION, ADDED = "version", "added"


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``root`` and return the version id."""
    version = new_version_id()
    df.write.mode("errorifexists").format(fmt).save(f"{root.rstrip('/')}/{VERSION}={version}")
    return version


def add_batch(df: DataFrame, root: str) -> None:
    """Add the rows of ``df`` to the table without reading or writing the others."""
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{ADDED}={new_version_id()}")


def _finished(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """The id of the newest finished version, and those of the finished batches since."""
    settings = spark._jsc.hadoopConfiguration()
    if settings.get("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") == "false":
        raise RuntimeError("versioned tables need the _SUCCESS files that mapreduce.fileoutputcommitter.marksuccessfuljobs turns off")
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    storage = path.getFileSystem(settings)
    if not storage.exists(path):
        return None, []
    names = sorted((s.getPath().getName() for s in storage.listStatus(path)), reverse=True)
    done = lambda name: storage.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS"))
    version = next((n.partition("=")[2] for n in names if n.startswith(f"{VERSION}=") and done(n)), None)
    added = [n.partition("=")[2] for n in names if n.startswith(f"{ADDED}=") and n.partition("=")[2] > (version or "") and done(n)]
    return version, added


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version whose write was finished; unfinished ones lack the ``_SUCCESS`` mark."""
    return _finished(spark, root)[0]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of its last finished write, without the version column; None if there is none."""
    version, added = _finished(spark, root)
    names = [f"{ADDED}={a}" for a in added] + ([f"{VERSION}={version}"] if version else [])
    return spark.read.parquet(*(f"{root.rstrip('/')}/{n}" for n in names)) if names else None


def merge_batches(spark: SparkSession, root: str, most: int = 20) -> bool:
    """Write the table as one new version if it has more than ``most`` batches; says whether it did."""
    if len(_finished(spark, root)[1]) <= most:
        return False
    write_version(read_latest(spark, root).distinct(), root)
    return True
