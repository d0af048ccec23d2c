"""Reads a project folder of plain files: company CSV, model catalog, ledger, results and transcripts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from callcorpus.sources.csv_tables import READ_OPTIONS
from callcorpus.sources.files import qualified

MODEL = "struct<name: string, requests_per_minute: int, requests_per_day: int, ranking: int, top_k: int>"


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """symbol, exchange from a CSV file whose headers may be in any case."""
    rows = spark.read.options(**READ_OPTIONS).csv(path)
    named = {name.strip("\ufeff ").lower(): F.col(f"`{name}`") for name in rows.columns}
    return rows.select(named["symbol"].alias("symbol"), named["exchange"].alias("exchange"))


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """The models of a JSON file, an array or an object with it under ``models``; entry_no counts from 1."""
    text = spark.read.text(path, wholetext=True)
    models = F.when(F.rlike("value", F.lit(r"^\s*\[")), F.from_json("value", f"array<{MODEL}>")
                    ).otherwise(F.from_json("value", f"models array<{MODEL}>")["models"])
    return text.select(F.posexplode(models).alias("pos", "m")).select("m.*", (F.col("pos") + 1).alias("entry_no"))


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """path for every entry of a JSON array of processed files; a missing ledger is empty."""
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string")
    return text.select(F.explode(F.from_json("value", "array<string>")).alias("path"))


def read_transcript_tree(spark: SparkSession, root: str) -> DataFrame:
    """path, content of every '.md' file in the company folders under ``root``.

    Empty files and names that start with '_' or '.' are included, which Spark's own file sources
    skip. The driver lists only the company folders; tasks list and read the files.
    """
    storage, top = fs.FileSystem.from_uri(qualified(spark, root))
    folders = [(f.path,) for f in storage.get_file_info(fs.FileSelector(top)) if f.type == fs.FileType.Directory]
    address = qualified(spark, root)

    def list_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = fs.FileSystem.from_uri(address)[0]
        for batch in batches:
            for folder in batch["path"]:
                found = files.get_file_info(fs.FileSelector(folder))
                yield pd.DataFrame({"path": [f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".md")]}, dtype=str)

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = fs.FileSystem.from_uri(address)[0]
        for batch in batches:
            for path in batch["path"]:
                with files.open_input_stream(path, compression=None) as file:
                    yield pd.DataFrame({"path": [path], "content": [file.read()]})

    listed = spark.createDataFrame(folders, "path string").repartition("path").mapInPandas(list_files, "path string")
    return listed.repartition("path").mapInPandas(read_files, "path string, content binary")
