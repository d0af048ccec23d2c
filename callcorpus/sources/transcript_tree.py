"""Storing transcripts as one UTF-8 file per company folder and period under a corpus root.

Files are written from the executors to the file system that Spark itself means by the root.
Each file appears only when it is complete, so a retried task replaces whole files and
readers never see a partial one.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callcorpus.sources.files import qualified, written_file

TREE_RESULT_SCHEMA = "rel_path string, n_bytes bigint"


def safe_folder(folder):
    """A folder name that stays inside the root: not empty, '.', '..', and without '/'."""
    return folder.isNotNull() & ~folder.isin("", ".", "..") & ~folder.contains("/")


def _writer(root: str):
    """Writes texts straight from the Arrow batch, so that none is held a second time."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [], []
            for folder, file, text in zip(*(batch.column(c) for c in ("folder", "file", "text"))):
                names.append(f"{folder}/{file}")
                sizes.append(text.as_buffer().size)
                with written_file(root, names[-1]) as out:
                    out.write(text.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["rel_path", "n_bytes"])
    return write


def write_transcript_tree(documents: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write ``folder/file`` <- ``text`` for each row and return rel_path, n_bytes per file.

    Rows must already be unique on (folder, file) and have safe folder names. Rows are
    spread over tasks by folder and file. The returned
    DataFrame must be materialised (written or counted) once to perform the writes.
    """
    rows = documents.select("folder", "file", "text")
    rows = rows.repartition(partitions, "folder", "file") if partitions else rows.repartition("folder", "file")
    return rows.mapInArrow(_writer(qualified(documents.sparkSession, root)), TREE_RESULT_SCHEMA)


def pick_latest_file(documents: DataFrame) -> DataFrame:
    """Per (folder, file), the readable row with the latest modified_at, ties by greater path."""
    readable = documents.where(F.col("text").isNotNull())
    winners = readable.groupBy("folder", "file").agg(
        F.max_by("path", F.struct("modified_at", "path")).alias("path"))
    return readable.join(winners.select("path"), "path", "left_semi")
