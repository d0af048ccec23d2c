"""Single files written and read by tasks in the storage that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as an address that means the same storage to Spark and to Python tasks.

    A path without a scheme lies in Spark's default file system, which need not be a local disk.
    """
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    address = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return "file://" + address[5:] if address.startswith("file:/") and not address.startswith("file://") else address


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder in the storage that Spark means by it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(p)


@contextmanager
def written_file(address: str, name: str = "") -> Iterator[BinaryIO]:
    """A new file that appears under ``address``, or as ``name`` below it, only when it is complete.

    A task that runs again, or twice at once, writes the same content and replaces the file.
    """
    storage, path = fs.FileSystem.from_uri(address)
    path = f"{path}/{name}" if name else path  # a name may hold characters that an address may not
    folder, _, name = path.rpartition("/")
    storage.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with storage.open_output_stream(unfinished, compression=None) as out:
        yield out
    storage.move(unfinished, path)


def opened_file(address: str) -> BinaryIO:
    storage, path = fs.FileSystem.from_uri(address)
    return storage.open_input_stream(path, compression=None)
