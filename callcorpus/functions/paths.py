"""Keys derived from corpus file paths: the company folder and the file name."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from callcorpus.functions.text import col


def path_parts(path: Column | str) -> Column:
    return F.split(col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """Name of the immediate parent directory, null when the path has a single segment."""
    return F.try_element_at(path_parts(path), F.lit(-2))


def file_of(path: Column | str) -> Column:
    """Last path segment."""
    return F.try_element_at(path_parts(path), F.lit(-1))

