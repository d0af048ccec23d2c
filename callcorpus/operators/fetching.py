"""Fetching pages with the caller's fetcher inside Spark tasks, never too many at once.

``fetcher_factory`` is called once per task and makes a function ``fetch(url, context)`` that returns the page's HTML or
raises. Each task has one request open at a time, and there are at most ``max_open`` tasks, so the limit holds
over the whole cluster without any coordination. Spark may run a task again after a failure, and a second copy of a slow
task if ``spark.speculation`` is on, which the limit does not know of; leave that setting off.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FETCH_SCHEMA = "url string, ok boolean, html string, error string, started_at timestamp, ended_at timestamp"
FETCHED = pa.schema([("url", pa.string()), ("ok", pa.bool_()), ("html", pa.string()), ("error", pa.string()),
                     ("started_at", pa.timestamp("us", "UTC")), ("ended_at", pa.timestamp("us", "UTC"))])


def fetch_pages(urls: DataFrame, fetcher_factory: Callable[[], Callable[[str, dict], str]], max_open: int = 10) -> DataFrame:
    """url, ok, html, error, started_at, ended_at for every distinct, non-empty url of ``urls``.

    An exception fails only its url, with its message as ``error``. Other columns of ``urls`` reach the fetcher as
    ``context``. Write the result once before using it: each evaluation fetches again.
    """
    wanted = urls.where(F.col("url") != "").dropDuplicates(["url"]).repartition(max_open)
    context = [c for c in urls.columns if c != "url"]

    def fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = fetcher_factory()
        # A context may hold whole pages, so each row becomes Python values only when its turn comes.
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            started, clock, html, error = time.time_ns() // 1000, time.monotonic_ns(), None, None
            try:
                html = fetch(row["url"], {c: row[c] for c in context})
            except Exception as fault:
                error = str(fault)
            ended = started + max(1, (time.monotonic_ns() - clock) // 1000)
            yield pa.RecordBatch.from_pylist([{"url": row["url"], "ok": error is None, "html": html, "error": error,
                                               "started_at": started, "ended_at": ended}], FETCHED)
    return wanted.mapInArrow(fetch_all, FETCH_SCHEMA)


def snapshot_fetcher_factory(wait_seconds: float = 0.005) -> Callable[[], Callable[[str, dict], str]]:
    """A fetcher that answers from ``html`` and ``problem`` in the row's context, for runs over stored pages."""
    def factory() -> Callable[[str, dict], str]:
        def fetch(url: str, context: dict) -> str:
            time.sleep(wait_seconds)
            if context["problem"] is not None or context["html"] is None:
                raise LookupError(context["problem"])
            return context["html"]
        return fetch
    return factory
