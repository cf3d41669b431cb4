"""Resolving request keys through an external service (reverse geocoder or
weather API) as one distributed job.

Keys are de-duplicated first, so each is requested once, then spread over
``partitions`` tasks.  Each task calls a caller-supplied ``fetch(key,
timeout)`` for its keys through Arrow batches (``mapInPandas``), keeping to
its share of the overall request rate.  Every key lands as a row with the
response body or the error, never an exception, so one bad key cannot fail
the job.  Land the result (write it) before using it: Spark may re-run a
task, and a landed table is read, not fetched, the second time.
"""

from __future__ import annotations

import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_SCHEMA = "request_key string, body string, error string, fetched_at timestamp, elapsed_ms long"

Fetch = Callable[[str, float], str]


def http_fetch(url_template: str) -> Fetch:
    """A fetch that GETs ``url_template.format(key=...)`` with urllib."""
    def fetch(key: str, timeout: float) -> str:
        import urllib.parse
        import urllib.request
        url = url_template.format(key=urllib.parse.quote(key, safe=","))
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8")
    return fetch


def unavailable_fetch(key: str, timeout: float) -> str:
    """The fetch used when no service is configured: every call fails."""
    raise ConnectionError("no lookup service configured")


def _resolver(fetch: Fetch, per_task_rate: float, timeout: float):
    gap = 1.0 / per_task_rate if per_task_rate > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_at = time.monotonic()
        for batch in batches:
            out = []
            for key in batch["request_key"]:
                wait = next_at - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                start = time.monotonic()
                next_at = start + gap
                body, error = None, None
                try:
                    body = fetch(key, timeout)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append((key, body, error, pd.Timestamp.now(tz="UTC"),
                            int((time.monotonic() - start) * 1000)))
            yield pd.DataFrame(out, columns=["request_key", "body", "error", "fetched_at",
                                             "elapsed_ms"])
    return run


def lookup_enrich(requests: DataFrame, fetch: Fetch = unavailable_fetch, rate_per_second: float = 1.0,
                  timeout: float = 10.0, partitions: int = 4, key_col: str = "request_key") -> DataFrame:
    """Resolve the distinct non-NULL keys of ``requests`` through ``fetch``.

    ``rate_per_second`` is the total rate across all tasks; each of the
    ``partitions`` tasks keeps to its share.  Returns request_key, body,
    error, fetched_at, elapsed_ms.
    """
    keys = requests.select(F.col(key_col).alias("request_key")).where(F.col("request_key").isNotNull())
    keys = keys.distinct().repartition(partitions, "request_key")
    per_task = rate_per_second / partitions if rate_per_second else 0.0
    return keys.mapInPandas(_resolver(fetch, per_task, timeout), LOOKUP_SCHEMA)
