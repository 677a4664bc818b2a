"""Calls to external services from executors: paged search ingest, result counts, delivery.

The service client is injected as a plain function, so tests use file-backed fakes. Calls run
inside ``mapInPandas`` over a table of requests, so they spread across tasks (the partition count
caps the concurrency) and only the responses come back as rows. Task retries can repeat a call:
delivery passes the key as an idempotency token, and outcomes are written once, as a table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.sources.files import stored_once

# fetch(subject, page, limit) -> (http status, body text or None)
Fetch = Callable[[str, int, int], tuple[int, str | None]]
# send(key, payload) -> None; raises ConnectionError on a transient failure
Send = Callable[[int, str], None]

PAGE_SCHEMA = "subject string, page int, status int, body string"


def fetch_pages(requests: DataFrame, fetch: Fetch, limit: int = 10) -> DataFrame:
    """One response row per (subject, page) request; a failed call is status 0 with no body.

    The responses are stored before they are used, so each request is made once.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for subject, page in zip(pdf["subject"], pdf["page"]):
                try:
                    status, body = fetch(subject, int(page), limit)
                except Exception:  # a failed request is recorded, not raised
                    status, body = 0, None
                out.append((subject, int(page), int(status), body))
            yield pd.DataFrame(out, columns=["subject", "page", "status", "body"])
    return stored_once(requests.mapInPandas(call, PAGE_SCHEMA), "responses")


def _spread(requests: DataFrame) -> DataFrame:
    """The requests dealt to as many tasks as there are cores; few and small, they would share one task otherwise."""
    return requests.repartition(requests.sparkSession.sparkContext.defaultParallelism, "subject", "page")


def ingest_pages(subjects: DataFrame, fetch: Fetch, page_cap: int = 5, limit: int = 10) -> DataFrame:
    """Pages 1..page_cap per subject, keeping those before the first empty or failed page.

    Returns the kept pages with their status; the stop rule is a per-subject window ``min`` of
    the first bad page number, so pages are fetched in parallel rather than one after another.
    """
    requests = subjects.select("subject").distinct().withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(page_cap))))
    pages = fetch_pages(_spread(requests), fetch, limit)
    docs = F.from_json("body", "struct<docs: array<string>>").getField("docs")
    bad = (F.col("status") != 200) | F.col("body").isNull() | (F.coalesce(F.size(docs), F.lit(0)) <= 0)
    first_bad = pages.where(bad).groupBy("subject").agg(F.min("page").alias("_stop"))
    return (pages.join(first_bad, "subject", "left")
            .where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))).drop("_stop"))


def fetch_counts(subjects: DataFrame, fetch: Fetch) -> DataFrame:
    """Each subject with the service's ``numFound`` (page 1, one result); 0 when missing or failed."""
    req = subjects.select("subject").distinct().withColumn("page", F.lit(1))
    pages = fetch_pages(_spread(req), fetch, 1)
    found = F.from_json("body", "struct<numFound: bigint>").getField("numFound")
    return pages.select("subject", F.when(F.col("status") == 200, F.coalesce(found, F.lit(0)))
                        .otherwise(F.lit(0)).cast("bigint").alias("num_found"))


DELIVERY_SCHEMA = "key long, attempts int, status string, error string"


def deliver_with_retry(df: DataFrame, key: str, payload: str, send: Send, attempts: int = 3,
                       wait: float = 1.0) -> DataFrame:
    """Send each row; retry only ConnectionError after a fixed wait; give up on that row and go on.

    The rows of a batch share their waits: all are sent, then those that failed are sent again. So the
    waiting grows with the number of batches, not with the number of failures.

    Returns one outcome row per key: attempts made, 'delivered' or 'failed', and the last error. The
    outcomes are stored before they are returned, so reading them does not send anything again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = list(zip(pdf[key].tolist(), pdf[payload].tolist()))
            out = [(int(k), 0, "failed", None) for k, _ in rows]
            waiting = range(len(rows))
            for n in range(1, attempts + 1):
                if n > 1 and waiting:
                    time.sleep(wait)
                again = []
                for i in waiting:
                    k, body = rows[i]
                    try:
                        send(int(k), body)
                        out[i] = (int(k), n, "delivered", None)
                    except ConnectionError as exc:
                        out[i] = (int(k), n, "failed", str(exc) or "connection error")
                        again.append(i)
                    except Exception as exc:  # other errors are not retried
                        out[i] = (int(k), n, "failed", f"{type(exc).__name__}: {exc}")
                waiting = again
            yield pd.DataFrame(out, columns=["key", "attempts", "status", "error"])
    outcomes = df.select(F.col(key), F.col(payload).cast("string")).mapInPandas(run, DELIVERY_SCHEMA)
    return stored_once(outcomes, "deliveries")

