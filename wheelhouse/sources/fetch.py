"""Fetching URLs on the executors.

``fetch`` downloads every distinct URL of a DataFrame inside ``mapInArrow``
tasks, one request at a time per task and only a few at a time per host.  A response with status 200 (or a readable ``file://`` URL) keeps
its body; any other status, or a connection error, either stops the job
(``on_error='raise'``) or is recorded in ``error`` with a NULL body
(``on_error='record'``).  The result has the shape of the download table
(url, name, http_status, content, error), so it can be stored once and fed
to the archive steps.  ``fetch_missing`` keeps the answers in a table, asks
again for what failed, and after a restart only for what is missing.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelhouse.functions import last_path_segment

FETCHED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


#: Statuses of requests that may succeed later, though the server blames the client: timeout, too early, too many.
TRY_AGAIN = (408, 425, 429)


class FetchError(RuntimeError):
    """A URL could not be fetched and errors are not being recorded."""


def get(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    """(status, body, error) of one request; the body only for a good response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            body = response.read()
        if status != 200:
            return status, None, f"HTTP {status}"
        return status, body, None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}"
    except (urllib.error.URLError, OSError, ValueError) as e:
        return None, None, str(getattr(e, "reason", e))


def fetch(urls: DataFrame, url_col: str = "url", on_error: str = "record", timeout: float = 60.0, per_host: int = 4) -> DataFrame:
    """Fetch every distinct URL in ``url_col`` on the executors, at most ``per_host`` at a time from one host."""
    if on_error not in ("record", "raise"):
        raise ValueError("on_error must be 'record' or 'raise'")
    schema = pa.schema(
        [pa.field("url", pa.string()), pa.field("http_status", pa.int32()), pa.field("content", pa.binary()), pa.field("error", pa.string())]
    )

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column(0).to_pylist():
                status, body, error = get(url, timeout)
                if error is not None and on_error == "raise":
                    raise FetchError(f"{url}: {error}")
                yield pa.RecordBatch.from_pylist(
                    [{"url": url, "http_status": status, "content": body, "error": error}], schema=schema
                )

    distinct = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    # A host's addresses are dealt to so many slots, each worked off by one task after the other.
    host, slot = F.lower(F.regexp_extract("url", "^[^:]+://([^/?#]*)", 1)), F.pmod(F.xxhash64("url"), F.lit(per_host))
    fetched = distinct.repartition(host, slot).mapInArrow(download, FETCHED)
    return fetched.select("url", last_path_segment(F.col("url")).alias("name"), "http_status", "content", "error")


def is_final(status: Column) -> Column:
    """Whether asking again is of no use: a good answer, or a request that the server refuses for good."""
    return F.coalesce((status == 200) | (status.between(400, 499) & ~status.isin(*TRY_AGAIN)), F.lit(False))


def fetch_missing(urls: DataFrame, store: str, rounds: int = 3, pause: float = 30.0, batch: int = 1000, **options) -> DataFrame:
    """Fetch the distinct URLs of ``urls`` that have no final answer among those stored at ``store``.

    Answers are stored about ``batch`` requests at a time, so a restarted run
    asks only for what is missing.  Requests that failed for the moment are
    repeated in later rounds, ``pause`` seconds apart.  Returns the last
    answer of every URL, with the time of the request as ``fetched_at``.
    ``options`` go to ``fetch``.
    """
    spark = urls.sparkSession
    columns = "url string, name string, http_status int, content binary, error string, fetched_at timestamp"
    spark.createDataFrame([], columns).write.mode("append").parquet(store)
    stored = lambda: spark.read.schema(columns).parquet(store)
    wanted = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    for turn in range(rounds):
        missing = wanted.join(stored().where(is_final(F.col("http_status"))).select("url"), "url", "left_anti")
        count = missing.count()
        if not count:
            break
        if turn:
            time.sleep(pause)
        parts = -(-count // batch)
        # Read anew for every part, the list would shrink by the answers stored meanwhile; the parts stay apart all the same.
        for part in range(parts):
            some = missing.where(F.pmod(F.xxhash64("url", F.lit(turn)), F.lit(parts)) == part)
            fetch(some, on_error="record", **options).withColumn("fetched_at", F.current_timestamp()).write.mode("append").parquet(store)
    # The last answer is chosen by time alone, before any body moves.
    last = stored().groupBy("url").agg(F.max("fetched_at").alias("fetched_at")).join(wanted, "url", "left_semi")
    return stored().join(last, ["url", "fetched_at"], "left_semi")
