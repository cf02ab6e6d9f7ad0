"""Fetching feed requests on the cluster and landing the replies.

A table of requests is split across tasks. Each task sends its requests, some at a
time, tries again where the feed was busy or the connection broke, and yields one
row per request with the last status and body. Spark may run a task twice, repeating
its requests, so replies are landed (written) once and later steps read the landed
table.

How a request is sent is a function of the request's row and the number of the try:
`http_sender` asks the feed, `recorded_reply` plays back replies recorded earlier.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.sinks.store import TableStore

LANDED_SCHEMA = ("response_id long, requested_date string, request string, fetched_at timestamp, "
                 "http_status int, body string, tries int, error string")
_ARROW = pa.schema([("response_id", pa.int64()), ("requested_date", pa.string()), ("request", pa.string()),
                    ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("body", pa.string()),
                    ("tries", pa.int32()), ("error", pa.string())])

RETRY_STATUSES = (429, 500, 502, 503, 504)
_LOT = 64

Sender = Callable[[dict, int], tuple[int, str | None]]


def http_sender(base_url: str, access_key: str | None = None, timeout: float = 30.0) -> Sender:
    """Sends requests to the feed at `base_url`. The access key is added inside
    the task and appears in no row and no message."""
    parts = urllib.parse.urlsplit(base_url)
    if parts.scheme != "https" and (parts.scheme, parts.hostname) != ("http", "localhost"):
        raise ValueError("feeds must be fetched over https")

    def send(request: dict, attempt: int) -> tuple[int, str | None]:
        url = base_url.rstrip("/") + request["request"]
        if access_key:
            url += f"{'&' if urllib.parse.urlsplit(url).query else '?'}access_key={urllib.parse.quote(access_key)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return send


def recorded_reply(request: dict, attempt: int) -> tuple[int, str | None]:
    """Plays back the column `replies`, one for each try. A null among them, or
    none left, is a connection that broke."""
    replies = request["replies"] or []
    if attempt >= len(replies) or replies[attempt] is None:
        raise ConnectionError
    return replies[attempt]["http_status"], replies[attempt]["body"]


def _fetch(request: dict, send: Sender, attempts: int, pause: float) -> dict:
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        try:
            status, body = send(request, attempt)
            error = None
        except Exception as exc:  # the type says enough, and the text may hold the address with its key
            status, body, error = None, None, type(exc).__name__
        if error is None and status not in RETRY_STATUSES:
            break
    return {"response_id": request["request_id"], "requested_date": request["requested_date"], "request": request["request"],
            "fetched_at": dt.datetime.now(dt.timezone.utc), "http_status": status, "body": body,
            "tries": attempt + 1, "error": error}


def fetch_requests(requests: DataFrame, send: Sender, attempts: int = 5, pause: float = 1.0, at_once: int = 4,
                   partitions: int | None = None) -> DataFrame:
    """The reply to every row of `requests` (request_id, requested_date, request,
    and what `send` needs).

    Busy replies (429 and 5xx) and broken connections are tried again, up to
    `attempts` times in all, after pauses that double. A request that fails to the
    end gives a row too, with its last status or the kind of error.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _LOT):
                    rows = batch.slice(start, _LOT).to_pylist()
                    replies = list(pool.map(lambda row: _fetch(row, send, attempts, pause), rows))
                    yield pa.RecordBatch.from_pylist(replies, _ARROW)

    # A small table of requests is one partition; its calls shall not wait for each other.
    spread = requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(fetch, LANDED_SCHEMA)


def land_replies(store: TableStore, name: str, requests: DataFrame, send: Sender, again: bool = False,
                 **options) -> DataFrame:
    """Fetch the requests and add their replies to table `name`; returns all of
    them as landed.

    A request that was answered with status 200 in an earlier run isn't sent again,
    and its earlier reply counts. With `again` every request is sent, and only the
    new replies count.
    """
    landing = uuid.uuid4().hex
    to_send = requests
    if store.exists(name) and not again:
        done = store.read(name).where("http_status = 200").select(F.col("response_id").alias("request_id"))
        to_send = requests.join(done, "request_id", "left_anti")
    store.append(name, fetch_requests(to_send, send, **options).withColumn("landing", F.lit(landing)))
    landed = store.read(name)
    if again:
        return landed.where(F.col("landing") == landing)
    return landed.join(requests.select(F.col("request_id").alias("response_id")), "response_id", "left_semi")
