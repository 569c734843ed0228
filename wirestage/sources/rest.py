"""Paginated search scan: fetch page 1, learn the total, fetch the rest.

The scan is two distributed steps.  Step one fetches page 1 of every request;
step two plans pages 2..n from the landed totals and fetches those.  All
answers are landed (written once) before anything reads them, so task retries
and later actions never call the service again.  A call that brings no
readable body is repeated, in this run or a later one; a page with a readable
body is never called again.

A *transport* turns a DataFrame of wanted pages ``(batch_id, topic, language,
page, attempt)`` into answers ``(batch_id, topic, language, page, status,
body, error)``:

* ``table_transport`` answers from a table of earlier landings, as a join;
* ``http_transport`` calls the search API from the executors with
  ``mapInPandas``, a bounded number of calls in flight per task;
* ``recorded_transport`` is the same client with another opener: it builds
  every request, but recorded answers take the place of the network.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.responses import is_readable, parse_body
from wirestage.operators.landing import latest_landings, latest_settings, page_counts
from wirestage.schemas import PAGE_KEY, PAGE_SIZE, REQUEST_KEY
from wirestage.session import kept

ANSWER_SCHEMA = "batch_id string, topic string, language string, page int, status int, body string, error string"
LANDING_SCHEMA = f"{ANSWER_SCHEMA}, attempt int, fetched_at timestamp, readable boolean"

Transport = Callable[[DataFrame], DataFrame]
# Status, body and error text of one call.
Answer = tuple[int | None, str | None, str | None]


def table_transport(landings: DataFrame) -> Transport:
    """Answer each wanted page with its latest landing in ``landings``; a page
    that never landed gets no status or body and the error ``missing``."""
    answers = latest_landings(landings).select(*PAGE_KEY, "status", "body", "error", F.lit(True).alias("_hit"))

    def fetch(wanted: DataFrame) -> DataFrame:
        error = F.when(F.col("_hit").isNull(), F.lit("missing")).otherwise(F.col("error")).alias("error")
        return wanted.select(*PAGE_KEY).join(answers, PAGE_KEY, "left").select(*PAGE_KEY, "status", "body", error)

    return fetch


def _redact(text: str | None, secret: str | None) -> str | None:
    if text is None:
        return None
    if secret:
        text = text.replace(secret, "***")
    return re.sub(r"(apiKey=)[^&\s]+", r"\1***", text)


def open_url(url: str, timeout: float, row: dict) -> Answer:
    """Send one request; an HTTP error is an answer like any other."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8"), None
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace"), f"HTTP {error.code}"


def play_recording(url: str, timeout: float, row: dict) -> Answer:
    """The answer that ``recorded_transport`` laid beside the wanted page."""
    if not row["_recorded"]:
        raise LookupError("missing")
    return None if row["_status"] is None else int(row["_status"]), row["_body"], row["_error"]


def recorded_transport(answers: DataFrame, base_url: str = "recording:", api_key: str | None = None) -> Transport:
    """Answer call ``attempt`` for a page as the recording of that call did.

    Of several recordings of one call the greatest body counts, then status,
    then error.  Calls that were not recorded get the error ``missing``.
    """
    call = [*PAGE_KEY, "attempt"]
    best = answers.groupBy(*call).agg(F.max(F.struct("body", "status", "error")).alias("_best"))
    # As text, a missing status stays apart from a number.
    laid = best.select(*call, F.lit(True).alias("_recorded"), F.col("_best.status").cast("string").alias("_status"), F.col("_best.body").alias("_body"), F.col("_best.error").alias("_error"))
    client = http_transport(base_url, api_key, opener=play_recording)
    return lambda wanted: client(wanted.join(laid, call, "left").fillna(False, ["_recorded"]))


def request_url(base_url: str, api_key: str | None, row: dict) -> str:
    """The search request for a wanted page; only later pages send ``page``, and only requests with a page size ``pageSize``."""
    params = {"q": row["topic"], "language": row["language"]}
    if api_key:
        params["apiKey"] = api_key
    if int(row["page"]) > 1:
        params["page"] = int(row["page"])
    if row.get("page_size"):
        params["pageSize"] = int(row["page_size"])
    return f"{base_url}?{urllib.parse.urlencode(params)}"


def http_transport(
    base_url: str,
    api_key: str | None,
    timeout: float = 30.0,
    concurrency: int = 4,
    tasks: int | None = None,
    opener: Callable[[str, float, dict], Answer] = open_url,
) -> Transport:
    """Call the search API for each wanted page from the executors.

    ``opener`` sends a request: it takes the URL, the timeout and the wanted
    page's row, and returns status, body and error text.  Whatever it raises
    becomes an answer with the error's text; the key is cut out of errors and
    bodies.  The wanted pages are spread over ``tasks`` tasks (default: the
    cluster's parallelism), each keeping at most ``concurrency`` calls in flight.
    """

    def one(row: dict) -> Answer:
        try:
            status, body, error = opener(request_url(base_url, api_key, row), timeout, row)
        except Exception as failure:
            status, body, error = None, None, str(failure) or type(failure).__name__
        return status, _redact(body, api_key), _redact(error, api_key)

    def fetch_partition(batches):
        import pandas as pd

        # Each group of answers leaves the task before the next is fetched.
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                for first in range(0, len(pdf), 4 * concurrency):
                    some = pdf.iloc[first : first + 4 * concurrency]
                    answers = list(pool.map(one, some.to_dict("records")))
                    out = some[PAGE_KEY].copy()
                    out["status"] = pd.array([a[0] for a in answers], dtype="Int32")
                    out["body"] = [a[1] for a in answers]
                    out["error"] = [a[2] for a in answers]
                    yield out

    def fetch(wanted: DataFrame) -> DataFrame:
        n = tasks or wanted.sparkSession.sparkContext.defaultParallelism
        return wanted.repartition(n, *PAGE_KEY).mapInPandas(fetch_partition, ANSWER_SCHEMA)

    return fetch


def fetch_pages(
    spark: SparkSession,
    requests: DataFrame,
    transport: Transport,
    landing_path: str,
    calls: int = 3,
    page_sizes: DataFrame | None = None,
) -> DataFrame:
    """Fetch every planned page of every request, landing each good body once.

    Requests use their latest settings.  Page 1 of each is fetched and
    landed; when its body is readable, pages 2..ceil(total/size) (capped by
    ``max_pages``) are fetched and landed.  ``size`` is the request's largest
    ``page_size`` in ``page_sizes``, or the service's.  A page is called up to
    ``calls`` times until its body is readable.  Returns one row per fetched
    page with its last answer and the number of calls, ``attempts``.

    Settings, page counts and the pages of each call are written to the shared
    folder, so that later calls don't work them out again.
    """
    settings = latest_settings(requests)
    if page_sizes is not None:
        asked = page_sizes.where("page_size >= 1").groupBy(*REQUEST_KEY).agg(F.max("page_size").alias("page_size"))
        settings = settings.join(asked, REQUEST_KEY, "left").fillna(PAGE_SIZE, ["page_size"])
    settings = kept(settings, "request-settings")
    sizes = [c for c in settings.columns if c == "page_size"]
    # Appending nothing makes the folder.
    spark.createDataFrame([], LANDING_SCHEMA).write.mode("append").parquet(landing_path)
    _land(spark, settings.select(*REQUEST_KEY, *sizes, F.lit(1).alias("page")), "page = 1", transport, landing_path, calls)
    first = _last_answers(_read_landed(spark, landing_path).where("page = 1"))
    counts = kept(page_counts(first, settings), "page-counts")
    rest = counts.where("n_pages > 1").select(*REQUEST_KEY, F.explode(F.sequence(F.lit(2), "n_pages")).alias("page"))
    _land(spark, rest.join(settings.select(*REQUEST_KEY, *sizes), REQUEST_KEY), "page > 1", transport, landing_path, calls)
    planned = counts.select(*REQUEST_KEY, F.coalesce("n_pages", F.lit(1)).alias("_n"))
    return (
        _last_answers(_read_landed(spark, landing_path))
        .join(planned, REQUEST_KEY)
        .where("page = 1 OR page <= _n")
        .select(*PAGE_KEY, F.col("attempt").alias("attempts"), "status", "body", "error")
    )


def _read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_path)


def _last_answers(landed: DataFrame) -> DataFrame:
    """The last answer of every landed page.

    Only pages that were called again have answers to leave out.  Their last
    calls are written first, so that Spark knows their size and doesn't shuffle
    the bodies if they are few.
    """
    call = F.struct("fetched_at", "attempt")
    calls = landed.groupBy(*PAGE_KEY).agg(F.max(call).alias("_last"), F.count("*").alias("_n"))
    again = kept(calls.where("_n > 1").drop("_n"), "last-calls")
    return landed.join(again, PAGE_KEY, "left").where(F.col("_last").isNull() | (F.col("_last") == call)).drop("_last")


def _land(spark: SparkSession, wanted: DataFrame, which: str, transport: Transport, landing_path: str, calls: int) -> None:
    """Call the wanted pages that have no readable body yet; append the answers.

    ``which`` is a condition that all wanted pages meet.  A transport that
    answers from a table reads only pages that meet it, too.
    """
    todo = wanted
    for attempt in range(1, calls + 1):
        good = _read_landed(spark, landing_path).where("readable").select(*PAGE_KEY)
        todo = kept(todo.join(good, PAGE_KEY, "left_anti"), "wanted-pages")
        if todo.isEmpty():
            return
        answers = transport(todo.where(which).withColumn("attempt", F.lit(attempt))).select(
            *PAGE_KEY,
            "status",
            "body",
            "error",
            F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("fetched_at"),
            is_readable(parse_body("body")).alias("readable"),
        )
        answers.write.mode("append").parquet(landing_path)
