"""Landed pages and request settings: picking what counts, planning pages.

A request is ``(batch_id, topic, language)``.  Pages can land more than
once; only the latest landing of a page counts.  Requests can be repeated or
rerun; only their latest settings count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wirestage.functions.responses import answer_of, is_readable
from wirestage.schemas import PAGE_KEY, PAGE_SIZE, REQUEST_KEY


def latest_landings(pages: DataFrame) -> DataFrame:
    """The latest landing of every page: latest ``fetched_at``, ties by the
    greatest body (NULL lowest).

    A grouped ``max`` over a struct rather than a window: the partial
    aggregate collapses repeated landings before the shuffle, so a page that
    landed very many times does not pile up in one task.
    """
    winner = F.max(F.struct("fetched_at", "body", "status", "error")).alias("_w")
    return pages.groupBy(*PAGE_KEY).agg(winner).select(
        *PAGE_KEY,
        F.col("_w.fetched_at").alias("fetched_at"),
        F.col("_w.status").alias("status"),
        F.col("_w.body").alias("body"),
        F.col("_w.error").alias("error"),
    )


def latest_settings(requests: DataFrame) -> DataFrame:
    """One row per request key with the settings of its latest request row.

    Latest ``requested_at`` wins; ties go to the larger ``min_rows``, then the
    larger ``max_pages``, NULL lowest.  One row per request key, far smaller
    than the pages or articles it is joined to.
    """
    latest = F.max(F.struct("requested_at", "min_rows", "max_pages")).alias("_s")
    return requests.groupBy(*REQUEST_KEY).agg(latest).select(
        *REQUEST_KEY,
        F.col("_s.requested_at").alias("requested_at"),
        F.col("_s.min_rows").alias("min_rows"),
        F.col("_s.max_pages").alias("max_pages"),
    )


def page_counts(latest: DataFrame, settings: DataFrame) -> DataFrame:
    """Planned page count of every request from its latest page 1.

    ``total_results`` is page 1's reported total and ``n_pages`` is
    ``ceil(total / 100)``, capped by ``max_pages`` unless that is NULL.  Both
    are NULL when page 1 never landed or its latest landing is unreadable.
    One row per request of ``settings``; a column ``page_size`` there replaces
    the service's usual page size.
    """
    size = F.col("page_size") if "page_size" in settings.columns else F.lit(PAGE_SIZE)
    first = latest.where(F.col("page") == 1).select(
        *REQUEST_KEY, answer_of(latest).alias("_p")
    )
    first = first.select(
        *REQUEST_KEY,
        F.when(is_readable(F.col("_p")), F.col("_p.totalResults")).alias("total_results"),
    )
    # least/greatest skip NULLs, so the unknown total is handled first: a
    # missing or unreadable page 1 leaves the count NULL, never the cap.
    # The cap applies before the count is narrowed, so an absurd total of a
    # capped request is harmless; without a cap it leaves the count NULL.
    n = F.ceil(F.col("total_results") / size).cast("long")
    capped = F.when(F.col("max_pages").isNull(), n).otherwise(F.least(n, F.col("max_pages")))
    n_pages = F.when(F.col("total_results").isNotNull(), F.greatest(capped, F.lit(0)))
    return settings.join(first, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        "max_pages",
        "min_rows",
        "total_results",
        n_pages.try_cast("int").alias("n_pages"),
    )


def plan_pages(counts: DataFrame) -> DataFrame:
    """One row per page a request fetches, numbered 1..n_pages.

    Requests with no pages (a total of 0, a missing or unreadable page 1)
    give no rows; ``sequence`` is only built for a positive count.
    """
    return counts.where(F.col("n_pages") > 0).select(
        *REQUEST_KEY,
        F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page"),
        "total_results",
        "n_pages",
    )


def counted_landings(latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Latest landings of the pages each request's plan counts (1..n).

    Pages of requests missing from the settings, and pages beyond the plan,
    are left out.  The per-request side is one row per request; adaptive
    execution broadcasts it when its measured size allows.
    """
    planned = counts.where(F.col("n_pages") > 0).select(*REQUEST_KEY, "n_pages")
    return latest.join(planned, REQUEST_KEY, "inner").where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("n_pages"))
    ).drop("n_pages")
