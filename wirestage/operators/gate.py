"""The volume gate: load a request only when enough rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wirestage.functions.time import as_timestamp
from wirestage.schemas import REQUEST_KEY


def staged_counts(staged: DataFrame) -> DataFrame:
    """Staged rows per request, repeats and incomplete rows included."""
    return staged.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def volume_gate(counts: DataFrame, settings: DataFrame) -> DataFrame:
    """One verdict per request of ``settings``.

    A request passes when its threshold is set and its staged row count is
    strictly greater (equality fails; so does a NULL threshold).  Requests
    with nothing staged count 0.  Counts of keys absent from ``settings`` are
    ignored.
    """
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return settings.select(*REQUEST_KEY, "min_rows").join(counts, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        n_rows.alias("n_rows"),
        F.col("min_rows").cast("long").alias("min_rows"),
        F.coalesce(F.col("min_rows").isNotNull() & (n_rows > F.col("min_rows")), F.lit(False)).alias("passed"),
    )


def release_passing(staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Staged rows of passing requests only (a semi-join on the request key)."""
    passing = verdicts.where(F.col("passed")).select(*REQUEST_KEY)
    return staged.join(passing, REQUEST_KEY, "left_semi")


def volume_alerts(verdicts: DataFrame, at=None) -> DataFrame:
    """One incident per failed request, with its threshold and time."""
    incident_at = as_timestamp(at)
    threshold = F.coalesce(F.col("min_rows").cast("string"), F.lit("unset"))
    message = F.format_string(
        "Volume gate failed for request %s / %s / %s: %s rows staged, threshold %s (needs more), at %s UTC",
        F.col("batch_id"),
        F.col("topic"),
        F.col("language"),
        F.col("n_rows").cast("string"),
        threshold,
        F.date_format(F.col("incident_at"), "yyyy-MM-dd HH:mm:ss"),
    )
    failed = verdicts.where(~F.col("passed")).withColumn("incident_at", incident_at)
    return failed.select(*REQUEST_KEY, "n_rows", "min_rows", "incident_at", message.alias("message"))
