"""Publish-time parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO 8601 date and time with an optional fraction of up to six digits and an
# optional zone (Z or +HH:MM / -HH:MM).  Anything else is unreadable.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_published(c) -> Column:
    """Raw ``publishedAt`` text to a UTC timestamp, NULL when unreadable.

    Text without a zone is read as UTC whatever the session zone is.  Bad
    text (``unknown``, ``05/03/2024 10:00``, ``''``, impossible dates) never
    fails the job; it gives NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def as_timestamp(value) -> Column:
    """A fixed instant as a timestamp literal, read as UTC when it has no zone.

    Accepts ISO text (``2024-07-01 00:00:00``, ``2024-07-01T00:00:00Z``) or a
    ``datetime``; NULL gives the query's current time, which Spark folds to one
    value for the whole query.
    """
    import datetime as _dt

    if value is None:
        return F.current_timestamp()
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    text = str(value).strip().replace(" ", "T", 1)
    if not (text.endswith("Z") or text[-6:-5] in ("+", "-")):
        text += "Z"
    return F.lit(text).cast("timestamp")


_MICROS_PER_DAY = 86_400_000_000


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone is."""
    ts = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
