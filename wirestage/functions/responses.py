"""Decoding of raw response bodies of the search API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from wirestage.schemas import PAGE_SIZE, RESPONSE_TYPE


# What the JSON standard forbids makes a body unreadable.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(body: Column, kind: T.DataType) -> Column:
    """The body as a struct of ``kind``, or NULL if it is anything but one JSON object.

    The reader stops after the first value it finds.  Inside brackets that is
    the whole body: a brace too many or a second object shows.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(kind), STRICT)
    # The lambda binds the decoded value, so that the body is read once.
    return F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def parse_body(body="body") -> Column:
    """The body decoded with the declared response schema.

    Raw UTF-8 and ASCII-escaped (``\\u00e9``) bodies decode alike.  A
    ``totalResults`` that is not a JSON integer decodes to NULL, and so does
    a body that isn't exactly one JSON object.
    """
    return _only_object(F.col(body) if isinstance(body, str) else body, RESPONSE_TYPE)


def answer_of(pages: DataFrame) -> Column:
    """The decoded body: column ``answer`` where it was decoded before."""
    return F.col("answer") if "answer" in pages.columns else parse_body("body")


def is_readable(parsed: Column) -> Column:
    """A body is readable when it is a JSON object with an integer total."""
    return F.coalesce(parsed["totalResults"].isNotNull(), F.lit(False))


def response_class(parsed: Column) -> Column:
    """``empty``, ``single_page``, ``multi_page`` or ``error`` from the total."""
    total = parsed["totalResults"]
    return (
        F.when(~is_readable(parsed), F.lit("error"))
        .when(total == 0, F.lit("empty"))
        .when(total <= PAGE_SIZE, F.lit("single_page"))
        .otherwise(F.lit("multi_page"))
    )


def unreadable_reason(body: Column, parsed: Column) -> Column:
    """Why a landing cannot be read, or NULL when it can.

    ``no_body`` when nothing came back, ``bad_json`` when the body is not a
    JSON object (cut off or malformed), ``no_total`` when the object has no
    integer ``totalResults`` (error bodies).
    """
    return (
        F.when(is_readable(parsed), F.lit(None))
        .when(body.isNull(), F.lit("no_body"))
        .when(_only_object(body, T.StructType([T.StructField("status", T.StringType())])).isNull(), F.lit("bad_json"))
        .otherwise(F.lit("no_total"))
    )
