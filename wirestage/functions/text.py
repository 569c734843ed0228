"""Text functions over article content and topics.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A maximal run of ASCII white space: space, tab, LF, VT, FF, CR.  U+00A0 and
# other Unicode spaces are not in it.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

_EDGE_WHITESPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+\\z"
_ONLY_WHITESPACE = "^[ \\t\\n\\x0B\\f\\r]*\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c) -> Column:
    """Unicode lower case of the text; NULL stays NULL."""
    return F.lower(_col(c))


def tokenize(c) -> Column:
    """Lower-cased text split at every run of ASCII white space.

    Empty leading and trailing pieces are kept, so ``''`` gives ``['']`` and
    ``' '`` gives ``['', '']``.  Punctuation stays inside words.
    """
    return F.split(lower_text(c), ASCII_WHITESPACE_RUN, -1)


def word_count(c, null_value: int | None = -1) -> Column:
    """Number of pieces of the text split at runs of ASCII white space.

    Empty end pieces count, so ``''`` is 1 and ``' '`` is 2.  NULL text gives
    ``null_value`` (-1 by default; pass None to keep NULL for averaging).
    Case cannot change the count, so the text is not lower-cased first.
    """
    n = F.size(F.split(_col(c), ASCII_WHITESPACE_RUN, -1))
    counted = F.when(_col(c).isNotNull(), n)
    if null_value is None:
        return counted.cast("int")
    return F.coalesce(counted, F.lit(null_value)).cast("int")


def is_blank(c) -> Column:
    """True when the text is not NULL but empty or only ASCII white space."""
    return _col(c).isNotNull() & _col(c).rlike(_ONLY_WHITESPACE)


def normalize_topic(c) -> Column:
    """Topic with surrounding ASCII white space removed, lower-cased.

    Merges spelling variants such as ``'Open Data'`` and ``' open data '``.
    """
    return F.lower(F.regexp_replace(_col(c), _EDGE_WHITESPACE, ""))
