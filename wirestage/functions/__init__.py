"""Column expressions: pure functions from Columns to Columns."""

from wirestage.functions.text import (
    ASCII_WHITESPACE_RUN,
    is_blank,
    lower_text,
    normalize_topic,
    tokenize,
    word_count,
)
from wirestage.functions.time import parse_published
from wirestage.functions.responses import (
    is_readable,
    parse_body,
    response_class,
    unreadable_reason,
)

__all__ = [
    "ASCII_WHITESPACE_RUN",
    "is_blank",
    "lower_text",
    "normalize_topic",
    "tokenize",
    "word_count",
    "parse_published",
    "is_readable",
    "parse_body",
    "response_class",
    "unreadable_reason",
]
