"""Quality rules for documents as one table of thresholds.

``RULES`` names a measure, its least and its greatest allowed value.  The
table is compiled into a projection of built-in expressions; no text leaves
the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

# The most frequent function words of the languages that the corpus holds.
STOP_WORDS = {
    "en": "the of and a to in is that it was for on are with as be at this from or by an not what",
    "de": "der die und das in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an einer",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se avec il",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_other_letters", "n_stop_words",
    "n_echo_words", "n_lines", "n_dup_lines", "n_repeat_words",
]

# measure, least, greatest; None: no bound.
BASE_RULES = [
    ("n_words", 10, None),
    ("100 * n_repeat_words / n_words", None, 20),
]
RULES = [
    ("word_chars / n_words", 2, 25),
    ("n_symbols / n_words", None, 0.1),
    ("n_capitals / word_chars", None, 0.3),
    ("n_echo_words / n_words", None, 0.3),
    # One more of each keeps short texts: a dozen words may hold no function
    # word, and one repeated line may be a third of the lines.
    # The lists hold languages of the Latin script only.
    ("IF(2 * n_other_letters > word_chars, NULL, n_stop_words + 1) / n_words", 0.02, None),
    ("(n_dup_lines - 1) / n_lines", None, 0.3),
]

# Sorted windows with equal neighbours occur at least twice.  Their places,
# sorted again, each cover the words up to the next one, a window at most.
REPEATED_WORDS = f"""
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
        transform(array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))), s ->
            transform(array(sort_array(transform(
                filter(transform(s, (x, k) -> struct(x.i AS i, x.h <=> get(s, k - 1).h OR x.h <=> get(s, k + 1).h AS twice)), x -> x.twice),
                x -> x.i))), places ->
                aggregate(transform(places, (i, k) -> least({WINDOW}, coalesce(get(places, k + 1) - i, {WINDOW}))), 0L, (n, c) -> n + c)
            )[0])[0]
    END"""


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add the measures that rules compare; a null text has no words."""
    lower = {w for words in STOP_WORDS.values() for w in words.split()}
    stop_words = sorted(lower | {w.capitalize() for w in lower})
    text = F.coalesce("text", F.lit(""))
    # Input columns stay packed, so that none has the name of a step in between.
    others = [c for c in documents.columns if c.lower() not in MEASURES]
    packed = documents.select(F.struct(*others).alias("row"), "text")
    return (
        packed.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)))
        .withColumn("pairs", F.expr("zip_with(words, slice(words, 2, size(words)), (v, w) -> xxhash64(v, w))"))
        .withColumn("fours", F.expr("zip_with(pairs, slice(pairs, 3, size(words)), (v, w) -> xxhash64(v, w))"))
        .withColumn("fives", F.expr("zip_with(fours, slice(words, 5, size(words)), (v, w) -> xxhash64(v, w))"))
        .withColumn("windows", F.expr(f"slice(fives, 1, greatest(size(words) - {WINDOW - 1}, 0))"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
        .withColumn("n_other_letters", F.regexp_count(text, F.lit(r"[\p{L}&&[^\x00-\u024F]]")).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long"))
        .withColumn("n_echo_words", F.expr("size(filter(zip_with(words, slice(words, 2, size(words)), (v, w) -> v = w), same -> same))").cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", F.expr(REPEATED_WORDS))
        .select("row.*", *MEASURES)
    )


def fails(rules: list[tuple]) -> Column:
    """True if a measure lies outside its bounds; a ratio over nothing passes."""
    checks = [F.expr(f"({m}) < {least}") for m, least, _ in rules if least is not None]
    checks += [F.expr(f"({m}) > {greatest}") for m, _, greatest in rules if greatest is not None]
    return reduce(lambda a, b: a | b, (F.coalesce(check, F.lit(False)) for check in checks))


def apply_rules(documents: DataFrame) -> DataFrame:
    """Documents with their measures, ``base_failed`` and ``kept``.

    Input columns named like a measure are replaced.  Rows are judged one by
    one, so repeated rows get equal results; null and empty texts fail.
    """
    guarded = [(m.replace("/ ", "/ nullif(") + ", 0)" if "/" in m else m, least, most) for m, least, most in BASE_RULES]
    others = [(m.replace("/ ", "/ nullif(") + ", 0)" if "/" in m else m, least, most) for m, least, most in RULES]
    return (
        measure_texts(documents)
        .withColumn("base_failed", fails(guarded))
        .withColumn("kept", ~F.col("base_failed") & ~fails(others))
    )
