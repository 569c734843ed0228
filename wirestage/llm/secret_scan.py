"""Finding secrets in texts: fixed patterns and a character Markov model.

Patterns find assignments to names like ``password``, access key ids and
long hexadecimal strings.  For other long tokens, two first-order Markov
models over characters, one of random strings and one of ordinary
identifiers, are compared by their log-likelihood ratio.  Texts stay inside
Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
STATES = len(ALPHABET) + 1
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_.-]{7,}"


def bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine) -> Column:
    """Each of some integers combined with all before it; ``combine`` must bear a null as its second value.

    Adding to an array copies it.  So the values are cut into stretches, as
    many as each is long, and the end of each stretch is carried on afterwards.
    """

    def along(some: Column) -> Column:
        return F.aggregate(some, F.expr("cast(array() AS array<int>)"), lambda done, x: F.concat(done, F.array(combine(x, F.get(done, F.size(done) - 1)))))

    def carried(stretches: Column, ends: Column) -> Column:
        return F.flatten(F.transform(stretches, lambda s, i: F.transform(s, lambda x: combine(x, F.get(ends, i - 1)))))

    def cut(all_values: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        starts = F.when(F.size(all_values) > 0, F.sequence(F.lit(1), F.size(all_values), F.greatest(length, F.lit(1))))
        return F.transform(F.coalesce(starts, F.expr("cast(array() AS array<int>)")), lambda start: along(F.slice(all_values, start, F.greatest(length, F.lit(1)))))

    return bound(
        bound(values, cut),
        lambda stretches: bound(along(F.transform(stretches, lambda s: F.get(s, F.size(s) - 1))), lambda ends: carried(stretches, ends)),
    )


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches: ``start``, ``end``, ``value`` of a group.

    What lies between the matches gives their places, in code points.
    """
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    values = F.regexp_extract_all(text, regex, F.lit(group))
    # The text behind the last match has no match of its own.
    steps = F.filter(F.zip_with(gaps, sizes, lambda gap, size: gap + size), lambda n: n.isNotNull())
    ends = running(steps, lambda x, before: x + F.coalesce(before, F.lit(0)))
    found = F.transform(
        F.arrays_zip(ends.alias("end"), sizes.alias("size"), values.alias("value")),
        lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["value"].alias("value")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.expr("cast(array() AS array<struct<start:int,end:int,value:string>>)"))


def labelled_samples(documents: DataFrame, sample_documents: int = 10_000) -> DataFrame:
    """``token`` and ``secret``: strings the patterns find, and ordinary identifiers.

    They come from about ``sample_documents`` documents, chosen by a hash of
    ``doc_id``; the models have a few thousand parameters.
    """
    share = min(1.0, sample_documents / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))]
    random = chosen.select(F.explode(F.flatten(F.array(*found))).alias("token"), F.lit(True).alias("secret"))
    plain = chosen.where(~F.col("text").rlike("|".join((ACCESS, HEX, ASSIGN)))).select(
        F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("token"), F.lit(False).alias("secret")
    )
    return random.where(F.length("token") >= 6).union(plain)


def states(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train_markov(samples: DataFrame, prior: float = 1.0) -> list[float]:
    """Log ratio of each transition's chance, random over ordinary.

    Takes labelled ``token`` rows; entry ``a * STATES + b`` is the step from
    character ``a`` to ``b``.  ``prior`` is added to every count.  There are
    far more ordinary strings, so a step that neither class shows speaks for
    a random one.
    """
    steps = F.expr(f"transform(slice(s, 2, greatest(size(s) - 1, 0)), (b, i) -> s[i] * {STATES} + b)")
    counts = samples.select("secret", states(F.col("token")).alias("s")).select("secret", F.explode(steps).alias("step"))
    # At most two classes by STATES squared rows.
    rows = counts.groupBy("secret", "step").count().collect()
    count = {(secret, step): n for secret, step, n in rows}
    total = {(secret, a): sum(count.get((secret, a * STATES + b), 0) for b in range(STATES)) for secret in (True, False) for a in range(STATES)}

    def chance(secret: bool, a: int, b: int) -> float:
        return (count.get((secret, a * STATES + b), 0) + prior) / (total[secret, a] + prior * STATES)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(STATES) for b in range(STATES)]


def find_secrets(documents: DataFrame, model: list[float], least_ratio: float = 25.0) -> DataFrame:
    """Documents with ``secrets``: structs of ``start``, ``kind``, ``end`` and ``score``.

    Offsets count code points and ends are exclusive.  Kinds index ``KINDS``;
    pattern spans always stay, and a token that touches none of them is added
    as ``random`` if its log-likelihood ratio, its ``score``, exceeds
    ``least_ratio``: file and function names reach about 15, random strings of
    24 letters 50 and more.  A null text has no secrets; an input column called
    ``secrets`` is replaced.  A text is held whole, with its matches.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def spans(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    def ratio(token: Column) -> Column:
        steps = F.zip_with(states(token), F.slice(states(token), 2, F.length(token)), lambda a, b: F.get(table, a * STATES + b))
        return F.aggregate(steps, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))

    def is_random(span: Column) -> Column:
        return span["kind"] == KINDS.index("random")

    def free(found: Column) -> Column:
        """Pattern spans, and tokens that no pattern span before or behind them reaches."""
        reached = running(F.transform(found, lambda s: F.when(is_random(s), 0).otherwise(s["end"])), F.greatest)
        following = F.reverse(running(F.reverse(F.transform(found, lambda s: F.when(~is_random(s), s["start"]))), F.least))
        placed = F.arrays_zip(found.alias("span"), reached.alias("reached"), following.alias("following"))
        apart = F.filter(placed, lambda p: ~is_random(p["span"]) | ((p["reached"] <= p["span"]["start"]) & (F.coalesce(p["following"], p["span"]["end"]) >= p["span"]["end"])))
        return F.transform(apart, lambda p: p["span"])

    def scored(span: Column) -> Column:
        score = F.when(is_random(span), ratio(span["value"]))
        return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), score.alias("score"))

    assigned = F.filter(matches(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= 6)
    every = F.concat(spans(0, assigned), spans(1, matches(text, ACCESS)), spans(2, matches(text, HEX)), spans(3, matches(text, TOKEN)))
    secrets = F.filter(F.transform(bound(F.sort_array(every), free), scored), lambda s: (s["kind"] < 3) | (s["score"] > least_ratio))
    return documents.select(*[c for c in documents.columns if c.lower() != "secrets"], secrets.alias("secrets"))
