"""Secret scan: credential patterns plus a sliding-window entropy test.

Patterns find assignments, cloud access keys and long hexadecimal runs. The
entropy test looks at other long unbroken strings: a window slides over each
candidate, the count of the leaving and of the entering character updates the
window's Shannon entropy, and the densest window decides against a threshold
set per character class. Everything is built-in column expressions, evaluated
inside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.columns import let

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class CharClass:
    """Candidate strings of one alphabet, and the entropy that marks a secret."""

    pattern: str
    must_have: str
    window: int
    bits: float


CLASSES = (
    CharClass(r"[0-9A-Fa-f]{24,}", r"[0-9]", 24, 2.9),
    CharClass(r"[A-Za-z0-9+/_=-]{24,}", r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", 24, 3.9),
)

#: Parts of a candidate that are known to be harmless: identifiers in
#: 8-4-4-4-12 form, a cloud provider's documentation sample, placeholder words
#: and runs of one character.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"(?i)example|placeholder|changeme",
    r"(.)\1{7,}",
)

SPAN = "array<struct<start:int,end:int>>"


def _spans(text: Column, pattern: str, found: Column, matched, keep=None) -> Column:
    """Code-point spans of ``found``, all leftmost non-overlapping matches of ``pattern``.

    The lengths of what lies between the matches give their places, so the text
    is read twice, however many matches it has.
    """
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    gaps = F.slice(F.transform(F.split(text, pattern), F.length), 1, F.size(found))
    placed = F.zip_with(found, gaps, lambda match, gap: F.struct(
        gap.alias("gap"), F.length(matched(match)).alias("length"), (keep(match) if keep else F.lit(True)).alias("keep")))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["keep"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(
        F.aggregate(placed, begin, step, lambda done: done["spans"]))


def window_entropy(string: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters.

    Keeps the sum of c * log2(c) over the window's character counts c; only
    the counts of the leaving and the entering character change it.
    """
    part = lambda count: F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))
    begin = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(done: Column, i: Column) -> Column:
        shared = F.substring(string, F.greatest(i - window + 2, F.lit(1)), F.least(i, F.lit(window - 1)))
        count = lambda char: F.length(shared) - F.length(F.replace(shared, char, F.lit("")))
        entering = count(F.substring(string, i + 1, F.lit(1)))
        leaving = count(F.substring(string, i - window + 1, F.lit(1)))
        total = (done["sum"] + part(entering + 1) - part(entering)
                 + F.when(i >= window, part(leaving) - part(leaving + 1)).otherwise(F.lit(0.0)))
        return let(total, lambda now: F.struct(now.alias("sum"), F.when(
            i >= window - 1, F.greatest(done["best"], F.log2(F.lit(float(window))) - now / window))
            .otherwise(done["best"]).alias("best")))

    return F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), begin, step, lambda done: done["best"])


def _dense_spans(text: Column, kind: CharClass, allowed: tuple[str, ...]) -> Column:
    def secret(candidate: Column) -> Column:
        left = candidate
        for pattern in allowed:
            left = F.regexp_replace(left, pattern, "")
        return let(left, lambda rest: rest.rlike(kind.must_have) & (window_entropy(rest, kind.window) >= kind.bits))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
               lambda found: _spans(text, kind.pattern, found, lambda match: match, secret))


def _labelled(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _add_apart(known: Column, new: Column) -> Column:
    """``known`` and those of ``new`` that overlap none of them."""
    return let(known, lambda old: F.concat(old, F.filter(new, lambda s: ~F.exists(
        old, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))


def secret_spans(docs: DataFrame, classes: tuple[CharClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: pattern spans, entropy spans and their listing.

    Offsets count code points and ends are exclusive. The allow-list holds
    for the entropy test alone: what it matches is cut out, and the rest of the
    candidate is tested. An entropy span that overlaps a pattern span, or a
    span of an earlier class, is not listed again. NULL and empty texts have no
    spans. Repeated rows are scanned one by one; other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = let(F.arrays_zip(
        F.regexp_extract_all(body, F.lit(ASSIGNMENT), F.lit(0)).alias("whole"),
        F.regexp_extract_all(body, F.lit(ASSIGNMENT), F.lit(1)).alias("value")),
        lambda found: _spans(body, ASSIGNMENT, found, lambda m: m["whole"], lambda m: F.length(m["value"]) >= 8))
    simple = lambda pattern: let(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
                                 lambda found: _spans(body, pattern, found, lambda match: match))
    found = docs.select(
        F.col(key), assigned.alias("assign"), simple(ACCESS_KEY).alias("access"), simple(HEX_RUN).alias("hex"),
        *[_dense_spans(body, kind, allowed).alias(f"dense{i}") for i, kind in enumerate(classes)])
    base = F.concat(*[_labelled(F.col(kind), i) for i, kind in enumerate(KINDS[:3])])
    every = base
    for i in range(len(classes)):
        every = _add_apart(every, _labelled(F.col(f"dense{i}"), KINDS.index("entropy")))
    return found.select(
        key, *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_digest(base), 256).alias("base_sha256"), _digest(every).alias("spans"))
