"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression, so the whole rule set runs
inside one scan, without user functions, joins or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.columns import covered_length, let, space_words

REPEAT_WINDOW = 5

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this",
    "de": "der die und das den nicht von mit ist des",
    "fr": "le les et une est que dans pour du de la",
    "es": "el los las y en por con para del se de la que",
}


@dataclass(frozen=True)
class Rule:
    """A measure's allowed range, for texts of at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", at_least=2.0, at_most=15.0),
    Rule("symbols_per_word", at_most=0.1),
    Rule("upper_share", at_most=0.4, from_words=20),
    Rule("dup_line_share", at_most=0.5, from_words=50),
    Rule("stop_word_share", at_least=0.02, from_words=50),
)


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text."""

    def spans(pairs: Column) -> Column:
        """Sorted word spans of the windows that share their hash with a neighbour."""
        same = lambda p, j: F.coalesce(F.get(pairs, j)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(pairs, lambda p, j: same(p, j - 1) | same(p, j + 1)), lambda p: F.struct(
                p["i"].alias("start"), (p["i"] + REPEAT_WINDOW).alias("end"))))

    def of_hashes(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(by_hash, lambda pairs: covered_length(spans(pairs)))

    none = F.lit(0).cast("long")
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)]))
    repeated = let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(of_hashes(hashes)))
    return F.when(F.size(words) <= REPEAT_WINDOW, none).otherwise(repeated)


def _measures(text: Column, words: Column, stop: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda column: column.cast("long")
    return F.struct(
        count(F.size(words)).alias("n_words"),
        count(F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))).alias("word_chars"),
        count(F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        let(lines, lambda x: F.struct(
            count(F.size(x)).alias("n_lines"),
            count(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        _repeated_words(words).alias("n_repeat_words"),
        count(F.length(F.regexp_replace(text, r"\P{Lu}+", ""))).alias("n_upper"),
        F.when(stop.isNotNull(), count(F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w)))))).alias("n_stop"))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id",
                     language: str | None = None, stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """One row per input row: its measures, the rules it breaks and a verdict.

    The base rule fails texts of under 10 words, and texts with over a fifth
    of their words in repeated 5-word windows; the table adds its own ranges.
    NULL and empty texts have no words and fail the base rule. The rule on stop
    words holds for texts whose ``language`` column names a list; without that
    column it is not applied. Repeated rows are judged one by one, and other
    columns are not read, so their names cannot clash.
    """
    stop = F.lit(None).cast("array<string>")
    for name, listed in stop_words.items() if language else ():
        stop = F.when(F.col(language) == name, F.array(*[F.lit(word) for word in listed.split()])).otherwise(stop)
    body = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(F.col(key), let(space_words(body), lambda words: _measures(body, words, stop)).alias("m"))
    m = F.col("m")
    words = F.greatest(m["n_words"], F.lit(1))
    values = {
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "upper_share": m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)),
        "dup_line_share": m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1)),
        "stop_word_share": m["n_stop"] / words,
    }

    def broken(rule: Rule) -> Column:
        value, outside = values[rule.measure], F.lit(False)
        if rule.at_least is not None:
            outside = outside | (value < rule.at_least)
        if rule.at_most is not None:
            outside = outside | (value > rule.at_most)
        return F.when(outside & (m["n_words"] >= rule.from_words), F.lit(rule.measure))

    base = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    failed = F.array_compact(F.array(*[broken(rule) for rule in rules])) if rules else F.array().cast("array<string>")
    return measured.select(
        key, m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("broken_rules"))
