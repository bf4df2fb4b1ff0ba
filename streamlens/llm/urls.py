"""URL filter: host and path rules, and a character model for the rest.

Rules decide the urls they fit. The same urls teach two smoothed variable-order
Markov models, one of accepted and one of rejected urls; the difference of
their log-likelihoods a character decides about all others, against the threshold
that tells apart best all the urls that rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.charlm import train
from streamlens.llm.columns import ascii_lower
from streamlens.llm.language import score_texts

#: Distance of the thresholds that are tried, in nats a character.
STEP = 0.001

ALLOW, BLOCK = "allow", "block"


def _split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _matched_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else NULL."""
    host, path, choices = F.col("host"), F.col("path"), []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _best_threshold(scored: DataFrame) -> int:
    """The ``step`` from which on urls are best allowed, by all rows of ``scored`` (label, step).

    It has the highest sum of the shares of allowed and of blocked urls that it judges right.
    """
    counts = scored.groupBy("step").agg(F.count_if(F.col("label") == ALLOW).alias(ALLOW),
                                        F.count_if(F.col("label") == BLOCK).alias(BLOCK)).toPandas().set_index("step")
    if not (counts[ALLOW].any() and counts[BLOCK].any()):
        return 0
    counts = counts.reindex(counts.index.union([0]), fill_value=0).sort_index()
    below = counts.cumsum() - counts
    return int((below[BLOCK] / counts[BLOCK].sum() - below[ALLOW] / counts[ALLOW].sum()).idxmax())


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio``.

    ``rules`` are (``allow`` or ``block``, ``host/path``) pairs, a short list
    that becomes one expression. A rule fits its host, all subdomains, and
    paths that begin with its own; the longest fitting rule wins. NULL urls and
    those without ``://`` have an empty host and path. Where one of the two
    models has nothing to learn from, urls that no rule fits are allowed.
    """
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)]) if rules else None
    host, path = _split_url(F.col(url))
    judged = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", _matched_rule(rules)).withColumn(
        "decided", F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string"))
    address = F.concat("host", "path").alias("text")
    taught = judged.where("decided is not null").select(F.col("decided").alias("label"), address)
    models = train(taught, letters_only=False)
    if models is None or len(models.labels) < 2:
        return judged.select(F.col("id").alias(key), "host", "path", "rule",
                             F.coalesce("decided", F.lit(ALLOW)).alias("verdict"), F.lit(0.0).alias("log_ratio"))
    ratio = F.get("entropies", F.lit(1)) - F.get("entropies", F.lit(0))  # labels sort as allow, block
    step = F.floor(ratio / STEP)
    threshold = _best_threshold(score_texts(taught, models).select("label", step.alias("step")))
    return score_texts(judged.select("id", "host", "path", "rule", "decided", address), models).select(
        F.col("id").alias(key), "host", "path", "rule",
        F.coalesce("decided", F.when(step >= threshold, F.lit(ALLOW)).otherwise(F.lit(BLOCK))).alias("verdict"),
        ratio.alias("log_ratio"))
