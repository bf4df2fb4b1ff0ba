"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed by cell, a combination of source, language and topic. The
cells' weights are raked to one marginal after the other until all of them
hold; a document is then drawn with the probability of its cell.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Raking ends when no marginal is off by more than this share, or after this many sweeps
#: (some targets cannot all be met).
CLOSE, SWEEPS = 0.001, 40
#: Cells (under 200 bytes each) that are sent to every executor at most; with
#: more of them documents and cells meet in a shuffle.
BROADCAST_CELLS = 100_000
#: Scales between weights and probabilities that are tried at once.
SCALES = 64


def text_measures(topics: int = 8):
    """A column function from texts to ``tokens``, their words, and ``topic``.

    The topic comes from word choice: long words carry the subject, and their
    first bytes stand for word families. Families are dealt into classes, and
    the class with most of the long words is the topic; -1 without long words.
    """

    @F.pandas_udf("tokens double, topic int")
    def measures(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            classes = [0] * topics
            for family, n in Counter([word[:3] for word in words if len(word) >= 8]).items():
                classes[crc32(family.lower()) % topics] += n
            most = max(classes)
            rows.append((float(max(1, len(words))), classes.index(most) if most else -1))
        return pd.DataFrame(rows, columns=["tokens", "topic"])

    return measures


def tempered_targets(cells: DataFrame, by: str, power: float) -> DataFrame:
    """Shares of each value of ``by``, its token share raised to ``power``."""
    return cells.groupBy(by).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def given_targets(cells: DataFrame, by: str, weights: Mapping[str | None, float]) -> DataFrame:
    """Target frame from weights by value; values that are not named get none."""
    return cells.sparkSession.createDataFrame([(value, float(weight)) for value, weight in weights.items() if weight > 0],
                                              f"{by} string, target double")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` (the target columns, tokens) with the ``weight`` of a token.

    Each target frame has its column and a ``target`` above 0; targets are
    scaled to add up to the tokens. A cell with a value that has no target gets
    weight 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    raked = cells.withColumn("weight", F.lit(1.0))
    for by, target in targets.items():
        goals = target.select(F.col(by).alias("_by"), (
            F.col("target") / F.sum("target").over(Window.partitionBy()) * total).alias(f"_goal_{by}"))
        raked = raked.join(goals, raked[by].eqNullSafe(goals["_by"]), "left").drop("_by")
    for _ in range(sweeps):
        for by in targets:
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(by))
            raked = raked.withColumn(f"_now_{by}", now).withColumn("weight", F.when(F.col(f"_now_{by}") > 0, F.coalesce(
                F.col("weight") * F.col(f"_goal_{by}") / F.col(f"_now_{by}"), F.lit(0.0))).otherwise(0.0))
        raked = raked.checkpoint()
        # What each marginal was before its own turn tells how far it had drifted.
        off = [F.max(F.when(F.col("weight") > 0, F.abs(F.col(f"_now_{by}") / F.col(f"_goal_{by}") - 1))) for by in targets]
        if max((x or 0 for x in raked.agg(*off).first()), default=0) <= CLOSE:
            break
    return raked.select(*cells.columns, "weight")


def _scale(raked: DataFrame, wanted: float) -> float:
    """The factor on weights with which ``wanted`` tokens are drawn; probabilities end at 1."""
    low, high = 2.0 ** -40, 2.0 ** 40
    while high / low > 1.0001:
        tried = [low * (high / low) ** (i / SCALES) for i in range(SCALES + 1)]
        drawn = raked.agg(*[F.sum(F.least(F.lit(1.0), F.col("weight") * s) * F.col("tokens")) for s in tried]).first()
        place = next((i for i, tokens in enumerate(drawn) if (tokens or 0) >= wanted), SCALES)
        low, high = tried[max(place - 1, 0)], tried[max(place, 1)]
    return high


def mix(docs: DataFrame, marginals: Sequence[str], keep: float = 0.5, power: float = 0.7, text: str = "text",
        key: str = "doc_id", seed: int = 11, targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """A sample of the documents whose tokens follow the target marginals.

    About ``keep`` of all tokens are drawn. A marginal is a column of ``docs``
    or ``topic``, which is taken from the text. ``targets`` gives weights by
    value for some marginals; values that it leaves out are not drawn. The others
    aim at the present token shares raised to ``power``, which gives small
    sources more room.
    Columns stay, and the document's ``sampling_probability`` is added. NULL is
    a value of its own. Texts without words count as one token. The draw
    depends on key, text and seed only, so repeated rows go or stay together.
    """
    own = docs.drop("sampling_probability")
    placed = own.withColumn("_measures", text_measures()(F.col(text)))
    values = [(F.col("_measures.topic") if by == "topic" and by not in own.columns else F.col(by)).cast("string")
              .alias(f"_by_{i}") for i, by in enumerate(marginals)]
    names = [f"_by_{i}" for i in range(len(marginals))]
    cells = placed.select(*values, "_measures.tokens").groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    given = targets or {}
    raked = rake(cells, {name: given_targets(cells, name, given[by]) if by in given else tempered_targets(cells, name, power)
                         for by, name in zip(marginals, names)})
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale = _scale(raked, keep * total)
    chance = raked.select(*[F.col(n).alias(f"{n}_cell") for n in names],
                          F.least(F.lit(1.0), F.col("weight") * scale).alias("sampling_probability"))
    if cells.count() <= BROADCAST_CELLS:
        chance = F.broadcast(chance)
    placed = placed.select(*own.columns, *values)
    same = F.lit(True)
    for name in names:
        same = same & placed[name].eqNullSafe(chance[f"{name}_cell"])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    return placed.join(chance, same).where(draw < F.col("sampling_probability")).select(
        *own.columns, "sampling_probability")
