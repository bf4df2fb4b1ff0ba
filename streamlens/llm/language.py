"""Language identification by character language models.

Each language has a Kneser-Ney model; a text gets the language under which its
cross-entropy, in nats a character, is lowest. A sample of labelled texts
calibrates the score. All of them set, for each language and length, the
cross-entropy above which a text is rejected as being in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.charlm import CharModels, StoredModels, train

#: Labelled texts that calibrate the score, at most (about).
CALIBRATION_TEXTS = 5_000
#: Rejection starts this many times above what this share of a language's texts stays below.
REJECT_MARGIN = 1.2
USUAL_SHARE = 0.99
#: A Spark string has fewer than 2 ** 31 letters.
LENGTH_CLASSES = 31


def score_texts(rows: DataFrame, models: CharModels | StoredModels) -> DataFrame:
    """``rows`` (any columns, text) with text replaced by cross-entropies."""
    if isinstance(models, StoredModels):
        return models.score(rows)
    held = rows.sparkSession.sparkContext.broadcast(models)
    kept = [field for field in rows.schema.fields if field.name != "text"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entropies, letters = held.value.cross_entropies(batch["text"])
            yield batch.drop(columns="text").assign(entropies=list(entropies), letters=letters)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.select(*[f.name for f in kept], "text").mapInPandas(score, f"{schema}, entropies array<double>, letters long")


def _calibrate(sample: pd.DataFrame, labels: list[str]) -> float:
    """Sharpness of the score with the best likelihood."""
    sample = sample[sample["letters"] > 0]
    if not len(sample):
        return 10.0
    entropies = np.stack(sample["entropies"].to_numpy())
    own = sample["label"].map({label: i for i, label in enumerate(labels)}).to_numpy()

    def likelihood(sharpness: float) -> float:
        odds = -sharpness * (entropies - entropies.min(axis=1, keepdims=True))
        return float((odds[np.arange(len(own)), own] - np.log(np.exp(odds).sum(axis=1))).mean())

    return float(max((0.5, 1, 2, 4, 8, 16, 32), key=likelihood))


def _length_class() -> Column:
    return F.floor(F.log2(F.greatest("letters", F.lit(1)))).cast("int")


def _rejection_bounds(scored: DataFrame, labels: list[str]) -> list[list[float]]:
    """Per language and length class, the cross-entropy above which texts are in none.

    Short texts vary more, so each doubling of the letters is a class of its
    own. One with too few texts for a percentile takes the bound of the next
    shorter class that has enough. If there is none, its bound is twice what is
    usual in it or in the language, whichever is more.
    """
    places = F.create_map(*[F.lit(x) for i, label in enumerate(labels) for x in (label, i)])
    usual = scored.where("letters > 0").select(
        "label", _length_class().alias("size"), F.get("entropies", F.element_at(places, F.col("label"))).alias("entropy")
    ).rollup("label", "size").agg(F.percentile_approx("entropy", USUAL_SHARE, 10_000).alias("usual"),
                                  F.count("entropy").alias("texts"))
    found = {(r.label, r["size"]): r for r in usual.where("label is not null").collect()}
    bounds = []
    for label in labels:
        own, known = [], None
        for size in range(LENGTH_CLASSES):
            texts = found.get((label, size))
            if texts and texts.texts * (1 - USUAL_SHARE) >= 1:
                known = texts.usual * REJECT_MARGIN
            near = [r.usual for r in (texts, found.get((label, None))) if r]
            own.append(known or 2 * max(near, default=float("inf")))
        bounds.append(own)
    return bounds


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "lang",
                       key: str = "doc_id") -> DataFrame:
    """One row per document: ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Models learn from all rows of ``labelled`` that have a text and a language.
    A text that is NULL or holds no letter is ``und`` with score 0 and
    rejected, as are all texts if nothing is labelled. Of languages that tie,
    the first by name is taken. Rows that repeat are judged one by one; other
    columns are not read.
    """
    taught = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull())
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    models = train(taught, letters_only=True)
    if models is None:
        return rows.select(F.col("id").alias(key), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    share = min(1.0, CALIBRATION_TEXTS / max(1, taught.select("label").count()))
    known = taught.where(F.col("label").isin(models.labels))
    sharpness = _calibrate(score_texts(known.sample(share, seed=7), models).toPandas(), models.labels)
    bounds = F.array(*[F.array(*[F.lit(bound) for bound in own])
                       for own in _rejection_bounds(score_texts(known, models), models.labels)])
    entropy = F.array_min("entropies")
    names = F.array(*[F.lit(name) for name in models.labels])
    odds = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp(-sharpness * (e - entropy)))
    spoken, best = F.col("letters") > 0, F.array_position("entropies", entropy).cast("int")
    return score_texts(rows, models).select(
        F.col("id").alias(key),
        F.when(spoken, F.element_at(names, best))
        .otherwise(F.lit("und")).alias("lang_pred"),
        F.when(spoken, 1.0 / odds).otherwise(F.lit(0.0)).alias("score"),
        (~spoken | (entropy > F.get(F.element_at(bounds, best), _length_class()))).alias("rejected"))


def drop_unidentified(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> DataFrame:
    """The documents, with all columns, that are in a language of the corpus.

    Texts are judged alike wherever they stand, so rejected ones are matched by
    key and text; there are few of them.
    """
    judged = identify_languages(docs.withColumn("_judged", F.struct(F.col(key), F.xxhash64(text))), docs, text, label,
                                "_judged")
    bad = judged.where("rejected").select(F.col("_judged").alias("_bad")).distinct()
    return docs.join(bad, F.struct(docs[key], F.xxhash64(docs[text])).eqNullSafe(bad["_bad"]), "left_anti")
