"""Character language models with interpolated Kneser-Ney smoothing.

A model counts 4-character grams, each packed into one 64-bit integer, over
all the text of a label. Lower orders follow from the distinct grams. Keys and
log-probabilities lie in sorted arrays that binary search reads. One table
holds the grams of all labels, so a text is looked up once for all of them.
Where the grams are too many for a task to hold, `StoredModels` keeps the same
numbers in tables, and texts are scored by joining their grams with these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: Most grams that are sent to every task, about 24 MB for four labels.
MAX_GRAMS = 1_000_000
#: Characters handled at once inside a task, besides a longer single text.
CHUNK_CHARS = 1_000_000
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each 16-bit character's lower-case letter, or a space if it is none."""
    fold = np.full(1 << 16, SPACE, np.uint64)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            lower = ord(char.lower()[0])
            fold[code] = lower if lower < 1 << 16 else code
    return fold


def _codes(text: str, letters_only: bool) -> np.ndarray:
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[np.minimum(chars, 65535)] if letters_only else np.minimum(chars, 65535).astype(np.uint64)
    far = np.flatnonzero(chars > 65535)
    if len(far):
        kinds, where = np.unique(chars[far], return_inverse=True)
        codes[far] = np.array([0xE000 + c % 4096 if not letters_only or chr(c).isalpha() else SPACE
                               for c in kinds], np.uint64)[where]
    return codes


def _grams(texts: list[str], letters_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed grams of all texts, each text's range of them, and its letters."""
    padded = [f"   {text} " for text in texts]
    codes = _codes("".join(padded), letters_only)
    packed = (codes[:-3] << np.uint64(48)) | (codes[1:-2] << np.uint64(32)) | (codes[2:-1] << np.uint64(16)) | codes[3:]
    ends = np.cumsum([len(text) for text in padded])
    ranges = np.empty(2 * len(texts), np.int64)
    ranges[::2], ranges[1::2] = np.r_[0, ends[:-1]], ends - 3
    letters = np.add.reduceat(codes != SPACE, ranges[::2]) if len(texts) else np.zeros(0, int)
    return packed, ranges, letters


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts):
        if held and size + len(text) > CHUNK_CHARS:
            yield begin, held
            begin, size, held = i, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield begin, held


def gram_counts(labelled: DataFrame, letters_only: bool) -> DataFrame:
    """Counts of every gram in all rows of ``labelled`` (label, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                parts = []
                for _, texts in _chunks(rows["text"]):
                    packed, ranges, _ = _grams(texts, letters_only)
                    inside = np.ones(len(packed), bool)
                    for gap in range(3):
                        inside[np.minimum(ranges[1:-1:2] + gap, len(packed) - 1)] = False
                    grams, counts = np.unique(packed[inside], return_counts=True)
                    parts.append(pd.DataFrame({"gram": grams.view(np.int64), "n": counts}))
                total = pd.concat(parts).groupby("gram", as_index=False)["n"].sum()
                yield total.assign(label=label)[["label", "gram", "n"]]

    rows = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull()).select("label", "text")
    return rows.mapInPandas(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


class _Smoothed:
    """Interpolated Kneser-Ney probabilities of one label, by order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        levels = []
        for n in range(ORDER, 0, -1):
            levels.append((n, keys, counts))
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
        self.tables, lower_keys, lower = {}, np.zeros(1, np.uint64), np.full(1, 1 / 65536)
        for n, keys, counts in reversed(levels):
            contexts, where = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(where, counts), np.bincount(where)
            spare = DISCOUNT * kinds / total
            below = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (n - 1)) - 1))]
            p = np.maximum(counts - DISCOUNT, 0) / total[where] + spare[where] * below
            self.tables[n] = keys, np.log(p), contexts, np.log(spare)
            lower_keys, lower = keys, p

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            keys, logp, contexts, spare = self.tables[n]
            part = grams[left] & np.uint64((1 << 16 * n) - 1)
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            hit = keys[at] == part
            out[left[hit]] += logp[at[hit]]
            left, part = left[~hit], part[~hit] >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, part), len(contexts) - 1)
            out[left] += np.where(contexts[at] == part, spare[at], 0.0)
        out[left] += np.log(1 / 65536)
        return out


class CharModels:
    """The models of several labels over one sorted table of grams."""

    def __init__(self, counts: pd.DataFrame, letters_only: bool) -> None:
        self.letters_only = letters_only
        self.labels = sorted(counts["label"].unique())
        self.models = []
        for label in self.labels:
            own = counts[counts["label"] == label]
            self.models.append(_Smoothed(own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy()))
        self.keys = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64))
        self.table = np.stack([m.log_probability(self.keys) for m in self.models], axis=1).astype(np.float32)

    def cross_entropies(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character under each label (a row a text), and letters a text."""
        out, letters = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts), int)
        for begin, held in _chunks(texts.fillna("")):
            grams, ranges, own = _grams(held, self.letters_only)
            at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            scores = self.table[at]
            new = np.flatnonzero(self.keys[at] != grams)
            if len(new):
                kinds, where = np.unique(grams[new], return_inverse=True)
                scores[new] = np.stack([m.log_probability(kinds) for m in self.models], axis=1)[where]
            sums = np.add.reduceat(np.vstack([scores, np.zeros((1, scores.shape[1]), np.float32)]), ranges, axis=0,
                                   dtype=np.float64)[::2]
            out[begin:begin + len(held)] = -sums / (ranges[1::2] - ranges[::2])[:, None]
            letters[begin:begin + len(held)] = own
        return out, letters


def _last(column: str, order: int) -> Column:
    """The last ``order`` characters of packed grams."""
    return F.col(column).bitwiseAND(F.lit((1 << 16 * order) - 1 if order < ORDER else -1))


class StoredModels:
    """The models of `CharModels` as tables, for any number of grams."""

    def __init__(self, counts: DataFrame, letters_only: bool) -> None:
        self.letters_only = letters_only
        self.labels = sorted(row.label for row in counts.select("label").distinct().collect())
        level = counts.select("label", F.col("gram").alias("key"), "n")
        levels = [level]
        for order in range(ORDER - 1, 0, -1):
            level = level.groupBy("label", _last("key", order).alias("key")).agg(F.count("*").alias("n"))
            levels.append(level)
        self.tables: list[tuple[int, DataFrame, DataFrame]] = []
        for order, level in enumerate(reversed(levels), 1):
            level = level.withColumn("context", F.shiftrightunsigned("key", 16))
            spare = level.groupBy("label", "context").agg(
                F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("spare"))
            level = level.join(spare, ["label", "context"])
            if order == 1:
                level = level.withColumn("below", F.lit(1 / 65536))
            else:
                below = self.tables[0][1].select("label", F.col("key").alias("lower"), F.col("p").alias("below"))
                level = level.withColumn("lower", _last("key", order - 1)).join(below, ["label", "lower"])
            p = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total") + F.col("spare") * F.col("below")
            self.tables.insert(0, (order, level.select("label", "key", p.alias("p")).checkpoint(),
                                   spare.select("label", "context", "spare").checkpoint()))

    def _log_probabilities(self, grams: DataFrame) -> DataFrame:
        """(gram, logs): each gram's log-probability under every label, in their order."""
        left = grams.select("gram", F.explode(F.array(*[F.lit(label) for label in self.labels])).alias("label"),
                            F.lit(0.0).alias("log"), F.lit(False).alias("found"))
        for order, known, spare in self.tables:
            left = left.withColumns({"key": _last("gram", order)}).withColumn("context", F.shiftrightunsigned("key", 16))
            left = left.join(known, ["label", "key"], "left").join(spare, ["label", "context"], "left").select(
                "gram", "label", (F.col("found") | F.col("p").isNotNull()).alias("found"), F.when(F.col("found"), F.col("log"))
                .otherwise(F.col("log") + F.coalesce(F.log("p"), F.log("spare"), F.lit(0.0))).alias("log"))
        log = F.col("log") + F.when(F.col("found"), 0.0).otherwise(float(np.log(1 / 65536)))
        own = left.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("label", log.alias("log")))).alias("logs"))
        return own.select("gram", F.col("logs.log").alias("logs"))

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with text replaced by cross-entropies and letters, as `CharModels` gives them."""
        numbered, letters_only = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint(), self.letters_only

        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row, text in zip(batch["_row"], batch["text"].fillna("")):
                    packed, _, letters = _grams([text], letters_only)
                    grams, counts = np.unique(packed, return_counts=True)
                    yield pd.DataFrame({"_row": row, "gram": grams.view(np.int64), "n": counts, "letters": letters[0]})

        grams = numbered.select("_row", "text").mapInPandas(split, "_row long, gram long, n long, letters long")
        logs = self._log_probabilities(grams.select("gram").distinct())
        sums = [F.sum(F.col("n") * F.get("logs", F.lit(i))) for i in range(len(self.labels))]
        scored = grams.join(logs, "gram").groupBy("_row").agg(
            F.array(*[-total / F.sum("n") for total in sums]).alias("entropies"), F.max("letters").alias("letters"))
        return numbered.drop("text").join(scored, "_row").drop("_row")


def train(labelled: DataFrame, letters_only: bool, max_grams: int = MAX_GRAMS) -> CharModels | StoredModels | None:
    """Models learned from all rows of ``labelled`` (label, text); None without rows.

    Every gram counts. Up to ``max_grams`` of them pass through the driver.
    """
    counts = gram_counts(labelled, letters_only).checkpoint()
    total = counts.count()
    if total > max_grams:
        return StoredModels(counts, letters_only)
    return CharModels(counts.toPandas(), letters_only) if total else None
