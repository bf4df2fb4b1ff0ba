"""Similarity join on word shingles: exact links by Jaccard similarity.

Sets are joined by size. Two small sets can only be similar if both contain the
same large subset, so each small set lists itself and its subsets of one
element less; sets that meet on a subset are linked by their sizes alone, and
one link to the smallest of them does for all. Large sets would have too many
subsets. They scan inverted lists instead, which hold only each set's rarest
shingles: as many as any similar set must share one of. The size where one way
gives over to the other is the one with the lower estimated cost.

Sets that meet on a list are first held against one of them and joined to
groups; then only pairs across groups are tried. A short sketch of each set
rules out most dissimilar pairs as they meet, and one that grows with the set
nearly all others, before texts are moved to compare sets in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.jobs.common import materialize
from streamlens.llm.components import connected_components

#: Slots that count shingles to tell common from rare ones. Any order of the
#: shingles gives right results; a good one keeps the lists short.
SLOT_BITS = 18
SKETCH_WORDS = 4
#: Sizes of sets are told apart below this one.
SIZES = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct ``width``-word shingles.

    Words lie between ASCII white space, with A-Z lower-cased; a shorter text
    is one shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(hashes) - width + 1)
    out = np.full(count, len(hashes) if len(hashes) < width else width, np.uint64)
    for k in range(min(width, len(hashes))):
        out = (out ^ hashes[k:k + count]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of 256 classes.

    Two sketches differ in at most as many bits as their sets in elements.
    """
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sketch(shingles: np.ndarray) -> bytes:
    """Parities like those of ``_sketch``, for at least as many classes as shingles."""
    classes = max(64, 1 << max(0, len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of elements in which the sets of two full sketches differ at least."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):  # half as many classes: each is two of the former
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _slot_counts(texts: DataFrame, width: int) -> tuple[np.ndarray, dict[int, int]]:
    """How many sets hold a shingle of each slot, and how many sets have each size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, sizes = np.zeros(1 << SLOT_BITS, np.int64), Counter()
        for batch in batches:
            for text in batch["text"]:
                own = shingle_set(text, width)
                np.add.at(total, _slots(own), 1)
                sizes[min(len(own), SIZES)] += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": np.r_[used, -1 - np.array(list(sizes), np.int64)],
                            "n": np.r_[total[used], np.array(list(sizes.values()), np.int64)]})

    found = texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    slots = found[found["slot"] >= 0]
    counts[slots["slot"]] = slots["n"]
    return counts, {-1 - slot: n for slot, n in found[found["slot"] < 0].itertuples(index=False)}


def _signed(texts: DataFrame, width: int, percent: int, boundary: int, counts: np.ndarray) -> DataFrame:
    """Per text: set size, content hashes, sketches, and its list entries or subsets."""
    common = texts.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text, width)
                n, rare, subsets = len(own), own[:0], own[:0]
                mixed = own * MIX
                mixed ^= mixed >> np.uint64(31)
                whole = mixed.sum(dtype=np.uint64)
                if 0 < n <= boundary:
                    subsets = np.r_[whole, whole - mixed]
                if n and 100 * n >= percent * (boundary + 1):
                    order = np.lexsort((own, common.value[_slots(own)]))
                    rare = own[order[:n + (-percent * n) // 100 + 1]]
                rows.append((n, whole.view(np.int64), (mixed * own).sum(dtype=np.uint64).view(np.int64),
                             _sketch(own), _full_sketch(own), rare.view(np.int64), subsets.view(np.int64)))
            yield batch[["doc"]].reset_index(drop=True).join(pd.DataFrame(
                rows, columns=["n", "sum1", "sum2", "sketch", "full_sketch", "rare", "subsets"]))

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInPandas(
        sign, f"doc {kind}, n long, sum1 long, sum2 long, sketch array<long>, full_sketch binary, rare array<long>, "
              "subsets array<long>")


def subset_boundary(percent: int, sizes: dict[int, int], list_cost: float = 6.0) -> int:
    """Largest set size that is joined on subsets; 0 if lists are cheaper.

    Up to the limit, similar sets are equal once each has lost one element at
    most. There a set of n costs n + 1 subsets, against its rarest shingles
    times ``list_cost``, the typical work on a list entry.
    """
    limit = min(SIZES - 1, -(-200 // (100 - percent)) - 1) if percent < 100 else SIZES - 1
    subsets = sum(count * (n + 1) for n, count in sizes.items() if 0 < n <= limit)
    lists = sum(count * ((100 - percent) * n / 100 + 1) * list_cost for n, count in sizes.items() if 0 < n <= limit)
    return limit if subsets <= lists else 0


def _small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets that share a subset, each to the smallest set that holds it."""
    held = sets.select("doc", "n", F.posexplode("subsets").alias("at", "subset")).withColumn(
        "common", F.col("n") - (F.col("at") > 0).cast("int"))
    least = held.groupBy("subset").agg(F.min(F.struct("n", "doc")).alias("least"), F.count("*").alias("sets"))
    return held.join(least.where("sets > 1"), "subset").where(
        (F.col("doc") != F.col("least.doc"))
        & (100 * F.col("common") >= percent * (F.col("n") + F.col("least.n") - F.col("common")))
    ).select(F.col("doc").alias("a"), F.col("least.doc").alias("b")).distinct()


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes, places on the list or sketches rule them out."""
    x, y = (lambda name: F.col(f"{a}.{name}")), (lambda name: F.col(f"{b}.{name}"))
    both = x("n") + y("n")
    apart = sum((F.bit_count(F.get(x("sketch"), F.lit(i)).bitwiseXOR(F.get(y("sketch"), F.lit(i))))
                 for i in range(SKETCH_WORDS)), F.lit(0))
    return (
        (100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
        & ((100 + percent) * F.least(x("n") - x("at"), y("n") - y("at")) >= percent * both)
        & ((100 + percent) * apart <= (100 - percent) * both)
    )


def _close(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their full sketches do not rule out."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([least_difference(*both) for both in zip(batch["sketch_a"], batch["sketch_b"])], np.int64)
            yield batch.loc[(100 + percent) * apart <= (100 - percent) * batch["both"].to_numpy(), ["a", "b"]]

    first, second = (signed.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("full_sketch").alias(f"sketch_{x}"))
                     for x in "ab")
    kind = signed.schema["doc"].dataType.simpleString()
    return pairs.join(first, "a").join(second, "b").select(
        "a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("both")).mapInPandas(
        compare, f"a {kind}, b {kind}").distinct()


def _confirmed(pairs: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar.

    Only texts that are in a close pair are moved, as text, which is smaller than
    its shingles. The lists of pairs and of texts are stored first, so that Spark
    knows their sizes and broadcasts short ones.
    """
    pairs = materialize(_close(materialize(pairs, "similar-pairs"), signed, percent), "close-pairs")
    paired = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "paired-documents")
    held = materialize(texts.join(paired, "doc", "left_semi"), "paired-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, second = None, np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                if text_b != text:  # pairs arrive sorted by their second text
                    text, second = text_b, shingle_set(text_b, width)
                first = shingle_set(text_a, width)
                common = len(np.intersect1d(first, second, assume_unique=True))
                similar.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.loc[np.array(similar, bool), ["a", "b"]]

    kind = texts.schema["doc"].dataType.simpleString()
    return pairs.join(held.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a").join(
        held.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b").select(
        "a", "b", "text_a", "text_b").mapInPandas(compare, f"a {kind}, b {kind}")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets have a Jaccard similarity of at
    least ``percent``; the component is the smallest key reachable by links.
    NULL texts and texts without words have an empty set and link with nothing.
    Rows that share a key are one node with the links of all their texts; a
    NULL key links with nothing and has a NULL component. Other columns are not
    read.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    counts, sizes = _slot_counts(texts, width)
    boundary = subset_boundary(percent, sizes)
    signed = _signed(texts, width, percent, boundary, counts).checkpoint()

    # Equal sets are one from here on, named by their smallest document.
    content = ["n", "sum1", "sum2"]
    named = signed.where("n > 0 and doc is not null")
    same = named.groupBy(*content).agg(F.min("doc").alias("same"))
    sets = named.join(same, content).where("doc = same").drop("same").dropDuplicates(["doc", *content])

    # Most entries are alone on their list; only the others go on, with sketches.
    on_list = Window.partitionBy("shingle")
    entries = sets.select("doc", "n", F.posexplode("rare").alias("at", "shingle")).select(
        "*", F.min("doc").over(on_list).alias("head"), F.count("*").over(on_list).alias("sets")).where("sets > 1").drop("sets")
    # As a table, since a checkpoint would write each set's sketch out again for every entry.
    entries = materialize(entries.join(sets.select("doc", "n", "sketch"), ["doc", "n"]), "shared-list-entries")

    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    heads = entries.where("doc = head")
    to_head = entries.where("doc != head").alias("x").join(heads.alias("y"), "shingle").where(
        _may_be_similar("x", "y", percent)).select(*pair("x.doc", "y.doc")).distinct()
    links = _small_links(sets, percent).union(_confirmed(to_head, signed, texts, width, percent)).checkpoint()

    groups = connected_components(links)
    grouped = entries.join(groups, entries["doc"] == groups["node"], "left").select(
        "doc", "n", "sketch", "at", "shingle", F.coalesce("component", "doc").alias("component"))
    across = grouped.alias("x").join(grouped.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (
        F.col("x.doc") > F.col("y.doc")) & (F.col("x.component") != F.col("y.component")) & _may_be_similar(
        "x", "y", percent)).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()
    groups = connected_components(links.union(_confirmed(across, signed, texts, width, percent)))

    placed = signed.join(same, content, "left").select("doc", "n", F.when(F.col("n") > 0, F.col("same")).alias("same"))
    return placed.join(groups, placed["same"] == groups["node"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "same", "doc")).alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """The documents, with all columns, without those linked to one of smaller key."""
    later = similar_groups(docs, width, percent, text, key).where(F.col("component_id") != F.col(key)).select(
        F.col(key).alias("_later")).distinct()
    return docs.join(later, docs[key] == later["_later"], "left_anti")
