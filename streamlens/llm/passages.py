"""Near-duplicate passages by compact windows.

Under one hash function every subsequence of a text has a shingle of smallest
hash. A compact window gathers all subsequences that share theirs: it reaches
from that shingle to the next smaller one on either side, which is the
shingle's subtree in the Cartesian tree of hashes. Texts whose windows carry
the same smallest hash, under several hash functions and over overlapping
intervals, hold candidate passages; these are then compared shingle by shingle.

Windows of one hash first meet two others only, which links most copies. What
this leaves apart then meets in full: every window that no found passage covers,
and windows of documents that no chain of passages links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.jobs.common import materialize
from streamlens.llm.columns import maybe_listed, space_words
from streamlens.llm.components import connected_components
from streamlens.llm.jaccard import MIX

SHINGLE_WORDS = 5
#: Words that a window reaches from its centre to either side at most; longer passages
#: are covered by several windows.
MOST_REACH = (1 << 16) - 1
HASHES = 6
#: Texts whose windows a task holds before it passes them on.
AT_ONCE = 500
#: Hash functions that have to agree before a pair of passages is compared.
AGREEING = 2
#: Bits that tell the shingle some way before a window's centre from others, and the one behind it.
SIDE_BITS = 9


def shingle_sequence(text: str | None) -> np.ndarray:
    """Hashes of a text's 5-word shingles in order (ASCII letters lower-cased)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    out = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        out = (out ^ hashes[k:k + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return out


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def compact_windows(hashes: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(left, centre, right) of every compact window of at least ``width`` shingles."""
    if len(hashes) < width:
        return []
    low = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    centres = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), width, np.maximum) == hashes).tolist()
    # Ancestors in the tree have larger subtrees, so these centres bound each other.
    values = hashes[centres].tolist()
    left, right, open_ = [0] * len(centres), [len(hashes) - 1] * len(centres), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = centres[i] - 1
        left[i] = centres[open_[-1]] + 1 if open_ else 0
        open_.append(i)
    return [(a, c, b) for a, c, b in zip(left, centres, right) if b - a + 1 >= width]


def _longest(shared: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch of which at least ``share`` is shared, from a shared shingle to another."""
    gain = np.r_[0.0, np.cumsum(np.where(shared, 1 - share, -share))]
    begins = np.searchsorted(-np.minimum.accumulate(gain), -gain - 1e-9)
    end = int(np.argmax(np.arange(len(gain)) - begins))
    inside = np.flatnonzero(shared[begins[end]:end]) + int(begins[end])
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def _counterpart(passage: np.ndarray, other: np.ndarray) -> tuple[int, int, float]:
    """The stretch of ``other`` where most shingles of ``passage`` recur, and their similarity."""
    places = np.flatnonzero(np.isin(other, passage))
    counts = np.searchsorted(places, places + len(passage)) - np.arange(len(places))
    best = int(np.argmax(counts))
    first, last = int(places[best]), int(places[best + int(counts[best]) - 1]) + 1
    mine, theirs = np.unique(passage), np.unique(other[first:last])
    common = len(np.intersect1d(mine, theirs, assume_unique=True))
    return first, last, common / (len(mine) + len(theirs) - common)


def shared_passages(own: np.ndarray, other: np.ndarray, width: int, similarity: float) -> list[tuple]:
    """Passages of ``own`` that ``other`` holds too: both ranges and their similarity.

    Sets of one size are as similar as ``similarity`` when they share
    2 s / (1 + s) of their elements. Where a stretch of that share falls short,
    for its order or its length, stricter ones inside it are tried, down to
    those that are shared throughout.
    """
    shared = np.isin(own, other)
    share = 2 * similarity / (1 + similarity)
    found, open_ = [], [(0, len(own))]
    while open_:
        low, high = open_.pop()
        for wanted in (share, (1 + share) / 2, 1 - 1e-6) if high - low >= width else ():
            begin, end = (low + at for at in _longest(shared[low:high], wanted))
            if end - begin < width:
                continue
            first, last, jaccard = _counterpart(own[begin:end], other)
            if jaccard >= similarity:
                found.append((begin, end, first, last, jaccard))
                open_ += [(low, begin), (end, high)]
                break
    return sorted(found)


def _set_copies_apart(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts without copies of another document's, and one passage for each copy: all of its words."""
    kind, content = texts.schema, [F.xxhash64("text").alias("sum1"), F.xxhash64(F.lit(1), F.reverse("text")).alias("sum2")]
    sums = texts.select("doc", *content)
    same = sums.groupBy("sum1", "sum2").agg(F.min("doc").alias("same"), F.max("doc").alias("last")).where("same != last")
    copies = materialize(sums.join(same.drop("last"), ["sum1", "sum2"]).where("doc != same").distinct(), "copied-texts")
    listed = maybe_listed(copies.select("doc"), "doc")
    some, match = texts.where(listed).select("doc", "text", *content), ["doc", "sum1", "sum2"]
    left = texts.where(~listed).union(some.join(copies, match, "left_anti").select("doc", "text"))
    n_words = F.size(space_words(F.col("text")))
    whole = some.join(copies, match).select("doc", "same", n_words.alias("n")).distinct().select(
        "doc", F.lit(0).alias("start_word"), F.col("n").alias("end_word"), F.col("same").alias("match"),
        F.lit(0).alias("match_start_word"), F.col("n").alias("match_end_word"), F.lit(1.0).alias("similarity"))
    return left.to(kind), whole


def _side(own: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A few bits of the shingles at these places; 0 beyond either end of the text."""
    inside = (places >= 0) & (places < len(own))
    return np.where(inside, own[np.where(inside, places, 0)] % np.uint64((1 << SIDE_BITS) - 1) + np.uint64(1), np.uint64(0))


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """Every compact window that shares its hash with another document's.

    ``first`` is the first window with that hash and ``previous`` the one before
    its own. ``before`` and ``behind`` stand for the shingles a third of
    ``width`` away from the centre.
    """
    kind = texts.schema["doc"].dataType.simpleString()

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for few in (batch[at:at + AT_ONCE] for batch in batches for at in range(0, len(batch), AT_ONCE)):
            parts = []
            for doc, text in few.itertuples(index=False):
                own = shingle_sequence(text)
                for k in range(HASHES if len(own) >= width else 0):
                    mixed = (own ^ np.uint64(0x51ED270B + k)) * MIX
                    mixed ^= mixed >> np.uint64(32)
                    mixed *= MIX
                    spans = np.array(compact_windows(mixed, width), np.int32).reshape(-1, 3)
                    centre = spans[:, 1]
                    # Which hash function it was and both sides lie in the hash: rows stay short.
                    marked = mixed[centre] << np.uint64(3) | np.uint64(k)
                    for side in (centre - width // 3, centre + width // 3):
                        marked = marked << np.uint64(SIDE_BITS) | _side(own, side)
                    parts.append((doc, marked.view(np.int64), spans))
            if parts:
                docs, hashes, spans = zip(*parts)
                left, centre, right = np.concatenate(spans).T.astype(np.int64)
                reach = np.minimum(centre - left, MOST_REACH) << 16 | np.minimum(right - centre, MOST_REACH)
                yield pd.DataFrame({"marked": np.concatenate(hashes), "doc": np.repeat(np.array(docs), [len(h) for h in hashes]),
                                    "centre": centre, "reach": reach})

    packed = texts.mapInPandas(windows, f"marked long, doc {kind}, centre int, reach long")
    reach, marked = F.col("reach"), F.col("marked")
    left, right = F.shiftright(reach, 16).cast("int"), reach.bitwiseAND(MOST_REACH).cast("int")
    side = lambda bits: bits.bitwiseAND((1 << SIDE_BITS) - 1).cast("int")
    # The numbers are packed while windows move to their hash, and unpacked behind the shuffle.
    hash_ = F.shiftright(marked, 2 * SIDE_BITS)
    found = packed.repartition(hash_).select(
        hash_.alias("hash"), side(F.shiftright(marked, SIDE_BITS)).alias("before"), side(marked).alias("behind"),
        F.struct("doc", "centre", (F.col("centre") - left).alias("left"), (F.col("centre") + right).alias("right")).alias("at"))
    in_order = Window.partitionBy("hash").orderBy("at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return found.select("*", F.first("at").over(whole).alias("first"), F.last("at").over(whole)["doc"].alias("last"),
                        F.lag("at").over(in_order).alias("previous")).where("first.doc != last").drop("last")


def _candidates(met: DataFrame) -> DataFrame:
    """Stretches of two documents whose windows met (``hash``, ``at``, ``head``) under enough hash functions."""
    before, after = (F.least(F.abs(F.col("at.centre") - F.col(f"at.{end}")), F.abs(F.col("head.centre") - F.col(f"head.{end}")))
                     for end in ("left", "right"))
    single = F.expr("at.centre is not null and head.centre is not null")
    reach = lambda side: (F.when(single, F.col(f"{side}.centre") - before).otherwise(F.col(f"{side}.left")),
                          F.when(single, F.col(f"{side}.centre") + after).otherwise(F.col(f"{side}.right")))
    own, other = reach("at"), reach("head")
    met = met.where("at.doc != head.doc").select(
        F.col("at.doc").alias("doc"), F.col("head.doc").alias("other"), F.col("hash").bitwiseAND(7).cast("int").alias("k"),
        own[0].alias("from"), own[1].alias("to"), other[0].alias("other_from"), other[1].alias("other_to"))
    # Overlapping intervals of one pair of documents join up to candidates. They move as plain rows, which are shorter.
    entry = F.struct("from", "to", "other_from", "other_to", F.expr("shiftleft(1, k)").alias("hashes"))
    joined = met.repartition("doc", "other").groupBy("doc", "other").agg(F.sort_array(F.collect_set(entry)).alias("spans"))

    def join_up(done, span):
        last = F.element_at(done, -1)
        both = F.struct(last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"),
                        F.least(last["other_from"], span["other_from"]).alias("other_from"),
                        F.greatest(last["other_to"], span["other_to"]).alias("other_to"),
                        last["hashes"].bitwiseOR(span["hashes"]).alias("hashes"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["to"] >= span["from"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(
                F.concat(done, F.array(span)))

    spans = F.aggregate("spans", F.slice("spans", 1, 0), join_up)
    return joined.select("doc", "other", F.inline(spans)).where(F.bit_count("hashes") >= AGREEING).drop("hashes").checkpoint()


def _compared(candidates: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The passages that candidates do share, stored as a table."""
    kind = texts.schema["doc"].dataType.simpleString()

    def clip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Only the words of the passage travel on to the other document."""
        for batch in batches:
            spans = zip(batch["text"], batch["begin"], batch["to"])
            parts = [b" ".join(text.encode("utf-8", "surrogatepass").split()[a:b + SHINGLE_WORDS]) for text, a, b in spans]
            yield batch.assign(text=[part.decode("utf-8", "surrogatepass") for part in parts])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = lru_cache(maxsize=8)(shingle_sequence)
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                own, other = shingles(r.text), shingles(r.other_text)[r.other_from:r.other_to + 1]
                for a, b, c, d, jaccard in shared_passages(own, other, width, similarity):
                    rows.append((r.doc, r.begin + a, r.begin + b + SHINGLE_WORDS - 1, r.other, r.other_from + c,
                                 r.other_from + d + SHINGLE_WORDS - 1, jaccard))
            yield pd.DataFrame(rows, columns=["doc", "start_word", "end_word", "match", "match_start_word",
                                              "match_end_word", "similarity"])

    paired = candidates.select(F.explode(F.array("doc", "other")).alias("doc"))
    first = texts.where(maybe_listed(paired, "doc")).dropDuplicates(["doc"])
    own = candidates.withColumnRenamed("from", "begin").join(first, "doc")
    pairs = own.mapInPandas(clip, own.schema).join(
        first.select(F.col("doc").alias("other"), F.col("text").alias("other_text")), "other")
    return materialize(pairs.select("doc", "other", "begin", "to", "other_from", "other_to", "text", "other_text").mapInPandas(
        compare, f"doc {kind}, start_word int, end_word int, match {kind}, match_start_word int, match_end_word int, "
                 "similarity double"), "shared-passages")


def _linked(passages: DataFrame) -> DataFrame:
    """(node, component) for every document that has a passage."""
    return connected_components(passages.select(F.col("doc").alias("a"), F.col("match").alias("b")))


def _covered(passages: DataFrame) -> DataFrame:
    """(node, spans): the shingles of each document that lie in its passages, as merged intervals."""
    last = lambda end: F.col(end) - SHINGLE_WORDS
    spans = passages.select("doc", F.col("start_word").alias("start"), last("end_word").alias("end")).union(
        passages.select("match", "match_start_word", last("match_end_word"))).distinct()
    in_order = Window.partitionBy("doc").orderBy("start", "end")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", F.coalesce(F.col("start") > earlier, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy(
        F.col("doc").alias("node")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _left_apart(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """All pairs of windows with one hash that ``passages`` do not link (``hash``, ``at``, ``head``).

    Windows inside passages of linked documents are one class, any other window
    is one of its own. All windows of different classes meet if the text agrees
    a third of a passage before or behind the centre too. A repeated passage
    does so on one side at least, wherever its centre is; a phrase of a few words does not. A passage with changes
    close to its centre on both sides can fail to under one hash function, seldom under all.
    """
    known = _linked(passages).join(_covered(passages), "node").withColumnRenamed("node", "doc")
    held = F.coalesce(F.exists("spans", lambda span: F.col("centre").between(span["start"], span["end"])), F.lit(False))
    placed = windows.select("hash", "before", "behind", "at.*").join(known, "doc", "left").select("*", held.alias("held")).select(
        "*", F.struct("held", F.when(F.col("held"), F.col("component")).otherwise(F.col("doc")).alias("of")).alias("class"))
    # A text that repeats a phrase has many windows of one hash; they go on as one, without a centre.
    merged = placed.groupBy("doc", "hash", "before", "behind", "class").agg(F.struct(
        F.any_value("doc").alias("doc"), F.when(F.count("*") == 1, F.min("centre")).alias("centre"),
        F.min("left").alias("left"), F.max("right").alias("right")).alias("at"))
    one_hash = Window.partitionBy("hash")
    open_ = merged.select("hash", "before", "behind", "at", "class").select(
        "*", F.min("class").over(one_hash).alias("low"), F.max("class").over(one_hash).alias("high")).where("low != high")
    sides = F.array(*(F.struct(F.lit(name).alias("side"), F.col(name).alias("value")) for name in ("before", "behind")))
    context = ["hash", "side", "value"]
    members = materialize(open_.select("hash", "at", "class", F.inline(sides)).where("value > 0").select(
        "*", F.min("class").over(Window.partitionBy(context)).alias("low"),
        F.max("class").over(Window.partitionBy(context)).alias("high")).where("low != high").drop("low", "high"), "windows-apart")
    classes = members.select(*context, F.col("class").alias("other_class")).distinct()
    others = members.select(*context, F.col("class").alias("other_class"), F.col("at").alias("head"))
    met = members.join(classes, context).where("class > other_class").join(others, [*context, "other_class"])
    return met.select("hash", F.greatest("at", "head").alias("at"), F.least("at", "head").alias("head"))


def near_duplicate_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, text: str = "text",
                            key: str = "doc_id") -> DataFrame:
    """One row per passage that another document holds in nearly the same words.

    Columns: the key, ``start_word`` and ``end_word`` (exclusive), the same for
    the match, the ``similarity`` of their sets of 5-word shingles, and
    ``component_id``, the smallest key that a chain of shared passages reaches.
    Copies are not expanded to all pairs: a copy of a whole text has one row, with
    the first document of that text, a copied passage a row or two, and documents
    with a passage in common have the same component. A text that is NULL
    or under ``min_words`` words has no passages; rows without a key are left
    out; rows that share a key are one document. Other columns are not read.
    """
    width = min_words - SHINGLE_WORDS + 1
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    texts, copies = _set_copies_apart(texts)
    windows = materialize(_windows(texts, width), "shared-windows")
    heads = F.array_distinct(F.array("first", "previous"))
    near = _compared(_candidates(windows.select("hash", "at", F.explode(heads).alias("head"))), texts, width, similarity)
    rest = _compared(_candidates(_left_apart(windows, near)), texts, width, similarity)
    # A stretch beside a known passage can bring that one up again.
    known = near.select(F.col("doc").alias("d"), F.col("match").alias("m"), F.col("start_word").alias("s"), F.col("end_word").alias("e"))
    fresh = rest.join(known, (F.col("doc") == F.col("d")) & (F.col("match") == F.col("m")) & (
        F.col("start_word") < F.col("e")) & (F.col("s") < F.col("end_word")), "left_anti")
    passages = materialize(near.union(fresh).union(copies.where(F.col("end_word") >= min_words)), "all-passages")
    return passages.join(_linked(passages), F.col("doc") == F.col("node")).drop("node").withColumnsRenamed(
        {"doc": key, "match": f"match_{key}", "component": "component_id"})
