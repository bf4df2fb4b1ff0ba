"""Collocations: word sequences that stand together more often than by chance.

Words are numbered by frequency, so that frequent pairs lie close together in
the table of all pairs. Its crowded square tiles are counted in place in a
dense array; pairs in the other tiles are sorted and counted. Longer sequences
are counted where both sequences that are one word shorter are frequent. Tasks
know these by marks in a bit field of fixed size, however many they are; a mark
that two share only lets a rare sequence be counted too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.jaccard import MIX
from streamlens.operators.joins import broadcast_if_small

#: Sequences rarer than this are no candidates.
LEAST = 100
LONGEST = 5
TOP = 2000
#: Side of a tile, and the pairs in one batch from which a tile is counted in place.
TILE = 1024
CROWDED = TILE * TILE // 16
#: Most frequent words that are numbered and sent to all tasks, some 100 MB.
#: Beyond it, sequences are counted as text.
MOST_NUMBERED = 1_000_000
#: Word numbers in one 64-bit integer, and bits of each.
PACKED, WORD_BITS = 3, 21
#: Marks of frequent sequences are 2 ** MARK_BITS bits, 16 MB.
MARK_BITS = 27
#: Word numbers in which longer sequences are looked for at once.
AT_ONCE = 1 << 21
#: Bytes of text split into words at once, and words in one row of numbers.
STRETCH, ROW = 1 << 21, 1000

BREAK = b","
#: Upper-case letters become lower-case ones, all signs that end a piece a comma.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Labels with words of their texts, in stretches; pieces end with a `BREAK`."""
    labels, texts = batch.column("label").to_pylist(), batch.column("text").to_pylist()
    by_label: dict[str, list[bytes]] = {}
    for label, text in zip(labels, texts):
        by_label.setdefault(label, []).append(text)
    for label, own in by_label.items():
        whole, begin = BREAK.join(own).translate(FOLD), 0
        while begin < len(whole):
            end = whole.find(BREAK, begin + STRETCH) + 1 or len(whole)
            yield label, whole[begin:end].replace(BREAK, b" , ").split() + [BREAK]
            begin = end


def _counted_as_text(texts: DataFrame, size: int) -> DataFrame:
    """(label, phrase, n) of all sequences of ``size`` words; with phrase NULL, of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, words in _words(batch):
                if size == 1:
                    found = Counter(words)
                    del found[BREAK]
                    found[None] = found.total()
                else:
                    found = Counter(b" ".join(run) for run in zip(*[words[i:] for i in range(size)]) if BREAK not in run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                     pa.array(list(found.values()), pa.int64())], ["label", "phrase", "n"])

    counts = texts.mapInArrow(count, "label string, phrase binary, n long")
    return counts.groupBy("label", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _numbered(texts: DataFrame, words: pd.DataFrame) -> DataFrame:
    """The texts as rows of word numbers; a rare word or a break is -1."""
    numbers: dict[str, dict[bytes, int]] = {}
    for number, (label, word) in enumerate(zip(words["label"], words["phrase"])):
        numbers.setdefault(label, {})[word.encode()] = number
    held = texts.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, own in _words(batch):
                known = held.value.get(label, {})
                ids = np.fromiter(map(known.get, own, repeat(-1)), np.int32, len(own))
                ids = ids[(ids >= 0) | (np.r_[-1, ids[:-1]] >= 0)]  # one break in place of many
                breaks = np.flatnonzero(ids < 0) + 1
                ends = np.unique(breaks[np.searchsorted(breaks, np.arange(ROW, len(ids), ROW))])
                rows = np.unique(np.r_[0, ends, len(ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(rows), pa.array(ids))], ["ids"])

    return texts.mapInArrow(number, "ids array<int>")


def _count_pairs(left: np.ndarray, right: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(left, right, count) of all pairs, tile by tile; ``right`` is below ``width``."""
    across = width // TILE + 1
    tile = left // TILE * across + right // TILE
    sparse = np.ones(len(left), bool)
    kinds, sizes = np.unique(tile, return_counts=True)
    for kind in kinds[sizes >= CROWDED]:
        inside = tile == kind
        sparse &= ~inside
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        used = np.flatnonzero(cells)
        yield kind // across * TILE + used // TILE, kind % across * TILE + used % TILE, cells[used]
    codes, counts = np.unique(left[sparse] * width + right[sparse], return_counts=True)
    yield codes // width, codes % width, counts


def _pairs(numbered: DataFrame, width: int) -> DataFrame:
    """(k0, n): all pairs of numbered words, packed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").flatten().to_numpy()
            at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            for left, right, n in _count_pairs(ids[at].astype(np.int64), ids[at + 1].astype(np.int64), width):
                yield pa.RecordBatch.from_arrays([pa.array(left << WORD_BITS | right, pa.int64()), pa.array(n, pa.int64())], ["k0", "n"])

    return numbered.mapInArrow(count, "k0 long, n long").groupBy("k0").agg(F.sum("n").alias("n"))


def _keys(size: int) -> list[str]:
    """The columns that hold a packed sequence of ``size`` words."""
    return [f"k{i}" for i in range(-(-size // PACKED))]


def _unpacked(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The numbers of the first words, of the second ones and so on."""
    words = []
    for i, key in enumerate(_keys(size)):
        packed, held = batch.column(key).to_numpy(), min(PACKED, size - i * PACKED)
        words += [packed >> WORD_BITS * (held - 1 - j) & (1 << WORD_BITS) - 1 for j in range(held)]
    return words


def _places(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Where among 2 ** ``bits`` marks sequences have theirs, given their first words, second words and so on."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word.astype(np.uint64)) * MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed * MIX >> np.uint64(64 - bits)).astype(np.int64)


def _marks(frequent: DataFrame, size: int) -> np.ndarray:
    """The bit field with the marks of ``frequent`` sequences of ``size`` words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(_unpacked(batch, size), MARK_BITS))], ["place"])

    bits = frequent.mapInArrow(places, "place long").groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    marks = np.zeros(1 << MARK_BITS - 6, "<i8")
    marks[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return marks.view(np.uint8)


def _longer(numbered: DataFrame, size: int, marks: np.ndarray) -> DataFrame:
    """(k0, ..., n): sequences of ``size`` words, packed, of which both shorter ones are marked."""
    held, keys = numbered.sparkSession.sparkContext.broadcast(marks), _keys(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, AT_ONCE // ROW)
        for rows in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            ids = np.r_[rows.column("ids").flatten().to_numpy(), np.full(size, -1, np.int32)]
            known = np.all([ids[gap:len(ids) - size + 1 + gap] >= 0 for gap in range(size - 1)], axis=0)
            at = np.flatnonzero(known)
            place = _places([ids[at + gap] for gap in range(size - 1)], MARK_BITS)
            known[at] = held.value[place >> 3] >> (place & 7).astype(np.uint8) & 1
            at = np.flatnonzero(known[:-1] & known[1:])
            columns = []
            for i in range(len(keys)):
                packed = np.zeros(len(at), np.int64)
                for gap in range(i * PACKED, min(size, (i + 1) * PACKED)):
                    packed = packed << WORD_BITS | ids[at + gap]
                columns.append(packed)
            order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
            columns = [column[order] for column in columns]
            new = np.ones(len(at), bool)
            new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
            first = np.flatnonzero(new)
            counts = np.diff(np.r_[first, len(at)])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*(c[first] for c in columns), counts)], [*keys, "n"])

    return numbered.mapInArrow(count, ", ".join(f"{key} long" for key in [*keys, "n"])).groupBy(*keys).agg(F.sum("n").alias("n"))


def _spelled(frequent: DataFrame, size: int, words: pd.DataFrame) -> DataFrame:
    """(label, phrase, n) of packed sequences."""
    held = frequent.sparkSession.sparkContext.broadcast([pa.array(words[name], pa.large_string()) for name in ("label", "phrase")])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, spelling = held.value
        for batch in batches:
            numbers = _unpacked(batch, size)
            phrase = pc.binary_join_element_wise(*[spelling.take(pa.array(own)) for own in numbers], pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [labels.take(pa.array(numbers[0])).cast(pa.string()), phrase.cast(pa.string()), batch.column("n")], ["label", "phrase", "n"])

    return frequent.mapInArrow(spell, "label string, phrase string, n long")


def _frequent_phrases(texts: DataFrame, words: DataFrame, least: int, longest: int, most: int) -> DataFrame:
    """(label, phrase, size, n) of all sequences of up to ``longest`` words that occur ``least`` times."""
    vocabulary = words.limit(min(most, 1 << WORD_BITS) + 1).toPandas()
    levels, cached = [words.select("label", "phrase", "n")], []
    if len(vocabulary) > min(most, 1 << WORD_BITS):
        levels += [_counted_as_text(texts, size).where(F.col("n") >= least) for size in range(2, longest + 1)]
    elif len(vocabulary):
        vocabulary = vocabulary.sort_values(["n", "label", "phrase"], ascending=[False, True, True])
        numbered = _numbered(texts, vocabulary).persist()
        cached.append(numbered)
        for size in range(2, longest + 1):
            counts = _longer(numbered, size, _marks(cached[-1], size - 1)) if size > 2 else _pairs(numbered, len(vocabulary))
            cached.append(counts.where(F.col("n") >= least).persist())
            levels.append(_spelled(cached[-1], size, vocabulary))
    found = reduce(DataFrame.unionByName, [level.withColumn("size", F.lit(size)) for size, level in enumerate(levels, 1)]).checkpoint()
    for frame in cached:
        frame.unpersist()
    return found


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with the counts and the score of their weakest cut."""
    longer = phrases.where("size > 1")
    parts = longer.select("label", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
    # A sequence is no oftener than its parts, so an equal count means that the part never stands alone.
    alone = longer.join(parts.distinct(), ["label", "phrase", "n"], "left_anti")
    cuts = alone.select("label", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    count_of = lambda part, name: phrases.select("label", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = cuts.join(count_of("first", "l"), ["label", "first"]).join(count_of("rest", "r"), ["label", "rest"])
    cuts = cuts.join(broadcast_if_small(totals, cache=False), "label")
    # Decimals, since the products may pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(19,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = cuts.groupBy("label", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))
    return weakest.select("label", "phrase", "a", F.col("w.l").alias("l"), F.col("w.r").alias("r"),
                          F.col("total").alias("n"), F.col("w.score").alias("score"))


def collocations(docs: DataFrame, text: str = "text", label: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 top: int = TOP, most_numbered: int = MOST_NUMBERED) -> DataFrame:
    """The ``top`` collocations of each label, best first.

    Words are what spaces and tabs separate, in ASCII lower case; they never
    reach over ``. , ; : ! ?`` or a line break. A candidate has 2 to ``longest``
    words and occurs at least ``least`` times. It is judged where it is easiest
    to cut in two: ``score`` is 1000 times ``a`` (its count) times ``n`` (all
    words) over ``l`` times ``r`` (counts of both parts), rounded down. One that
    only occurs inside a longer sequence is left out. Ties go to the more
    frequent and then to the first in byte order. NULL texts are empty, a NULL
    label is ``und``, and repeated rows count each time. Columns other than
    ``text`` and ``label`` are not read.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(label).cast("string"), F.lit("und")).alias("label"), F.col(text).cast("binary").alias("text"))
    counts = _counted_as_text(texts, 1).where(F.col("phrase").isNull() | (F.col("n") >= least)).checkpoint()
    phrases = _frequent_phrases(texts, counts.where("phrase is not null"), least, longest, most_numbered)
    scored = _scored(phrases, counts.where("phrase is null").select("label", F.col("n").alias("total")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of shares of a label, then the best of these: no task orders a whole label.
    shares = Window.partitionBy("label", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select(F.col("label").alias(label), "rank", "phrase", "a", "l", "r", "n", "score")
