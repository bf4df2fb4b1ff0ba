"""Benchmark decontamination by winnowed fingerprints.

Every text is cut into grams of a few words. Of each run of consecutive grams
only the one with the smallest hash is kept (the rightmost on ties), so texts
that share a span as long as a benchmark window always keep a common gram at
the same place of that span. Documents and benchmark windows meet on these few
hashes; each hit is then extended to the whole window, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.columns import ascii_lower, covered_length, let

#: Words hold ASCII letters and digits and everything beyond ASCII; this parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Benchmark windows (a few hundred bytes each) that are sent to every executor
#: at most; with more of them the join shuffles.
BROADCAST_WINDOWS = 200_000
#: The low bits of a fingerprint hold its place, the others its hash.
PLACES = 2**31 - 1


def words_of(text: Column) -> Column:
    """64-bit hashes of a text's words, A-Z lower-cased; none for NULL.

    Windows are compared as runs of these, which are cheaper to move than text.
    """
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.xxhash64(word))


def count_words(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)
    return let(parts, lambda p: F.size(p) - (F.get(p, F.lit(0)) == "").cast("int")
               - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int")).cast("long")


def fingerprints(words: Column, gram: int, run: int) -> Column:
    """The smallest gram of every ``run`` consecutive grams, each listed once.

    A fingerprint orders by hash and then from right to left.
    """
    marks = F.transform(
        F.sequence(F.lit(0), F.size(words) - gram),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(gram)]).bitwiseAND(F.lit(~PLACES)) + (PLACES - i))
    smallest = lambda kept: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(kept) - run),
        lambda i: F.least(*[F.get(kept, i + k) for k in range(run)]) if run > 1 else F.get(kept, i)))
    return F.when(F.size(words) >= gram + run - 1, let(marks, smallest)).otherwise(F.array().cast("array<bigint>"))


def _hash(mark: Column) -> Column:
    return F.shiftright(mark, 31)


def _place(mark: Column) -> Column:
    return (PLACES - mark.bitwiseAND(F.lit(PLACES))).cast("int")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                      item: str = "item_id") -> DataFrame:
    """Distinct windows of the benchmark with the items that hold them.

    An item of fewer words than a window is one window; an item without words
    has none.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    return (
        words.where((F.size("words") > 0) & F.col("item").isNotNull())
        .select("item", F.explode(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
            lambda i: F.slice("words", i + 1, F.lit(window)))).alias("window"))
        .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _found(texts: DataFrame, windows: DataFrame, shortest: int, longest: int, small: bool) -> DataFrame:
    """Places in texts that equal a window of ``shortest`` to ``longest`` words."""
    gram = min(GRAM_WORDS, shortest)
    run = shortest - gram + 1
    reach = run - 1
    anchored = windows.where(F.size("window").between(shortest, longest)).select(
        "window", "items", F.get(fingerprints(F.slice("window", 1, shortest), gram, run), F.lit(0)).alias("mark"),
    ).select(_hash(F.col("mark")).alias("hash"), _place(F.col("mark")).alias("lead"), "window", "items")


    def near(words: Column) -> Column:
        """Each fingerprint with the words that a window around it can cover."""
        begin = lambda mark: F.greatest(_place(mark) - reach, F.lit(0))
        return F.transform(fingerprints(words, gram, run), lambda mark: F.struct(
            _hash(mark).alias("hash"), _place(mark).alias("place"), begin(mark).alias("begin"),
            F.slice(words, begin(mark) + 1, F.lit(reach + longest)).alias("words")))

    grams = texts.select("doc", "text_hash", F.explode(let(words_of(F.col("body")), near)).alias("g"))
    grams = grams.select("doc", "text_hash", "g.hash", "g.place", "g.begin", "g.words")
    start = F.col("place") - F.col("lead")
    same = F.slice("words", F.greatest(start - F.col("begin"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    return grams.join(F.broadcast(anchored) if small else anchored, "hash").where(
        (start >= F.col("begin")) & same).select(
            "doc", "text_hash", start.alias("start"), (start + F.size("window")).alias("end"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                  key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items.

    Columns: the key, ``text_hash``, ``n_words``, ``n_hit``, ``items`` (sorted
    as strings) and ``contaminated``: at least one word in twenty is hit. NULL
    and empty texts have no words and are clean. Rows that share a key are
    judged by their own text; repeated rows get equal results. Other columns
    are not read, so their names cannot clash.
    """
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body"))
    windows = benchmark_windows(benchmark, window, item=item).checkpoint()
    lengths = {row["n"]: row["count"] for row in windows.groupBy(F.size("window").alias("n")).count().collect()}
    small = sum(lengths.values()) <= BROADCAST_WINDOWS
    long = [n for n in lengths if n >= GRAM_WORDS]
    classes = [(n, n) for n in lengths if n < GRAM_WORDS] + ([(min(long), max(long))] if long else [])
    counted = texts.select("doc", "text_hash", count_words(F.col("body")).alias("n_words"))
    if not classes:
        hits = counted.limit(0).select("doc", "text_hash", F.lit(0).cast("long").alias("n_hit"),
                                       F.array().cast("array<string>").alias("items"))
    else:
        found = _found(texts, windows, *classes[0], small)
        for shortest, longest in classes[1:]:
            found = found.unionByName(_found(texts, windows, shortest, longest, small))
        hits = found.groupBy("doc", "text_hash").agg(
            covered_length(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    same = counted["doc"].eqNullSafe(hits["doc"]) & (counted["text_hash"] == hits["text_hash"])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, same, "left").select(
        counted["doc"].alias(key), counted["text_hash"], "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    bad = contamination(docs, benchmark, text=text, key=key).where("contaminated").select(
        F.col(key).alias("_bad_key"), F.col("text_hash").alias("_bad_text")).distinct()
    return docs.join(bad, docs[key].eqNullSafe(bad["_bad_key"]) & (F.xxhash64(docs[text]) == bad["_bad_text"]),
                     "left_anti")
