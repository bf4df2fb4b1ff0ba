"""Line dedup by a rolling hash over lines.

The hash rolls over each two neighbouring lines that hold text, with the blank
lines between them. Where it recurs, a passage recurs: a chunk begins and ends
with such a stretch, wherever it stands in a document and whatever surrounds
it. All lines of a chunk go that an earlier place already has, once their text
has been compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.columns import let, maybe_listed


def _between(lines: Column, begin: Column, end: Column) -> Column:
    """The text from line ``begin`` to line ``end``, both included."""
    return F.array_join(F.slice(lines, begin + 1, end - begin + 1), "\n")


def _pairs(text: Column) -> Column:
    """Neighbouring lines of a text that are not blank: their numbers and hash."""

    def roll(lines: Column, filled: Column) -> Column:
        return F.transform(F.slice(filled, 2, F.greatest(F.size(filled) - 1, F.lit(0))), lambda end, i: let(
            F.get(filled, i), lambda begin: F.struct(
                begin.alias("begin"), end.alias("end"), F.xxhash64(_between(lines, begin, end)).alias("hash"))))

    return let(F.split(text, "\n"), lambda lines: let(
        F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull()),
        lambda filled: roll(lines, filled)))


def _without(text: Column, cuts: Column) -> Column:
    """What is left of a text without the lines of ``cuts``, and how many went."""
    cut = F.flatten(F.transform(cuts, lambda c: F.sequence(c["begin"], c["end"])))
    return let(F.split(text, "\n"), lambda lines: let(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut), lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
            (F.size(lines) - F.size(kept)).cast("long").alias("lines"))))


def dedup_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without the runs of lines that stand at an earlier place.

    A run has two lines or more that are not blank; places are ordered by key,
    text hash and line. The first occurrence of every line stays. All columns
    stay, and ``removed_lines`` is added (a column of that name is replaced). A
    document of which nothing is left has an empty text. NULL and empty texts
    stay as they are. Rows that repeat in key and text count as one document
    and are cut alike.
    """
    own = docs.drop("removed_lines")
    narrow = own.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body")).where(
        F.length("body") > 0)
    place = F.struct("doc", "text_hash", "begin")
    pairs = narrow.select("doc", "text_hash", F.inline(_pairs(F.col("body"))))
    repeated = (
        pairs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").select("hash", "first")
    )
    marks = pairs.join(repeated, "hash").groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash")).agg(
        F.collect_set(F.struct("begin", "end", "hash", (place == F.col("first")).alias("is_first"))).alias("marks")).checkpoint()
    # Only repeated lines go on with their text; each pair is compared with its first occurrence.
    concerned = narrow.where(maybe_listed(marks.select("_doc", "_text_hash"), "doc", "text_hash"))
    marked = concerned.join(marks, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text_hash")))
    found = marked.select("doc", "text_hash", F.inline(let(F.split("body", "\n"), lambda lines: F.transform(
        "marks", lambda m: F.struct(m["begin"].alias("begin"), m["end"].alias("end"), m["hash"].alias("hash"),
                                    m["is_first"].alias("is_first"),
                                    _between(lines, m["begin"], m["end"]).alias("lines")))))).checkpoint()
    firsts = found.where("is_first").select("hash", F.col("lines").alias("first_lines")).dropDuplicates(["hash"])
    copies = found.where("not is_first").join(firsts, "hash").where("lines = first_lines")
    cuts = copies.groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash")).agg(
        F.collect_set(F.struct("begin", "end")).alias("_cuts")).checkpoint()
    # Documents that certainly lose nothing stay where they are.
    flagged = own.withColumn("_may_lose", maybe_listed(cuts.select("_doc", "_text_hash"), F.col(key), F.xxhash64(text)))
    whole = flagged.where("not _may_lose").drop("_may_lose").withColumn("removed_lines", F.lit(0).cast("long"))
    own = flagged.where("_may_lose").drop("_may_lose")
    joined = own.join(cuts, own[key].eqNullSafe(cuts["_doc"]) & (F.xxhash64(own[text]) == cuts["_text_hash"]), "left")
    cut = joined.withColumn("_left", F.when(F.col("_cuts").isNotNull(), _without(own[text], F.col("_cuts"))))
    return whole.unionByName(cut.select(
        *[F.coalesce("_left.text", own[c]).alias(c) if c == text else own[c] for c in own.columns],
        F.coalesce("_left.lines", F.lit(0).cast("long")).alias("removed_lines")))
