"""Vector compression: each part of a vector becomes the index of a codebook entry.

Vectors are cut into equal parts, and every part position learns its own small
codebook by rounds of assigning and averaging, all in whole numbers. A round
must not compare each part with each entry again. A part keeps its distance to
its own entry and to the runner-up, with the round in which both were measured.
The codebooks of all rounds are kept, so the way that an entry has really gone
since then is known; it is never longer than the sum of its steps. While these
ways cannot have closed the gap, the part stays; else it is measured anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.operators.joins import broadcast_if_small

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components end here, so that squared distances fit in 64 bits.
REACH = 1 << 26
#: Distances are compared with this much to spare, far above rounding errors.
SLACK = 1e-6

STATE = [T.StructField("code", T.ArrayType(T.ByteType())), T.StructField("measured", T.ArrayType(T.ByteType())),
         T.StructField("own", T.ArrayType(T.FloatType())), T.StructField("next", T.ArrayType(T.FloatType()))]


def _matrix(batch: pa.RecordBatch, name: str, *shape: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, *shape)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _integers(vectors: DataFrame) -> DataFrame:
    """Usable vectors in whole numbers, filled up with zeros to one length."""
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col("vector").isNotNull() & usable)
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // PARTS)) * PARTS
    scaled = F.transform("vector", lambda x: F.greatest(
        F.least(F.floor(x.cast("double") * SCALE), F.lit(REACH)), F.lit(-REACH)).cast("int"))
    zeros = F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))
    return kept.select("id", "label", F.concat(scaled, zeros).alias("parts"))


def _assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with the nearest entry of the newest codebooks for each part.

    ``history`` holds the codebooks by round, part, entry and component.
    """
    newest, parts = history[-1], np.arange(PARTS)
    gone = np.sqrt(((history - newest) ** 2).sum(axis=3))
    farthest = np.repeat(gone.max(axis=2, keepdims=True), gone.shape[2], axis=2)
    if gone.shape[2] > 1:  # for the entry that went farthest, the others' maximum is the second
        np.put_along_axis(farthest, gone.argmax(axis=2)[..., None], np.sort(gone, axis=2)[..., -2:-1], axis=2)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch, "parts", PARTS, -1).astype(np.int64)
            code, measured, own, following = (_matrix(batch, field.name, PARTS).copy() for field in STATE)
            unsure = (own + gone[measured, parts, code] + SLACK >= following - farthest[measured, parts, code])
            for part in parts:
                again = np.flatnonzero(unsure[:, part])
                if not len(again):
                    continue
                held = values[again, part]
                squares = np.stack([((held - entry) ** 2).sum(axis=1) for entry in newest[part]], axis=1)
                best = squares.argmin(axis=1)
                code[again, part], measured[again, part] = best, len(history) - 1
                own[again, part] = np.nextafter(np.sqrt(squares.min(axis=1)).astype(np.float32), np.float32(np.inf))
                squares = squares.astype(float)
                squares[np.arange(len(again)), best] = np.inf
                following[again, part] = np.nextafter(np.sqrt(squares.min(axis=1)).astype(np.float32), np.float32(0))
            kinds = pa.int8(), pa.int8(), pa.float32(), pa.float32()
            columns = [_lists(x, kind) for x, kind in zip((code, measured, own, following), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "label", "parts")] + columns,
                                             ["id", "label", "parts", *[field.name for field in STATE]])

    if "code" not in rows.columns:  # nothing is measured yet, and zeros leave every part unsure
        for field in STATE:
            nothing = F.array_repeat(F.lit(0).cast(field.dataType.elementType), PARTS)
            rows = rows.withColumn(field.name, nothing)
    return rows.mapInArrow(step, T.StructType(rows.schema.fields[:3] + STATE))


def _averages(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry moved to the mean of its parts, rounded down."""
    _, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, width + 1, entries), np.int64)
        for batch in batches:
            values, code = _matrix(batch, "parts", PARTS, width), _matrix(batch, "code", PARTS)
            for part in range(PARTS):
                sums[part, width] += np.bincount(code[:, part], minlength=entries)
                for i in range(width):
                    sums[part, i] += np.bincount(code[:, part], values[:, part, i], entries).astype(np.int64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    totals = rows.select("parts", "code").mapInArrow(add, "cell long, total long").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.zeros(PARTS * (width + 1) * entries, object)
    for cell, total in totals.collect():  # one number for each number in the codebooks
        sums[cell] = int(total)
    sums = sums.reshape(PARTS, width + 1, entries)
    moved = books.copy()
    for part, entry in zip(*np.nonzero(sums[:, width])):
        moved[part, entry] = sums[part, :width, entry] // sums[part, width, entry]
    return moved


def _encoded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes as hexadecimal text, with the squared distance to what they stand for."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = _matrix(batch, "code", PARTS)
            apart = _matrix(batch, "parts", PARTS, -1) - books[np.arange(PARTS), code]
            digits = code.astype(np.uint8).tobytes().hex()
            texts = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(texts, pa.string()),
                 pa.array((apart ** 2).sum(axis=(1, 2)))], ["id", "label", "code", "error"])

    fields = rows.schema.fields[:2] + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    return rows.mapInArrow(write, T.StructType(fields))


def compress_vectors(vectors: DataFrame, vector: str = "embedding", label: str = "label",
                     key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and component.

    The codes have the columns ``key``, ``label``, ``code`` (two hexadecimal
    digits a part) and ``error`` (squared distance to the entries). Vectors
    that are NULL or hold a NULL, NaN or infinite component are left out.
    Shorter vectors, and a length that the parts do not divide, are filled up
    with zeros; components beyond 16,384 count as that much. Codebooks start
    from the vectors with the smallest keys; with fewer vectors they have fewer
    entries. Equal vectors get equal codes, and of two entries equally near the
    first is taken. Other columns are not read.
    """
    whole = _integers(vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")))
    first = [row.parts for row in whole.orderBy("id", "parts").limit(ENTRIES).collect()]
    if not first:
        return whole.select(F.col("id").alias(key), F.col("label").alias(label), F.lit("").alias("code"),
                            F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    history, rows = books[None], whole
    for _ in range(ROUNDS):
        # A lost executor's share is worked out again from the vectors and the codebooks.
        assigned = _assign(rows, history).persist()
        history = np.concatenate([history, _averages(assigned, history[-1])[None]])
        rows.unpersist()
        rows = assigned
    coded = _encoded(_assign(rows, history), history[-1]).checkpoint()
    rows.unpersist()
    return coded.select(F.col("id").alias(key), F.col("label").alias(label), "code", "error"), history[-1]


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``: the error summed over all rows with the same label, NULL being one."""
    per_label = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    same = F.col(label).eqNullSafe(F.col("_label"))
    return coded.join(broadcast_if_small(per_label, cache=False), same).drop("_label")
