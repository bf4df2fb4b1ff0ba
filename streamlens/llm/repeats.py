"""Removal of repeated byte strings, by hashes of the places that can start one.

Anchors are places whose next bytes have a hash that ends in zeros, so equal
strings have equal anchors. A string can only recur if all anchors inside it
do. That leaves few places beside those that do start a repeated string; their
strings are hashed in full, and equal hashes are repeats.

Texts are dealt into lots of bounded size. A lot sends each different hash
once, sorted and packed, however many of its texts hold it, and gets back one
bit for each: whether another lot has it too. So a passage or a text that a
third of all rows share costs one entry per lot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15 | 1
#: One place in so many is an anchor.
ANCHOR_STEP = 32
LOT_BYTES = 16 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    rise = np.full(size, BASE, np.uint64)
    fall = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    rise[0] = fall[0] = 1
    return np.cumprod(rise, dtype=np.uint64), np.cumprod(fall, dtype=np.uint64)


def _runs(places: np.ndarray, reach: int) -> np.ndarray:
    """Merged [start, end) of the intervals of ``reach`` that begin at sorted places."""
    breaks = np.flatnonzero(np.diff(places) > reach)
    return np.stack([places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]] + reach], axis=1)


def _hashes(data: np.ndarray, places: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of the ``length`` bytes that begin at each place."""
    table = np.random.default_rng(seed).integers(1, 1 << 63, 256).astype(np.uint64)
    rise, fall = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(table[data] * rise[:len(data)], dtype=np.uint64)]
    out = (sums[places + length] - sums[places]) * fall[places]
    out ^= out >> np.uint64(32)
    return (out * np.uint64(BASE)).view(np.int64)


def _anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of ``size`` bytes, and their hashes."""
    hashes = _hashes(data, np.arange(max(0, len(data) - size + 1)), size, 20)
    places = np.flatnonzero(hashes & (ANCHOR_STEP - 1) == 0)
    return places, hashes[places]


def _possible_starts(alone: np.ndarray, reach: int, count: int) -> np.ndarray:
    """Places below ``count`` with no anchor of ``alone`` from there to ``reach`` places on."""
    step = np.zeros(count + 1, np.int64)
    np.add.at(step, np.clip(alone - reach, 0, count), 1)
    np.add.at(step, np.minimum(alone + 1, count), -1)
    return np.flatnonzero(np.cumsum(step[:-1]) == 0)


class _Lot:
    """The different hashes of a lot, sorted, and which of them are at two places."""

    def __init__(self, found: Iterable[np.ndarray]) -> None:
        every = np.concatenate([np.zeros(0, np.int64), *found]).view(np.uint64)
        self.hashes, counts = np.unique(every, return_counts=True)
        self.repeated = counts > 1

    def packed(self, lot: int, bits: int) -> pd.DataFrame:
        """One row for each range of hashes that has any."""
        part = (self.hashes >> np.uint64(64 - bits)).astype(np.int64)
        begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
        return pd.DataFrame({"lot": lot, "part": part[begin], "packed": [
            piece.tobytes() for piece in np.split(self.hashes, begin[1:])] if len(begin) else []})

    def learn(self, answers: pd.DataFrame) -> None:
        """Take in the bits that came back for the rows of ``packed``."""
        elsewhere = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
                     for bits, n in answers.sort_values("part")[["packed", "n"]].itertuples(index=False)]
        if elsewhere:
            self.repeated |= np.concatenate(elsewhere).astype(bool)

    def has_again(self, hashes: np.ndarray) -> np.ndarray:
        return self.repeated[np.searchsorted(self.hashes, hashes.view(np.uint64))]


def _in_other_lots(packed: DataFrame) -> DataFrame:
    """For each packed row, a bit per hash: whether another lot has it. Negative parts pass."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iat[0] < 0:
            return rows.assign(n=0)
        pieces = [np.frombuffer(piece, np.uint64) for piece in rows["packed"]]
        _, at, counts = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
        shared = np.split(counts[at] > 1, np.cumsum([len(piece) for piece in pieces])[:-1])
        return rows.assign(packed=[np.packbits(own).tobytes() for own in shared], n=[len(own) for own in shared])

    return packed.groupBy("part").applyInPandas(compare, "lot long, part long, packed binary, n long")


def remove_repeated_bytes(docs: DataFrame, length: int = 400, text: str = "text", key: str = "doc_id",
                          lot_bytes: int = LOT_BYTES) -> DataFrame:
    """One row per row of ``docs``: what is left without repeated byte strings.

    A byte goes if a string of ``length`` bytes covers it that begins at
    another place too, in the same or in any other text. Columns: the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    bytes that are left. NULL is an empty text. Repeated rows are copies of each
    other. Other columns are not read. Strings count as equal when their 64-bit
    hashes are. A task holds a lot of about ``lot_bytes``, or one longer text.
    """
    size = max(1, length // 6)
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lots = (own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // lot_bytes + 1
    bits = max(5, lots.bit_length())  # parts that hashes are dealt to
    texts = own.withColumn("lot", F.pmod(F.xxhash64("id", "text"), F.lit(lots)))

    def read(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(value.encode(), np.uint8) for value in rows["text"]]

    def possible_starts(texts: list[np.ndarray], anchors: list[tuple[np.ndarray, np.ndarray]],
                        known: _Lot) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for data, (places, hashes) in zip(texts, anchors):
            alone = places[~known.has_again(hashes)]
            starts = _possible_starts(alone, length - size, max(0, len(data) - length + 1))
            yield starts, _hashes(data, starts, length, 21)

    def send_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        return _Lot(_anchors(data, size)[1] for data in read(rows)).packed(rows["lot"].iat[0], bits)

    def send_starts(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        lot, texts = rows["lot"].iat[0], read(rows)
        anchors = [_anchors(data, size) for data in texts]
        known = _Lot(hashes for _, hashes in anchors)
        known.learn(answers)
        found = _Lot(hashes for _, hashes in possible_starts(texts, anchors, known)).packed(lot, bits)
        # What is known of the anchors comes back to the lot with the next answers.
        return pd.concat([found, pd.DataFrame({
            "lot": [lot], "part": [-1 - lot], "packed": [np.packbits(known.repeated).tobytes()]})])

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts, own_part = read(rows), answers["part"] < 0
        anchors = [_anchors(data, size) for data in texts]
        known = _Lot(hashes for _, hashes in anchors)
        known.repeated = np.unpackbits(np.frombuffer(answers.loc[own_part, "packed"].iat[0], np.uint8),
                                       count=len(known.hashes)).astype(bool)
        starts = list(possible_starts(texts, anchors, known))
        found = _Lot(hashes for _, hashes in starts)
        found.learn(answers[~own_part])
        out = []
        for row, data, (places, hashes) in zip(rows["id"], texts, starts):
            again = places[found.has_again(hashes)]
            runs = _runs(again, length) if len(again) else np.zeros((0, 2), np.int64)
            edges = [0, *runs.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
            out.append((row, len(data), len(data) - len(kept), len(runs), kept))
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    dealt, layout = texts.groupBy("lot"), "lot long, part long, packed binary"
    anchors = _in_other_lots(dealt.applyInPandas(send_anchors, layout))
    starts = _in_other_lots(dealt.cogroup(anchors.groupBy("lot")).applyInPandas(send_starts, layout))
    kind = own.schema["id"].dataType.simpleString()
    return dealt.cogroup(starts.groupBy("lot")).applyInPandas(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
