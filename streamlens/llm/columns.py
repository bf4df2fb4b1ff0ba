"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column used inside a lambda is otherwise evaluated again for every
    element that the lambda visits.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def space_words(text: Column) -> Column:
    """Words between ASCII white space; no words for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), lambda word: word != "")


def covered_length(spans: Column) -> Column:
    """Positions covered by sorted spans, structs of ``start`` and ``end``."""
    zero = F.lit(0).cast("long")

    def add(done: Column, span: Column) -> Column:
        fresh = span["end"].cast("long") - F.greatest(span["start"].cast("long"), done["end"])
        return F.struct((done["covered"] + F.greatest(fresh, zero)).alias("covered"),
                        F.greatest(done["end"], span["end"].cast("long")).alias("end"))

    return F.aggregate(spans, F.struct(zero.alias("covered"), zero.alias("end")), add, lambda done: done["covered"])


#: Slots of the table that `maybe_listed` sends to all tasks: half a megabyte.
LISTED_SLOTS = 1 << 22


def maybe_listed(listed: DataFrame, *keys: Column | str) -> Column:
    """A condition on the columns ``keys``: false only where no row of ``listed`` has the same.

    ``listed`` has the keys alone, in the same order. The condition saves moving
    every row to a join that concerns a few. Keys are hashed to a table of fixed
    size, so no listed one is lost; the more there are, the more others pass.
    """
    slot = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(LISTED_SLOTS))
    used = np.zeros(LISTED_SLOTS, bool)
    used[listed.select(slot(listed.columns).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    bits = listed.sparkSession.sparkContext.broadcast(np.packbits(used))

    @F.pandas_udf("boolean")
    def found(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((bits.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return found(slot(keys))
