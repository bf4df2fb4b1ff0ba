"""As-of join: match each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import BUCKET_SECONDS, keyed_fill_forward, time_bucket


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                inclusive: bool = True, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``left`` with the columns of the latest ``right`` row of its key; NULL if there is none.

    Rows of the same time match only if ``inclusive``. Keys may be NULL and match
    as such; times may not. Of several right rows at one time any may match.
    Both tables are put in one order per key and time bucket, and each bucket
    takes over the last right row of the buckets before it, so a busy key is
    shared by many tasks and a match can be any time back.
    """
    values = [name for name in right.columns if name not in keys]
    held = F.struct(*values)
    found = right.select(*keys, F.col(right_ts).alias("_at"), F.lit(0).alias("_turn"), held.alias("_right"))
    asked = left.select(*keys, F.col(left_ts).alias("_at"), F.lit(1 if inclusive else -1).alias("_turn"),
                        F.struct(*left.columns).alias("_left"))
    both = asked.unionByName(found, allowMissingColumns=True)
    filled = keyed_fill_forward(both, keys, [F.col("_at"), F.col("_turn")], "_right",
                                time_bucket("_at", bucket_seconds), "_match")
    return filled.where(F.col("_left").isNotNull()).select("_left.*", *[F.col(f"_match.{name}").alias(name) for name in values])
