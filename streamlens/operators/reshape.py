"""Reshaping: projections, struct flattening and wide-to-long unpivots."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is worked out once per row.

    Spark moves filters below a projection and repeats its expressions there,
    once for each use. It moves none that need a generated column, so the value
    comes from a generator over a list of one.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def flatten_struct(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote every field of a struct column beside the ``keep`` columns."""
    return df.select(*keep, f"{col}.*")


def pick_fields(df: DataFrame, col: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Chosen fields of a struct column beside the ``keep`` columns."""
    return df.select(*keep, *[F.col(col)[f].alias(f) for f in fields])


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Tag every row with a literal."""
    return df.withColumn(name, F.lit(value))


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str = "signal_key", value_col: str = "value") -> DataFrame:
    """Wide to long when the signal columns are known: one row per cell.

    Column names with punctuation are quoted; NULL cells are kept.
    """
    quoted = [F.col(f"`{c}`").cast("string").alias(c) for c in columns]
    wide = df.select(*ids, *quoted)
    return wide.unpivot(list(ids), list(columns), name_col, value_col)


def explode_fields(df: DataFrame, fields: Column, skip: Sequence[str] = (),
                   name_col: str = "field", value_col: str = "raw") -> DataFrame:
    """Wide to long when field names are data: one row per map entry.

    ``fields`` is a map column (for example from `object_fields`); entries
    named in ``skip`` are left out, and a NULL map gives no rows.
    """
    kept = F.map_filter(fields, lambda k, v: ~k.isin(list(skip))) if skip else fields
    return df.select("*", F.explode(kept).alias(name_col, value_col))


def project_sql(df: DataFrame, *exprs: str) -> DataFrame:
    """Project SQL expressions (``selectExpr``)."""
    return df.selectExpr(*exprs)


def apply_stages(df: DataFrame, *stages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run cleaning or enrichment stages in order (each ``DataFrame -> DataFrame``)."""
    return reduce(lambda acc, stage: acc.transform(stage), stages, df)


def with_processing_time(df: DataFrame, name: str = "processed_at") -> DataFrame:
    """Stamp rows with the time of the micro-batch (or query) that handles them."""
    return df.withColumn(name, F.current_timestamp())


def keyed_messages(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Message frame: ``key`` as text and the chosen columns (all by default) as
    a JSON ``value``, ready for a topic sink."""
    chosen = list(cols) if cols else df.columns
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*chosen), {"ignoreNullFields": "true"}).alias("value"))
