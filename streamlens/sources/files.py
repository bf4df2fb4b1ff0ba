"""File readers for landed JSON-lines, CSV and text, batch and streaming,
and the counter (rate) source. Ordered replays live in `sources.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_stream(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """JSON-lines files as they land in ``path``; malformed lines keep a row."""
    return spark.readStream.schema(schema).options(mode="PERMISSIVE", **options).json(path)


def read_csv(spark: SparkSession, path: str, header: bool = True, **options) -> DataFrame:
    """Batch CSV scan without type inference: every column is text."""
    return spark.read.options(header=str(header).lower(), inferSchema="false", **options).csv(path)


def read_lines_stream(spark: SparkSession, path: str, schema: StructType | str = "value STRING") -> DataFrame:
    """One ``value`` string per line of every landed text file, with the columns that its folders name."""
    return spark.readStream.schema(schema).option("lineSep", "\n").text(path)


def read_rate(spark: SparkSession, rows_per_second: int, micro_batch: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Counter stream ``(timestamp, value)``.

    ``micro_batch`` uses the ``rate-micro-batch`` source, which emits a fixed
    number of rows per batch with synthetic, repeatable timestamps.
    """
    if micro_batch:
        reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_second))
    else:
        reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load()
