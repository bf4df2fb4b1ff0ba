"""Read stored tables as batch or as stream input.

A table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder. A stream cannot point at a single file, but it can at a pattern, so
streams name the table by one that fits it alone, on any file system; the
schema is taken once from the batch reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return read_table(spark, data_dir, name).schema


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every file of a table, then any file that lands later."""
    reader = spark.readStream.schema(table_schema(spark, data_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


def tail_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Stream the rows appended to a catalog table by another query."""
    return spark.readStream.table(name)


def load_lookup(spark: SparkSession, source: DataFrame | str, schema, column: str | None = None) -> DataFrame:
    """A lookup table from JSON documents, each one object or a list of them.

    ``source`` is a path of JSON files, or a frame whose ``column`` holds one
    JSON document per row (for example configuration shipped as text).
    """
    from pyspark.sql import functions as F

    if isinstance(source, str):
        return spark.read.schema(schema).option("multiLine", "true").json(source)
    return source.select(F.from_json(F.col(column), schema).alias("_d")).select("_d.*")
