"""Aircraft registry jobs over CSV files read with a header, every field text.

The registry table holds the rows exactly as a header-aware CSV read gives
them; the CSV-reading variants take a folder of landed CSV files and read
it with the same all-text schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import is_blank
from streamlens.jobs.common import read_sink, stream, table, workspace
from streamlens.operators.reshape import unpivot_columns
from streamlens.sources.files import read_csv
from streamlens.streaming import merge, sinks
from streamlens.streaming.runner import drain_with

FIELDS = ["tailnum", "type", "manufacturer", "issue_date", "model", "status",
          "aircraft_type", "engine_type", "year"]
CSV_SCHEMA = ", ".join(f"{f} STRING" for f in FIELDS)
LANDED_SCHEMA = CSV_SCHEMA + ", file_name STRING"
COUNT_SCHEMA = "type STRING, count BIGINT"


def type_counts(rows: DataFrame) -> DataFrame:
    """Rows per aircraft type, exact text; NULL is a group."""
    return rows.groupBy("type").agg(F.count(F.lit(1)).alias("count"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).json(path)


def aircraft_type_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Batch count per type, written as one JSON file replacing the last result."""
    ws = workspace(spark, "aircraft_type_counts", work)
    sinks.write_snapshot(type_counts(table(spark, data_dir, "aircraft_rows")), f"{ws}/counts", files=1)
    return read_counts(spark, f"{ws}/counts")


def count_csv_folder(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """The batch job on a folder of CSV files: read with a header, count, overwrite."""
    rows = spark.read.schema(CSV_SCHEMA).option("header", "true").csv(csv_path)
    sinks.write_snapshot(type_counts(rows), out, files=1)
    return read_counts(spark, out)


def count_csv_stream(spark: SparkSession, csv_path: str, work: str) -> DataFrame:
    """The same count run as a stream: every landed file in a single batch.

    The batch code is unchanged: each micro-batch overwrites the JSON result,
    and the once trigger processes the whole backlog as one batch.
    """
    landed = spark.readStream.schema(LANDED_SCHEMA).option("header", "true").csv(csv_path)

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        sinks.write_snapshot(type_counts(batch), f"{work}/counts", files=1)

    drain_with(landed.select(*FIELDS), overwrite, f"{work}/checkpoint", trigger="once")
    return read_counts(spark, f"{work}/counts")


def counts_per_file_stream(spark: SparkSession, csv_path: str, work: str) -> DataFrame:
    """Counts by type for each landed CSV file, one file per micro-batch.

    No state is kept between batches; each batch writes its own counts under
    its batch id, so a retried batch replaces them.
    """
    landed = (spark.readStream.schema(LANDED_SCHEMA).option("header", "true")
              .option("maxFilesPerTrigger", "1").csv(csv_path))

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("file_name", "type").agg(F.count(F.lit(1)).alias("count"))

    drain_with(landed, sinks.batch_writer(f"{work}/counts", count), f"{work}/checkpoint")
    return read_sink(spark, f"{work}/counts", "file_name STRING, type STRING, count BIGINT")


def aircraft_registry_merge(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Current row per tail number; later files win, then the greatest row.

    Each micro-batch is merged into a registry table keyed by tail number;
    merging the same files again leaves the table unchanged.
    """
    ws = workspace(spark, "aircraft_registry_merge", work)
    rows = stream(spark, data_dir, "aircraft_rows").where(F.col("tailnum") != F.lit("tailnum"))
    order = ["file_name", *FIELDS[1:]]
    drain_with(rows.select(*FIELDS, "file_name"),
               merge.merger(f"{ws}/registry", ["tailnum"], order), f"{ws}/checkpoint")
    return merge.read_current(spark, f"{ws}/registry").select(*FIELDS, "file_name")


def validation_failure() -> F.Column:
    """First failed registry check of a row, NULL when it passes all."""
    date_us = F.col("issue_date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & F.try_to_timestamp(
        F.col("issue_date"), F.lit("MM/dd/yyyy")).isNotNull()
    date_iso = F.col("issue_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_timestamp(
        F.col("issue_date"), F.lit("yyyy-MM-dd")).isNotNull()
    return (F.when(F.col("tailnum") == "tailnum", F.lit("header"))
            .when(is_blank("type"), F.lit("no_type"))
            .when(~F.coalesce(F.col("year").rlike(r"^[0-9]{4}$"), F.lit(False)), F.lit("bad_year"))
            .when(~F.coalesce(date_us | date_iso, F.lit(False)), F.lit("bad_issue_date")))


def aircraft_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows failing a basic check, with the first failed rule."""
    rows = table(spark, data_dir, "aircraft_rows")
    checked = rows.select("tailnum", "file_name", validation_failure().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def profile_csv_columns(spark: SparkSession, csv_path: str) -> DataFrame:
    """Missing, distinct and most frequent values of every registry column.

    Header lines that were copied into the data are left out. All columns are
    counted in one scan: each row gives its values under their columns' names,
    and equal values are added up before anything is shuffled.
    """
    rows = read_csv(spark, csv_path).where(~F.col("tailnum").eqNullSafe(F.lit("tailnum")))
    values = unpivot_columns(rows, [], FIELDS, "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # Columns of an empty registry still have their row.
    columns = spark.createDataFrame([(name, None, 0) for name in FIELDS], values.schema)
    present = ~is_blank("value")
    counts = values.unionByName(columns).groupBy("column_name").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"),
        F.count_if(present).alias("distinct_values"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    return counts.select("column_name", "records", "missing", "distinct_values", F.col("top.value").alias("top_value"),
                         F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_records"))


def registry_file_changes(spark: SparkSession, csv_path: str, null_value: str = "") -> DataFrame:
    """Every field that a landed file changes for an aircraft that an earlier file holds.

    Files follow each other by name, one folder ``file_name=...`` for each. Of
    several rows for one aircraft in a file, the one counts that
    `aircraft_registry_merge` would keep. ``null_value`` is what the files write
    for a missing value; if that is nothing, empty texts count as missing.
    """
    rows = spark.read.schema(LANDED_SCHEMA).option("header", "true").option("nullValue", null_value).csv(csv_path)
    rows = rows.where(F.col("tailnum") != F.lit("tailnum"))
    states = merge.latest_per_key(rows, ["tailnum", "file_name"], FIELDS[1:])
    # One row per aircraft and file is put in order, never all rows of an aircraft.
    in_order = Window.partitionBy("tailnum").orderBy("file_name")
    before = states.withColumn("_before", F.lag(F.struct("file_name", *FIELDS[1:])).over(in_order)).where("_before is not null")
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"_before.{name}").alias("old_value"),
                                F.col(name).alias("new_value")) for name in FIELDS[1:]])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return before.select("tailnum", "file_name", F.col("_before.file_name").alias("previous_file"), F.inline(changed)).select(
        "tailnum", "file_name", "field", "previous_file", "old_value", "new_value")
