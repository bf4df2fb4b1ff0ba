"""Company jobs: follower and hire lines landed as JSON-lines files, and
company records on the company topics.

Streams read the landed tables through the file source and drain through a
checkpoint; each job picks the output mode its result needs (append for
final windows and joins, update for changed windows, complete for a full
re-emitted result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.casting import utc_date
from streamlens.functions.json import as_text, to_json_object
from streamlens.functions.text import is_blank, normalize_lower
from streamlens.jobs.common import emit_messages, read_sink, stream, table, workspace
from streamlens.operators.asof import join_latest
from streamlens.operators.joins import join_streams, join_within, pack_rows
from streamlens.operators.ordered import keyed_lag, keyed_neighbors, time_bucket
from streamlens.operators.reshape import project_sql
from streamlens.operators.windows import windowed
from streamlens.plans import companies as C
from streamlens.sources.files import read_lines_stream
from streamlens.sources.topics import select_topic_pattern, select_topics
from streamlens.streaming import merge, sinks
from streamlens.streaming.runner import (
    apply_trigger,
    default_state_partitions,
    drain_to_parquet,
    drain_with,
)

FOLLOW_WINDOW = "1 minute"
FOLLOW_DELAY = "1 minute"
COMPANY_TOPIC = "company"
TOPIC_PATTERN = "topic_x.*"
RELAY_TOPIC = "outputTest"
JOIN_DELAY = "10 minutes"


def _followers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.follower_rows(table(spark, data_dir, "follower_lines"))


def _hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hire_rows(table(spark, data_dir, "hire_lines"))


# ---------------------------------------------------------------- ingestion

def follower_lines_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed follower rows from landed lines; a stateless stream in update mode."""
    ws = workspace(spark, "follower_lines_ingest", work)
    rows = C.follower_rows(stream(spark, data_dir, "follower_lines"))
    drain_with(rows, sinks.batch_writer(f"{ws}/rows"), f"{ws}/checkpoint", output_mode="update")
    return read_sink(spark, f"{ws}/rows", rows.schema)


def ingest_follower_files(spark: SparkSession, path: str, work: str) -> DataFrame:
    """`follower_lines_ingest` over landed text files, one folder ``file_name=...`` for each."""
    lines = read_lines_stream(spark, path, "value STRING, file_name STRING")
    rows = C.follower_rows(lines)
    drain_with(rows, sinks.batch_writer(f"{work}/rows"), f"{work}/checkpoint", output_mode="update")
    return read_sink(spark, f"{work}/rows", rows.schema)


def hire_lines_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed hire rows from landed lines, appended to a Parquet folder."""
    ws = workspace(spark, "hire_lines_ingest", work)
    rows = C.hire_rows(stream(spark, data_dir, "hire_lines"))
    drain_to_parquet(rows, f"{ws}/rows", f"{ws}/checkpoint")
    return read_sink(spark, f"{ws}/rows", rows.schema)


# ---------------------------------------------------------------- windowed means

def follower_means_append(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-minute mean followers, each window emitted once when final."""
    ws = workspace(spark, "follower_means_append", work)
    rows = C.follower_rows(stream(spark, data_dir, "follower_lines"))
    means = C.mean_followers(rows, FOLLOW_WINDOW, watermark=FOLLOW_DELAY)
    drain_to_parquet(means, f"{ws}/means", f"{ws}/checkpoint", "append",
                     state_partitions=default_state_partitions(spark))
    return read_sink(spark, f"{ws}/means", means.schema)


def follower_means_update(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-minute mean followers re-emitted when changed; the last version wins."""
    ws = workspace(spark, "follower_means_update", work)
    rows = C.follower_rows(stream(spark, data_dir, "follower_lines"))
    means = C.mean_followers(rows, FOLLOW_WINDOW, watermark=FOLLOW_DELAY)
    drain_with(means, sinks.batch_writer(f"{ws}/updates"), f"{ws}/checkpoint", "update",
               state_partitions=default_state_partitions(spark))
    latest = sinks.read_latest_rows(spark, f"{ws}/updates", ["window_start"])
    return latest.select("window_start", "window_end", "avg_followers")


def follower_means_complete(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-minute mean followers, the whole result replaced on every trigger."""
    ws = workspace(spark, "follower_means_complete", work)
    rows = C.follower_rows(stream(spark, data_dir, "follower_lines"))
    means = C.mean_followers(rows, FOLLOW_WINDOW)
    drain_with(means, sinks.batch_writer(f"{ws}/snapshots"), f"{ws}/checkpoint", "complete",
               state_partitions=default_state_partitions(spark))
    return sinks.read_latest_batch(spark, f"{ws}/snapshots").select(
        "window_start", "window_end", "avg_followers")


def company_window_avg(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Mean followers per company and 10-second window, emitted when final."""
    ws = workspace(spark, "company_window_avg", work)
    rows = C.follower_rows(stream(spark, data_dir, "follower_lines"))
    means = C.mean_followers(rows, "10 seconds", keys=("company",), watermark="10 seconds")
    drain_to_parquet(means, f"{ws}/means", f"{ws}/checkpoint", "append",
                     state_partitions=default_state_partitions(spark))
    return read_sink(spark, f"{ws}/means", means.schema)


def late_follower_files(spark: SparkSession, path: str) -> DataFrame:
    """`late_follower_windows` over landed text files.

    Folders name each file and its arrival: ``arrived=<microseconds>/file_name=...``.
    """
    lines = spark.read.schema("value STRING, arrived LONG, file_name STRING").option("lineSep", "\n").text(path)
    return late_windows(lines.withColumn("arrival_ts", F.timestamp_micros("arrived")))


def late_follower_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """`late_windows` of the stored follower lines."""
    return late_windows(table(spark, data_dir, "follower_lines"))


def late_windows(lines: DataFrame) -> DataFrame:
    """Per-minute follower means as if landed files were taken one by one.

    Files count in order of arrival time and name. A file's watermark is one
    minute before the latest time in all files before it. A late line still
    counts while its window is open and is dropped once the watermark has
    reached the window's end; lines of one file never make each other late. For
    each window the result gives the mean and number of the lines it counted,
    and the lines dropped as too late.
    """
    rows = C.follower_rows(lines, keep=("file_name", "arrival_ts")).where(F.col("ts").isNotNull())
    # One row per file is ordered, never the lines.
    files = rows.groupBy("file_name").agg(F.min("arrival_ts").alias("arrival_ts"), F.max("ts").alias("latest"))
    earlier = Window.orderBy("arrival_ts", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    marks = files.select(F.col("file_name").alias("_file"),
                         (F.max("latest").over(earlier) - F.expr(f"INTERVAL {FOLLOW_DELAY}")).alias("watermark"))
    timed = rows.join(marks, F.col("file_name").eqNullSafe(F.col("_file"))).withColumn(
        "open", F.col("watermark").isNull() | (F.window("ts", FOLLOW_WINDOW)["end"] > F.col("watermark")))
    return windowed(timed, "ts", FOLLOW_WINDOW, [
        F.avg(F.when(F.col("open"), F.col("followers"))).alias("avg_followers"),
        F.count(F.when(F.col("open"), 1)).alias("counted_lines"),
        F.count(F.when(~F.col("open"), 1)).alias("dropped_lines")])


# ---------------------------------------------------------------- joins

def _join_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    follows = C.follower_rows(stream(spark, data_dir, "follower_lines")).select(
        "company", "followers", F.col("ts").alias("follow_ts"))
    hires = C.hire_rows(stream(spark, data_dir, "hire_lines")).select(
        "company", "employee_name", F.col("ts").alias("hire_ts"))
    return follows, hires


JOIN_COLUMNS = ["company", "followers", "follow_ts", "employee_name", "hire_ts"]


def company_stream_join(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follower and hire streams joined on company with no time bound.

    A company's pairs are the product of its lines, so the streams join arrays
    of lines, and these unfold to pairs only as the result is read. They are
    dealt out evenly before, so that a busy company is not left to one task.
    """
    ws = workspace(spark, "company_stream_join", work)
    follows, hires = _join_sides(spark, data_dir)
    joined = join_streams(pack_rows(follows, "company", "follows"), pack_rows(hires, "company", "hires"), ["company"])
    width = default_state_partitions(spark)
    drain_to_parquet(joined, f"{ws}/pairs", f"{ws}/checkpoint", state_partitions=width)
    dealt = read_sink(spark, f"{ws}/pairs", joined.schema).repartition(4 * width)
    return dealt.select("company", F.inline("follows"), "hires").select("*", F.inline("hires")).select(*JOIN_COLUMNS)


def company_interval_join(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follower events within one hour after a hire of the same company.

    Ten-minute watermarks on both sides let Spark drop join state that no
    later row can match.
    """
    ws = workspace(spark, "company_interval_join", work)
    follows, hires = _join_sides(spark, data_dir)
    joined = join_within(follows, hires, ["company"], "follow_ts", "hire_ts",
                         "0 seconds", "1 hour", JOIN_DELAY, JOIN_DELAY).select(*JOIN_COLUMNS)
    drain_to_parquet(joined, f"{ws}/pairs", f"{ws}/checkpoint",
                     state_partitions=default_state_partitions(spark))
    return read_sink(spark, f"{ws}/pairs", joined.schema)


# ---------------------------------------------------------------- batch reports

def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in followers between consecutive observations of a company."""
    rows = _followers(spark, data_dir).where(
        F.col("ts").isNotNull() & F.col("company").isNotNull() & F.col("followers").isNotNull())
    rows = rows.select("company", "ts", "followers")
    with_prev = keyed_lag(rows, ["company"], [F.col("ts"), F.col("followers")], ["followers"],
                          time_bucket("ts"))
    return with_prev.select("company", "ts", "followers",
                            (F.col("followers") - F.col("prev_followers")).cast("int").alias("delta"))


def hires_per_company_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and distinct hired names per company and UTC day."""
    rows = _hires(spark, data_dir).where(F.col("company").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("company", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hires"),
        F.countDistinct("employee_name").alias("distinct_employees"))


def follower_late_share(spark: SparkSession, data_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Per landed file: lines, lines with a time, and lines later than the delay."""
    rows = C.follower_rows(table(spark, data_dir, "follower_lines"), keep=("file_name", "arrival_ts"))
    late = F.col("ts") < F.col("arrival_ts") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ts").alias("timed_lines"),
        F.count(F.when(late, 1)).alias("late_lines"))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names written more than one way across all three sources."""
    names = (C.company_rows(table(spark, data_dir, "company_messages")).select("company")
             .unionByName(_followers(spark, data_dir).select("company"))
             .unionByName(_hires(spark, data_dir).select("company"))
             .where(F.col("company").isNotNull()))
    # Pre-aggregate per raw spelling, then group spellings by normal form:
    # the NFC step runs once per distinct spelling, not once per row.
    spellings = names.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    normal = spellings.withColumn("norm_name", normalize_lower("company"))
    return (normal.groupBy("norm_name")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
            .where(F.col("variants") >= 2))


def hire_follower_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers of a company just before each hire and within the hour after it.

    Repeated lines are one hire; a hire without follower rows keeps its row.
    """
    hires = _hires(spark, data_dir).where(F.col("company").isNotNull() & F.col("ts").isNotNull()).select(
        "company", "employee_name", F.col("ts").alias("hire_ts"),
        (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_later")).distinct()
    counts = _followers(spark, data_dir).where(
        F.col("company").isNotNull() & F.col("ts").isNotNull() & F.col("followers").isNotNull())
    counts = counts.groupBy("company", "ts").agg(F.max("followers").alias("followers"))
    before = join_latest(hires, counts, ["company"], "hire_ts", "ts", inclusive=False)
    before = before.drop("ts").withColumnRenamed("followers", "followers_before")
    both = join_latest(before, counts, ["company"], "hour_later", "ts")
    after = F.when(F.col("ts") >= F.col("hire_ts"), F.col("followers"))
    return both.select("company", "employee_name", "hire_ts", "followers_before", after.alias("followers_after"),
                       (after.cast("long") - F.col("followers_before")).alias("change"))


OVERVIEW_TOPICS = ["company", "topic_x1", "topic_x2", "topic_x3"]


def company_overview(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One current row per company from its messages, follower lines and hires.

    Names that differ only in Unicode form, case or outer white space are one
    company. Each source is first reduced per spelling to its newest state, so
    names are normalised once a spelling; one aggregate then combines the three.
    """
    ws = workspace(spark, "company_overview", work)
    newest = lambda value: F.max(F.when(F.col("ts").isNotNull() & F.col(value).isNotNull(), F.struct("ts", value)))
    messages = C.company_rows(select_topics(stream(spark, data_dir, "company_messages"), OVERVIEW_TOPICS))

    def per_spelling(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("company").agg(newest("employees").alias("employed"))

    drain_with(messages, sinks.batch_writer(f"{ws}/messages", per_spelling), f"{ws}/checkpoint")
    employed = read_sink(spark, f"{ws}/messages", "company STRING, employed STRUCT<ts TIMESTAMP, employees INT>")
    followed = _followers(spark, data_dir).groupBy("company").agg(newest("followers").alias("followed"))
    hires = _hires(spark, data_dir).select("company", F.struct("employee_name", "ts").alias("hire")).distinct()
    rows = employed.unionByName(followed, allowMissingColumns=True).unionByName(hires, allowMissingColumns=True)
    named = rows.where(~is_blank("company")).withColumn("company", normalize_lower("company"))
    # Spellings of one company can share a hire; it counts once.
    states = named.groupBy("company", "hire").agg(F.max("employed").alias("employed"), F.max("followed").alias("followed"))
    return states.groupBy("company").agg(
        F.max("employed").alias("e"), F.max("followed").alias("f"),
        F.count("hire").alias("hires"), F.max("hire.ts").alias("last_hire"),
    ).select("company", "e.employees", F.col("e.ts").alias("employees_at"), "f.followers",
             F.col("f.ts").alias("followers_at"), "hires", "last_hire")


# ---------------------------------------------------------------- company topic

def _company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "company_messages")


def company_topic_raw(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Payload text of the company topic, read from the earliest record and
    processed every 10 seconds until caught up."""
    ws = workspace(spark, "company_topic_raw", work)
    records = select_topics(stream(spark, data_dir, "company_messages"), [COMPANY_TOPIC])
    out = records.select("partition", "offset", as_text("value").alias("value"))
    writer = (out.writeStream.format("parquet").option("checkpointLocation", f"{ws}/checkpoint")
              .option("path", f"{ws}/raw"))
    query = apply_trigger(writer, ("processingTime", "10 seconds")).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_sink(spark, f"{ws}/raw", out.schema)


def company_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company rows with an event time; malformed records keep a row."""
    records = select_topics(_company_records(spark, data_dir), [COMPANY_TOPIC])
    return C.company_rows(records).drop("topic")


def _landed_payloads(records: DataFrame, ws: str) -> DataFrame:
    """Topic and payload text of a record stream, drained to ``ws`` and read back."""
    out = records.select("topic", as_text("value").alias("value"))
    drain_to_parquet(out, f"{ws}/records", f"{ws}/checkpoint")
    return read_sink(records.sparkSession, f"{ws}/records", out.schema)


def multi_topic_read(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Three named topics merged into one stream, each record keeping its topic."""
    records = select_topics(stream(spark, data_dir, "company_messages"), ["topic_x1", "topic_x2", "topic_x3"])
    return _landed_payloads(records, workspace(spark, "multi_topic_read", work))


def pattern_topic_read(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every topic whose whole name matches the pattern, merged into one stream."""
    records = select_topic_pattern(stream(spark, data_dir, "company_messages"), TOPIC_PATTERN)
    return _landed_payloads(records, workspace(spark, "pattern_topic_read", work))


def topic_archive(spark: SparkSession, data_dir: str, work: str | None = None, runs: int = 2) -> DataFrame:
    """Topic and payload of pattern-matched topics archived to Parquet,
    over several runs of its own checkpoint."""
    ws = workspace(spark, "topic_archive", work)
    for _ in range(runs):
        records = select_topic_pattern(stream(spark, data_dir, "company_messages"), TOPIC_PATTERN)
        out = records.select("topic", as_text("value").alias("value"))
        drain_to_parquet(out, f"{ws}/archive", f"{ws}/checkpoint")
    return read_sink(spark, f"{ws}/archive", out.schema)


def topic_relay(spark: SparkSession, data_dir: str, work: str | None = None,
                servers: str | None = None) -> DataFrame:
    """Payloads of pattern-matched topics forwarded to the relay topic.

    Only the payload travels, to the broker at ``servers`` or, without one,
    to a folder shaped like the output topic.
    """
    ws = workspace(spark, "topic_relay", work)
    records = select_topic_pattern(stream(spark, data_dir, "company_messages"), TOPIC_PATTERN)
    return emit_messages(project_sql(records, "CAST(value AS STRING) AS value"), ws, RELAY_TOPIC, servers)


RESHAPE_TOPIC = "output"


def company_topic_reshape(spark: SparkSession, data_dir: str, work: str | None = None,
                          servers: str | None = None) -> DataFrame:
    """Company, employees and origin topic republished as a JSON payload."""
    ws = workspace(spark, "company_topic_reshape", work)
    records = select_topics(stream(spark, data_dir, "company_messages"), [COMPANY_TOPIC])
    out = C.company_rows(records).select(to_json_object("topic", "company", "employees").alias("value"))
    return emit_messages(out, ws, RESHAPE_TOPIC, servers)


def company_snapshot_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Latest employee count per company, merged per micro-batch by event time."""
    ws = workspace(spark, "company_snapshot_upsert", work)
    records = select_topics(stream(spark, data_dir, "company_messages"), [COMPANY_TOPIC])
    rows = C.company_rows(records).where(
        F.col("company").isNotNull() & F.col("employees").isNotNull() & F.col("ts").isNotNull()
    ).select("company", "employees", "ts")
    drain_with(rows, merge.merger(f"{ws}/table", ["company"], ["ts", "employees"]), f"{ws}/checkpoint")
    return merge.read_current(spark, f"{ws}/table").select("company", "employees", "ts")


def company_employee_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Periods of equal employee counts per company; the latest one is open.

    Every counted time is kept in a merged table, so a late message can split,
    shorten or extend any period, and one that comes again changes nothing. The
    periods follow from the times at which the count differs from the one before.
    """
    ws = workspace(spark, "company_employee_history", work)
    records = select_topics(stream(spark, data_dir, "company_messages"), [COMPANY_TOPIC])
    rows = C.company_rows(records).where(
        F.col("company").isNotNull() & F.col("employees").isNotNull() & F.col("ts").isNotNull()
    ).select("company", "ts", "employees")

    def greatest(counts: DataFrame) -> DataFrame:
        return counts.groupBy("company", "ts").agg(F.max("employees").alias("employees"))

    drain_with(rows, lambda batch, batch_id: merge.merge_parts(
        batch, batch_id, f"{ws}/counts", merge.bucket_of(["company"]), greatest), f"{ws}/checkpoint")
    day = time_bucket("ts", 86400)
    counts = keyed_lag(merge.read_current(spark, f"{ws}/counts"), ["company"], [F.col("ts")], ["employees"], day)
    changes = counts.where(~F.col("employees").eqNullSafe(F.col("prev_employees"))).select("company", "ts", "employees")
    periods = keyed_neighbors(changes, ["company"], [F.col("ts")], ["ts"], day, previous=False, following=True)
    return periods.select("company", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"), "employees")
