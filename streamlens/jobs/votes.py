"""Vote jobs over ``vote_rows`` (result rows landed as JSON files): a live
daily leaderboard, cumulative totals per landed file, daily winners and
ingest validation with a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.casting import ZONELESS_SPACE_OR_T, parse_time, utc_date
from streamlens.functions.text import is_blank, normalize_upper
from streamlens.jobs.common import read_sink, stream, table, workspace
from streamlens.operators.joins import enrich
from streamlens.operators.windows import windowed
from streamlens.sources.files import read_json_stream
from streamlens.streaming import sinks
from streamlens.streaming.runner import default_state_partitions, drain_with

VOTE_SCHEMA = "political_party STRING, votes INT, timestamp STRING, file_name STRING"


def leaderboard_order() -> list:
    """Highest total first, then party name; NULL totals and parties last."""
    return [F.desc_nulls_last("total_votes"), F.asc_nulls_last("political_party")]


def vote_time(col: str = "timestamp"):
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) as UTC; anything else NULL."""
    return parse_time(F.col(col), zoneless=ZONELESS_SPACE_OR_T)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Vote total per party (exact spelling) and UTC day window."""
    timed = rows.withColumn("ts", vote_time()).where(F.col("ts").isNotNull())
    return windowed(timed, "ts", "1 day", [F.sum("votes").alias("total_votes")],
                    keys=["political_party"])


def _leaderboard_writer(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A complete-mode batch is the whole (small) leaderboard; one sorted
        # file keeps it in rank order for readers.
        ranked = batch.orderBy(*leaderboard_order())
        sinks.write_batch(ranked, batch_id, path, files=1)
    return handle


def vote_leaderboard(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """`leaderboard` over the stored vote table."""
    return leaderboard(stream(spark, data_dir, "vote_rows"), workspace(spark, "vote_leaderboard", work))


def json_leaderboard(spark: SparkSession, json_path: str, work: str) -> DataFrame:
    """`leaderboard` over vote rows landed as JSON-lines files."""
    return leaderboard(read_json_stream(spark, json_path, VOTE_SCHEMA), work)


def leaderboard(votes: DataFrame, work: str) -> DataFrame:
    """Running daily totals per party, re-sorted and replaced on every trigger."""
    spark = votes.sparkSession
    drain_with(daily_totals(votes), _leaderboard_writer(f"{work}/board"), f"{work}/checkpoint", "complete",
               state_partitions=default_state_partitions(spark))
    board = sinks.read_latest_batch(spark, f"{work}/board")
    return board.select("window_start", "window_end", "political_party", "total_votes").orderBy(*leaderboard_order())


def vote_totals_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative totals per party after each landed file, in file-name order.

    Files are numbered once (one row per file); every party then gets one
    row per file from its first file on, generated with ``sequence`` rather
    than a join, and a running sum per party fills in the totals.
    """
    rows = table(spark, data_dir, "vote_rows")
    files = rows.select("file_name").distinct()
    files = files.withColumn("idx", F.row_number().over(Window.orderBy("file_name")))
    indexed = rows.join(files, "file_name")
    per_file = indexed.groupBy("political_party", "idx").agg(
        F.sum("votes").alias("s"), F.count("votes").alias("c"))
    last_idx = files.agg(F.max("idx")).scalar()
    first = per_file.groupBy("political_party").agg(F.min("idx").alias("first_idx"))
    grid = first.select("political_party",
                        F.explode(F.sequence(F.col("first_idx"), last_idx)).alias("idx"))
    # NULL is a party of its own, so the join matches NULL to NULL.
    filled = grid.alias("g").join(
        per_file.alias("p"),
        F.col("g.political_party").eqNullSafe(F.col("p.political_party")) & (F.col("g.idx") == F.col("p.idx")),
        "left").select("g.political_party", "g.idx", "p.s", "p.c")
    running = Window.partitionBy("political_party").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = filled.select(
        "political_party", "idx",
        F.when(F.sum("c").over(running) > 0, F.sum("s").over(running)).cast("long").alias("total_votes"))
    return totals.join(files, "idx").select("file_name", "political_party", "total_votes")


def party_names(rows: DataFrame) -> DataFrame:
    """One row per distinct party spelling with its normalised name.

    Normalising (NFC needs Python) runs once per spelling, not once per row.
    """
    spellings = rows.select("political_party").where(F.col("political_party").isNotNull()).distinct()
    return spellings.withColumn("party", normalize_upper("political_party"))


def _clean_votes(rows: DataFrame) -> DataFrame:
    """Rows with their UTC time and normalised party (joined per spelling)."""
    named = enrich(rows, party_names(rows), "political_party", how="left", cache=False)
    return named.withColumn("ts", vote_time())


def vote_daily_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the normalised party with the most votes (ties: least name).

    Votes are first summed per day and exact spelling, so names are
    normalised on that small table before the final per-party totals.
    """
    rows = table(spark, data_dir, "vote_rows").withColumn("ts", vote_time()).where(
        F.col("ts").isNotNull() & F.col("votes").isNotNull() & ~is_blank("political_party"))
    per_spelling = rows.groupBy(utc_date("ts").alias("day"), "political_party").agg(F.sum("votes").alias("v"))
    named = per_spelling.withColumn("party", normalize_upper("political_party"))
    totals = named.groupBy("day", "party").agg(F.sum("v").alias("total_votes"))
    best = totals.groupBy("day").agg(
        F.min(F.struct((-F.col("total_votes")).alias("neg"), F.col("party"))).alias("b"))
    return best.select("day", F.col("b.party").alias("party"), (-F.col("b.neg")).cast("long").alias("total_votes"))


def vote_failure():
    """First failed validation rule of a vote row, NULL when clean."""
    return (F.when(is_blank("political_party"), F.lit("no_party"))
            .when(F.col("votes").isNull(), F.lit("no_votes"))
            .when(F.col("ts").isNull(), F.lit("bad_time")))


def _validation_writer(clean_path: str, quarantine_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = _clean_votes(batch).withColumn("reason", vote_failure()).persist()
        try:
            clean = checked.where(F.col("reason").isNull()).select(
                "party", "votes", F.col("ts").alias("event_time"), "file_name")
            bad = checked.where(F.col("reason").isNotNull()).select(
                "political_party", "votes", "timestamp", "file_name", "reason")
            sinks.write_batch(clean, batch_id, clean_path)
            sinks.write_batch(bad, batch_id, quarantine_path)
        finally:
            checked.unpersist()
    return handle


def vote_ingest_validation(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean vote rows (normalised party) to a table, failing rows to a quarantine."""
    ws = workspace(spark, "vote_ingest_validation", work)
    rows = stream(spark, data_dir, "vote_rows")
    drain_with(rows, _validation_writer(f"{ws}/clean", f"{ws}/quarantine"), f"{ws}/checkpoint")
    return read_sink(spark, f"{ws}/clean", "party STRING, votes INT, event_time TIMESTAMP, file_name STRING")
