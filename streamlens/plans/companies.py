"""Company event lines: follower counts and hires landed as JSON lines, and
company records from the company topic.

Lines are parsed with explicit schemas; an empty or invalid line keeps its
row with NULL fields, a field of the wrong JSON type is NULL on its own, and
text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.casting import ZONELESS_SPACE, parse_time
from streamlens.functions.json import as_text, parse_object
from streamlens.operators.reshape import with_computed
from streamlens.operators.windows import windowed

FOLLOWER_SCHEMA = "event STRING, company STRING, followers INT, timestamp STRING"
HIRE_SCHEMA = "event STRING, company STRING, employee_name STRING, df2_timestamp STRING"
COMPANY_SCHEMA = "company STRING, employees INT, date STRING"


def follower_rows(lines: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Typed follower rows; ``ts`` from zoneless UTC text or ISO with a zone."""
    p = F.col("_p")
    return with_computed(lines, "_p", parse_object("value", FOLLOWER_SCHEMA)).select(
        *keep,
        p["event"].alias("event"), p["company"].alias("company"),
        p["followers"].alias("followers"), p["timestamp"].alias("timestamp"),
        parse_time(p["timestamp"], zoneless=ZONELESS_SPACE, zoned=True).alias("ts"),
    )


def hire_rows(lines: DataFrame) -> DataFrame:
    """Typed hire rows; ``ts`` from zoneless UTC text, a bare date is midnight."""
    p = F.col("_p")
    return with_computed(lines, "_p", parse_object("value", HIRE_SCHEMA)).select(
        "file_name",
        p["event"].alias("event"), p["company"].alias("company"),
        p["employee_name"].alias("employee_name"), p["df2_timestamp"].alias("df2_timestamp"),
        parse_time(p["df2_timestamp"], zoneless=ZONELESS_SPACE, date_only=True).alias("ts"),
    )


def company_rows(records: DataFrame) -> DataFrame:
    """Typed company-topic rows; ``ts`` from zoneless UTC ``date`` text."""
    p = F.col("_p")
    return with_computed(records, "_p", parse_object(as_text("value"), COMPANY_SCHEMA)).select(
        "topic", "partition", "offset",
        p["company"].alias("company"), p["employees"].alias("employees"), p["date"].alias("date"),
        parse_time(p["date"], zoneless=ZONELESS_SPACE).alias("ts"),
    )


def mean_followers(rows: DataFrame, size: str, keys: tuple[str, ...] = (),
                   watermark: str | None = None) -> DataFrame:
    """Mean follower count per window (and keys) over rows with a time."""
    timed = rows.where(F.col("ts").isNotNull())
    return windowed(timed, "ts", size, [F.avg("followers").alias("avg_followers")],
                    keys=list(keys), watermark=watermark)
