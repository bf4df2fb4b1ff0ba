"""Record streaming-query listener events in the ``progress_events`` shape.

`ProgressLog` is a listener that keeps each started, progress and terminated
event as ``(logged_at, kind, body)`` with the event as JSON, the layout the
monitoring jobs in `streamlens.jobs.progress` read. Events are small and
arrive once per trigger, so they are buffered on the driver and appended to
a table with `flush`.
"""

from __future__ import annotations

import datetime as dt
import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

SCHEMA = "logged_at TIMESTAMP, kind STRING, body STRING"


class ProgressLog(StreamingQueryListener):
    def __init__(self) -> None:
        self._rows: list[tuple[dt.datetime, str, str]] = []
        self._lock = threading.Lock()

    def _add(self, kind: str, body: dict) -> None:
        with self._lock:
            self._rows.append((dt.datetime.now(dt.timezone.utc), kind, json.dumps(body)))

    def onQueryStarted(self, event) -> None:
        self._add("started", {"id": str(event.id), "runId": str(event.runId),
                              "name": event.name, "timestamp": event.timestamp})

    def onQueryProgress(self, event) -> None:
        self._add("progress", json.loads(event.progress.json))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._add("terminated", {"id": str(event.id), "runId": str(event.runId),
                                 "exception": event.exception})

    def flush(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """Rows logged since the last flush; appended to ``path`` when given."""
        with self._lock:
            rows, self._rows = self._rows, []
        frame = spark.createDataFrame(rows, SCHEMA)
        if path:
            frame.write.mode("append").parquet(path)
        return frame
