"""Hot-key-safe ordered operators against plain sequential loops."""

import datetime as dt
import random


def _rows(n_hot=3000, n_other=300, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n_hot):  # one key with most rows, many per bucket and across buckets
        rows.append(("HOT", base + dt.timedelta(seconds=rnd.randint(0, 3600)), rnd.randint(0, 300), i))
    for i in range(n_other):
        rows.append((f"k{i % 7}", base + dt.timedelta(seconds=rnd.randint(0, 10 * 3600)), rnd.randint(0, 300), n_hot + i))
    rows += [rows[0], rows[1]]  # repeated rows
    return rows


def _brute(rows, f):
    out, prev_key, state = {}, None, None
    for key, ts, x, i in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        state = f(state if key == prev_key else None, x)
        out.setdefault((key, ts, x, i), []).append(state)
        prev_key = key
    return out


def test_reading_ewma_columns(spark, sf001):
    from streamlens.jobs.sensors import reading_ewma
    assert reading_ewma(spark, sf001).columns == [
        "topic", "partition", "offset", "signal_key", "event_time", "reading", "ewma"]
