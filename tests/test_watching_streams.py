"""Crawl sessions, read positions and the lost-posting alarm against plain computations.

All fetches, messages and postings are made up for the test.
"""

import datetime as dt
import random
import tempfile

import pytest
from jobtide.sources.positions import take_new_messages
from jobtide.streaming.crawls import latest_sessions, start_crawl_sessions
from jobtide.streaming.reports import await_all, start_report_queries

START = dt.datetime(2025, 1, 1)
FETCHES = "crawl_id long, source string, page_no int, fetched_at timestamp"


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sessions(rows):
    found = []
    for source in {r[1] for r in rows}:
        session = []
        for row in sorted((r for r in rows if r[1] == source), key=lambda r: r[3]) + [None]:
            if session and (row is None or (row[3] - session[-1][3]).total_seconds() >= 1800):
                times = [r[3] for r in session]
                pauses = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
                found.append((source, times[0], times[-1], len(session), len({(r[0], r[2]) for r in session}), max(pauses, default=0.0)))
                session = []
            session.append(row)
    return sorted(found)


def test_sessions_take_late_fetches(spark):
    pick, folder = random.Random(2), _folder()
    rows = [(pick.randint(1, 2), pick.choice("ab"), pick.randint(1, 9), START + dt.timedelta(minutes=10 * pick.randint(0, 200))) for _ in range(90)]
    rows += [(9, "c", 1, START), (9, "c", 2, START + dt.timedelta(minutes=30)), (9, "c", 3, START + dt.timedelta(minutes=59, seconds=59))]
    pick.shuffle(rows)
    for part in (rows[:30], rows[30:60], rows[60:]):
        spark.createDataFrame(part, FETCHES).write.mode("append").parquet(f"{folder}/fetches")
        stream = spark.readStream.schema(FETCHES).parquet(f"{folder}/fetches")
        start_crawl_sessions(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert sorted(tuple(r) for r in latest_sessions(spark, f"{folder}/out").collect()) == _sessions(rows)


def test_positions_survive_failures_and_deleted_messages(spark):
    folder, seen = _folder(), []

    def topic(*offsets):
        return spark.createDataFrame([(p, o) for p, some in enumerate(offsets) for o in some], "partition int, offset long")

    def run(messages, handle=lambda m: seen.extend(tuple(r) for r in m.collect())):
        return sorted(tuple(r) for r in take_new_messages(spark, messages, folder, handle).collect())

    def fail(messages):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run(topic([0, 1, 2], []), fail)
    assert run(topic([0, 1, 2], [])) == [(0, 3, 0, 2, 0)]
    # Partition 1 starts, a message is delivered twice, and partition 0 lost offsets 3 and 4.
    assert run(topic([5, 6, 6], [0, 1])) == [(0, 3, 5, 6, 2), (1, 2, 0, 1, 0)]
    assert run(topic([5, 6, 6], [0, 1])) == []
    assert run(topic([7], [1])) == [(0, 1, 7, 7, 0)]
    assert sorted(seen) == [(0, 0), (0, 1), (0, 2), (0, 5), (0, 6), (0, 6), (0, 7), (1, 0), (1, 1)]
