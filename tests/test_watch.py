"""Alerts and message runs against a plain walk through all messages. Messages and times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import frames

from ridelog.sources import topics
from ridelog.sources.tables import MESSAGE_SCHEMA
from ridelog.streaming import watch
from ridelog.streaming.jobs import StreamLayout
from ridelog.streaming.sources import message_stream

START = dt.datetime(2026, 5, 1)
TRIP = '{{"start_time":"2026-05-01 08:00:00","from_station_name":"{}"}}'


def message(offset, minutes, station, partition=0):
    value = b"no trip" if station is None else TRIP.format(station).encode()
    return (None, value, "bike-trips", partition, offset, (START + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.UTC), 0)


def land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected_alerts(rows, hours):
    latest, reports = max(r[5] for r in rows), defaultdict(set)
    for r in rows:
        if r[1] != b"no trip":
            reports[r[1].decode().split('"')[-2]].add(r[5])
    for station, times in reports.items():
        times = sorted(times)
        for at, following in zip(times, [*times[1:], None], strict=True):
            end = at + dt.timedelta(hours=hours)
            if end < latest and (following is None or following > end):
                yield station, at, end, following


def test_alerts_equal_all_silences_whatever_the_order(spark, scratch):
    draw = random.Random(3)
    rows = [message(k, 60 * draw.randrange(120), draw.choice(["A", "B", "C", None])) for k in range(60)]
    layout = StreamLayout(f"{scratch}/deployment")
    for part in (rows[:20], rows[20:45], rows[45:]):
        land(spark, part, f"{scratch}/landing")
        watch.start_quiet_alerts(message_stream(spark, f"{scratch}/landing"), layout, hours=5).awaitTermination()
    found = [tuple(r) for r in watch.quiet_alerts(spark, layout).collect()]
    assert found and frames.differences(found, list(expected_alerts(rows, 5)))[0] == 0


def test_alerts_are_raised_by_others_and_withdrawn_by_late_messages(spark, scratch):
    layout, sent = StreamLayout(f"{scratch}/deployment"), []
    for k, (minutes, station) in enumerate([(0, "A"), (7 * 60, None), (4 * 60, "A")]):
        land(spark, [message(k, minutes, station)], f"{scratch}/landing")
        watch.start_quiet_alerts(message_stream(spark, f"{scratch}/landing"), layout, hours=5).awaitTermination()
        sent.append([r.value is not None for r in topics.read_messages(spark, layout.topics).orderBy("offset").collect()])
    assert sent == [[], [True], [True, False]]


def test_runs_are_published_once_and_equal_a_walk(spark, scratch):
    draw = random.Random(4)
    rows = [message(k, draw.choice([draw.randrange(900), 30 * draw.randrange(40)]), "A", k % 2) for k in range(90)]
    layout = StreamLayout(f"{scratch}/deployment")
    for part in (rows[:50], rows[50:]):
        land(spark, part, f"{scratch}/landing")
        watch.start_message_minutes(message_stream(spark, f"{scratch}/landing"), layout).awaitTermination()
    for _ in range(2):
        watch.publish_ended_runs(spark, layout, minutes=30)
    expected = []
    for partition in range(2):
        runs = []
        for at in sorted(r[5] for r in rows if r[3] == partition):
            if not runs or at - runs[-1][-1] >= dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(at)
        for before, run in zip([None, *runs], runs):
            silence = (run[0] - before[-1]).total_seconds() if before else None
            expected.append(("bike-trips", partition, run[0], run[-1], len(run), max(Counter(run).values()), silence))
    assert frames.differences([tuple(r) for r in watch.ended_runs(spark, layout).collect()], expected)[0] == 0
    assert topics.read_messages(spark, layout.topics).count() == len(expected)
