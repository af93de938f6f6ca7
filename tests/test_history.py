"""Trip history, station needs, forecasts and pending revisions against hand-made rows and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import frames
from messages import messages_frame
from pyspark.sql import functions as F

from ridelog.operators import commits as cm
from ridelog.operators import history
from ridelog.operators import trips as tr
from ridelog.plans import batch
from ridelog.plans import history as jobs
from ridelog.plans import streams
from ridelog.sources import tables

# Made-up payloads: one trip sent twice, two spellings of a station, and odd times.
TRIP = '{{"trip_id":{},"start_time":"{}","end_time":"{}","tripduration":"60","from_station_name":{},"to_station_name":"Oak"}}'
PAYLOADS = [
    TRIP.format(1, "2026-05-03 08:00:00", "5/3/2026 8:09", '"Elm St"'),
    TRIP.format(1, "2026-05-03 08:00:00", "5/3/2026 8:09", '"Elm St"'),
    TRIP.format(2, "2026-5-3T8:14", "2026-02-30 10:00", '"elm  st"'),
    TRIP.format(3, "1970-01-01 00:00:00", "2026-05-03 08:00:60", '"Elm St"'),
    TRIP.format(4, "2026-05-03 24:00:00", "2026-05-03 08:00:00 ", "null"),
]


def test_history_has_each_trip_once_with_real_times(spark, scratch):
    messages_frame(spark, PAYLOADS).write.parquet(f"{scratch}/trip_messages.parquet")
    lines = [("exports/a.jsonl", 1, "\ufeff" + PAYLOADS[0] + "\r"), ("exports/a.jsonl", 2, "{")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/trip_archive.parquet")
    rows = {r.trip_id: tuple(r)[1:] for r in jobs.trip_history(spark, scratch).collect()}
    assert rows == {
        1: (dt.datetime(2026, 5, 3, 8), dt.datetime(2026, 5, 3, 8, 9), 60.0, "Elm St", "Oak", 3),
        2: (dt.datetime(2026, 5, 3, 8, 14), None, 60.0, "Elm St", "Oak", 1),
        3: (None, None, 60.0, "Elm St", "Oak", 1),
        4: (None, None, 60.0, None, "Oak", 1),
    }
    assert [tuple(r) for r in jobs.route_totals(spark, scratch).collect()] == [("Elm St", "Oak", 3, 60.0, 0)]


def test_bike_need_equals_a_walk_through_each_day(spark):
    draw, day = random.Random(5), dt.datetime(2026, 5, 3)
    trips = [(day + dt.timedelta(minutes=draw.randrange(2000)), day + dt.timedelta(minutes=draw.randrange(2000)), *draw.choices("ABC", k=2)) for _ in range(400)]
    trips += [(None, day, "A", "B"), (day, None, None, "B")]
    found = history.station_bike_need(spark.createDataFrame(trips, "started_at timestamp_ntz, ended_at timestamp_ntz, from_station string, to_station string"))
    events = defaultdict(list)
    for start, end, origin, target in trips:
        if start and origin:
            events[start.date(), origin].append((start, 0))
        if end and target:
            events[end.date(), target].append((end, 1))
    expected = []
    for (date, station), moves in events.items():
        bikes, need = 0, 0
        for _, came in sorted(moves):
            bikes += 1 if came else -1
            need = max(need, -bikes)
        arrivals = sum(came for _, came in moves)
        expected.append((date, station, len(moves) - arrivals, arrivals, need, 2 * arrivals - len(moves)))
    assert frames.differences([tuple(r) for r in found.collect()], expected)[:1] == (0,)


def test_forecast_is_no_worse_than_the_mean_of_four_weeks(spark, data_root):
    rows = jobs.forecast_departures(spark, f"{data_root}/sf0.01").collect()
    first, past = min(r.date for r in rows), defaultdict(int)
    for r in jobs.trip_history(spark, f"{data_root}/sf0.01").groupBy(F.to_date("started_at").alias("date"), "from_station").count().collect():
        if r.date and first - dt.timedelta(days=28) <= r.date < first:
            past[r.from_station] += r["count"]
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    plain = sum((past[r.station] / 28 - r.actual) ** 2 for r in rows)
    assert len({r.date for r in rows}) == 7 and error <= 1.05 * plain


def test_pending_revisions_equal_two_full_runs(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    found = [r for r in batch.pending_revisions(spark, tables_dir).collect() if r.group_id == "trip-archiver"]
    messages, commits = tables.read_trip_messages(spark, tables_dir), tables.read_offset_commits(spark, tables_dir)
    unread = cm.unprocessed_messages(messages, cm.resume_points(commits, messages, "trip-archiver"))
    read = messages.join(unread.select("partition", "offset"), ["partition", "offset"], "left_anti")
    waiting = {r.date: r["count"] for r in tr.clean_messages(unread).groupBy("date").count().collect()}
    before, after = ({r.date: r for r in batch.summarize_days(tr.clean_messages(m)).collect()} for m in (read, messages))
    columns = ("tripsCount", "averageDuration", "popularStation", "topStations")
    expected = []
    for date, n in waiting.items():
        sides = [[0, None, None, None] if date not in days else [days[date][c] for c in columns] for days in (before, after)]
        expected.append(("trip-archiver", date, n, *(side[k] for k in range(4) for side in sides)))
    assert found and frames.differences([tuple(r) for r in found], expected)[0] == 0


def test_summary_in_message_order_equals_its_parts(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    summary = batch.daily_summary_arrival(spark, tables_dir)
    for part, columns in (
        (batch.popular_station_arrival, ("popularStation", "popularTrips")),
        (batch.top_stations_arrival, ("topStations",)),
        (batch.daily_trip_count, ("tripsCount",)),
    ):
        rows = [tuple(r) for r in summary.select("date", *columns).collect()]
        assert frames.differences(rows, [tuple(r) for r in part(spark, tables_dir).collect()])[0] == 0
    plain = batch.daily_summary(spark, tables_dir).select("date", "averageDuration")
    assert frames.differences([tuple(r) for r in summary.select("date", "averageDuration").collect()], [tuple(r) for r in plain.collect()])[0] == 0


def test_hour_profile_leaves_out_unreadable_hours(spark):
    starts = ["2026-05-03 08:00:00", "2026-05-03T23:00", "2026-05-03 24:00:00", "1970-01-01 00:00:00", "2026-02-30 08:00:00", "2026-05-03"]
    clean = tr.clean_messages(messages_frame(spark, [TRIP.format(1, s, "", '"A"') for s in starts]))
    assert {tuple(r) for r in batch.daily.station_hour_profile(clean).collect()} == {("A", 8, 1), ("A", 23, 1)}


def test_export_writes_unread_messages_once(spark, scratch):
    messages = messages_frame(spark, ["read before", "first\nline", "", None, "last"])
    commit = [("archive", "bike-trips", 0, 1, dt.datetime(2019, 1, 1), None)]
    commits = spark.createDataFrame(commit, tables.COMMIT_SCHEMA)
    rows = batch.export_unread(spark, messages, commits, "archive", f"{scratch}/first").collect()
    assert sorted((r.offset, r.folder, r.line) for r in rows) == [(k, "exports/trips/2019-01", t) for k, t in ((1, "first line"), (2, ""), (4, "last"))]
    written = spark.read.text(f"{scratch}/first/exports/trips/2019-01").collect()
    assert sorted(r.value for r in written) == ["", "first line", "last"]
    commits = commits.unionByName(spark.read.schema(tables.COMMIT_SCHEMA).parquet(f"{scratch}/first/offset_commits"))
    assert batch.export_unread(spark, messages, commits, "archive", f"{scratch}/second").count() == 0


def test_stream_starts_at_the_committed_offsets(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    messages, commits = tables.read_trip_messages(spark, tables_dir), tables.read_offset_commits(spark, tables_dir)
    unread = cm.unprocessed_messages(messages, cm.resume_points(commits, messages, "trip-archiver"))
    expected = [tuple(r) for r in batch.daily.daily_trip_count(tr.clean_messages(unread)).collect()]
    found = [tuple(r) for r in streams.stream_from_commits(spark, tables_dir, "trip-archiver").collect()]
    assert expected and frames.differences(found, expected)[0] == 0
