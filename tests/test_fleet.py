"""Bikes under way, carried and standing, against walks through all trips. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import frames

from ridelog.operators import fleet
from ridelog.plans import history as jobs

DAY = dt.datetime(2026, 5, 3)
MIDNIGHT = dt.time()


def random_trips(draw, count, bikes="12"):
    """Trips at coarse times, so that many events fall together, also on midnight."""
    for k in range(count):
        start = DAY + dt.timedelta(minutes=30 * draw.randrange(200))
        yield draw.choice(bikes), start, start + dt.timedelta(minutes=30 * draw.choice([0, 1, 2, 3, 50, 100])), k, *draw.choices("ABC", k=2)


def test_peaks_equal_a_count_at_every_moment(spark):
    trips = [(t[1], t[2]) for t in random_trips(random.Random(4), 60)] + [(DAY, None), (None, DAY), (DAY, DAY - dt.timedelta(hours=1))]
    moments = fleet.bikes_under_way(spark.createDataFrame(trips, "started_at timestamp_ntz, ended_at timestamp_ntz"))
    real = [(a, b) for a, b in trips if a and b and a < b]

    def under_way(at):
        return sum(a <= at < b for a, b in real)

    expected = []
    for date in {a.date() for a, _ in real}:
        midnight = dt.datetime.combine(date, MIDNIGHT)
        times = {midnight} | {a for a, _ in real if a.date() == date}
        peak = max(map(under_way, times))
        expected.append((date, sum(a.date() == date for a, _ in real), under_way(midnight), peak, min(t for t in times if under_way(t) == peak)))
    assert frames.differences([tuple(r) for r in fleet.daily_peaks(moments).collect()], expected)[0] == 0
    minutes = moments.where("minute").collect()
    assert len(minutes) == 1440 * len(expected) and all(m.bikes == under_way(m.at) for m in minutes)


def test_moves_and_stock_equal_a_walk_through_each_bike(spark):
    trips = list(random_trips(random.Random(8), 150, "12345"))
    trips += [("x1", *trips[0][1:]), ("7", None, DAY, 1, "A", "B"), ("7", DAY, DAY, 1, None, "B")]
    schema = "bikeid string, started_at timestamp_ntz, ended_at timestamp_ntz, trip_id bigint, from_station string, to_station string"
    usable = fleet.bike_trips(spark.createDataFrame(trips, schema))
    by_bike = defaultdict(list)
    for trip in trips[:-3]:
        by_bike[trip[0]].append(trip[1:])
    moves = []
    for bike, own in by_bike.items():
        own.sort()
        moves += [(bike, a[4], a[1], b[3], b[0]) for a, b in zip(own, own[1:]) if a[4] != b[3]]
    assert frames.differences([tuple(r) for r in fleet.bike_relocations(usable).collect()], moves)[0] == 0
    stock = defaultdict(int)
    for date in {t[1].date() for t in trips[:-3]}:
        midnight = dt.datetime.combine(date, MIDNIGHT)
        for own in by_bike.values():
            earlier = [t for t in own if t[0] < midnight]
            if earlier and earlier[-1][1] < midnight:
                stock[date, earlier[-1][4]] += 1
    found = fleet.morning_stock(usable).collect()
    assert {(r.date, r.station) for r in found} == {(t[1].date(), t[4]) for t in trips[:-3]}
    assert all(r.stock == stock[r.date, r.station] and r.shortage == max(0, r.need - r.stock) for r in found)


def test_bike_numbers_come_from_text_and_numbers(spark, scratch):
    trip = {"start_time": "2026-05-03 08:00:00", "end_time": "2026-05-03 09:00:00", "from_station_name": "Elm", "to_station_name": "Oak"}
    bikes = ["12", 12, 12.5, "", None, True, {"n": 1}, "unknown"]
    lines = [("f", k, json.dumps(trip | {"bikeid": bike})) for k, bike in enumerate(bikes)] + [("f", 90, json.dumps(trip)), ("f", 91, "{")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/regional_trips.parquet")
    rows = jobs.regional_history(spark, scratch, "bikeid").collect()
    assert sorted((str(r.bikeid), r.copies) for r in rows) == [("", 1), ("12", 2), ("12.5", 1), ("None", 4), ("unknown", 1)]
