"""Approximate results stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridelog.operators import daily, ranking
from ridelog.operators import trips as tr
from ridelog.sources import tables


def test_approx_results_within_bounds(spark, data_root):
    clean = tr.clean_messages(tables.read_trip_messages(spark, f"{data_root}/sf0.01")).cache()
    exact_distinct = {
        r.date: r.n for r in clean.groupBy("date").agg(F.count_distinct("from_station").alias("n")).collect()
    }
    for r in daily.approx_distinct_stations(clean).collect():
        assert abs(r.distinct_stations - exact_distinct[r.date]) <= 0.05 * exact_distinct[r.date]

    durations = {}
    for r in clean.select("date", "duration").collect():
        if r.duration is not None and math.isfinite(r.duration):
            durations.setdefault(r.date, []).append(r.duration)
    for r in daily.approx_duration_median(clean).collect():
        values = sorted(durations[r.date])
        lower_median = values[math.ceil(len(values) / 2) - 1]
        assert abs(r.median_duration - lower_median) <= 0.02 * abs(lower_median)

    visits = {}
    for r in daily.station_visits(clean).collect():
        visits.setdefault(r.date, {})[r.station] = r.visits
    for r in ranking.approx_top_stations(clean).collect():
        day = visits[r.date]
        total = sum(day.values())
        counts = sorted(day.values(), reverse=True)
        c3 = counts[min(3, len(counts)) - 1]
        assert len(r.stations) == min(3, len(day)) == len(set(r.stations))
        assert all(day[s] >= c3 - 0.001 * total for s in r.stations)
        c_last = day[r.stations[-1]]
        assert all(s in r.stations for s, v in day.items() if v > c_last + 0.001 * total)
    clean.unpersist()


def test_frequent_items_summary_with_few_counters(spark, data_root):
    clean = tr.clean_messages(tables.read_trip_messages(spark, f"{data_root}/sf0.01"))
    visits = {}
    for r in daily.station_visits(clean).collect():
        visits.setdefault(r.date, {})[r.station] = r.visits
    counters = 20
    for r in ranking.approx_top_stations(clean, counters=counters).collect():
        day = visits[r.date]
        total = sum(day.values())
        c3 = sorted(day.values(), reverse=True)[min(3, len(day)) - 1]
        # Each partition loses at most its own visits / (counters + 1), so the sum is bounded by total / (counters + 1).
        assert all(day[s] >= c3 - total / (counters + 1) for s in r.stations)


def test_days_of_equally_busy_stations_are_not_left_short(spark):
    # Made-up trips: more stations than counters, all with the same visits.
    rows = [("2026-05-03", f"s{k:03}", f"s{k:03}") for k in range(300)] + [("2026-05-04", "a", "b")]
    clean = spark.createDataFrame(rows, "date string, from_station string, to_station string")
    found = {r.date: r.stations for r in ranking.approx_top_stations(clean, counters=50).collect()}
    assert len(set(found["2026-05-03"])) == 3 and sorted(found["2026-05-04"]) == ["a", "b"]
