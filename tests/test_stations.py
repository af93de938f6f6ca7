"""Similar names, day summaries and demand shifts against plain searches. All names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import frames
import numpy as np

from ridelog.operators import demand, station_days, station_names
from ridelog.plans import history as jobs


def one_error_apart(a, b):
    """Whether one typing error turns one name into the other, by trying all of them."""
    if [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    if len(a) == len(b):
        other = [k for k in range(len(a)) if a[k] != b[k]]
        return len(other) == 1 or (len(other) == 2 and other[1] == other[0] + 1 and a[other[0]] == b[other[1]] and a[other[1]] == b[other[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    names = {"".join(draw.choices("ab1é😀 ", k=draw.randrange(6))) for _ in range(300)} | {"", "elm street", "elm stret", "elm srteet"}
    found = station_names.similar_names(spark.createDataFrame([(name, len(name)) for name in names], "name string, visits bigint"))
    expected = [(a, b, len(a), len(b)) for a, b in itertools.combinations(sorted(names, key=str.encode), 2) if one_error_apart(a, b)]
    assert frames.differences([tuple(r) for r in found.collect()], expected)[0] == 0


def test_names_are_counted_without_case_and_white_space(spark):
    visits = spark.createDataFrame([("Elm  St",), (" elm st",), ("null",), ("Elm St",)], "station string")
    assert [tuple(r) for r in station_names.name_visits(visits).collect()] == [("elm st", 3)]


def test_spans_are_answered_from_stored_days(spark, scratch):
    draw = random.Random(3)
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=k) for k in range(40) if k != 20]
    trips = [(str(day), *(f"s{draw.randrange(900)}" for _ in range(2))) for day in days for _ in range(300)]
    odd = [("1970-01-01", "x", "y"), ("2026-5-1", "x", "y"), ("2026-06-01", "null", "null")]
    schema = "date string, from_station string, to_station string"
    for part in (trips[:6000], trips[6000:] + odd, trips[6000:]):
        station_days.store_day_summaries(spark.createDataFrame(part, schema), scratch)
    summaries = station_days.read_day_summaries(spark, scratch)
    found = {(r.last_date, r.days): r.distinct_stations for r in station_days.stations_in_spans(summaries, station_days.default_spans(summaries)).collect()}
    assert set(found) == set(itertools.product(days, (1, 7, 30)))
    for (last, n), estimate in found.items():
        first = str(last - dt.timedelta(days=n - 1))
        exact = len({s for date, *both in trips if first <= date <= str(last) for s in both})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def all_ways(n):
    """Every way to cut so many days into parts of at least four weeks."""
    yield ()
    for cut in range(demand.MIN_DAYS, n - demand.MIN_DAYS + 1):
        yield from ((*before, cut) for before in all_ways(cut))


def test_cuts_cost_least_of_all_ways():
    draw = np.random.default_rng(5)
    for n in (1, 27, 28, 56, 70, 95):
        for level in (0, 2, 9):
            series = draw.poisson(5, n).astype(float)
            series[n // 2 :] += level
            penalty = 3 * math.log(n) * np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0

            def cost(cuts):
                edges = [0, *cuts, n]
                return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)

            best = min(map(cost, all_ways(n)))
            ways = [cuts for cuts in all_ways(n) if cost(cuts) <= best * (1 + 1e-9)]
            assert demand.best_cuts(series) == list(min(ways, key=lambda cuts: (len(cuts), cuts)))


def test_planted_shifts_are_found_and_steady_stations_stay_whole(spark):
    first = dt.date(2026, 2, 1)
    rows = [(name, first + dt.timedelta(days=k), 5 + k % 3 + jump * (k >= 60)) for name, jump in (("moved", 8), ("steady", 0)) for k in range(150)]
    departures = spark.createDataFrame(rows, "station string, date date, departures bigint")
    assert [tuple(r) for r in demand.demand_shifts(departures, first, first + dt.timedelta(days=149)).collect()] == [
        ("moved", first + dt.timedelta(days=60), 6.0, 14.0)
    ]


def test_jobs_over_stored_trips(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    names = jobs.similar_station_names(spark, tables_dir).collect()
    assert names and all(one_error_apart(r.name, r.other) for r in names)
    assert jobs.range_distinct_stations(spark, tables_dir).count() > 3
    assert jobs.demand_shifts(spark, tables_dir).columns == ["station", "date", "before", "after"]
