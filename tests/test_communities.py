"""Station groups against planted towns and against every grouping of few stations. All trips are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from ridelog.operators import communities

SCHEMA = "from_station string, to_station string"


def quality(trips, group):
    """Modularity of a grouping, summed over its groups."""
    inside, ends = Counter(), Counter()
    for a, b in trips:
        inside[group[a]] += group[a] == group[b]
        ends[group[a]] += 1
        ends[group[b]] += 1
    return sum(inside[g] / len(trips) - (ends[g] / (2 * len(trips))) ** 2 for g in ends)


def groupings(stations):
    """Every way to put the stations into groups."""
    if not stations:
        yield {}
        return
    for rest in groupings(stations[1:]):
        for group in {*rest.values(), stations[0]}:
            yield rest | {stations[0]: group}


def test_planted_towns_are_found(spark):
    draw, trips = random.Random(7), []
    for _ in range(4000):
        town = draw.choice("ABCDEF")
        a, b = draw.choices(range(9), k=2)
        trips.append((f"{town}{a}", f"{town if draw.random() < 0.9 else draw.choice('ABCDEF')}{b}"))
    frame = spark.createDataFrame([*trips, ("A1", None), (None, "A1")], SCHEMA)
    rows = communities.station_communities(frame).collect()
    assert {(r.station, r.community) for r in rows} == {(f"{t}{k}", f"{t}0") for t in "ABCDEF" for k in range(9)}
    trips = [t for t in trips if t[0] != t[1]]
    counted = Counter(s for t in trips for s in t)
    inside = Counter(s for t in trips if t[0][0] == t[1][0] for s in t)
    assert all((r.trips, r.inside) == (counted[r.station], inside[r.station]) for r in rows)


def test_no_grouping_of_few_stations_is_much_better(spark):
    for seed in range(3):
        draw = random.Random(seed)
        trips = [tuple(draw.sample(draw.choice(["abc", "def", "fgh", "abcdefgh"]), 2)) for _ in range(60)]
        found = {r.station: r.community for r in communities.station_communities(spark.createDataFrame(trips, SCHEMA)).collect()}
        assert quality(trips, found) * 1.05 >= max(quality(trips, g) for g in groupings(sorted(found)))


def test_no_trips(spark):
    assert communities.station_communities(spark.createDataFrame([("a", "a")], SCHEMA)).collect() == []
