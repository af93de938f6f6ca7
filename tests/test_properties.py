"""Properties of the daily results on random trips, checked against plain Python."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from messages import messages_frame
from ridelog.operators import daily, ranking
from ridelog.operators import trips as tr

# Made-up station names, including case and space variants and the text "null".
STATIONS = ["Elm", "elm", "Elm ", "Oak", "null", "Pine|Gate", "Åsa"]


def name(station):
    return "null" if station is None else station


trip = st.tuples(st.sampled_from(["2019-01-01", "2019-01-02", "05/03/2026"]), st.sampled_from(STATIONS + [None]),
                 st.sampled_from(STATIONS + [None]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=25))
def test_results_match_brute_force(spark, trips):
    payloads = [
        json.dumps({"start_time": day + " 08:00:00", "from_station_name": a, "to_station_name": b}) for day, a, b in trips
    ]
    clean = tr.clean_messages(messages_frame(spark, payloads)).cache()
    dep = Counter((d, name(a)) for d, a, _ in trips)
    vis = Counter((d, name(a)) for d, a, _ in trips) + Counter((d, name(b)) for d, _, b in trips)
    counts = Counter(d for d, _, _ in trips)

    got_dep = {(r.date, r.station): r.trips for r in daily.station_departures(clean).collect()}
    assert got_dep == dict(dep)
    got_vis = {(r.date, r.station): r.visits for r in daily.station_visits(clean).collect()}
    assert got_vis == dict(vis)
    for day, n in counts.items():
        assert sum(v for (d, _), v in dep.items() if d == day) == n
        assert sum(v for (d, _), v in vis.items() if d == day) == 2 * n

    popular = {r.date: (r.station, r.trips) for r in ranking.popular_station(daily.station_departures(clean)).collect()}
    top = {r.date: r.stations for r in ranking.top_stations(daily.station_visits(clean)).collect()}
    for day in counts:
        by_day = sorted(((-v, s) for (d, s), v in dep.items() if d == day))
        assert popular[day] == (by_day[0][1], -by_day[0][0])
        ranked = sorted(((-v, s) for (d, s), v in vis.items() if d == day))
        assert top[day] == [s for _, s in ranked[:3]]
    clean.unpersist()
