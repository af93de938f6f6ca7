"""Decoding, cleaning and the daily results on small hand-built message tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from messages import GOLDEN, messages_frame
from ridelog.functions.trip_json import parse_duration
from ridelog.operators import daily, ranking
from ridelog.operators import trips as tr

AT = '"start_time":"2019-01-01 08:00:00"'

# Made-up payloads covering the decode rules: (payload, expected reject reason or None).
DECODE_CASES = [
    ('{%s,"trip_id":1,"extra":[1]}' % AT, None),
    ('{%s,"trip_id":"12"}' % AT, None),
    ('{%s,"trip_id":1.5}' % AT, None),
    ('{%s,"trip_id":""}' % AT, None),
    ('{%s,"trip_id":"abc"}' % AT, "bad_trip_id"),
    ('{%s,"trip_id":true}' % AT, "bad_trip_id"),
    ('{%s,"trip_id":99999999999999999999}' % AT, "bad_trip_id"),
    ('{%s,"tripduration":390.5}' % AT, None),
    ('{%s,"tripduration":NaN}' % AT, "bad_json"),
    ('{%s,"from_station_name":{"a":1}}' % AT, "bad_field"),
    ('{%s,"from_station_name":"[closed] Elm"}' % AT, None),
    ('{%s,"end_time":[1]}' % AT, "bad_field"),
    ('{%s} junk' % AT, None),
    ('[{%s}]' % AT, "bad_json"),
    ("{'start_time':'2019-01-01 08:00:00'}", "bad_json"),
    ('{"START_TIME":"2019-01-01 08:00:00"}', "bad_start_time"),
    ('{"start_time":"not a date at all"}', None),
    ("null", "bad_json"),
    ('{%s,"trip_id":"1.5"}' % AT, None),
    ("", "empty"),
    ("   ", "empty"),
    (None, "empty"),
    ('{"start_time":12345678901}', "bad_start_time"),
    ('{"start_time":"2026-05"}', "bad_start_time"),
    ('{%s,"from_station_name":"A","from_station_name":"B"}' % AT, None),
    ('{%s,"end_time":{"a":1,"a":2}}' % AT, "bad_field"),
]


def test_reject_reasons(spark):
    frame = messages_frame(spark, [p for p, _ in DECODE_CASES])
    got = {r.offset: r.reason for r in tr.decode_messages(frame).select("offset", "reason").collect()}
    assert [got[i] for i in range(len(DECODE_CASES))] == [reason for _, reason in DECODE_CASES]


def test_decoded_fields(spark):
    frame = messages_frame(spark, [p for p, _ in DECODE_CASES])
    rows = {r.offset: r for r in tr.decode_trips(frame).collect()}
    assert rows[1].trip_id == 12
    assert rows[2].trip_id == 1
    assert rows[3].trip_id is None
    assert rows[7].tripduration == "390.5"
    assert rows[18].trip_id == 1
    assert rows[24].from_station_name == "B"
    assert rows[16].start_time == "not a date at all"


DURATIONS = [
    ("1,234.0", 1234.0),
    ("1,5", 15.0),
    (" 12 ", 12.0),
    ("12d", 12.0),
    ("12f", 12.0),
    ("1e3", 1000.0),
    ("0x1p3", 8.0),
    ("-5", -5.0),
    ("NaN", float("nan")),
    ("Infinity", float("inf")),
    ("-Infinity", float("-inf")),
    ("nan", None),
    ("inf", None),
    ("-inf", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("704s", None),
]


def test_duration_parsing(spark):
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(DURATIONS)], "i int, t string")
    got = {r.i: r.d for r in frame.select("i", parse_duration(F.col("t")).alias("d")).collect()}
    for i, (text, expected) in enumerate(DURATIONS):
        value = got[i]
        if expected is None:
            assert value is None, text
        elif math.isnan(expected):
            assert value is not None and math.isnan(value), text
        else:
            assert value == expected, text


@pytest.fixture
def golden_clean(spark):
    return tr.clean_messages(messages_frame(spark, GOLDEN))


def _by_date(frame, *cols):
    return {r.date: tuple(r[c] for c in cols) for r in frame.collect()}


def test_golden_daily_results(golden_clean):
    assert _by_date(daily.daily_duration_totals(golden_clean), "totalDuration", "count") == {
        "2019-01-01": (2500.0, 5),
        "2019-01-02": (600.0, 2),
    }
    assert _by_date(daily.daily_avg_duration(golden_clean), "averageDuration") == {
        "2019-01-01": (500.0,),
        "2019-01-02": (300.0,),
    }
    assert _by_date(daily.daily_trip_count(golden_clean), "tripsCount") == {
        "2019-01-01": (5,),
        "2019-01-02": (3,),
        "2019-01-03": (1,),
    }


def test_golden_departures_and_visits(golden_clean):
    departures = {(r.date, r.station): r.trips for r in daily.station_departures(golden_clean).collect()}
    assert departures == {
        ("2019-01-01", "Birch"): 1,
        ("2019-01-01", "Elm"): 2,
        ("2019-01-01", "Oak"): 2,
        ("2019-01-02", "Ash"): 1,
        ("2019-01-02", "null"): 2,
        ("2019-01-03", "Pine"): 1,
    }
    visits = {(r.date, r.station): r.visits for r in daily.station_visits(golden_clean).collect()}
    assert visits[("2019-01-01", "Oak")] == 5
    assert visits[("2019-01-02", "Elm")] == 3
    assert visits[("2019-01-03", "Pine")] == 2


def test_golden_rankings(golden_clean):
    departures = daily.station_departures(golden_clean)
    assert _by_date(ranking.popular_station(departures), "station", "trips") == {
        "2019-01-01": ("Elm", 2),
        "2019-01-02": ("null", 2),
        "2019-01-03": ("Pine", 1),
    }
    assert _by_date(ranking.popular_station_arrival(golden_clean), "station", "trips") == {
        "2019-01-01": ("Oak", 2),
        "2019-01-02": ("null", 2),
        "2019-01-03": ("Pine", 1),
    }
    visits = daily.station_visits(golden_clean)
    assert _by_date(ranking.top_stations(visits), "stations") == {
        "2019-01-01": (["Oak", "Elm", "Ash"],),
        "2019-01-02": (["Elm", "null", "Ash"],),
        "2019-01-03": (["Pine"],),
    }
    assert _by_date(ranking.top_stations_arrival(golden_clean), "stations") == {
        "2019-01-01": (["Oak", "Elm", "Pine"],),
        "2019-01-02": (["Elm", "null", "Ash"],),
        "2019-01-03": (["Pine"],),
    }


def test_station_visit_map_and_ranked_rows(golden_clean):
    visits = daily.station_visits(golden_clean)
    maps = _by_date(ranking.station_visit_map(visits), "stations")
    assert dict(maps["2019-01-02"][0]) == {"Ash": 1, "Elm": 3, "null": 2}
    ranked = ranking.top_stations_ranked(ranking.top_stations(visits))
    assert sorted((r.date, r.rank, r.station) for r in ranked.collect())[:3] == [
        ("2019-01-01", 1, "Oak"),
        ("2019-01-01", 2, "Elm"),
        ("2019-01-01", 3, "Ash"),
    ]


def test_numbers_keep_their_spelling(spark):
    payloads = [
        '{%s,"tripduration":390.0,"from_station_name":1.50,"to_station_name":1e3}' % AT,
        '{%s,"from_station_name":2,"from_station_name" : -0.10} "from_station_name":7.5' % AT,
    ]
    rows = tr.decode_trips(messages_frame(spark, payloads)).orderBy("offset").collect()
    assert (rows[0].tripduration, rows[0].from_station_name, rows[0].to_station_name) == ("390.0", "1.50", "1e3")
    assert float(rows[1].from_station_name) == -0.1
