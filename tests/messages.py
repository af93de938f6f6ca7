"""Build small message tables for tests."""

from __future__ import annotations

import datetime as dt

from ridelog.sources.tables import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2019, 1, 1, 9, 0, 0)

# Made-up trip payloads for tests: ties, a round trip, a repeat, a null station,
# a late trip, a malformed line and a short start time.
GOLDEN = [
    '{"trip_id":1,"start_time":"2019-01-01 08:00:00","tripduration":"390.0","from_station_name":"Elm","to_station_name":"Pine"}',
    '{"trip_id":2,"start_time":"2019-01-01 08:00:00","tripduration":"1,200.0","from_station_name":"Oak","to_station_name":"Ash"}',
    '{"trip_id":3,"start_time":"2019-01-01 08:00:00","tripduration":"600","from_station_name":"Oak","to_station_name":"Oak"}',
    '{"trip_id":4,"start_time":"2019-01-01 08:00:00","tripduration":"210.0","from_station_name":"Elm","to_station_name":"Oak"}',
    '{"trip_id":5,"start_time":"2019-01-02 08:00:00","tripduration":"n/a","from_station_name":"Ash","to_station_name":"Elm"}',
    '{"trip_id":6,"start_time":"2019-01-02 08:00:00","tripduration":"300","from_station_name":null,"to_station_name":"Elm"}',
    '{"trip_id":7,"start_time":"2019-01-03 08:00:00","tripduration":null,"from_station_name":"Pine","to_station_name":"Pine"}',
    '{"trip_id":8,"start_time":"2019-01-01 08:00:00","tripduration":"100","from_station_name":"Birch","to_station_name":"Oak"}',
    '{"trip_id":9,',
    '{"trip_id":10,"start_time":"2019-1-1","tripduration":"50","from_station_name":"Elm","to_station_name":"Oak"}',
    '{"trip_id":6,"start_time":"2019-01-02 08:00:00","tripduration":"300","from_station_name":null,"to_station_name":"Elm"}',
]


def message_rows(payloads, partition: int = 0, first_offset: int = 0, seconds_apart: int = 1):
    """Message rows for payload texts (None for a tombstone), in order within one partition."""
    rows = []
    for i, text in enumerate(payloads):
        value = None if text is None else text.encode("utf-8")
        ts = BASE_TIME + dt.timedelta(seconds=i * seconds_apart)
        rows.append((None, value, "bike-trips", partition, first_offset + i, ts, 0))
    return rows


def messages_frame(spark, payloads, **kwargs):
    """A message table with the Kafka source columns for payload texts."""
    return spark.createDataFrame(message_rows(payloads, **kwargs), MESSAGE_SCHEMA)
