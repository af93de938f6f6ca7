"""Encode the five daily results as keyed messages and decode published messages back into typed rows.

Four results are JSON objects keyed by day. Departures per day and station are
keyed ``date|station`` and carry the count as an 8-byte big-endian integer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Result topic names, as the published topics are called.
AVG_DURATION_TOPIC = "avg-duration-topic-test3"
TRIP_COUNT_TOPIC = "trips-count-topic"
STATION_COUNT_TOPIC = "station-count-topic"
POPULAR_STATION_TOPIC = "popular-station-topic"
TOP_STATIONS_TOPIC = "top3-stations-topic"

RESULT_TOPICS = (
    AVG_DURATION_TOPIC,
    TRIP_COUNT_TOPIC,
    STATION_COUNT_TOPIC,
    POPULAR_STATION_TOPIC,
    TOP_STATIONS_TOPIC,
)


def long_to_bytes(value: Column) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def bytes_to_long(value: Column) -> Column:
    """8 big-endian bytes (two's complement) back to a 64-bit integer."""
    return F.conv(F.hex(value), 16, -10).cast("bigint")


def _json_messages(result: DataFrame, topic: str, fields: tuple[str, ...]) -> DataFrame:
    return result.select(
        F.lit(topic).alias("topic"),
        F.col("date").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"),
    )


def avg_duration_messages(avg: DataFrame) -> DataFrame:
    """Average duration rows as messages keyed by day with a JSON value."""
    return _json_messages(avg, AVG_DURATION_TOPIC, ("date", "averageDuration"))


def trip_count_messages(counts: DataFrame) -> DataFrame:
    """Trip count rows as messages keyed by day with a JSON value."""
    return _json_messages(counts, TRIP_COUNT_TOPIC, ("date", "tripsCount"))


def popular_station_messages(popular: DataFrame) -> DataFrame:
    """Most popular station rows as messages keyed by day with a JSON value."""
    return _json_messages(popular, POPULAR_STATION_TOPIC, ("date", "station", "trips"))


def top_stations_messages(top: DataFrame) -> DataFrame:
    """Top station lists as messages keyed by day with a JSON value (names in rank order)."""
    return _json_messages(top, TOP_STATIONS_TOPIC, ("date", "stations"))


def station_departure_messages(departures: DataFrame) -> DataFrame:
    """Departures as messages keyed ``date|station`` with an 8-byte big-endian count."""
    return departures.select(
        F.lit(STATION_COUNT_TOPIC).alias("topic"),
        F.concat(F.col("date"), F.lit("|"), F.col("station")).alias("key"),
        long_to_bytes(F.col("trips")).alias("value"),
    )


def as_bytes(messages: DataFrame) -> DataFrame:
    """Messages with the value as bytes: JSON text is encoded as UTF-8, bytes stay as they are."""
    value = F.col("value")
    if dict(messages.dtypes)["value"] == "string":
        value = F.encode(value, "UTF-8")
    return messages.select("topic", "key", value.alias("value"))


def all_result_messages(
    avg: DataFrame, counts: DataFrame, departures: DataFrame, popular: DataFrame, top: DataFrame
) -> DataFrame:
    """The five results as one message table (topic, key text, value bytes)."""
    parts = [
        as_bytes(avg_duration_messages(avg)),
        as_bytes(trip_count_messages(counts)),
        as_bytes(station_departure_messages(departures)),
        as_bytes(popular_station_messages(popular)),
        as_bytes(top_stations_messages(top)),
    ]
    return reduce(DataFrame.unionByName, parts)


_RESULT_JSON_SCHEMA = (
    "date STRING, averageDuration DOUBLE, tripsCount BIGINT, station STRING, trips BIGINT, stations ARRAY<STRING>"
)


def decode_result_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of published result messages (topic, key bytes or text, value bytes).

    JSON values are read by their fields; station-count values are 8-byte
    integers whose key splits into the 10-character day and the station after
    the ``|`` that follows it, so a ``|`` inside a station name is kept.
    """
    key = F.col("key").cast("string")
    is_count_topic = F.col("topic") == STATION_COUNT_TOPIC
    parsed = F.when(~is_count_topic, F.from_json(F.col("value").cast("string"), _RESULT_JSON_SCHEMA))
    return messages.select(
        "topic",
        F.when(is_count_topic, F.substring(key, 1, 10)).otherwise(parsed["date"]).alias("date"),
        F.when(is_count_topic, F.expr("substring(cast(key AS STRING), 12)"))
        .when(F.col("topic") == POPULAR_STATION_TOPIC, parsed["station"])
        .alias("station"),
        parsed["averageDuration"].alias("averageDuration"),
        F.when(is_count_topic, bytes_to_long(F.col("value")))
        .otherwise(F.coalesce(parsed["tripsCount"], parsed["trips"]))
        .alias("count"),
        parsed["stations"].alias("stations"),
    )


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The message with the greatest offset for each topic and key (keys always map to one partition)."""
    return (
        messages.groupBy("topic", "key")
        .agg(F.max_by(F.struct("value", "partition", "offset"), F.col("offset")).alias("m"))
        .select("topic", "key", F.col("m.value").alias("value"), F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"))
    )
