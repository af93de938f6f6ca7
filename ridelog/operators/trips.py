"""Decode trip messages, clean them into the trips table and unpivot trip endpoints.

``decode_messages`` is the single place where a payload is parsed. It keeps
every input column and adds the decoded fields and the reject reason, so the
valid trips, the quarantine and the audits all come from the same parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions import trip_json as tj

DECODED_COLUMNS = (
    "partition",
    "offset",
    "trip_id",
    "start_time",
    "end_time",
    "tripduration",
    "from_station_name",
    "to_station_name",
)

CLEAN_COLUMNS = ("partition", "offset", "date", "duration", "from_station", "to_station")


def decode_text(frame: DataFrame, text: Column, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Decode payload text of every row; adds the six trip fields and ``reason`` (null when valid).

    ``more_fields`` are further payload fields to add; they have no part in what is a valid trip.

    The parse sits behind a generator, so filters on the decoded fields are not
    pushed below it and ``from_json`` runs once per row. A trip field may hold an object that
    repeats a key: this is standard JSON, which Spark reads only if the session allows it.
    """
    frame.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = frame.select("*", text.alias("__text")).select(
        "*", F.explode(F.array(tj.parse_trip_json(F.col("__text"), more_fields))).alias("__json")
    )
    j = F.col("__json")
    return parsed.select(
        *[c for c in frame.columns],
        tj.trip_id_value(j["trip_id"]).alias("trip_id"),
        tj.variant_text(j["start_time"]).alias("start_time"),
        *[tj.written_text(F.col("__text"), j[name], name).alias(name) for name in tj.SCALAR_FIELDS],
        *[tj.text_or_number(F.col("__text"), j[name], name).alias(name) for name in more_fields],
        tj.reject_reason(F.col("__text"), j).alias("reason"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message of a trip topic; valid trips have a null ``reason``.

    Bytes that are no UTF-8 are read as a replacement character, which is no JSON.
    """
    text = F.col("value").cast("string")
    return decode_text(messages, F.when(text.isNull() | F.is_valid_utf8(text), text).otherwise(F.lit("\ufffd")))


def valid_trips(decoded: DataFrame) -> DataFrame:
    """Rows of a decoded frame that are valid trips."""
    return decoded.where(F.col("reason").isNull())


def decode_trips(messages: DataFrame) -> DataFrame:
    """Typed trip rows of the valid messages; invalid messages are dropped silently."""
    return valid_trips(decode_messages(messages)).select(*DECODED_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every message that is not a valid trip, with its raw value and the first reason that applies."""
    return decode_messages(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def with_clean_columns(trips: DataFrame) -> DataFrame:
    """Add the clean columns (date, duration, from_station, to_station) to decoded valid trips."""
    return trips.select(
        "*",
        tj.trip_day(F.col("start_time")).alias("date"),
        tj.parse_duration(F.col("tripduration")).alias("duration"),
        tj.station_name(F.col("from_station_name")).alias("from_station"),
        tj.station_name(F.col("to_station_name")).alias("to_station"),
    )


def clean_messages(messages: DataFrame) -> DataFrame:
    """Valid trips with every message column, the decoded fields and the clean columns.

    This is the working frame most results start from; unused columns are pruned
    by the optimizer.
    """
    return with_clean_columns(valid_trips(decode_messages(messages)))


def clean_trips(messages: DataFrame) -> DataFrame:
    """The clean trips table: one row per valid trip message with day, duration and stations."""
    return clean_messages(messages).select(*CLEAN_COLUMNS)


def trip_endpoints(clean: DataFrame, *keep: str) -> DataFrame:
    """Two rows per trip: ``pos`` 0 for the start station and 1 for the end station, both on the start day."""
    return clean.select(
        *keep,
        "date",
        F.posexplode(F.array(F.col("from_station"), F.col("to_station"))).alias("pos", "station"),
    ).withColumn("pos", F.col("pos").cast("int"))
