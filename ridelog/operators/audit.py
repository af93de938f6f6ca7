"""Audits of the trip topic and of the decoded trips: load checks, duplicates, skew and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions import trip_json as tj


def message_counts(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, tombstones, unkeyed messages and offset gaps."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("end_offset"),
            F.count_if(F.col("value").isNull()).alias("tombstones"),
            F.count_if(F.col("key").isNull()).alias("unkeyed"),
        )
        .withColumn("gap", F.col("end_offset") - F.col("first_offset") - F.col("messages"))
    )


def sharing_text(rows: DataFrame, text: str) -> DataFrame:
    """Rows whose text may occur again, by a hash of it: all that do, and hardly any other.

    Counting hashes shuffles no texts, so an exact comparison afterwards moves those of likely copies only.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(text))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("n")).where(F.col("n") >= 2)
    return hashed.join(repeated, "_hash", "left_semi").drop("_hash")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Message values sent more than once, with their count and the earliest copy by time, partition, offset."""
    return (
        sharing_text(messages.where(F.col("value").isNotNull()), "value")
        .groupBy("value")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "value",
            "copies",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
        )
    )


def key_skew(messages: DataFrame) -> DataFrame:
    """Per partition, the message key with most messages and its share of the partition's keyed messages."""
    per_key = messages.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(F.count("*").alias("n"))
    return (
        per_key.groupBy("partition")
        .agg(
            F.sum("n").alias("messages"),
            F.min_by("key", F.struct(-F.col("n"), F.col("key"))).alias("top_key"),
            F.max("n").alias("top_messages"),
        )
        .withColumn("share", F.col("top_messages") / F.col("messages"))
    )


def decode_audit(decoded_clean: DataFrame) -> DataFrame:
    """Per partition: messages, valid trips, rejects, trips lacking a duration or start station, junk days.

    Takes every decoded message with the clean columns added (null for rejects).
    """
    valid = F.col("reason").isNull()
    return decoded_clean.groupBy("partition").agg(
        F.count("*").alias("messages"),
        F.count_if(valid).alias("trips"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid & F.col("duration").isNull()).alias("no_duration"),
        F.count_if(valid & F.col("from_station_name").isNull()).alias("no_start_station"),
        F.count_if(valid & ~tj.is_calendar_date(F.col("date"))).alias("junk_day"),
    )


def duration_quality(clean: DataFrame) -> DataFrame:
    """Per day: trips, and trips whose duration is missing, non-finite, negative, zero or over a day."""
    d = F.col("duration")
    non_finite = F.isnan(d) | (F.abs(d) == float("inf"))
    return clean.groupBy("date").agg(
        F.count("*").alias("trips"),
        F.count_if(d.isNull()).alias("null_duration"),
        F.count_if(non_finite).alias("non_finite"),
        F.count_if(~F.isnan(d) & (d < 0)).alias("negative"),
        F.count_if(d == 0).alias("zero"),
        F.count_if(~non_finite & (d > 86400)).alias("over_day"),
    )


def junk_trip_days(clean: DataFrame) -> DataFrame:
    """Trip days that are not real yyyy-MM-dd dates, with their trips and smallest start time."""
    return (
        clean.where(~tj.is_calendar_date(F.col("date")))
        .groupBy("date")
        .agg(F.count("*").alias("trips"), F.min("start_time").alias("sample_start_time"))
    )


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Per real trip day, how many trips reached the topic the same day, a day later, within a week or later."""
    lateness = F.datediff(tj.utc_day(F.col("timestamp")), F.to_date("date", "yyyy-MM-dd"))
    late = clean.where(tj.is_calendar_date(F.col("date"))).select("date", lateness.alias("late"))
    days = F.col("late")
    return late.groupBy("date").agg(
        F.count("*").alias("trips"),
        F.count_if(days <= 0).alias("same_day"),
        F.count_if(days == 1).alias("one_day"),
        F.count_if(days.between(2, 7)).alias("up_to_week"),
        F.count_if(days > 7).alias("later"),
        F.max("late").cast("int").alias("max_late_days"),
    )


def repeated_trip_ids(valid_decoded: DataFrame) -> DataFrame:
    """Trip ids carried by two or more valid messages, with how many distinct raw values they had.

    Values are told apart by their SHA-256 digests, so no payload is shuffled.
    """
    return (
        valid_decoded.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count("*").alias("copies"), F.count_distinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"))
        .where(F.col("copies") >= 2)
    )


def station_name_key(station: "F.Column") -> "F.Column":
    """Lower-cased name with outer white space removed and inner runs collapsed to one space."""
    lowered = F.lower(station)
    trimmed = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def station_name_variants(visits: DataFrame) -> DataFrame:
    """Station spellings that differ only in case or white space, with the visits of each spelling."""
    spellings = (
        visits.where(F.col("station") != "null")
        .groupBy(F.col("station").alias("spelling"))
        .agg(F.sum("visits").alias("visits"))
        .withColumn("name_key", station_name_key(F.col("spelling")))
    )
    shared = Window.partitionBy("name_key")
    return (
        spellings.withColumn("spellings", F.count("*").over(shared))
        .where(F.col("spellings") >= 2)
        .select("spelling", "name_key", "visits")
    )
