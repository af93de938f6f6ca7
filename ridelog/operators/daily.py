"""Per-day and per-station aggregates over clean trips.

All of these are keyed aggregations that Spark runs as a partial aggregate on
each input partition followed by one shuffle of the partial states, so a hot
day or station never ships its individual trips across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.trip_json import is_calendar_date, utc_day
from ridelog.operators.trips import trip_endpoints


def daily_duration_totals(clean: DataFrame) -> DataFrame:
    """Sum and number of parsed durations per day; days without a parsed duration have no row."""
    return (
        clean.where(F.col("duration").isNotNull())
        .groupBy("date")
        .agg(F.sum("duration").alias("totalDuration"), F.count("*").alias("count"))
    )


def daily_avg_duration(clean: DataFrame) -> DataFrame:
    """Average parsed duration per day, only for days having at least one parsed duration."""
    return (
        clean.where(F.col("duration").isNotNull())
        .groupBy("date")
        .agg((F.sum("duration") / F.count("*")).alias("averageDuration"))
    )


def daily_trip_count(clean: DataFrame) -> DataFrame:
    """Number of valid trips per day, whether or not their duration parsed."""
    return clean.groupBy("date").agg(F.count("*").alias("tripsCount"))


def daily_trips_and_duration(clean: DataFrame) -> DataFrame:
    """Trips, duration sum and duration count per day in one aggregation (null sum on days without durations)."""
    has_duration = F.col("duration").isNotNull()
    return clean.groupBy("date").agg(
        F.count("*").alias("tripsCount"),
        F.sum(F.when(has_duration, F.col("duration"))).alias("totalDuration"),
        F.count_if(has_duration).alias("durationCount"),
    )


def station_departures(clean: DataFrame) -> DataFrame:
    """Departures per day and start station."""
    return clean.groupBy("date", F.col("from_station").alias("station")).agg(F.count("*").alias("trips"))


def station_arrivals(clean: DataFrame) -> DataFrame:
    """Arrivals per start day and end station."""
    return clean.groupBy("date", F.col("to_station").alias("station")).agg(F.count("*").alias("trips"))


def station_visits(clean: DataFrame) -> DataFrame:
    """Visits per day and station: starts plus ends, a round trip counting twice for its station."""
    return trip_endpoints(clean).groupBy("date", "station").agg(F.count("*").alias("visits"))


def station_day_activity(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and visits per day and station, from one aggregation over trip endpoints."""
    return (
        trip_endpoints(clean)
        .groupBy("date", "station")
        .agg(
            F.count_if(F.col("pos") == 0).alias("departures"),
            F.count_if(F.col("pos") == 1).alias("arrivals"),
            F.count("*").alias("visits"),
        )
    )


def station_totals(activity: DataFrame) -> DataFrame:
    """Per station over all days: departures, arrivals, active days and the first and last day used."""
    return activity.groupBy("station").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.count("*").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def station_avg_duration(clean: DataFrame) -> DataFrame:
    """Trips with a parsed duration and their average duration per start station over all days."""
    return (
        clean.where(F.col("duration").isNotNull())
        .groupBy(F.col("from_station").alias("station"))
        .agg(F.count("*").alias("trips"), (F.sum("duration") / F.count("*")).alias("averageDuration"))
    )


def approx_distinct_stations(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct start stations per day with a HyperLogLog++ sketch.

    The sketch is merged across partitions, so memory per day is fixed no matter
    how many trips or stations the day has.
    """
    return clean.groupBy("date").agg(
        F.approx_count_distinct("from_station", rsd=relative_error).cast("double").alias("distinct_stations")
    )


def approx_duration_median(clean: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated lower median duration per day over finite durations, from a mergeable quantile sketch."""
    finite = F.col("duration").isNotNull() & ~F.isnan("duration") & (F.abs("duration") != float("inf"))
    return (
        clean.where(finite)
        .groupBy("date")
        .agg(F.percentile_approx("duration", 0.5, accuracy).alias("median_duration"))
    )


def day_totals(clean: DataFrame) -> DataFrame:
    """Per day: trips, and the sum and count of parsed durations (both null when none parsed)."""
    totals = daily_trips_and_duration(clean)
    has = F.col("durationCount") > 0
    return totals.select(
        "date",
        "tripsCount",
        F.when(has, F.col("totalDuration")).alias("totalDuration"),
        F.when(has, F.col("durationCount")).alias("durationCount"),
    )


def merge_day_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert per-day totals of new trips into stored per-day totals: new days inserted, existing days added to.

    Both sides hold one row per day, so the full outer join on the day moves
    day-level rows only, never trips.
    """
    s, c = stored.alias("s"), changes.alias("c")

    def added(column: str) -> "F.Column":
        left, right = F.col(f"s.{column}"), F.col(f"c.{column}")
        return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(left + right)

    merged = s.join(c, F.col("s.date") == F.col("c.date"), "full_outer").select(
        F.coalesce(F.col("s.date"), F.col("c.date")).alias("date"),
        added("tripsCount").alias("tripsCount"),
        added("totalDuration").alias("totalDuration"),
        added("durationCount").alias("durationCount"),
    )
    return merged.withColumn("averageDuration", F.col("totalDuration") / F.col("durationCount"))


def station_hour_profile(clean: DataFrame) -> DataFrame:
    """Departures per start station and hour of day over all real calendar days, in local time as written.

    Trips of 1970-01-01, which devices report after a clock reset, and start times without a readable hour are left out.
    """
    real_day = is_calendar_date(F.col("date")) & (F.col("date") != "1970-01-01")
    timed = clean.where(real_day & F.col("start_time").rlike(r"(?s)^.{10}[ T](?:[01][0-9]|2[0-3])"))
    return timed.groupBy(F.col("from_station").alias("station"), F.substring("start_time", 12, 2).cast("int").alias("hour")).agg(
        F.count("*").alias("departures")
    )


def arrivals_by_message_day(clean_with_time: DataFrame) -> DataFrame:
    """Trips of each trip day that reached the topic on each UTC message day."""
    batch_day = F.date_format(utc_day(F.col("timestamp")), "yyyy-MM-dd").alias("batch_day")
    return clean_with_time.select(batch_day, "date").groupBy("batch_day", "date").agg(F.count("*").alias("added"))


def with_running_count(arrivals: DataFrame) -> DataFrame:
    """Add ``tripsCount``: the trip day's count up to and including each message day."""
    so_far = Window.partitionBy("date").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrivals.withColumn("tripsCount", F.sum("added").over(so_far))


def late_trip_revisions(clean_with_time: DataFrame) -> DataFrame:
    """Per message day and trip day: trips that arrived that day and the trip day's count so far.

    These are the values a daily trip count passes through when the topic is read one
    UTC message day at a time: one aggregation and a running sum over its few rows.
    """
    return with_running_count(arrivals_by_message_day(clean_with_time))


def station_day_stats(clean: DataFrame, *keys: str) -> DataFrame:
    """One aggregation per day and station (and further ``keys``) that every daily answer can be derived from.

    Departures, arrivals and visits come from the trip endpoints; the start row
    of each trip also carries its parsed duration, so day totals follow by
    summing over the day's stations. Reading the trips once this way means the
    payloads are parsed once for all five results.
    """
    start = F.col("pos") == 0
    timed = start & F.col("duration").isNotNull()
    return (
        trip_endpoints(clean, "duration", *keys)
        .groupBy(*keys, "date", "station")
        .agg(
            F.count_if(start).alias("departures"),
            F.count_if(F.col("pos") == 1).alias("arrivals"),
            F.count("*").alias("visits"),
            F.sum(F.when(timed, F.col("duration"))).alias("totalDuration"),
            F.count_if(timed).alias("durationCount"),
        )
    )


def days_from_station_stats(stats: DataFrame) -> DataFrame:
    """Per day: trips, duration sum and count, and average (null without a parsed duration)."""
    days = stats.groupBy("date").agg(
        F.sum("departures").alias("tripsCount"),
        F.sum("totalDuration").alias("totalDuration"),
        F.sum("durationCount").alias("durationCount"),
    )
    has = F.col("durationCount") > 0
    return days.select(
        "date",
        "tripsCount",
        F.when(has, F.col("totalDuration")).alias("totalDuration"),
        F.when(has, F.col("durationCount")).alias("durationCount"),
        F.when(has, F.col("totalDuration") / F.col("durationCount")).alias("averageDuration"),
    )
