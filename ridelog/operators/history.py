"""One history of all trips, from exported files and the live topic, and what it tells about stations and routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions import trip_json as tj
from ridelog.operators.audit import station_name_key

_CLOCK = r"[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z"
_YEAR_FIRST = r"\A(\d{4})-(\d{1,2})-(\d{1,2})" + _CLOCK
_YEAR_LAST = r"\A(\d{1,2})/(\d{1,2})/(\d{4})" + _CLOCK


def wall_clock_time(text: Column) -> Column:
    """Local time written as year-month-day or month/day/year with hours and minutes; null for anything else.

    The first day of 1970 is what a device shows after a reset, so it gives null as well.
    """

    def read(pattern: str, year: int, month: int, day: int) -> Column:
        part = [F.regexp_extract(text, pattern, k).try_cast("int") for k in range(7)]
        seconds = F.coalesce(part[6], F.lit(0))
        return F.when(seconds < 60, F.try_make_timestamp_ntz(part[year], part[month], part[day], part[4], part[5], seconds))

    time = F.when(text.rlike(_YEAR_FIRST), read(_YEAR_FIRST, 1, 2, 3)).when(text.rlike(_YEAR_LAST), read(_YEAR_LAST, 3, 1, 2))
    return F.when(F.to_date(time) != F.lit(dt.date(1970, 1, 1)), time)


def distinct_trips(decoded: DataFrame, *more_fields: str) -> DataFrame:
    """Decoded trips that agree in every trip field as one row, with their number in ``copies``."""
    return decoded.groupBy(*tj.TRIP_FIELDS, *more_fields).agg(F.count("*").alias("copies"))


def preferred_spellings(trips: DataFrame) -> DataFrame:
    """Station spellings to replace, with the most frequent one that differs only in case or white space."""
    names = trips.select(F.explode(F.array("from_station_name", "to_station_name")).alias("written")).where(F.col("written").isNotNull())
    counted = names.groupBy("written").agg(F.count("*").alias("n")).withColumn("name_key", station_name_key(F.col("written")))
    best = counted.groupBy("name_key").agg(F.min_by("written", F.struct(-F.col("n"), F.col("written"))).alias("preferred"))
    return counted.join(best, "name_key").where(F.col("written") != F.col("preferred")).select("written", "preferred")


def trip_history(trips: DataFrame, spellings: DataFrame, *more_fields: str) -> DataFrame:
    """The analysis table: distinct trips with real times, parsed durations and one spelling for each station."""
    start = spellings.select(F.col("written").alias("from_station_name"), F.col("preferred").alias("from_preferred"))
    end = spellings.select(F.col("written").alias("to_station_name"), F.col("preferred").alias("to_preferred"))
    return trips.join(start, "from_station_name", "left").join(end, "to_station_name", "left").select(
        "trip_id",
        wall_clock_time(F.col("start_time")).alias("started_at"),
        wall_clock_time(F.col("end_time")).alias("ended_at"),
        tj.parse_duration(F.col("tripduration")).alias("duration"),
        F.coalesce("from_preferred", "from_station_name").alias("from_station"),
        F.coalesce("to_preferred", "to_station_name").alias("to_station"),
        "copies",
        *more_fields,
    )


def route_totals(history: DataFrame) -> DataFrame:
    """Trips and average duration for each pair of stations, and the trips that go the other way."""
    routes = history.where(F.col("from_station").isNotNull() & F.col("to_station").isNotNull()).groupBy("from_station", "to_station")
    totals = routes.agg(F.count("*").alias("trips"), F.avg("duration").alias("averageDuration"))
    back = totals.select(F.col("from_station").alias("to_station"), F.col("to_station").alias("from_station"), F.col("trips").alias("back"))
    return totals.join(back, ["from_station", "to_station"], "left").select(
        "from_station", "to_station", "trips", "averageDuration", F.coalesce("back", F.lit(0)).alias("reverse_trips")
    )


def station_bike_need(history: DataFrame) -> DataFrame:
    """Bikes each station must hold at the start of each day so that every departure finds one.

    Trips are first counted by station and second, so a busy station's day is never more
    than 86,400 rows to go through in order, however many trips it has.
    """
    gone = F.struct(F.col("from_station").alias("station"), F.col("started_at").alias("at"), F.lit(1).alias("gone"), F.lit(0).alias("came"))
    come = F.struct(F.col("to_station").alias("station"), F.col("ended_at").alias("at"), F.lit(0).alias("gone"), F.lit(1).alias("came"))
    events = history.select(F.explode(F.array(gone, come)).alias("e")).select("e.*").where(F.col("station").isNotNull() & F.col("at").isNotNull())
    moments = events.groupBy("station", "at").agg(F.sum("gone").alias("gone"), F.sum("came").alias("came"))
    moments = moments.withColumn("date", F.to_date("at"))
    so_far = Window.partitionBy("date", "station").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = F.sum(F.col("gone") - F.col("came")).over(so_far) + F.col("came")
    return moments.withColumn("short", F.when(F.col("gone") > 0, short)).groupBy("date", "station").agg(
        F.sum("gone").alias("departures"),
        F.sum("came").alias("arrivals"),
        F.greatest(F.max("short"), F.lit(0)).alias("need"),
        F.sum(F.col("came") - F.col("gone")).alias("surplus"),
    )


FORECAST_DAYS = 7
LEARNING_DAYS = 28


def forecast_departures(departures: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected departures (``date, station, forecast``) of every known station for the week from ``first_day``.

    Learns from days before ``first_day`` only: a station's mean over the last four weeks,
    times how busy the weekday was over all stations. ``departures`` has a row for each
    ``date`` and ``station`` with departures; days without one count as zero.
    """
    known = departures.where(F.col("date") < F.lit(first_day))
    recent = F.when(F.col("date") >= F.lit(first_day - dt.timedelta(days=LEARNING_DAYS)), F.col("departures")).otherwise(0)
    means = known.groupBy("station").agg((F.sum(recent) / LEARNING_DAYS).alias("mean"))
    by_weekday = {r["day"]: float(r["n"]) for r in known.groupBy(F.weekday("date").alias("day")).agg(F.sum(recent).alias("n")).collect()}
    total = sum(by_weekday.values())
    days = [first_day + dt.timedelta(days=k) for k in range(FORECAST_DAYS)]
    busy = [by_weekday.get(day.weekday(), 0.0) * 7 / total if total else 1.0 for day in days]
    week = F.array(*(F.struct(F.lit(day).alias("date"), F.lit(factor).alias("busy")) for day, factor in zip(days, busy, strict=True)))
    return means.select("station", "mean", F.explode(week).alias("day")).select("day.date", "station", (F.col("mean") * F.col("day.busy")).alias("forecast"))
