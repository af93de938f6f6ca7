"""Jobs over the whole trip history, exported files and live topic together: each takes (spark, tables folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.trip_json import TRIP_FIELDS
from ridelog.operators import archive as arc
from ridelog.operators import communities, demand, fleet, history, station_days, station_names
from ridelog.operators import trips as tr
from ridelog.session import materialize, new_run_folder
from ridelog.sources import tables


def trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every trip once, with real times and one spelling for each station, and return the stored table.

    The distinct trips are stored first: station spellings are counted over them before they are applied.
    """
    live = tr.decode_trips(tables.read_trip_messages(spark, tables_dir)).select(*TRIP_FIELDS)
    exported = tr.valid_trips(arc.decode_archive(tables.read_trip_archive(spark, tables_dir))).select(*TRIP_FIELDS)
    return _store_history(spark, live.unionByName(exported), "trip-history")


def _store_history(spark: SparkSession, decoded: DataFrame, job: str, *more_fields: str) -> DataFrame:
    folder = new_run_folder(spark, job)
    history.distinct_trips(decoded, *more_fields).write.parquet(f"{folder}/distinct_trips")
    trips = spark.read.parquet(f"{folder}/distinct_trips")
    # Further fields tell trips apart but have no say in how stations are spelled.
    spellings = history.preferred_spellings(trips.select(*TRIP_FIELDS).distinct() if more_fields else trips)
    history.trip_history(trips, spellings, *more_fields).write.parquet(f"{folder}/trip_history")
    return spark.read.parquet(f"{folder}/trip_history")


def regional_history(spark: SparkSession, tables_dir: str, *more_fields: str) -> DataFrame:
    """Store the regional network's trips once each, as :func:`trip_history` does, and return the stored table."""
    decoded = tr.valid_trips(arc.decode_archive(tables.read_regional_trips(spark, tables_dir), more_fields))
    return _store_history(spark, decoded.select(*TRIP_FIELDS, *more_fields), "regional-history", *more_fields)


def route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and average duration for each route, next to the traffic in the opposite direction."""
    return history.route_totals(trip_history(spark, tables_dir))


def station_bike_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes each station needs at the start of each day so that no departure finds it empty."""
    return history.station_bike_need(trip_history(spark, tables_dir))


def forecast_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store next week's expected departures for each station; return the forecast of the last known week beside the truth."""
    folder = new_run_folder(spark, "forecast")
    trips = trip_history(spark, tables_dir).select(F.to_date("started_at").alias("date"), F.col("from_station").alias("station")).dropna()
    trips.groupBy("date", "station").agg(F.count("*").alias("departures")).write.parquet(f"{folder}/departures")
    departures = spark.read.parquet(f"{folder}/departures")
    latest = departures.agg(F.max("date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "date date, station string, actual bigint, forecast double")
    history.forecast_departures(departures, latest + dt.timedelta(days=1)).write.parquet(f"{folder}/next_week")
    proof = history.forecast_departures(departures, latest - dt.timedelta(days=history.FORECAST_DAYS - 1))
    return proof.join(departures, ["date", "station"], "left").select(
        "date", "station", F.coalesce("departures", F.lit(0)).alias("actual"), "forecast"
    )


def bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the number of bikes under way at each minute; return each day's trips, bikes at midnight and peak."""
    folder = new_run_folder(spark, "bikes-in-use")
    fleet.bikes_under_way(trip_history(spark, tables_dir)).write.parquet(f"{folder}/moments")
    moments = spark.read.parquet(f"{folder}/moments")
    moments.where("minute").select("date", "at", "bikes").write.parquet(f"{folder}/minutes")
    return fleet.daily_peaks(moments)


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional bikes that were carried to another station between two trips."""
    return fleet.bike_relocations(fleet.bike_trips(regional_history(spark, tables_dir, "bikeid")))


def morning_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes standing at each regional station at the start of a day, beside what the day needs."""
    return fleet.morning_stock(fleet.bike_trips(regional_history(spark, tables_dir, "bikeid")))


def _trips_of_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips of the topic, the exported history and the regional network: ``date, from_station, to_station``."""
    columns = ("date", "from_station", "to_station")
    exported = tables.read_trip_archive(spark, tables_dir).unionByName(tables.read_regional_trips(spark, tables_dir))
    return tr.clean_trips(tables.read_trip_messages(spark, tables_dir)).select(*columns).unionByName(arc.backfill_archive_trips(exported).select(*columns))


def similar_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of station names that differ by one typing error, with their visits."""
    stations = _trips_of_all_sources(spark, tables_dir).select(F.explode(F.array("from_station", "to_station")).alias("station"))
    return station_names.similar_names(materialize(station_names.name_visits(stations)))


def range_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of the stations used each day; answer from them for the day, week and thirty days up to each day."""
    folder = new_run_folder(spark, "station-days") + "/summaries"
    station_days.store_day_summaries(_trips_of_all_sources(spark, tables_dir), folder)
    summaries = station_days.read_day_summaries(spark, folder)
    return station_days.stations_in_spans(summaries, station_days.default_spans(summaries))


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a regional station's demand changed for good, with the mean daily demand before and after."""
    trips = regional_history(spark, tables_dir)
    first, last = trips.agg(F.to_date(F.min("started_at")), F.to_date(F.max("started_at"))).first()
    if first is None:
        return spark.createDataFrame([], "station string, date date, before double, after double")
    return demand.demand_shifts(demand.daily_departures(trips), first, last)


def station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of regional stations that mostly trade bikes with each other."""
    return communities.station_communities(regional_history(spark, tables_dir))
