"""Where bikes are: under way at any time, carried between stations, and standing ready in the morning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.history import station_bike_need


def bikes_under_way(history: DataFrame) -> DataFrame:
    """Bikes under way at each minute and moment of change of every day on which a trip starts.

    Columns ``date, at, bikes, trips, minute``: ``trips`` start at that time, ``minute`` marks full minutes.
    Changes are first summed by second, then by day. So running totals go over the seconds of
    each day apart, and over one number for each day, never over all trips in order.
    """
    trips = history.where(F.col("started_at") < F.col("ended_at"))
    start = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trips"))
    end = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips"))
    events = trips.select(F.explode(F.array(start, end)).alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"), F.sum("e.trips").alias("trips"))
    by_day = events.groupBy(F.to_date("at").alias("date")).agg(F.sum("change").alias("change"), F.sum("trips").alias("day_trips"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.select("date", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"), "day_trips").where("day_trips > 0")
    midnight = F.col("date").cast("timestamp_ntz")
    minutes = days.select(F.explode(F.sequence(midnight, midnight + F.expr("INTERVAL '23:59' HOUR TO MINUTE"), F.expr("INTERVAL '1' MINUTE"))).alias("at"))
    moments = events.withColumn("minute", F.lit(False)).unionByName(
        minutes.select("at", F.lit(0).alias("change"), F.lit(0).alias("trips"), F.lit(True).alias("minute"))
    )
    moments = moments.groupBy("at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"), F.max("minute").alias("minute"))
    so_far = Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = moments.withColumn("date", F.to_date("at")).join(days.select("date", "before"), "date")
    return placed.select("date", "at", (F.col("before") + F.sum("change").over(so_far)).alias("bikes"), "trips", "minute")


def daily_peaks(under_way: DataFrame) -> DataFrame:
    """One row a day: trips that start, bikes under way at midnight, and the day's peak with its earliest time."""
    return under_way.groupBy("date").agg(
        F.sum("trips").alias("trips"),
        F.min_by("bikes", "at").alias("at_midnight"),
        F.max("bikes").alias("peak"),
        F.min_by("at", F.struct(-F.col("bikes"), F.col("at"))).alias("peak_at"),
    )


# Trips of one bike in order; equal times are told apart by the other fields.
_TRIP_ORDER = ("started_at", "ended_at", "trip_id", "from_station", "to_station")


def bike_trips(history: DataFrame) -> DataFrame:
    """Trips of numbered bikes with both stations and both times, which tell where a bike went."""
    complete = F.col("bikeid").rlike(r"\A[0-9]+\z")
    for name in ("started_at", "ended_at", "from_station", "to_station"):
        complete = complete & F.col(name).isNotNull()
    return history.where(complete).select("bikeid", *_TRIP_ORDER)


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Bikes that start a trip at another station than they last stopped at: where and when they were left and found.

    A window holds the trips of one bike, which can make only so many.
    """
    last = Window.partitionBy("bikeid").orderBy(*_TRIP_ORDER)
    moves = trips.select(
        "bikeid",
        F.lag("to_station").over(last).alias("left_station"),
        F.lag("ended_at").over(last).alias("left_at"),
        F.col("from_station").alias("found_station"),
        F.col("started_at").alias("found_at"),
    )
    return moves.where(F.col("left_station") != F.col("found_station"))


def morning_stock(trips: DataFrame) -> DataFrame:
    """Bikes standing at each station at midnight beside the bikes that the day's departures need.

    A bike at rest adds one to its station's stock on the first midnight after it stopped and
    takes it off after the day of its next trip, so stock is a running total of daily changes.
    """
    next_start = F.lead("started_at").over(Window.partitionBy("bikeid").orderBy(*_TRIP_ORDER))
    stops = trips.select("to_station", "started_at", "ended_at", next_start.alias("next_start"))
    midnight = F.to_date(F.greatest("ended_at", "started_at") + F.expr("INTERVAL '1' DAY"))
    stops = stops.select(F.col("to_station").alias("station"), midnight.alias("from"), F.date_add(F.to_date("next_start"), 1).alias("until"))
    stops = stops.where(F.col("until").isNull() | (F.col("from") < F.col("until")))
    changes = stops.select("station", F.col("from").alias("date"), F.lit(1).alias("change")).unionAll(
        stops.where(F.col("until").isNotNull()).select("station", F.col("until").alias("date"), F.lit(-1).alias("change"))
    )
    changes = changes.groupBy("station", "date").agg(F.sum("change").alias("change"))
    need = station_bike_need(trips).where("departures > 0").select("date", "station", "departures", "need")
    both = need.unionByName(changes, allowMissingColumns=True)
    standing = Window.partitionBy("station").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stock = F.coalesce(F.sum("change").over(standing), F.lit(0))
    found = both.select("date", "station", "departures", stock.alias("stock"), "need").where(F.col("departures").isNotNull())
    return found.withColumn("shortage", F.greatest(F.col("need") - F.col("stock"), F.lit(0)))
