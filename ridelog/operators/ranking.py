"""Leaders and top-k stations per day.

Arg-max is an aggregate (``min_by`` over a composite ordering key), which Spark
computes partially on each partition before the shuffle. Top-k uses a ranking
window with a ``rank <= k`` filter, which Spark plans as a ``WindowGroupLimit``
on both sides of the shuffle, so at most k rows per day and partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.trips import trip_endpoints
from ridelog.session import materialize

# Order of messages in the topic: producer time, then partition, then offset.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def popular_station(departures: DataFrame) -> DataFrame:
    """Start station with the most departures per day; ties go to the smallest name in code point order.

    The smallest (-trips, station) pair is the leader; a plain ``min`` over that
    pair is a partial aggregate in batch and a valid streaming aggregate.
    """
    best = F.min(F.struct((-F.col("trips")).alias("negative_trips"), F.col("station").alias("station")))
    return departures.groupBy("date").agg(best.alias("best")).select(
        "date", F.col("best.station").alias("station"), (-F.col("best.negative_trips")).alias("trips")
    )


def popular_station_arrival(clean: DataFrame) -> DataFrame:
    """Start station with the most departures per day; ties go to the station that reached that count first.

    A station tied at the day's maximum reached it with its last departure, so the
    tie key is the message position of each station's last departure of the day.
    """
    per_station = clean.groupBy("date", F.col("from_station").alias("station")).agg(
        F.count("*").alias("trips"),
        F.max(F.struct(*MESSAGE_ORDER)).alias("reached"),
    )
    return first_to_reach(per_station)


def first_to_reach(per_station: DataFrame) -> DataFrame:
    """Leader per day of stations with their ``trips`` and when they ``reached`` them."""
    return per_station.groupBy("date").agg(
        F.min_by("station", F.struct(-F.col("trips"), F.col("reached"))).alias("station"),
        F.max("trips").alias("trips"),
    )


def popular_station_days(popular: DataFrame) -> DataFrame:
    """How many days each station led, and its largest leading count."""
    return popular.groupBy("station").agg(F.count("*").alias("days_led"), F.max("trips").alias("most_trips"))


def top_stations_k(visits: DataFrame, k: int = 3) -> DataFrame:
    """The k most visited stations per day as ranked rows; ties by name in code point order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy("date").orderBy(F.col("visits").desc(), F.col("station").asc())
    return (
        visits.select("date", "station", "visits", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select("date", "rank", "station", "visits")
    )


def _ranked_names(ranked: DataFrame) -> DataFrame:
    """Collapse at most k ranked rows per day into the ordered list of names."""
    return ranked.groupBy("date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "station"))), lambda x: x["station"]).alias("stations")
    )


def top_stations(visits: DataFrame, k: int = 3) -> DataFrame:
    """Names of the k most visited stations per day, most visits first, ties by name."""
    return _ranked_names(top_stations_k(visits, k))


def top_stations_arrival(clean: DataFrame, k: int = 3) -> DataFrame:
    """Names of the k most visited stations per day; ties go to the station that appeared first that day.

    First appearance is the earliest endpoint in message order, the start
    station of a trip coming before its end station.
    """
    endpoints = trip_endpoints(clean, *MESSAGE_ORDER)
    per_station = endpoints.groupBy("date", "station").agg(
        F.count("*").alias("visits"),
        F.min(F.struct(*MESSAGE_ORDER, "pos")).alias("first_seen"),
    )
    return top_by_first_seen(per_station, k)


def top_by_first_seen(per_station: DataFrame, k: int = 3) -> DataFrame:
    """Names of the k stations per day with most ``visits``; ties go to the one ``first_seen`` earlier."""
    order = Window.partitionBy("date").orderBy(F.col("visits").desc(), F.col("first_seen").asc())
    ranked = per_station.select("date", "station", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    return _ranked_names(ranked)


def station_day_stats_in_order(clean: DataFrame) -> DataFrame:
    """Per day and station what the daily answers need when message order breaks ties, from one aggregation."""
    start = F.col("pos") == 0
    return trip_endpoints(clean, "duration", *MESSAGE_ORDER).groupBy("date", "station").agg(
        F.count_if(start).alias("departures"),
        F.count("*").alias("visits"),
        F.sum(F.when(start, F.col("duration"))).alias("totalDuration"),
        F.count(F.when(start, F.col("duration"))).alias("durationCount"),
        F.max(F.when(start, F.struct(*MESSAGE_ORDER))).alias("reached"),
        F.min(F.struct(*MESSAGE_ORDER, "pos")).alias("first_seen"),
    )


def top_stations_ranked(top: DataFrame) -> DataFrame:
    """A day's published list as rows: date, 1-based rank and station."""
    return top.select("date", F.posexplode("stations").alias("rank", "station")).select(
        "date", (F.col("rank") + 1).cast("int").alias("rank"), "station"
    )


def station_visit_map(visits: DataFrame) -> DataFrame:
    """Per day, a map from every station visited that day to its visits.

    The map is the published shape of the ranking state, so it holds one entry
    per station of the day; its size is bounded by the station count, not by trips.
    """
    return visits.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("station", "visits"))).alias("stations")
    )


def approx_top_stations(clean: DataFrame, k: int = 3, counters: int = 10_000) -> DataFrame:
    """Top-k stations per day by visits from a frequent-items sketch, with an error of a few visits in ``counters``.

    A day's sketch keeps at most ``counters`` stations, however many it has. It names none that
    might not be frequent, so days of equally busy stations can come back short; those are
    counted exactly.
    """
    endpoints = trip_endpoints(clean).select("date", "station")
    sketched = endpoints.groupBy("date").agg(F.expr(f"approx_top_k(station, {k}, {counters})").alias("top"))
    found = materialize(sketched.select("date", F.transform("top", lambda t: t["item"]).alias("stations")))
    short = found.where(F.size("stations") < k).select("date")
    if short.isEmpty():
        return found
    exact = endpoints.join(short, "date", "left_semi").groupBy("date", "station").agg(F.count("*").alias("visits"))
    return found.where(F.size("stations") >= k).unionByName(top_stations(exact, k))
