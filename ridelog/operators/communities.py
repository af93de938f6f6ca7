"""Groups of stations that trade more bikes with each other than their traffic alone would explain.

The quality of a grouping is its modularity: the share of trips inside groups, less the share
expected if trips ended anywhere in proportion to each station's traffic. Groups grow in rounds.
In each, every group names the neighbour that it would gain most by joining, and pairs that name
each other merge, with all that name one of them. Then single stations move where they fit
better; moves of one round never touch the same group, so each adds its own gain. Merges leave
fewer groups and moves only raise the quality, so the rounds come to an end.

Trips are counted by pair of stations first; the rounds only see these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.session import materialize

LEAST_GAIN = 1e-12


def _group_traffic(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Traffic of each group: every trip counts at both of its ends."""
    return links.join(groups, "station").groupBy("community").agg(F.sum("n").alias("traffic"))


def _merges(links: DataFrame, groups: DataFrame, trips: int) -> DataFrame:
    """Groups to merge: ``community`` and ``joins``, whose name stays.

    Two groups that gain most by joining each other merge, and so do all that gain most by joining one of the two.
    """
    other = groups.select(F.col("station").alias("other"), F.col("community").alias("near"))
    traffic = _group_traffic(links, groups)
    between = links.join(groups, "station").join(other, "other").where("community != near").groupBy("community", "near").agg(F.sum("n").alias("n"))
    between = between.join(traffic, "community").join(traffic.select(F.col("community").alias("near"), F.col("traffic").alias("near_traffic")), "near")
    gain = F.col("n") / trips - F.col("traffic") * F.col("near_traffic") / (2.0 * trips * trips)
    best = between.withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN).groupBy("community").agg(F.min_by("near", F.struct(-F.col("gain"), F.col("near"))).alias("joins"))
    back = best.select(F.col("community").alias("joins"), F.col("joins").alias("community"))
    core = best.join(back, ["community", "joins"]).select(F.col("community").alias("joins"), F.least("community", "joins").alias("core"))
    return best.join(core, "joins").where("community != core").select("community", F.col("core").alias("joins"))


def _moves(links: DataFrame, groups: DataFrame, trips: int) -> DataFrame:
    """Stations that fit better into another group: ``station`` and ``joins``. No group takes part in two moves."""
    other = groups.select(F.col("station").alias("other"), F.col("community").alias("near"))
    traffic = _group_traffic(links, groups)
    own = links.groupBy("station").agg(F.sum("n").alias("own_traffic")).join(groups, "station").join(traffic, "community")
    ties = links.join(other, "other").groupBy("station", "near").agg(F.sum("n").alias("n"))
    home = ties.select("station", F.col("near").alias("community"), F.col("n").alias("home_n"))
    own = own.join(home, ["station", "community"], "left")
    choices = ties.join(own, "station").where("near != community").join(traffic.select(F.col("community").alias("near"), F.col("traffic").alias("near_traffic")), "near")
    fewer = F.col("near_traffic") - (F.col("traffic") - F.col("own_traffic"))
    gain = (F.col("n") - F.coalesce("home_n", F.lit(0))) / trips - F.col("own_traffic") * fewer / (2.0 * trips * trips)
    move = F.struct(-gain, F.col("station"), F.col("near"), F.col("community"))
    best = choices.where(gain > LEAST_GAIN).groupBy("station").agg(F.min(move).alias("move"))
    touched = best.select("move", F.explode(F.array("move.near", "move.community")).alias("group"))
    first = touched.groupBy("group").agg(F.min("move").alias("move")).groupBy("move").count().where("count = 2")
    return first.select("move.station", F.col("move.near").alias("joins"))


def _regrouped(groups: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return materialize(groups.join(changes, key, "left").select("station", F.coalesce("joins", "community").alias("community")))


def find_communities(links: DataFrame) -> DataFrame:
    """Group of each station: ``station, community``, the latter being the group's smallest station name.

    ``links`` holds the trips ``n`` between each ``station`` and ``other``, in both directions.
    """
    links = materialize(links)
    groups = materialize(links.select("station", F.col("station").alias("community")).distinct())
    trips = (links.agg(F.sum("n")).first()[0] or 0) // 2
    changed = True
    while changed:
        changed = False
        for find, key in ((_merges, "community"), (_moves, "station")):
            while (changes := materialize(find(links, groups, trips))).count():
                groups, changed = _regrouped(groups, changes, key), True
    names = groups.groupBy("community").agg(F.min("station").alias("name"))
    return groups.join(names, "community").select("station", F.col("name").alias("community"))


def _both_ways(start: Column, end: Column) -> Column:
    return F.explode(F.array(F.struct(start.alias("station"), end.alias("other")), F.struct(end.alias("station"), start.alias("other"))))


def station_communities(history: DataFrame) -> DataFrame:
    """Each station's group, its trips, and how many of them have their other end in the same group. Round trips do not count."""
    routes = history.where(F.col("from_station") != F.col("to_station")).groupBy("from_station", "to_station").agg(F.count("*").alias("n"))
    links = routes.select(_both_ways(F.col("from_station"), F.col("to_station")).alias("link"), "n").groupBy("link.station", "link.other").agg(F.sum("n").alias("n"))
    links = materialize(links)
    groups = materialize(find_communities(links))
    other = groups.select(F.col("station").alias("other"), F.col("community").alias("other_community"))
    inside = F.when(F.col("community") == F.col("other_community"), F.col("n")).otherwise(0)
    return links.join(groups, "station").join(other, "other").groupBy("station", "community").agg(F.sum("n").alias("trips"), F.sum(inside).alias("inside"))
