"""Batch jobs over the stored tables: each takes (spark, tables folder) and returns its result DataFrame.

Every job reads the whole input tables; nothing is sampled or capped. Jobs that
store or publish their results write below a fresh folder in the shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.trip_json import utc_day
from ridelog.operators import archive as arc
from ridelog.operators import audit
from ridelog.operators import commits as cm
from ridelog.operators import daily
from ridelog.operators import messages as msg
from ridelog.operators import nowcast
from ridelog.operators import ranking
from ridelog.operators import trips as tr
from ridelog.session import materialize, new_run_folder
from ridelog.sources import tables
from ridelog.sources import topics

DEFAULT_GROUP = "trip-results-v10"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.clean_messages(tables.read_trip_messages(spark, tables_dir))


# Decoding and cleaning ---------------------------------------------------


def decode_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows of every valid message of the trip topic."""
    return tr.decode_trips(tables.read_trip_messages(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trips table: day, parsed duration and both station names per valid message."""
    return tr.clean_trips(tables.read_trip_messages(spark, tables_dir))


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A start row and an end row per clean trip, both on the start day."""
    return tr.trip_endpoints(_clean(spark, tables_dir), "partition", "offset").select(
        "partition", "offset", "pos", "date", "station"
    )


def rejected_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every message that is not a valid trip, with its reason, to a quarantine table and return it."""
    rejects = tr.rejected_messages(tables.read_trip_messages(spark, tables_dir))
    folder = new_run_folder(spark, "quarantine") + "/trip_messages"
    rejects.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


# Daily results --------------------------------------------------------------


def daily_duration_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of parsed durations per day."""
    return daily.daily_duration_totals(_clean(spark, tables_dir))


def daily_avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average parsed duration per day."""
    return daily.daily_avg_duration(_clean(spark, tables_dir))


def daily_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per day."""
    return daily.daily_trip_count(_clean(spark, tables_dir))


def station_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per day and start station."""
    return daily.station_departures(_clean(spark, tables_dir))


def station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per start day and end station."""
    return daily.station_arrivals(_clean(spark, tables_dir))


def station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits (starts plus ends) per day and station."""
    return daily.station_visits(_clean(spark, tables_dir))


def station_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and visits per day and station."""
    return daily.station_day_activity(_clean(spark, tables_dir))


def station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station over all days: departures, arrivals, active days, first and last day."""
    return daily.station_totals(daily.station_day_activity(_clean(spark, tables_dir)))


def station_avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average parsed duration per start station over all days."""
    return daily.station_avg_duration(_clean(spark, tables_dir))


def popular_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most popular start station per day, ties by name."""
    return ranking.popular_station(daily.station_departures(_clean(spark, tables_dir)))


def popular_station_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most popular start station per day, ties to the station that reached the top count first."""
    return ranking.popular_station_arrival(_clean(spark, tables_dir))


def popular_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each station led as the most popular start station."""
    return ranking.popular_station_days(popular_station(spark, tables_dir))


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most visited stations per day, ties by name."""
    return ranking.top_stations(daily.station_visits(_clean(spark, tables_dir)))


def top_stations_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most visited stations per day, ties to the station seen first that day."""
    return ranking.top_stations_arrival(_clean(spark, tables_dir))


def top_stations_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most visited stations per day with their visits, as ranked rows."""
    return ranking.top_stations_k(daily.station_visits(_clean(spark, tables_dir)), k)


def top_stations_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published top-three lists as ranked rows."""
    return ranking.top_stations_ranked(top_stations(spark, tables_dir))


def station_visit_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the map from station to visits that the top stations are ranked from."""
    return ranking.station_visit_map(daily.station_visits(_clean(spark, tables_dir)))


def approx_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three stations per day from a bounded-memory frequent-items summary."""
    return ranking.approx_top_stations(_clean(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct start stations per day."""
    return daily.approx_distinct_stations(_clean(spark, tables_dir))


def approx_duration_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median duration per day."""
    return daily.approx_duration_median(_clean(spark, tables_dir))


def summarize_days(clean: DataFrame) -> DataFrame:
    """All published answers per day side by side, from one clean-trips input.

    Everything derives from one aggregation per day and station, so the input is
    read and parsed once; the stats are materialized in the checkpoint folder
    because three branches read them. The day-level joins are on small per-day
    results, which adaptive execution broadcasts.
    """
    return _answers(materialize(daily.station_day_stats(clean)))


def _answers(stats: DataFrame) -> DataFrame:
    """The daily answers side by side, from counts per day and station."""
    departures = stats.where(F.col("departures") > 0).select("date", "station", F.col("departures").alias("trips"))
    return _side_by_side(stats, ranking.popular_station(departures), ranking.top_stations(stats.select("date", "station", "visits")))


def _side_by_side(stats: DataFrame, popular: DataFrame, top: DataFrame) -> DataFrame:
    days = daily.days_from_station_stats(stats).select("date", "tripsCount", "averageDuration")
    popular = popular.select("date", F.col("station").alias("popularStation"), F.col("trips").alias("popularTrips"))
    top = top.withColumnRenamed("stations", "topStations")
    return days.join(popular, "date", "left").join(top, "date", "left").select(
        "date", "tripsCount", "averageDuration", "popularStation", "popularTrips", "topStations"
    )


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day with trips, average duration, most popular start station and top three stations."""
    return summarize_days(_clean(spark, tables_dir))


def daily_summary_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary with message order breaking ties in both rankings."""
    stats = materialize(ranking.station_day_stats_in_order(_clean(spark, tables_dir)))
    popular = ranking.first_to_reach(stats.where(F.col("departures") > 0).withColumn("trips", F.col("departures")))
    return _side_by_side(stats, popular, ranking.top_by_first_seen(stats))


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per start station and hour of day, to plan rebalancing around peaks."""
    return daily.station_hour_profile(_clean(spark, tables_dir))


# Audits ----------------------------------------------------------------------


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, offset range, tombstones and gaps per topic partition."""
    return audit.message_counts(tables.read_trip_messages(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values sent more than once."""
    return audit.duplicate_payloads(tables.read_trip_messages(spark, tables_dir))


def key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest message key per partition and its share."""
    return audit.key_skew(tables.read_trip_messages(spark, tables_dir))


def decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, valid trips, rejects and trips lacking duration, start station or a real day."""
    decoded = tr.with_clean_columns(tr.decode_messages(tables.read_trip_messages(spark, tables_dir)))
    return audit.decode_audit(decoded)


def duration_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, trips with missing, non-finite, negative, zero or over-a-day durations."""
    return audit.duration_quality(_clean(spark, tables_dir))


def junk_trip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip days that are not real calendar dates."""
    return audit.junk_trip_days(_clean(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how late its trips reached the topic."""
    return audit.late_arrivals(_clean(spark, tables_dir))


def repeated_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids found in more than one valid message."""
    decoded = tr.valid_trips(tr.decode_messages(tables.read_trip_messages(spark, tables_dir)))
    return audit.repeated_trip_ids(decoded)


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station spellings that differ only in case or white space."""
    return audit.station_name_variants(daily.station_visits(_clean(spark, tables_dir)))


# Offset commits ------------------------------------------------------------


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a consumer group back to an earlier offset."""
    return cm.commit_rewinds(tables.read_offset_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's latest commit trails the end of each partition."""
    return cm.consumer_lag(tables.read_offset_commits(spark, tables_dir), tables.read_trip_messages(spark, tables_dir))


def commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each day's messages waited for each consumer group to commit them."""
    return cm.commit_delay(tables.read_trip_messages(spark, tables_dir), tables.read_offset_commits(spark, tables_dir))


def resume_from_commits(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Messages a consumer group still has to process, from its latest committed offsets."""
    messages = tables.read_trip_messages(spark, tables_dir)
    points = cm.resume_points(tables.read_offset_commits(spark, tables_dir), messages, group)
    return cm.unprocessed_messages(messages, points).select("partition", "offset", "resume_from")


def pending_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily answers that will change once a trailing consumer group catches up, before and after, for each group.

    Trips are aggregated once, by day, station and the groups that have not read them; all
    groups' answers come from those counts. A group's day and side stand in for the day
    while the answers are computed.
    """
    messages, commits = tables.read_trip_messages(spark, tables_dir), tables.read_offset_commits(spark, tables_dir)
    stats = materialize(daily.station_day_stats(tr.clean_messages(cm.unread_groups(messages, commits)), "unread"))
    waiting = stats.select(F.explode("unread").alias("group_id"), "date", "departures").groupBy("group_id", "date")
    waiting = materialize(waiting.agg(F.sum("departures").alias("unread_trips")))
    sides = F.when(F.array_contains("unread", F.col("group_id")), F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after")))
    sided = waiting.select("group_id", "date").join(stats, "date").withColumn("side", F.explode(sides))
    sums = [F.sum(c).alias(c) for c in ("departures", "visits", "totalDuration", "durationCount")]
    answers = _answers(materialize(sided.groupBy(F.struct("group_id", "date", "side").alias("date"), "station").agg(*sums)))
    names = {"tripsCount": "trips", "averageDuration": "average", "popularStation": "popular", "topStations": "top"}

    def side(name: str) -> DataFrame:
        answer = [F.col(c).alias(short + name.capitalize()) for c, short in names.items()]
        return answers.where(F.col("date.side") == name).select("date.group_id", F.col("date.date").alias("date"), *answer)

    both = waiting.join(side("after"), ["group_id", "date"]).join(side("before"), ["group_id", "date"], "left")
    pairs = [short + when for short in names.values() for when in ("Before", "After")]
    return both.withColumn("tripsBefore", F.coalesce("tripsBefore", F.lit(0))).select("group_id", "date", F.col("unread_trips").alias("unread"), *pairs)


def late_trip_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message day and trip day: trips that arrived and the trip day's count so far, in one batch pass."""
    return daily.late_trip_revisions(_clean(spark, tables_dir)).select("batch_day", "date", "added", "tripsCount")


def nowcast_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the expected final trip count of every day still open; return the estimates that past days would have had in their first week."""
    messages = tables.read_trip_messages(spark, tables_dir)
    latest = messages.agg(F.max(utc_day(F.col("timestamp")))).first()[0]
    if latest is None:
        return spark.createDataFrame([], "date date, age int, seen bigint, final bigint, nowcast double")
    estimates = nowcast.nowcast_trips(materialize(nowcast.daily_arrivals(tr.clean_messages(messages))), latest)
    open_days = estimates.where(F.date_add("date", F.col("age")) == F.lit(latest)).drop("final")
    open_days.write.parquet(new_run_folder(spark, "nowcast") + "/open_days")
    return estimates.where("age <= 6")


def merge_daily_results(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Incrementally update a stored per-day results table with the messages after a group's commits.

    The stored table is built from the messages before the group's resume
    points, the later messages are aggregated and upserted by day into a new
    version of the table, and the topic's end offsets are recorded as the
    group's new commit. The merged table equals a full recompute.
    """
    messages = tables.read_trip_messages(spark, tables_dir)
    commits = tables.read_offset_commits(spark, tables_dir)
    points = F.broadcast(cm.resume_points(commits, messages, group))
    split = messages.join(points, "partition", "left")
    before = split.where(F.col("offset") < F.col("resume_from")).drop("resume_from")
    after = split.where(F.col("offset") >= F.col("resume_from")).drop("resume_from")
    root = new_run_folder(spark, "merge-daily-results")
    daily.day_totals(tr.clean_messages(before)).withColumn(
        "averageDuration", F.col("totalDuration") / F.col("durationCount")
    ).write.parquet(f"{root}/daily_results/version=0")
    stored = spark.read.parquet(f"{root}/daily_results/version=0").drop("averageDuration")
    merged = daily.merge_day_totals(stored, daily.day_totals(tr.clean_messages(after)))
    merged.write.parquet(f"{root}/daily_results/version=1")
    cm.commits_at_end(messages, group, "merge_daily_results").write.parquet(f"{root}/offset_commits")
    return spark.read.parquet(f"{root}/daily_results/version=1").select(
        "date", "tripsCount", "totalDuration", "durationCount", "averageDuration"
    )


# Exported history ------------------------------------------------------------


def export_unread(spark: SparkSession, messages: DataFrame, commits: DataFrame, group: str, root: str) -> DataFrame:
    """Write the messages a group has not read to JSON-lines files by month under ``root`` and commit the topic's end.

    Returns the exported lines. They are stored first, so the topic is read once for all
    months; the commit comes last, so a run that fails is done again in whole.
    """
    unread = cm.unprocessed_messages(messages, cm.resume_points(commits, messages, group))
    text = F.col("value").cast("string")
    lines = unread.where(F.col("value").isNotNull() & F.is_valid_utf8(text)).select(
        "partition",
        "offset",
        F.concat(F.lit("exports/trips/"), F.date_format(utc_day(F.col("timestamp")), "yyyy-MM")).alias("folder"),
        F.translate(text, "\n\r", "  ").alias("line"),
    )
    lines.write.parquet(f"{root}/exported")
    exported = spark.read.parquet(f"{root}/exported")
    for row in exported.select("folder").distinct().collect():
        exported.where(F.col("folder") == row["folder"]).select("line").write.text(f"{root}/{row['folder']}")
    cm.commits_at_end(messages, group, "export").write.parquet(f"{root}/offset_commits")
    return exported


def export_topic_history(spark: SparkSession, tables_dir: str, group: str = "trip-archiver") -> DataFrame:
    """Export what an archiving group has not yet read, before the topic's retention deletes it."""
    messages, commits = tables.read_trip_messages(spark, tables_dir), tables.read_offset_commits(spark, tables_dir)
    return export_unread(spark, messages, commits, group, new_run_folder(spark, "export"))


def backfill_archive_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the exported history into clean trips, store them partitioned by day and return them."""
    trips = arc.backfill_archive_trips(tables.read_trip_archive(spark, tables_dir))
    folder = new_run_folder(spark, "archive-trips") + "/clean_trips"
    trips.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(folder)
    return spark.read.schema(tables.ARCHIVE_TRIPS_SCHEMA).parquet(folder).select(*arc.ARCHIVE_TRIP_COLUMNS)


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every export line that is not a valid trip, with its reason, to a quarantine table and return it."""
    rejects = arc.archive_rejects(tables.read_trip_archive(spark, tables_dir))
    folder = new_run_folder(spark, "quarantine") + "/trip_archive"
    rejects.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, blanks, trips, rejects, byte-order mark, CR endings and day range."""
    return arc.archive_file_audit(tables.read_trip_archive(spark, tables_dir))


def archive_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that occur more than once."""
    return arc.archive_duplicate_lines(tables.read_trip_archive(spark, tables_dir))


def backfill_daily_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily answers over the exported history plus the live topic, stored as a results table and returned."""
    archive = arc.archive_trips(tables.read_trip_archive(spark, tables_dir)).select(*tr.CLEAN_COLUMNS[2:])
    live = _clean(spark, tables_dir).select(*tr.CLEAN_COLUMNS[2:])
    summary = summarize_days(archive.unionByName(live))
    folder = new_run_folder(spark, "backfill") + "/daily_results"
    summary.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


# Publishing ----------------------------------------------------------------


def _publish(spark: SparkSession, messages: DataFrame, job: str) -> DataFrame:
    """Append messages to their folder topics and return the latest message per key as published."""
    root = new_run_folder(spark, job) + "/topics"
    topics.append_messages(messages, root, batch_id=0)
    stored = msg.latest_per_key(topics.read_messages(spark, root))
    return stored.select("topic", F.col("key").cast("string").alias("key"), "value")


def _published_text(published: DataFrame) -> DataFrame:
    return published.select("topic", "key", F.col("value").cast("string").alias("value"))


def publish_avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the average duration per day as keyed JSON messages."""
    messages = msg.avg_duration_messages(daily.daily_avg_duration(_clean(spark, tables_dir)))
    return _published_text(_publish(spark, messages, "publish-avg-duration"))


def publish_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trip count per day as keyed JSON messages."""
    messages = msg.trip_count_messages(daily.daily_trip_count(_clean(spark, tables_dir)))
    return _published_text(_publish(spark, messages, "publish-trip-count"))


def publish_popular_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the most popular start station per day as keyed JSON messages."""
    messages = msg.popular_station_messages(popular_station(spark, tables_dir))
    return _published_text(_publish(spark, messages, "publish-popular-station"))


def publish_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the top three stations per day as keyed JSON messages."""
    messages = msg.top_stations_messages(top_stations(spark, tables_dir))
    return _published_text(_publish(spark, messages, "publish-top-stations"))


def publish_station_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish departures per day and station keyed ``date|station`` with 8-byte counts."""
    messages = msg.station_departure_messages(daily.station_departures(_clean(spark, tables_dir)))
    return _publish(spark, messages, "publish-station-departures")


def encode_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five results as one keyed message table (topic, key, value bytes)."""
    clean = _clean(spark, tables_dir)
    return _five_results_messages(clean)


def _five_results(clean: DataFrame) -> dict[str, DataFrame]:
    """The five published results, all derived from one aggregation per day and station, materialized once."""
    stats = materialize(daily.station_day_stats(clean))
    days = daily.days_from_station_stats(stats)
    departures = stats.where(F.col("departures") > 0).select("date", "station", F.col("departures").alias("trips"))
    return {
        "daily_avg_duration": days.where(F.col("durationCount").isNotNull()).select("date", "averageDuration"),
        "daily_trip_count": days.select("date", "tripsCount"),
        "station_departures": departures,
        "popular_station": ranking.popular_station(departures),
        "top_stations": ranking.top_stations(stats.select("date", "station", "visits")),
    }


def _five_results_messages(clean: DataFrame) -> DataFrame:
    r = _five_results(clean)
    return msg.all_result_messages(
        r["daily_avg_duration"], r["daily_trip_count"], r["station_departures"], r["popular_station"], r["top_stations"]
    )


def run_all_results(spark: SparkSession, messages: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Full batch run: decode the topic once into a stored clean table, overwrite five result tables, publish them.

    Storing the clean trips cuts the lineage: the five results read the stored
    table instead of re-parsing every message. Trips are gathered by day before
    writing, so files follow the data's size, and a hot day is split. Result tables are overwritten, so
    running again on the same input gives the same tables; the publish step
    writes each batch id once.
    """
    clean_folder = f"{root}/clean_trips"
    tr.clean_trips(messages).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(clean_folder)
    clean = spark.read.schema(tables.CLEAN_TRIPS_SCHEMA).parquet(clean_folder)
    results = _five_results(clean)
    for name, frame in results.items():
        frame.write.mode("overwrite").parquet(f"{root}/results/{name}")
    stored = {name: spark.read.parquet(f"{root}/results/{name}") for name in results}
    published = msg.all_result_messages(
        stored["daily_avg_duration"],
        stored["daily_trip_count"],
        stored["station_departures"],
        stored["popular_station"],
        stored["top_stations"],
    )
    topics.append_messages(published, f"{root}/topics", batch_id)
    latest = msg.latest_per_key(topics.read_messages(spark, f"{root}/topics"))
    return latest.select("topic", F.col("key").cast("string").alias("key"), "value")


def batch_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point of a full batch run over the trip topic; returns the published messages."""
    root = new_run_folder(spark, "batch-all-results")
    return run_all_results(spark, tables.read_trip_messages(spark, tables_dir), root)
