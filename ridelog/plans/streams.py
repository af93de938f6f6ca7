"""Streaming jobs over the stored trip topic: each takes (spark, tables folder) and returns its final rows.

The stored ``trip_messages`` table stands in for the topic: it is followed as a
file stream from its first row, the way the Kafka source starts from the
earliest offset. Each job runs its streams with an ``availableNow`` trigger
until the input is consumed, under a fresh folder below the shared work folder,
and returns the rows it published, read back from its sinks.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators import archive as arc
from ridelog.operators import commits as cm
from ridelog.operators import messages as msg
from ridelog.operators import trips as tr
from ridelog.plans.batch import DEFAULT_GROUP
from ridelog.session import new_run_folder
from ridelog.sources import tables
from ridelog.streaming import jobs, watch
from ridelog.streaming.compaction import changelog_latest
from ridelog.streaming.sources import archive_stream, message_stream


def _topic_source(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "trip_messages")


def _layout(spark: SparkSession, job: str) -> jobs.StreamLayout:
    return jobs.StreamLayout(new_run_folder(spark, job))


def _clean_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.clean_trips(message_stream(spark, _topic_source(tables_dir)))


def stream_ingest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the stored clean trips table; returns the stored table."""
    layout = _layout(spark, "stream-ingest")
    jobs.start_ingest(spark, _topic_source(tables_dir), layout).awaitTermination()
    return spark.read.schema(tables.CLEAN_TRIPS_SCHEMA).parquet(layout.clean).select(*tr.CLEAN_COLUMNS)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rejected messages into the quarantine table; returns the quarantine."""
    layout = _layout(spark, "stream-rejects")
    jobs.start_rejects(spark, _topic_source(tables_dir), layout).awaitTermination()
    return spark.read.parquet(layout.quarantine)


def stream_avg_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average duration per day; returns the latest published value per day."""
    layout = _layout(spark, "stream-avg-duration")
    jobs.start_avg_duration(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.AVG_DURATION_TOPIC,))
    return rows.select("date", "averageDuration")


def stream_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip count per day; returns the latest published value per day."""
    layout = _layout(spark, "stream-trip-count")
    jobs.start_trip_count(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.TRIP_COUNT_TOPIC,))
    return rows.select("date", F.col("count").alias("tripsCount"))


def stream_station_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running departures per day and station; returns the latest published count per pair."""
    layout = _layout(spark, "stream-station-departures")
    jobs.start_station_departures(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.STATION_COUNT_TOPIC,))
    return rows.select("date", "station", F.col("count").alias("trips"))


def stream_station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visits per day and station as a changelog; returns the latest changelog row per pair."""
    layout = _layout(spark, "stream-station-visits")
    jobs.start_station_visits(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    return changelog_latest(spark, layout.visits_changelog, jobs.VISITS_SCHEMA, ("date", "station"))


def stream_popular_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running departures, then the running leader per day from their changelog; returns the latest per day."""
    layout = _layout(spark, "stream-popular-station")
    jobs.start_station_departures(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    jobs.start_popular_station(spark, layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.POPULAR_STATION_TOPIC,))
    return rows.select("date", "station", F.col("count").alias("trips"))


def stream_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visits, then the running top three per day from their changelog; returns the latest per day."""
    layout = _layout(spark, "stream-top-stations")
    jobs.start_station_visits(_clean_from_topic(spark, tables_dir), layout).awaitTermination()
    jobs.start_top_stations(spark, layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.TOP_STATIONS_TOPIC,))
    return rows.select("date", "stations")


def stream_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One streaming deployment to all five result topics; returns the latest message per topic and key."""
    layout = jobs.run_all_results(spark, _topic_source(tables_dir), new_run_folder(spark, "stream-all-results"))
    return jobs.published_latest(spark, layout)


def latest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming deployment, then read its five result topics back as typed rows, latest per key."""
    layout = jobs.run_all_results(spark, _topic_source(tables_dir), new_run_folder(spark, "latest-results"))
    return jobs.published_results(spark, layout)


def quiet_station_alerts(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Watch the topic for stations that send no trip for so many hours; returns the alerts that stand at its end."""
    layout = _layout(spark, "quiet-stations")
    watch.start_quiet_alerts(message_stream(spark, _topic_source(tables_dir)), layout, hours).awaitTermination()
    return watch.quiet_alerts(spark, layout)


def topic_outages(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Watch each partition's message flow; returns its runs of messages and the silences between them."""
    layout = _layout(spark, "topic-outages")
    watch.start_message_minutes(message_stream(spark, _topic_source(tables_dir)), layout).awaitTermination()
    watch.publish_ended_runs(spark, layout, minutes)
    return watch.ended_runs(spark, layout)


def kafka_starting_offsets(offsets: dict[int, int], topic: str) -> str:
    """Kafka ``startingOffsets`` JSON from the offset to start at in each partition."""
    return json.dumps({topic: {str(partition): first for partition, first in offsets.items()}})


def stream_from_commits(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Trip-count stream started at a consumer group's committed offsets; returns the final count per day.

    With Kafka the resume points become ``startingOffsets`` (see
    :func:`kafka_starting_offsets`) and earlier messages are never fetched. On the
    stored topic they become a filter in the scan, which skips the parts of files before them.
    """
    messages = tables.read_trip_messages(spark, tables_dir)
    points = cm.resume_points(tables.read_offset_commits(spark, tables_dir), messages, group)
    offsets = {r["partition"]: r["resume_from"] for r in points.collect()}
    layout = _layout(spark, "stream-from-commits")
    stream = message_stream(spark, _topic_source(tables_dir)).where((F.col("topic") == tables.TRIP_TOPIC) & cm.at_or_after(offsets))
    clean = tr.clean_trips(stream)
    jobs.start_trip_count(clean, layout).awaitTermination()
    rows = jobs.published_results(spark, layout, (msg.TRIP_COUNT_TOPIC,))
    return rows.select("date", F.col("count").alias("tripsCount"))


def daily_results_from_topics(spark: SparkSession, layout: jobs.StreamLayout) -> DataFrame:
    """Join the latest day-keyed results of a deployment into one row per day."""
    rows = jobs.published_results(spark, layout)

    def by_topic(name: str) -> DataFrame:
        return rows.where(F.col("topic") == name)

    counts = by_topic(msg.TRIP_COUNT_TOPIC).select("date", F.col("count").alias("tripsCount"))
    avg = by_topic(msg.AVG_DURATION_TOPIC).select("date", "averageDuration")
    popular = by_topic(msg.POPULAR_STATION_TOPIC).select(
        "date", F.col("station").alias("popularStation"), F.col("count").alias("popularTrips")
    )
    top = by_topic(msg.TOP_STATIONS_TOPIC).select("date", F.col("stations").alias("topStations"))
    return counts.join(avg, "date", "left").join(popular, "date", "left").join(top, "date", "left")


DAY_INPUT_COLUMNS = ("date", "duration", "from_station", "to_station")


def stream_archive_then_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the running results with the exported history, then continue them from the live topic.

    The archive is streamed into its own clean trips table and the result stages
    run over it; then the topic is ingested into the live clean trips table and
    the same result stages continue from their checkpoints. Both tables feed the
    stages through one fixed union, so the state of the first run carries over.
    """
    from ridelog.streaming.sources import clean_stream

    layout = _layout(spark, "stream-archive-then-live")
    archive_store = f"{layout.root}/archive_trips"
    live = jobs.StreamLayout(f"{layout.root}/live")
    for folder in (archive_store, live.clean):
        jobs._ensure_folder(spark, folder)
    archive_clean = arc.backfill_archive_trips(archive_stream(spark, tables.table_path(tables_dir, "trip_archive")))
    (
        archive_clean.repartition("date", F.pmod("line_no", F.lit(jobs.FILES_PER_DAY)))
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", layout.checkpoint("ingest_archive"))
        .trigger(availableNow=True)
        .start(archive_store)
        .awaitTermination()
    )

    def trips() -> DataFrame:
        history = spark.readStream.schema(tables.ARCHIVE_TRIPS_SCHEMA).parquet(archive_store).select(*DAY_INPUT_COLUMNS)
        return history.unionByName(clean_stream(spark, live.clean).select(*DAY_INPUT_COLUMNS))

    _run_result_stages(spark, layout, trips)
    jobs.start_ingest(spark, _topic_source(tables_dir), live).awaitTermination()
    _run_result_stages(spark, layout, trips)
    return daily_results_from_topics(spark, layout)


def _run_result_stages(spark: SparkSession, layout: jobs.StreamLayout, trips) -> None:
    """Run the result stages over a clean trips stream, continuing from their checkpoints."""
    aggregates = (jobs.start_avg_duration, jobs.start_trip_count, jobs.start_station_departures, jobs.start_station_visits)
    jobs.run_together([lambda start=start: start(trips(), layout) for start in aggregates])
    jobs.run_together([lambda: jobs.start_popular_station(spark, layout), lambda: jobs.start_top_stations(spark, layout)])
