"""Structured Streaming jobs that keep the five daily results current from the trip topic.

Stage layout under one root folder::

    clean_trips/                 exactly-once file sink of clean trips, partitioned by date
    quarantine/                  exactly-once file sink of rejected messages
    changelog/departures/        per-trigger changed departure counts (batch=<id>)
    changelog/visits/            per-trigger changed visit counts (batch=<id>)
    changelog/arrivals/          per-trigger changed arrivals per message day and trip day (batch=<id>)
    topics/                      published result messages (batch=<id>/topic=<name>)
    checkpoints/<stage>/         offsets and state of each streaming query

Counts are unwindowed and never expire, so a trip of any age revises its day.
Running aggregates use update mode and publish, per trigger, one message per
key changed in it. The most popular station and the top stations are second
stages that read the count changelogs: Spark cannot aggregate an aggregate in
one streaming query. Counts never fall, so each second stage only needs the
day's current leaders as state.

Every sink is idempotent per batch id (file sinks keep a commit log; folder
changelogs and topics skip a batch id that is already committed), so a
micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ridelog.operators import daily
from ridelog.operators import messages as msg
from ridelog.operators import ranking
from ridelog.operators import trips as tr
from ridelog.sources import topics
from ridelog.streaming.compaction import changelog_latest
from ridelog.streaming.sources import changelog_stream, clean_stream, message_stream

DEPARTURES_SCHEMA = "date STRING, station STRING, trips BIGINT"
ARRIVALS_SCHEMA = "batch_day STRING, date STRING, added BIGINT"
VISITS_SCHEMA = "date STRING, station STRING, visits BIGINT"

AVAILABLE_NOW = "availableNow"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming deployment, and Kafka sink options if its results go to Kafka topics."""

    root: str
    kafka: dict[str, str] | None = None

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_trips"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def departures_changelog(self) -> str:
        return f"{self.root}/changelog/departures"

    @property
    def arrivals_changelog(self) -> str:
        return f"{self.root}/changelog/arrivals"

    @property
    def visits_changelog(self) -> str:
        return f"{self.root}/changelog/visits"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _with_trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


class PublishChanges:
    """foreachBatch sink: append a trigger's changed rows to a changelog and/or publish them as messages.

    Messages go to the folder topics of the deployment, or to Kafka when its layout has
    options for that. A batch replayed after a failure is skipped by the folders; Kafka
    gets its messages again, with the same values for the same keys.
    """

    def __init__(self, stage, layout, encode=None, changelog_root=None, changelog_columns=()):
        self.stage = stage
        self.layout = layout
        self.encode = encode
        self.changelog_root = changelog_root
        self.changelog_columns = tuple(changelog_columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is executed exactly once: by the first write below, or,
        # when an earlier attempt already committed its output, by a no-op run,
        # so that the stateful stage still commits its state for this batch.
        if self.changelog_root:
            written = topics.commit_batch(batch.select(*self.changelog_columns), self.changelog_root, batch_id)
            if self.encode:
                self._publish(spark.read.parquet(topics.batch_path(self.changelog_root, batch_id)), batch_id)
        else:
            written = self._publish(batch, batch_id)
        if not written:
            batch.write.format("noop").mode("overwrite").save()

    def _publish(self, rows: DataFrame, batch_id: int) -> bool:
        """Send rows as messages; False when an earlier attempt had already sent them."""
        messages = self.encode(rows)
        if self.layout.kafka:
            topics.publish_to_kafka(messages, self.layout.kafka)
            return True
        return topics.append_messages(messages, self.layout.topics, batch_id, stage=self.stage)


def _average_rows(frame: DataFrame) -> DataFrame:
    return frame.select("date", (F.col("totalDuration") / F.col("count")).alias("averageDuration"))


# Each trigger writes at most so many files for a trip day, from as many tasks.
FILES_PER_DAY = 4


def start_ingest(spark: SparkSession, source, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Decode each message once and append the clean trips to a table partitioned by date, exactly once."""
    clean = tr.clean_trips(message_stream(spark, source))
    writer = (
        clean.repartition("date", F.pmod("offset", F.lit(FILES_PER_DAY)))
        .writeStream.format("parquet")
        .partitionBy("date")
        .outputMode("append")
        .option("checkpointLocation", layout.checkpoint("ingest"))
    )
    return _with_trigger(writer, trigger).start(layout.clean)


def start_rejects(spark: SparkSession, source, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append each trigger's rejected messages, with their reason, to a quarantine table, exactly once."""
    rejects = tr.rejected_messages(message_stream(spark, source))
    writer = (
        rejects.writeStream.format("parquet").outputMode("append").option("checkpointLocation", layout.checkpoint("rejects"))
    )
    return _with_trigger(writer, trigger).start(layout.quarantine)


LEAST_STATE_PARTITIONS = 8


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in one partition per core, at most as many as the session shuffles to.

    Every trigger loads, commits and writes a file for each state partition, however few
    rows it changes, so partitions beyond the cores only add to its time. A stream takes the
    number at its first start and keeps it in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    cores = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, str(min(int(before), cores)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _start_update(frame: DataFrame, sink: PublishChanges, checkpoint: str, trigger: str, name: str) -> StreamingQuery:
    writer = frame.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    with _state_partitions(frame.sparkSession):
        return _with_trigger(writer, trigger).queryName(name).start()


def start_avg_duration(clean: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running duration sum and count per day; publishes the averages of days that got a trip with a usable duration."""
    totals = daily.daily_duration_totals(clean)
    sink = PublishChanges("avg_duration", layout, lambda b: msg.avg_duration_messages(_average_rows(b)))
    return _start_update(totals, sink, layout.checkpoint("avg_duration"), trigger, "avg_duration")


def start_trip_count(clean: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running trip count per day; publishes the changed days."""
    sink = PublishChanges("trip_count", layout, msg.trip_count_messages)
    return _start_update(daily.daily_trip_count(clean), sink, layout.checkpoint("trip_count"), trigger, "trip_count")


def start_station_departures(clean: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running departures per day and station; publishes changed pairs and appends them to the changelog."""
    sink = PublishChanges(
        "station_departures",
        layout,
        msg.station_departure_messages,
        changelog_root=layout.departures_changelog,
        changelog_columns=("date", "station", "trips"),
    )
    frame = daily.station_departures(clean)
    return _start_update(frame, sink, layout.checkpoint("station_departures"), trigger, "station_departures")


def start_station_visits(clean: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running visits per day and station; appends each trigger's changed totals to the visits changelog."""
    sink = PublishChanges("station_visits", layout, changelog_root=layout.visits_changelog, changelog_columns=("date", "station", "visits"))
    return _start_update(daily.station_visits(clean), sink, layout.checkpoint("station_visits"), trigger, "station_visits")


def start_arrivals(messages: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running count of trips per message day and trip day; appends each trigger's changed counts to their changelog."""
    arrivals = daily.arrivals_by_message_day(tr.clean_messages(messages))
    sink = PublishChanges("arrivals", layout, changelog_root=layout.arrivals_changelog, changelog_columns=("batch_day", "date", "added"))
    return _start_update(arrivals, sink, layout.checkpoint("arrivals"), trigger, "arrivals")


def late_trip_changelog(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """How each trip day's count grew by message day, from the arrivals changelog.

    No day is ever closed: trips weeks late still revise theirs. The rows do not depend
    on how messages fell into triggers.
    """
    arrived = changelog_latest(spark, layout.arrivals_changelog, ARRIVALS_SCHEMA, ("batch_day", "date"))
    return daily.with_running_count(arrived)


LEADERS_SCHEMA = "date STRING, stations ARRAY<STRING>, counts ARRAY<BIGINT>"


def leaders_updater(k: int, with_counts: bool):
    """State function for applyInPandasWithState: keep a day's k leading stations and report the days that change.

    The state holds only the k leaders. Counts never fall, so a station outside
    them can only overtake one through its own changelog row, which carries its
    full count; merging state and new rows and keeping the best k is exact.
    A day changes when its names do or, ``with_counts``, when a leader's count does.
    """

    def update(key, batches, state):
        import pandas as pd

        (date,) = key
        before = [list(part) for part in state.get] if state.exists else [[], []]
        best = pd.Series(before[1], index=before[0], dtype="int64")
        for batch in batches:
            latest = batch.groupby("station")["n"].max()
            best = pd.concat([best, latest]).groupby(level=0).max()
        ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        after = [[name for name, _ in ranked], [int(n) for _, n in ranked]]
        state.update(tuple(after))
        if after[0] != before[0] or (with_counts and after[1] != before[1]):
            yield pd.DataFrame({"date": [date], "stations": [after[0]], "counts": [after[1]]})

    return update


def _leaders(changes: DataFrame, k: int, with_counts: bool) -> DataFrame:
    """Changed leaders per day from a count changelog (``date``, ``station``, ``n``)."""
    return changes.groupBy("date").applyInPandasWithState(
        leaders_updater(k, with_counts),
        LEADERS_SCHEMA,
        "stations ARRAY<STRING>, counts ARRAY<BIGINT>",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start_popular_station(spark: SparkSession, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Second stage: the day's leader from the departure-count changelog; publishes days whose leader or count changed."""
    _ensure_folder(spark, layout.departures_changelog)
    changes = changelog_stream(spark, layout.departures_changelog, DEPARTURES_SCHEMA).withColumnRenamed("trips", "n")
    leaders = _leaders(changes, 1, with_counts=True)
    leaders = leaders.select("date", F.col("stations")[0].alias("station"), F.col("counts")[0].alias("trips"))
    sink = PublishChanges("popular_station", layout, msg.popular_station_messages)
    return _start_update(leaders, sink, layout.checkpoint("popular_station"), trigger, "popular_station")


def start_top_stations(spark: SparkSession, layout: StreamLayout, k: int = 3, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Second stage: the day's top-k list from the visit-count changelog; publishes the days whose list changed."""
    _ensure_folder(spark, layout.visits_changelog)
    changes = changelog_stream(spark, layout.visits_changelog, VISITS_SCHEMA).withColumnRenamed("visits", "n")
    tops = _leaders(changes, k, with_counts=False).select("date", "stations")
    sink = PublishChanges("top_stations", layout, msg.top_stations_messages)
    return _start_update(tops, sink, layout.checkpoint("top_stations"), trigger, "top_stations")


def run_together(starts) -> None:
    """Start independent streaming queries together and wait until each has consumed its input."""
    queries = [start() for start in starts]
    for query in queries:
        query.awaitTermination()


def run_all_results(
    spark: SparkSession, source, root: str, trigger: str = AVAILABLE_NOW, k: int = 3, kafka: dict[str, str] | None = None
) -> list[StreamingQuery] | StreamLayout:
    """One streaming deployment from the trip topic to the five result topics.

    Messages are decoded once by the ingest stage; the four running aggregates
    read the clean trips table and the two ranking stages read the count
    changelogs. With ``availableNow`` the ingest runs to the end of the input,
    then the four aggregates together, then the two ranking stages together,
    and the layout is returned; with a processing-time trigger all seven
    queries start and keep running, and the started queries are returned.

    Results are published to folder topics below ``root``, or to Kafka with ``kafka`` as
    the options of its sink, such as ``{"kafka.bootstrap.servers": "broker:9092"}``.
    """
    layout = StreamLayout(root, kafka)
    for folder in (layout.clean, layout.departures_changelog, layout.visits_changelog, layout.topics):
        _ensure_folder(spark, folder)
    ingest = [lambda: start_ingest(spark, source, layout, trigger)]
    aggregates = [
        lambda: start_avg_duration(clean_stream(spark, layout.clean), layout, trigger),
        lambda: start_trip_count(clean_stream(spark, layout.clean), layout, trigger),
        lambda: start_station_departures(clean_stream(spark, layout.clean), layout, trigger),
        lambda: start_station_visits(clean_stream(spark, layout.clean), layout, trigger),
    ]
    rankings = [
        lambda: start_popular_station(spark, layout, trigger),
        lambda: start_top_stations(spark, layout, k, trigger),
    ]
    if trigger == AVAILABLE_NOW:
        for stage in (ingest, aggregates, rankings):
            run_together(stage)
        return layout
    return [start() for start in ingest + aggregates + rankings]


def published_latest(spark: SparkSession, layout: StreamLayout, topic_names: tuple[str, ...] | None = None) -> DataFrame:
    """Latest published message per topic and key (key as text, value as bytes)."""
    latest = msg.latest_per_key(topics.read_messages(spark, layout.topics, topic_names))
    return latest.select("topic", F.col("key").cast("string").alias("key"), "value")


def published_results(spark: SparkSession, layout: StreamLayout, topic_names: tuple[str, ...] | None = None) -> DataFrame:
    """Latest published message per key, decoded into typed result rows."""
    latest = msg.latest_per_key(topics.read_messages(spark, layout.topics, topic_names))
    return msg.decode_result_messages(latest)
