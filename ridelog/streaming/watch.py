"""Streams that watch the trip topic itself: stations that fall silent, and gaps and bursts in its partitions.

Messages may come in any order. So the running state is when and how often a station or a
partition reported in each stretch of time, in Spark's state store, and each trigger appends
the stretches it changed to a changelog. Silences are read off these few rows, never off
the messages, and a late message simply corrects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.operators import messages as msg
from ridelog.operators import trips as tr
from ridelog.sources import topics
from ridelog.streaming.compaction import changelog_latest
from ridelog.streaming.jobs import AVAILABLE_NOW, PublishChanges, StreamLayout, _start_update

QUIET_TOPIC = "quiet-station-alerts"
OUTAGE_TOPIC = "topic-message-runs"
REPORTS_SCHEMA = "station STRING, stretch BIGINT, first TIMESTAMP, last TIMESTAMP"
MINUTES_SCHEMA = "source STRING, partition INT, minute BIGINT, n BIGINT, first TIMESTAMP, last TIMESTAMP"
ALERT_VALUE = "station STRING, quiet_since BIGINT, alert_at BIGINT, back_at BIGINT"
RUN_VALUE = "topic STRING, partition INT, run_start BIGINT, run_end BIGINT, messages BIGINT, busiest_minute BIGINT, silence DOUBLE"
_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def station_reports(messages: DataFrame, hours: int) -> DataFrame:
    """First and last report of each start station in each stretch of so many hours.

    Every message also counts for the station null, whose last report is how far the topic has come.
    """
    decoded = tr.with_clean_columns(tr.decode_messages(messages))
    reporting = F.when(F.col("reason").isNull() & (F.col("from_station") != "null"), F.col("from_station"))
    stretch = F.floor(F.unix_micros("timestamp") / (hours * _HOUR))
    stations = F.array_distinct(F.array(reporting, F.lit(None).cast("string")))
    return decoded.select(F.explode(stations).alias("station"), stretch.alias("stretch"), "timestamp").groupBy("station", "stretch").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )


def quiet_stations(reports: DataFrame, hours: int) -> DataFrame:
    """Reports after which a station sent no other for so many hours: ``station, quiet_since, alert_at, back_at``.

    Reports inside one stretch are never so far apart, so only its first and last one matter.
    A silence counts once the topic holds a message from after its end.
    """
    now = reports.where(F.col("station").isNull()).agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("station").orderBy("stretch"))
    alert_at = F.timestamp_micros(F.unix_micros("last") + hours * _HOUR)
    ends = reports.where(F.col("station").isNotNull()).select("station", F.col("last").alias("quiet_since"), alert_at.alias("alert_at"), following.alias("back_at"))
    return ends.where((F.col("alert_at") < F.lit(now)) & (F.col("back_at").isNull() | (F.col("back_at") > F.col("alert_at"))))


def _json(*columns: Column) -> Column:
    return F.to_json(F.struct(*columns))


def _as_messages(rows: DataFrame, topic: str, key: tuple[str, ...]) -> DataFrame:
    """Rows as messages; times are written as microseconds."""
    plain = [F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in rows.dtypes]
    packed = rows.select(*plain)
    return packed.select(F.lit(topic).alias("topic"), _json(*map(F.col, key)).alias("key"), _json(*map(F.col, packed.columns)).alias("value"))


def published(spark: SparkSession, layout: StreamLayout, topic: str) -> DataFrame:
    """Latest message of each key: ``key`` and ``value`` as text; withdrawn ones have a null value."""
    if not topics.path_exists(spark, layout.topics):
        return spark.createDataFrame([], "key string, value string")
    latest = msg.latest_per_key(topics.read_messages(spark, layout.topics, (topic,)))
    return latest.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def start_quiet_alerts(messages: DataFrame, layout: StreamLayout, hours: int = 24, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Publish an alert as soon as the topic has moved past a station's silence of so many hours.

    An alert is sent again when the station is back, and withdrawn by a null value if a late
    message shows that there was no silence. Any station's message can raise another one's alert.
    """
    changelog = f"{layout.root}/changelog/reports"
    store = PublishChanges("reports", layout, changelog_root=changelog, changelog_columns=("station", "stretch", "first", "last"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        spark = batch.sparkSession
        reports = changelog_latest(spark, changelog, REPORTS_SCHEMA, ("station", "stretch"))
        due = _as_messages(quiet_stations(reports, hours), QUIET_TOPIC, ("station", "quiet_since"))
        known = published(spark, layout, QUIET_TOPIC).withColumnRenamed("value", "known")
        changed = due.drop("topic").join(known, "key", "full").where(~F.col("value").eqNullSafe(F.col("known")))
        topics.append_messages(changed.select(F.lit(QUIET_TOPIC).alias("topic"), "key", "value"), layout.topics, batch_id, stage="quiet_alerts")

    return _start_update(station_reports(messages, hours), publish, layout.checkpoint("quiet_alerts"), trigger, "quiet_alerts")


def quiet_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Alerts that stand, read back from their topic."""
    alert = published(spark, layout, QUIET_TOPIC).where("value IS NOT NULL").select(F.from_json("value", ALERT_VALUE).alias("a"))
    return alert.select("a.station", *(F.timestamp_micros(f"a.{name}").alias(name) for name in ("quiet_since", "alert_at", "back_at")))


def start_message_minutes(messages: DataFrame, layout: StreamLayout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Running count of each topic partition's messages by minute; appends each trigger's changed minutes to a changelog."""
    minute = F.floor(F.unix_micros("timestamp") / _MINUTE)
    counted = messages.groupBy(F.col("topic").alias("source"), "partition", minute.alias("minute")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    sink = PublishChanges("minutes", layout, changelog_root=f"{layout.root}/changelog/minutes", changelog_columns=tuple(counted.columns))
    return _start_update(counted, sink, layout.checkpoint("minutes"), trigger, "message_minutes")


def message_runs(counted: DataFrame, minutes: int) -> DataFrame:
    """Runs of messages with less than so many minutes between neighbours, and the silence before each.

    ``counted`` has a row for each partition and minute with messages, so a window has as many
    rows as minutes, not messages. ``minutes`` is one at least.
    """
    in_order = Window.partitionBy("source", "partition").orderBy("minute")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = counted.withColumn("starts", F.when(gap < minutes * _MINUTE, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_order))
    runs = numbered.groupBy("source", "partition", "run").agg(
        F.min("first").alias("run_start"), F.max("last").alias("run_end"), F.sum("n").alias("messages"), F.max("n").alias("busiest_minute")
    )
    before = F.lag("run_end").over(Window.partitionBy("source", "partition").orderBy("run"))
    silence = (F.unix_micros("run_start") - F.unix_micros(before)) / 1e6
    return runs.select(F.col("source").alias("topic"), "partition", "run_start", "run_end", "messages", "busiest_minute", silence.alias("silence"))


def publish_ended_runs(spark: SparkSession, layout: StreamLayout, minutes: int = 30, ended_before: Column | None = None) -> None:
    """Publish each run that can no longer change, once.

    These are all runs when the topic has been read to its end. While it goes on, pass a time in
    ``ended_before`` from before which no more messages are to be expected.
    """
    changelog = f"{layout.root}/changelog/minutes"
    last = topics.last_batch(spark, changelog)
    if last is None:
        return
    runs = message_runs(changelog_latest(spark, changelog, MINUTES_SCHEMA, ("source", "partition", "minute")), minutes)
    if ended_before is not None:
        runs = runs.where(F.timestamp_micros(F.unix_micros("run_end") + minutes * _MINUTE) < ended_before)
    new = _as_messages(runs, OUTAGE_TOPIC, ("topic", "partition", "run_start")).join(published(spark, layout, OUTAGE_TOPIC).select("key"), "key", "left_anti")
    topics.append_messages(new.select("topic", "key", "value"), layout.topics, last, stage="message_runs")


def ended_runs(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Published runs, read back from their topic."""
    run = published(spark, layout, OUTAGE_TOPIC).select(F.from_json("value", RUN_VALUE).alias("r")).select("r.*")
    return run.select(*(F.timestamp_micros(c).alias(c) if c in ("run_start", "run_end") else F.col(c) for c in run.columns))
