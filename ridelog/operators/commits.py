"""Consumer-group offset commits: latest commit, rewinds, lag and resume points."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.trip_json import utc_day
from ridelog.sources.tables import TRIP_TOPIC

COMMIT_KEY = ("group_id", "topic", "partition")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition: greatest commit time, ties to the greater offset."""
    order = F.struct("commit_time", "committed_offset")
    return commits.groupBy(*COMMIT_KEY).agg(
        F.max_by("committed_offset", order).alias("committed_offset"),
        F.max("commit_time").alias("commit_time"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that move a group back to a smaller offset than the commit just before it."""
    order = Window.partitionBy(*COMMIT_KEY).orderBy("commit_time", "committed_offset")
    distinct = commits.select(*COMMIT_KEY, "commit_time", "committed_offset", "metadata").dropDuplicates()
    return (
        distinct.select(
            *COMMIT_KEY,
            "commit_time",
            "committed_offset",
            F.lag("committed_offset").over(order).alias("previous_offset"),
        )
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .withColumn("rewound", F.col("previous_offset") - F.col("committed_offset"))
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """First offset and end offset (largest plus one) per topic partition of a message table."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition, the latest commit, the topic's end offset and how far the commit trails it."""
    latest = latest_commits(commits)
    ends = end_offsets(messages).select("topic", "partition", "end_offset")
    return latest.join(ends, ["topic", "partition"], "left").select(
        *COMMIT_KEY,
        "committed_offset",
        "commit_time",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_points(commits: DataFrame, messages: DataFrame, group: str, topic: str = TRIP_TOPIC) -> DataFrame:
    """Per partition of the topic, the offset the group resumes from: its latest commit, else the first offset.

    One row per topic partition, so the result is as small as the topic's partition count.
    """
    latest = latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    partitions = end_offsets(messages.where(F.col("topic") == topic))
    return partitions.join(latest.select("partition", "committed_offset"), "partition", "left").select(
        "partition", F.coalesce("committed_offset", "first_offset").alias("resume_from")
    )


def unprocessed_messages(messages: DataFrame, points: DataFrame, topic: str = TRIP_TOPIC) -> DataFrame:
    """Messages at or after their partition's resume point.

    The resume points hold one row per topic partition, a size fixed by the
    topic rather than by the data, so they are broadcast to the message scan.
    """
    return messages.where(F.col("topic") == topic).join(F.broadcast(points), "partition").where(
        F.col("offset") >= F.col("resume_from")
    )


def at_or_after(offsets: dict[int, int]) -> Column:
    """Condition for messages at or after the given offset of their partition, in literals that a scan can use to skip data."""
    terms = [(F.col("partition") == partition) & (F.col("offset") >= first) for partition, first in sorted(offsets.items())]
    while len(terms) > 1:
        terms = [reduce(or_, terms[k : k + 2]) for k in range(0, len(terms), 2)]
    return terms[0] if terms else F.lit(False)


def commits_at_end(messages: DataFrame, group: str, note: str) -> DataFrame:
    """Commit records that put a group at the end of every partition."""
    return end_offsets(messages).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        F.col("end_offset").alias("committed_offset"),
        F.current_timestamp().alias("commit_time"),
        F.lit(note).alias("metadata"),
    )


def unread_groups(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages with ``unread``, the sorted list of consumer groups that still have to process them.

    The resume points of all groups are one row per topic partition, so they are broadcast.
    """
    groups = commits.select("group_id", F.lit(TRIP_TOPIC).alias("topic")).distinct()
    points = groups.join(end_offsets(messages), "topic").join(latest_commits(commits), [*COMMIT_KEY], "left")
    point = F.struct("group_id", F.coalesce("committed_offset", "first_offset").alias("resume_from"))
    per_partition = points.groupBy("topic", "partition").agg(F.sort_array(F.collect_list(point)).alias("points"))
    behind = F.filter("points", lambda p: p["resume_from"] <= F.col("offset"))
    unread = F.coalesce(F.transform(behind, lambda p: p["group_id"]), F.array().cast("array<string>"))
    return messages.join(F.broadcast(per_partition), ["topic", "partition"], "left").withColumn("unread", unread).drop("points")


# Offsets are taken in blocks so that no window or list holds a whole partition of the topic.
LIST_OFFSETS = 1 << 10
WINDOW_OFFSETS = 1 << 20


def _message_cells(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages counted by day and by the stretch of offsets, from ``at`` on, in which every commit covers all of them or none."""
    edges = commits.groupBy("topic", "partition", F.floor(F.col("committed_offset") / LIST_OFFSETS).alias("block")).agg(
        F.collect_set("committed_offset").alias("edges")
    )
    placed = messages.select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / LIST_OFFSETS).alias("block"))
    before = F.array_max(F.filter("edges", lambda edge: edge <= F.col("offset")))
    day = utc_day(F.col("timestamp"))
    cells = placed.join(edges, ["topic", "partition", "block"], "left").select(
        "topic",
        "partition",
        F.greatest(F.col("block") * LIST_OFFSETS, before).alias("at"),
        day.alias("day"),
        (F.unix_micros("timestamp") - F.unix_date(day).cast("bigint") * 86_400_000_000).alias("micros"),
    )
    return cells.groupBy("topic", "partition", "at", "day").agg(
        F.count("*").alias("n"), F.sum("micros").alias("sum_micros"), F.min("micros").alias("first_micros")
    )


def _commit_times(commits: DataFrame, places: DataFrame) -> DataFrame:
    """For each group and offset ``at``: when a commit first covered it, and the last commit that did not.

    Running minima and maxima are taken inside blocks of offsets and then over the blocks.
    """
    key = [*COMMIT_KEY]
    steps = commits.select(*key, F.col("committed_offset").alias("at"), "commit_time").distinct()
    wanted = commits.select(*key).distinct().join(places, ["topic", "partition"]).withColumn("commit_time", F.lit(None).cast("timestamp"))
    both = steps.unionByName(wanted.select(*key, "at", "commit_time")).withColumn("span", F.floor(F.col("at") / WINDOW_OFFSETS))
    spans = both.groupBy(*key, "span").agg(F.min("commit_time").alias("first"), F.max("commit_time").alias("last"))
    above = Window.partitionBy(*key).orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*key, "span", F.min("first").over(above).alias("first_above"), F.max("last").over(below).alias("last_below"))
    behind = Window.partitionBy(*key, "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*key, "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.select(*key, "span", "at", "commit_time", F.min("commit_time").over(behind).alias("first"), F.max("commit_time").over(up_to).alias("last"))
    return inside.where(F.col("commit_time").isNull()).join(spans, [*key, "span"]).select(
        *key, "at", F.least("first", "first_above").alias("covered_at"), F.greatest("last", "last_below").alias("last_behind")
    )


def commit_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How long the messages of each UTC day waited for each group's commits, and how many a rewind has it read again.

    A commit covers the messages below its offset, and a message waits until the earliest one
    that covers it. Messages are counted between commits first, so only these counts, a small
    part of the topic, are paired with the groups.
    """
    cells = _message_cells(messages, commits)
    times = _commit_times(commits, cells.select("topic", "partition", "at").distinct())
    since_midnight = F.unix_micros("covered_at") - F.unix_date("day").cast("bigint") * 86_400_000_000
    waited = (F.col("n") * since_midnight).cast("decimal(38,0)") - F.col("sum_micros")
    covered = F.sum(F.when(F.col("covered_at").isNotNull(), F.col("n")))
    return cells.join(times, ["topic", "partition", "at"]).groupBy("group_id", "topic", "partition", "day").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("covered_at").isNull(), F.col("n")).otherwise(0)).alias("uncovered"),
        F.sum(F.when(F.col("covered_at") < F.col("last_behind"), F.col("n")).otherwise(0)).alias("reread"),
        (F.sum(waited).cast("double") / covered / 1e6).alias("averageWait"),
        (F.max(since_midnight - F.col("first_micros")) / 1e6).alias("maxWait"),
    )
