"""Streaming results equal the batch results, across restarts and replays."""

from __future__ import annotations

import frames
import pytest
from messages import GOLDEN, message_rows
from pyspark.sql import functions as F

from ridelog.operators import messages as msg
from ridelog.operators import trips as tr
from ridelog.plans import batch
from ridelog.sources import topics
from ridelog.sources.tables import MESSAGE_SCHEMA
from ridelog.streaming import compaction, jobs
from ridelog.streaming.sources import message_stream


def _land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restarts_give_the_batch_answer(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/deployment"
    rows = message_rows(GOLDEN)
    for step, part in enumerate((rows[:2], rows[2:7], rows[7:])):
        _land(spark, part, landing)
        jobs.run_all_results(spark, landing, root)
        if step == 0:
            first = jobs.published_results(spark, jobs.StreamLayout(root), (msg.AVG_DURATION_TOPIC,)).collect()
            assert [(r.date, r.averageDuration) for r in first] == [("2019-01-01", 795.0)]
    streamed = jobs.published_latest(spark, jobs.StreamLayout(root)).collect()
    expected = batch._five_results_messages(tr.clean_messages(spark.read.parquet(landing))).collect()
    count, a, b = frames.differences([tuple(r) for r in streamed], [tuple(r) for r in expected])
    assert count == 0, (a, b)

    replay = f"{scratch}/replay"
    jobs.run_all_results(spark, landing, replay)
    replayed = jobs.published_latest(spark, jobs.StreamLayout(replay)).collect()
    assert frames.differences([tuple(r) for r in replayed], [tuple(r) for r in streamed])[0] == 0


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("2019-01-01", 3)], "date string, tripsCount long")
    sink = jobs.PublishChanges("trip_count", jobs.StreamLayout(scratch), msg.trip_count_messages)
    sink(rows, 0)
    sink(spark.createDataFrame([("2019-01-01", 99)], "date string, tripsCount long"), 0)
    stored = topics.read_messages(spark, f"{scratch}/topics").select(F.col("value").cast("string")).collect()
    assert [r.value for r in stored] == ['{"date":"2019-01-01","tripsCount":3}']


def test_top_k_state_matches_exact_ranking(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/deployment"
    payloads = []
    names = ["A", "B", "C", "D", "E"]
    for i in range(40):
        payloads.append(
            '{"start_time":"2019-01-0%d 08:00:00","from_station_name":"%s","to_station_name":"%s"}'
            % (1 + i % 2, names[(i * 7) % 5], names[(i * 3 + i // 5) % 5])
        )
    rows = message_rows(payloads)
    for start in range(0, 40, 8):
        _land(spark, rows[start : start + 8], landing)
        jobs.run_all_results(spark, landing, root)
    streamed = jobs.published_results(spark, jobs.StreamLayout(root), (msg.TOP_STATIONS_TOPIC,))
    got = {r.date: r.stations for r in streamed.collect()}
    clean = tr.clean_messages(spark.read.parquet(landing))
    from ridelog.operators import daily, ranking

    want = {r.date: r.stations for r in ranking.top_stations(daily.station_visits(clean)).collect()}
    assert got == want


def test_unchanged_leaders_are_not_published_again(spark, scratch):
    # Made-up trips: the second run adds a departure elsewhere on the first day and a new leader on the second.
    landing, root = f"{scratch}/landing", f"{scratch}/deployment"
    trip = '{{"start_time":"2019-01-0{} 08:00:00","from_station_name":"{}","to_station_name":"Z"}}'
    rows = message_rows([trip.format(*t) for t in ((1, "A"), (1, "A"), (2, "A"), (1, "B"), (2, "B"), (2, "B"))])
    for part in (rows[:3], rows[3:]):
        _land(spark, part, landing)
        jobs.run_all_results(spark, landing, root)
    published = topics.read_messages(spark, f"{root}/topics", (msg.POPULAR_STATION_TOPIC,)).select(F.col("key").cast("string").alias("day"))
    assert sorted(r.day for r in published.collect()) == ["2019-01-01", "2019-01-02", "2019-01-02"]


def test_trips_without_a_duration_publish_no_average(spark, scratch):
    # Made-up trips: the second run brings nothing new for the average of the day.
    landing, root = f"{scratch}/landing", f"{scratch}/deployment"
    trip = '{{"start_time":"2019-01-01 08:00:00","tripduration":"{}"}}'
    for part in (["60"], ["n/a", ""], ["120"]):
        _land(spark, message_rows([trip.format(d) for d in part]), landing)
        clean = tr.clean_trips(message_stream(spark, landing))
        jobs.start_avg_duration(clean, jobs.StreamLayout(root)).awaitTermination()
    published = topics.read_messages(spark, f"{root}/topics").select(F.col("value").cast("string")).collect()
    assert sorted(r.value for r in published) == ['{"date":"2019-01-01","averageDuration":%s}' % v for v in ("60.0", "90.0")]


def test_results_can_go_to_kafka(spark, scratch, monkeypatch):
    sent = []

    def record(messages, options):
        rows = topics.kafka_rows(messages)
        assert dict(rows.dtypes) == {"topic": "string", "key": "binary", "value": "binary"}
        sent.extend((r.topic, bytes(r.key).decode(), bytes(r.value), options) for r in rows.collect())

    monkeypatch.setattr(topics, "publish_to_kafka", record)
    options = {"kafka.bootstrap.servers": "broker:9092"}
    _land(spark, message_rows(GOLDEN), f"{scratch}/landing")
    jobs.run_all_results(spark, f"{scratch}/landing", f"{scratch}/deployment", kafka=options)
    expected = batch._five_results_messages(tr.clean_messages(spark.read.parquet(f"{scratch}/landing"))).collect()
    assert frames.differences([row[:3] for row in sent], [tuple(r) for r in expected])[0] == 0
    assert all(row[3] == options for row in sent)


def test_late_trips_revise_their_day(spark, scratch):
    # Made-up trips of one day that arrive over three days, in triggers that cut a message day in two.
    trip = '{"start_time":"2019-01-01 08:00:00"}'
    rows = message_rows([trip] * 5, seconds_apart=43_200)
    layout = jobs.StreamLayout(scratch)
    for part in (rows[:1], rows[1:4], rows[4:]):
        _land(spark, part, f"{scratch}/landing")
        jobs.start_arrivals(message_stream(spark, f"{scratch}/landing"), layout).awaitTermination()
    found = sorted(tuple(r) for r in jobs.late_trip_changelog(spark, layout).collect())
    assert found == [
        ("2019-01-01", "2019-01-01", 2, 2),
        ("2019-01-02", "2019-01-01", 2, 4),
        ("2019-01-03", "2019-01-01", 1, 5),
    ]


def test_state_partitions_follow_the_cores(spark, scratch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        _land(spark, message_rows(GOLDEN), f"{scratch}/landing")
        query = jobs.start_trip_count(tr.clean_trips(message_stream(spark, f"{scratch}/landing")), jobs.StreamLayout(scratch))
        query.awaitTermination()
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == max(jobs.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)


def test_compaction_keeps_latest_rows_and_unread_batches(spark, scratch, monkeypatch):
    key, schema, root = ("date", "station"), jobs.VISITS_SCHEMA, f"{scratch}/visits"

    def commit(number, *rows):
        topics.commit_batch(spark.createDataFrame(list(rows), schema), root, number)

    def latest():
        return sorted(tuple(r) for r in compaction.changelog_latest(spark, root, schema, key).collect())

    commit(0, ("d", "A", 1), ("d", "B", 1))
    commit(1, ("d", "A", 2))
    with monkeypatch.context() as broken:
        broken.setattr(topics, "commit_batch", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_changelog(spark, root, schema, key)
    assert latest() == [("d", "A", 2), ("d", "B", 1)]
    for _ in range(2):  # compacting again changes nothing
        assert sorted(tuple(r) for r in compaction.compact_changelog(spark, root, schema, key).collect()) == latest()
    commit(2, ("d", "B", 5))
    assert latest() == [("d", "A", 2), ("d", "B", 5)]
    compaction.compact_changelog(spark, root, schema, key)
    assert latest() == [("d", "A", 2), ("d", "B", 5)]
    assert spark.read.parquet(root).count() == 4  # a stream that follows the changelog still finds every batch
