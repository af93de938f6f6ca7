"""Stored clean trips keep their days as text, and publishing does not depend on the number of tasks."""

from __future__ import annotations

import pytest
from messages import messages_frame

from ridelog.operators import messages as msg
from ridelog.operators import ranking
from ridelog.operators import trips as tr
from ridelog.plans import batch, streams
from ridelog.sources import topics

# Made-up trips whose days are all real dates, all digits, or absent because no message is a trip.
TRIP = '{{"trip_id":1,"start_time":"{}","tripduration":"60","from_station_name":"A","to_station_name":"B"}}'
CASES = {
    "dates": ([TRIP.format("2026-05-03 08:00:00")], ["2026-05-03"]),
    "digits": ([TRIP.format("0123456789")], ["0123456789"]),
    "none": (["{"], []),
}


@pytest.mark.parametrize("case", CASES)
def test_days_stay_text(spark, scratch, case):
    payloads, days = CASES[case]
    messages_frame(spark, payloads).write.parquet(f"{scratch}/trip_messages.parquet")
    lines = [("exports/a.jsonl", k + 1, text) for k, text in enumerate(payloads)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/trip_archive.parquet")
    assert [r.date for r in streams.stream_ingest_trips(spark, scratch).collect()] == days
    assert [r.date for r in batch.backfill_archive_trips(spark, scratch).collect()] == days
    published = batch.batch_all_results(spark, scratch).collect()
    assert len(published) == 5 * len(days)
    assert {r.key for r in published} == {key for day in days for key in (day, f"{day}|A")}


def test_publishing_from_many_tasks_keeps_the_latest_message(spark, scratch):
    for batch_id in (3, 1 << 33):
        rows = spark.range(0, 400, 1, 150).selectExpr("'t' topic", "cast(id as string) key", f"'{batch_id}' value")
        topics.append_messages(rows, scratch, batch_id)
    latest = msg.latest_per_key(topics.read_messages(spark, scratch)).collect()
    assert len(latest) == 400
    assert {bytes(r.value) for r in latest} == {str(1 << 33).encode()}


def test_a_day_of_equally_busy_stations_has_three_names(spark):
    clean = spark.range(300).selectExpr("'2026-05-03' date", "concat('s', id) from_station", "concat('t', id) to_station")
    rows = ranking.approx_top_stations(clean, counters=50).collect()
    assert [len(r.stations) for r in rows] == [3]


def test_bytes_that_are_not_text_and_unicode_blanks_are_rejected(spark):
    frame = messages_frame(spark, [" ", TRIP.format("2026-05-03 08:00:00")])
    broken = frame.selectExpr("key", "cast(concat(value, X'FFFE') as binary) value", "topic", "partition", "offset + 9 offset", "timestamp", "timestampType")
    reasons = {r.offset: r.reason for r in tr.rejected_messages(frame.union(broken)).collect()}
    assert reasons == {0: "empty", 9: "bad_json", 10: "bad_json"}


def test_a_half_moved_batch_is_ignored_and_then_completed(spark, scratch):
    def rows(*keys):
        return spark.createDataFrame([("t", k, "v") for k in keys], "topic string, key string, value string").repartition(len(keys), "key")

    def keys():
        return sorted(bytes(r.key).decode() for r in topics.read_messages(spark, scratch).collect())

    assert keys() == []
    topics.append_messages(rows("a"), scratch, 0)
    # An interrupted move, made up for the test: some files of batch 1 are in place, its marker is not.
    topics.to_message_rows(rows("b"), 1).write.partitionBy("topic").parquet(f"{scratch}/stage=batch/batch=1")
    assert keys() == ["a"] and topics.last_batch(spark, f"{scratch}/stage=batch") == 0
    assert topics.append_messages(rows("b", "c"), scratch, 1)
    assert keys() == ["a", "b", "c"] and topics.last_batch(spark, f"{scratch}/stage=batch") == 1
    assert not topics.append_messages(rows("d"), scratch, 1)
    assert keys() == ["a", "b", "c"]
