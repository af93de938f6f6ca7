"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from ridelog.plans import batch


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once(spark, data_root):
    from ridelog.operators import daily
    from ridelog.operators import trips as tr
    from ridelog.sources import tables

    stats = daily.station_day_stats(tr.clean_messages(tables.read_trip_messages(spark, f"{data_root}/sf0.001")))
    assert _plan(stats).count("from_json(") == 1
    summary = batch.daily_summary(spark, f"{data_root}/sf0.001")
    summary.collect()
    assert _plan(summary).count("from_json(") == 0


def test_top_k_limits_rows_before_the_shuffle(spark, data_root):
    frame = batch.top_stations(spark, f"{data_root}/sf0.001")
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_batch_results_stay_in_the_jvm(spark, data_root):
    for job in (batch.daily_summary, batch.station_day_activity, batch.popular_station_arrival):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(batch.message_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<key:binary,value:binary,topic:string,partition:int,offset:bigint>" in plan
