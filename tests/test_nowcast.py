"""Nowcasts against their definition on made-up arrivals, and against the plain share on stored trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import frames

from ridelog.operators import nowcast
from ridelog.plans import batch

FIRST = dt.date(2026, 1, 1)


def brute_force(arrived, latest):
    """Nowcasts from the arrivals that were there on each day."""
    dates = {date for date, _ in arrived}
    for date in dates:
        for age in range(28):
            day = date + dt.timedelta(days=age)
            there = {key: n for key, n in arrived.items() if key[1] <= day}
            closed = {key: n for key, n in there.items() if key[0] <= day - dt.timedelta(days=28)}
            seen = sum(n for (d, _), n in there.items() if d == date)
            if seen and day <= latest and len({d for d, _ in closed}) >= 14:
                early = sum(n for (d, m), n in closed.items() if (m - d).days <= age)
                final = sum(n for (d, _), n in arrived.items() if d == date)
                yield date, age, seen, final, seen * sum(closed.values()) / early if early else float(seen)


def test_nowcasts_use_only_what_was_known(spark):
    draw, arrived = random.Random(2), Counter()
    for day in range(70):
        for _ in range(draw.randrange(12)):
            date = FIRST + dt.timedelta(days=day)
            arrived[date, date + dt.timedelta(days=draw.choice([-1, 0, 0, 0, 1, 2, 5, 20, 31, 60]))] += draw.randrange(1, 9)
    latest = FIRST + dt.timedelta(days=72)
    rows = spark.createDataFrame([(*key, n) for key, n in arrived.items()], "date date, seen_on date, n bigint")
    found = [tuple(r) for r in nowcast.nowcast_trips(rows, latest).collect()]
    expected = list(brute_force(arrived, latest))
    assert expected and frames.differences(found, expected)[0] == 0


def test_nowcasts_of_past_days_beat_the_raw_count(spark, data_root):
    rows = batch.nowcast_daily_trips(spark, f"{data_root}/sf0.01").collect()
    assert {r.age for r in rows} == set(range(7))
    assert sum((r.nowcast - r.final) ** 2 for r in rows) < 0.5 * sum((r.seen - r.final) ** 2 for r in rows)
