"""Waits for commits against a search of all commits for every message. Topics, groups and times are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import frames

from ridelog.operators import commits as cm
from ridelog.sources.tables import COMMIT_SCHEMA, MESSAGE_SCHEMA

START = dt.datetime(2026, 5, 1, tzinfo=dt.UTC)


def brute_force(messages, commits):
    """One row a group, partition and day, from every pair of message and commit."""
    days = defaultdict(list)
    for group, topic, partition in sorted({(c[0], c[1], c[2]) for c in commits}):
        own = [(c[3], c[4]) for c in commits if c[:3] == (group, topic, partition)]
        for m in messages:
            if m[2:4] == (topic, partition):
                covering = [t for offset, t in own if offset > m[4]]
                wait = (min(covering) - m[5]).total_seconds() if covering else None
                reread = any(t > min(covering) for offset, t in own if offset <= m[4]) if covering else False
                days[group, topic, partition, m[5].date()].append((wait, reread))
    for key, rows in days.items():
        waits = [w for w, _ in rows if w is not None]
        yield (*key, len(rows), len(rows) - len(waits), sum(r for _, r in rows), sum(waits) / len(waits) if waits else None, max(waits, default=None))


def test_waits_equal_a_search_of_all_commits(spark, monkeypatch):
    monkeypatch.setattr(cm, "LIST_OFFSETS", 8)
    monkeypatch.setattr(cm, "WINDOW_OFFSETS", 32)
    draw = random.Random(6)
    messages, commits = [], []
    for topic, partition in (("a", 0), ("a", 1), ("b", 0)):
        for offset in range(5, 205):
            at = START + dt.timedelta(minutes=offset * 20 + draw.randrange(90), microseconds=draw.randrange(10**6))
            messages.append((None, None, topic, partition, offset, at, 0))
        for group in ("g", "G", "late"):
            for _ in range(draw.choice([0, 1, 25])):
                at = START + dt.timedelta(minutes=draw.randrange(5000))
                commits.append((group, topic, partition, draw.choice([0, draw.randrange(230), 205]), at, None))
    commits += commits[:3]
    found = cm.commit_delay(spark.createDataFrame(messages, MESSAGE_SCHEMA), spark.createDataFrame(commits, COMMIT_SCHEMA))
    count, only_found, only_expected = frames.differences([tuple(r) for r in found.collect()], list(brute_force(messages, commits)))
    assert count == 0, (only_found, only_expected)
