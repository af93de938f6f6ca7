"""Periodic runs against a search of every period at every word. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from ridelog.llm import periodic_runs as pr


def brute_force(words):
    """All runs by the definition: start, length, period."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def random_texts(draw, count):
    """Texts with few different words and nested repeats, so that runs overlap."""
    for _ in range(count):
        words = []
        while len(words) < draw.randrange(160):
            part = draw.choices("abc", k=draw.randrange(1, 12))
            words += (part * draw.randrange(1, 7)) if draw.random() < 0.6 else draw.choices("abcdefgh", k=5)
            if draw.random() < 0.2:
                words = words * draw.randrange(1, 6)
        yield draw.choice([" ", "\n", " \t\x0b"]).join(words[:600])


def test_runs_equal_brute_force():
    texts = ["", "a", "a a a a a", "a a a a a a", "ab " * 8, "a b c d e f " * 4, *random_texts(random.Random(9), 250)]
    for text, (n, runs, _) in zip(texts, pr.runs_of_texts([t.encode() for t in texts]), strict=True):
        assert n == len(text.split())
        assert [(r["start"], r["length"], r["period"]) for r in runs] == brute_force(text.split()), text


def test_report_of_documents(spark):
    looped = "one two three " * 5 + "end"
    long = " ".join(str(k % 7000) for k in range(30_000))
    texts = [(1, looped), (1, looped), (2, None), (3, "\u00a0 plain text"), (None, "x " * 50_000), (4, long)]
    docs = spark.createDataFrame([(k, t, "own", 0) for k, t in texts], "doc_id bigint, text string, runs string, words int")

    def row(doc_id, text, runs, best, collapsed):
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        return (doc_id, len(runs), *best, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed)))

    none = (None, None, None, None)
    expected = [
        *2 * [row(1, looped, [(0, 15, 3)], (0, 15, 3, 5000), "one two three end")],
        row(2, "", [], none, ""),
        row(3, "", [], none, "\u00a0 plain text"),
        row(None, "", [(0, 50_000, 1)], (0, 50_000, 1, 50_000_000), "x"),
        row(4, "", [(0, 30_000, 7000)], (0, 30_000, 7000, 4285), " ".join(map(str, range(7000)))),
    ]
    assert sorted(map(repr, map(tuple, pr.run_report(docs).collect()))) == sorted(map(repr, expected))
    assert pr.run_report(docs.limit(0)).collect() == []


def test_most_periods_win_and_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "b a " * 4 + "- " + "c " * 6 + "- " + "d " * 6)], "doc_id bigint, text string")
    found = pr.run_report(docs).first()
    assert (found.n_runs, found.start, found.length, found.period) == (3, 9, 6, 1)
