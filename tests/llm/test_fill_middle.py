"""Fill-in-the-middle samples against a plain cut of each text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ridelog.llm import fill_middle as fim

SCHEMA = "doc_id bigint, text string, frames string, form string"
TEXTS = [None, "", "x", "  ", "naïve café 漢字😀 two", "has a <S> mark", "a" * 200_000, "word, " * 60_000 + "é" * 40_000, "\n\ta1b22ccc3"]


def expected_sample(doc_id, text):
    """Units, form, lengths and output by the definition, over the whole text at once."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(d % (len(units) + 1) for d in draw[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if draw[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_a_plain_cut(spark):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices(["ab", "é", " ", "-", "Zz9", "\n"], k=draw.randrange(40))) for _ in range(150)]
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id here")]
    docs = spark.createDataFrame([(k, text, "own", "own") for k, text in rows], SCHEMA)
    samples = fim.fill_in_middle(fim.store_frames(docs))
    read = samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", fim.sample_text("frames", "form"), fim.restored_text("frames", "form")
    )
    expected = [(k, *expected_sample(k, text), text or "") for k, text in rows]
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, expected))
    digests = {(r.doc_id, r.output_sha256, r.restored_sha256) for r in fim.sample_digests(samples).collect()}
    assert digests == {(row[0], *(hashlib.sha256(t.encode()).hexdigest() for t in row[5:])) for row in expected}
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("frame_bytes", [1, 2, 7, 1000])
def test_sections_do_not_depend_on_the_frame_size(frame_bytes):
    text = "héllo  wörld 漢字, abc123 " * 5
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n, frames = fim.to_frames(text.encode(), frame_bytes)
    framed = fim.FramedText(n, frames)
    assert n == len(units)
    for first in range(0, n + 1, 3):
        assert framed.chars_before(first) == len("".join(units[:first]))
        for end in range(first, n + 1, 5):
            assert b"".join(map(fim._unpack, framed.section(first, end))).decode() == "".join(units[first:end])


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fim.sample_digests(fim.fill_in_middle(fim.store_frames(docs))).collect() == []
