"""Removal of repeated strings against a search of all strings in order. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from ridelog.llm import repeats

SCHEMA = "doc_id {}, text string, place string, id int"


def expected_rows(rows):
    """Kept bytes by the definition, from a set of all earlier strings; equal rows are one document."""
    seen, found = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0], row[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            if seen.setdefault(data[i : i + repeats.LENGTH], (doc_id, i)) != (doc_id, i):
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        found[doc_id, text] = (doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return sorted(map(repr, (found[row] for row in rows)))


def corpus(draw, count):
    """Texts put together from a few long and short pieces, so that repeats overlap, touch and end anywhere."""
    pieces = ["".join(draw.choices("abcdefgh é", k=draw.choice([40, 90, 99, 100, 101, 130, 400]))) for _ in range(25)]
    for _ in range(count):
        text = "".join(draw.choice(pieces)[draw.choice([0, 0, 7]) :] + draw.choice(["", "", "x", "yz"]) for _ in range(draw.randrange(7)))
        yield text


@pytest.mark.parametrize("rows_in_batch", [3, 10_000])
def test_kept_bytes_equal_a_search_of_all_strings(spark, rows_in_batch):
    draw = random.Random(rows_in_batch)
    texts = [None, "", "short", "z" * 99, "z" * 100, "z" * 350, "-=" * 300, *corpus(draw, 120)]
    long = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=repeats.PART_BYTES + 500))
    texts += [long, long[200:], "common passage " * 9, *[f"{k} " + "common passage " * 9 + f" {k}" for k in range(40)]]
    rows = [*enumerate(texts), (12, texts[12]), (None, texts[20])]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    try:
        docs = spark.createDataFrame([(*row, "own", 0) for row in rows], SCHEMA.format("bigint"))
        found = sorted(map(repr, map(tuple, repeats.repeat_report(docs.repartition(3)).collect())))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == expected_rows(rows)


def test_text_ids_and_empty_table(spark):
    copy = "the same words again and again, " * 3 + "until a hundred bytes are over"
    docs = spark.createDataFrame([("b", copy, "own", 0), ("a", copy, "own", 0)], SCHEMA.format("string"))
    assert {(r.doc_id, r.n_removed) for r in repeats.repeat_report(docs).collect()} == {("a", 0), ("b", len(copy))}
    assert repeats.repeat_report(docs.limit(0)).collect() == []


def test_positions_around_a_common_passage_are_given_in_groups():
    draw = random.Random(5)
    noise = lambda count: bytes(draw.choices(range(97, 123), k=count))
    passage, count, more = noise(repeats.ANCHOR), 200, repeats.LENGTH - repeats.ANCHOR
    stretches = [noise(more) + passage + noise(more) for _ in range(count)]
    places = [k << 39 | more for k in range(count)]
    batch = pa.RecordBatch.from_pydict({"anchor": [7] * count, "id": list(range(count)), "place": places, "covered": stretches})
    (given,) = repeats._settle_positions([batch])
    assert sum(map(len, given.column("ranks").to_pylist())) == count * (more + 1)
    assert given.num_rows < count * (more + 1) / 3
