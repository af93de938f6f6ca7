"""Reading exported history files as numbered lines."""

from __future__ import annotations

from pathlib import Path

from ridelog.operators import archive
from ridelog.sources.exports import read_export_files


def test_lines_keep_their_text_and_place(spark, scratch):
    # Made-up files: odd names, a byte-order mark, carriage returns, empty lines, no last line feed.
    files = {
        "2026-01/trips a+b%20é.jsonl": "\ufeffone\r\n\n two \n",
        "2026-01/open end.jsonl": "\ufeffa\nb",
        "blank.jsonl": "\n\n",
        "empty.jsonl": "",
        "long.jsonl": "".join(f"line {k} {'x' * (k % 90)}\n" for k in range(3000)),
    }
    for name, text in files.items():
        path = Path(scratch, name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    expected = {
        (name, k + 1, line)
        for name, text in files.items()
        for k, line in enumerate(text.removesuffix("\n").split("\n") if text else [])
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # several splits for the long file
    try:
        rows = [tuple(r) for r in read_export_files(spark, scratch).collect()]
        audit = {r.file_name: (r.lines, r.bom) for r in archive.archive_file_audit(read_export_files(spark, scratch)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(expected)
    assert set(rows) == expected
    assert audit["2026-01/trips a+b%20é.jsonl"] == (3, True)
    assert audit["long.jsonl"] == (3000, False)
