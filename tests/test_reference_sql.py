"""Every batch job with a reference statement equals DuckDB's answer over the same stored tables."""

from __future__ import annotations

import pytest

import frames
from ridelog.plans import batch
from ridelog.plans.batch_sql import REFERENCE_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    result = getattr(batch, name)(spark, tables_dir)
    columns, rows = frames.spark_rows(result)
    ref_columns, ref_rows = frames.duckdb_rows(REFERENCE_SQL[name], tables_dir)
    assert [c.lower() for c in columns] == [c.lower() for c in ref_columns]
    count, only_spark, only_reference = frames.differences(rows, ref_rows)
    assert count == 0, (only_spark, only_reference)
    assert len(rows) == len(ref_rows)
