"""Compaction of changelogs: readers start from a table of latest rows instead of all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.sources import topics


def _compacted_root(root: str) -> str:
    # File streams that follow the changelog skip folders whose name starts with an underscore.
    return f"{root}/_compacted"


def changelog_latest(spark: SparkSession, root: str, schema: str, key: tuple[str, ...]) -> DataFrame:
    """The last committed row per key of a changelog folder: its newest compacted table and the batches after that."""
    columns = [c.split()[0] for c in schema.split(",")]
    stored = f"{schema}, batch BIGINT"
    last = topics.last_batch(spark, root)
    # Only the newest batch can be unfinished: its writer replays it before it writes the next.
    rows = spark.read.schema(stored).parquet(root).where(F.col("batch") <= (-1 if last is None else last))
    compacted = topics.last_batch(spark, _compacted_root(root))
    if compacted is not None:
        folder = _compacted_root(root)
        table = spark.read.schema(stored).option("basePath", folder).parquet(topics.batch_path(folder, compacted))
        rows = table.unionByName(rows.where(F.col("batch") > compacted))
    value_columns = [c for c in columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_columns), F.col("batch")).alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in value_columns])


def compact_changelog(spark: SparkSession, root: str, schema: str, key: tuple[str, ...]) -> DataFrame:
    """Put one table of the latest row per key in place of all batches committed so far, and return it.

    The table counts once it is marked as committed, so a stop at any point leaves the changelog as it
    was. Readers of latest rows no longer open the batches it replaces. Those stay on
    disk for ranking streams that have not read them yet; the store's retention may
    remove them once every stream is past them.
    """
    last = topics.last_batch(spark, root)
    if last is not None:
        topics.commit_batch(changelog_latest(spark, root, schema, key), _compacted_root(root), last)
    return changelog_latest(spark, root, schema, key)
