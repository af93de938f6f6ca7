"""Streaming readers for the trip topic, the stored clean trips and changelogs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelog.sources.tables import ARCHIVE_SCHEMA, MESSAGE_SCHEMA

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("from_station", T.StringType()),
        T.StructField("to_station", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)


def _file_stream_path(path: str) -> str:
    """A path a file stream can follow: a folder as is, a single Parquet file through a one-name glob."""
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = posixpath.split(path)
        return f"{folder}/{{{name}}}"
    return path


def message_stream(spark: SparkSession, source: str | dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip topic as a stream from its earliest offset.

    ``source`` is either Kafka source options (see ``kafka_source_options``) or a
    folder (or single Parquet file) of message rows with the Kafka columns.
    """
    if isinstance(source, dict):
        reader = spark.readStream.format("kafka")
        for key, value in source.items():
            reader = reader.option(key, value)
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_file_stream_path(source))


def archive_stream(spark: SparkSession, source: str) -> DataFrame:
    """Exported history lines (file_name, line_no, line) as a stream."""
    return spark.readStream.schema(ARCHIVE_SCHEMA).parquet(_file_stream_path(source))


def clean_stream(spark: SparkSession, store: str) -> DataFrame:
    """New rows of a stored clean trips table, as committed by the ingest stream."""
    return spark.readStream.schema(CLEAN_SCHEMA).parquet(store)


def changelog_stream(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of a changelog folder (``batch=<id>`` sub-folders) as they are committed, batch by batch.

    Files of a half-moved batch may have been listed before its replay set them aside; the
    replay brings their rows again, so missing ones are passed over. Rows may come twice.
    """
    columns = [c.split()[0] for c in schema.split(",")]
    return spark.readStream.schema(f"{schema}, batch BIGINT").option("ignoreMissingFiles", "true").parquet(root).select(*columns)
