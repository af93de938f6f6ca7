"""Readers for the stored input tables: the trip topic, the exported history and the offset commits.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables folder.
Schemas are fixed rather than inferred so that a wrong file fails fast and every
reader prunes to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a message-log source row, as a Kafka source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One physical line of an exported JSON-lines history file.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One consumer-group commit record on the trip topic.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Clean trips as stored, from the topic and from exported history. The day is text, never
# a date: folder names must not decide its type.
CLEAN_TRIPS_SCHEMA = "partition INT, offset BIGINT, duration DOUBLE, from_station STRING, to_station STRING, date STRING"
ARCHIVE_TRIPS_SCHEMA = (
    "file_name STRING, line_no BIGINT, duration DOUBLE, from_station STRING, to_station STRING, date STRING"
)

TRIP_TOPIC = "bike-trips"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip topic as stored message rows."""
    return read_table(spark, tables_dir, "trip_messages", MESSAGE_SCHEMA)


def read_trip_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the exported JSON-lines history files."""
    return read_table(spark, tables_dir, "trip_archive", ARCHIVE_SCHEMA)


def read_regional_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the regional network's exported history files."""
    return read_table(spark, tables_dir, "regional_trips", ARCHIVE_SCHEMA)


def read_offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer-group offset commits on the trip topic."""
    return read_table(spark, tables_dir, "offset_commits", COMMIT_SCHEMA)
