"""Result topics and changelogs: a Kafka sink, and a folder layout with the same columns.

A folder topic stores message rows (key, value, topic, partition, offset,
timestamp) as Parquet under ``<root>/stage=<writer>/batch=<id>/topic=<name>/``,
one ``stage`` folder per writing job so batch ids of different writers never meet. Each batch is written to a
hidden staging folder, renamed into place and then marked as committed. Object
stores rename file by file, so a stop halfway can leave part of a batch: readers
take only marked batches, and the replay of an unmarked one puts it there whole.
Writing a batch id that is already marked is a no-op, which makes a replayed
micro-batch harmless.

Keys map to partitions by hash, so all messages of a key share a partition.
A batch holds at most one message of a key, so the batch id serves as the offset
of all its messages: a later message of a key always has a larger one, whatever
the number of tasks or batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelog.sources.tables import MESSAGE_SCHEMA

DEFAULT_TOPIC_PARTITIONS = 6


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists in any Hadoop-compatible store."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one committed batch."""
    return f"{root}/batch={batch_id}"


def _marker(root: str, batch: int | str) -> str:
    """Empty file that says that a batch below ``root`` is whole."""
    return f"{root}/_committed/{batch}"


def _marked(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Folder and id of every committed batch below the folders that ``root`` matches."""
    fs, pattern = _filesystem(spark, _marker(root, "*"))
    paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    return [(path.getParent().getParent().toString(), int(path.getName())) for path in paths]


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Largest batch id committed under a folder; None when there is none."""
    return max((batch_id for _, batch_id in _marked(spark, root)), default=None)


def commit_batch(frame: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write one batch under ``<root>/batch=<batch_id>`` and mark it; False (and nothing run) when it was already marked.

    What an interrupted move left in its place is set aside in the staging folder, not deleted.
    """
    spark = frame.sparkSession
    if path_exists(spark, _marker(root, batch_id)):
        return False
    staging = f"{root}/_staging/{batch_id}-{uuid.uuid4().hex}"
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, staged = _filesystem(spark, staging)
    _, final = _filesystem(spark, batch_path(root, batch_id))
    _, aside = _filesystem(spark, f"{staging}-interrupted")
    if (fs.exists(final) and not fs.rename(final, aside)) or not fs.rename(staged, final):
        raise RuntimeError(f"could not move batch {batch_id} into {root}")
    _, marker = _filesystem(spark, _marker(root, batch_id))
    fs.create(marker, True).close()
    return True


def to_message_rows(messages: DataFrame, batch_id: int, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Give messages (topic, key text, value text or bytes) the message-log columns for a folder topic."""
    value = F.col("value")
    if dict(messages.dtypes)["value"] == "string":
        value = F.encode(value, "UTF-8")
    key_bytes = F.encode(F.col("key"), "UTF-8") if dict(messages.dtypes)["key"] == "string" else F.col("key")
    return messages.select(
        key_bytes.alias("key"),
        value.alias("value"),
        F.col("topic"),
        F.pmod(F.xxhash64(key_bytes), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(batch_id).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def append_messages(
    messages: DataFrame, root: str, batch_id: int, stage: str = "batch", partitions: int = DEFAULT_TOPIC_PARTITIONS
) -> bool:
    """Append one batch of messages from one writing job to the folder topics under ``root``."""
    return commit_batch(to_message_rows(messages, batch_id, partitions), f"{root}/stage={stage}", batch_id, ("topic",))


def read_messages(spark: SparkSession, root: str, topics: tuple[str, ...] | None = None) -> DataFrame:
    """All committed messages of the folder topics under ``root``."""
    schema = T.StructType(
        MESSAGE_SCHEMA.fields + [T.StructField("stage", T.StringType()), T.StructField("batch", T.LongType())]
    )
    batches = [batch_path(stage, batch_id) for stage, batch_id in _marked(spark, f"{root}/stage=*")]
    if not batches:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    frame = spark.read.schema(schema).option("basePath", root).parquet(*batches)
    frame = frame.select(*MESSAGE_SCHEMA.fieldNames())
    if topics:
        frame = frame.where(F.col("topic").isin(*topics))
    return frame


def kafka_rows(messages: DataFrame) -> DataFrame:
    """Messages (topic, key, value) with the columns and types that the Kafka sink takes."""
    return messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_to_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Write messages to Kafka; needs the Spark Kafka connector on the classpath.

    ``options`` are those of the Kafka sink, at least ``kafka.bootstrap.servers``.
    """
    kafka_rows(messages).write.format("kafka").options(**options).save()


def kafka_source_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", min_partitions: int | None = None
) -> dict[str, str]:
    """Options for reading a topic with the Spark Kafka source from the given starting offsets.

    ``min_partitions`` lets Spark split large offset ranges into several tasks,
    so a partition made large by a hot message key is not read by one task.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options
