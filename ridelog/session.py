"""Spark session settings and the shared work folder for stored tables, topics and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed shuffle partitions; UTC keeps
# message-time days independent of the machine's zone.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "ridelog", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above; keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; stored tables and topics go below it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster a job never falls back to a machine-local folder, because other
    executors could not see it; only a local-mode session without the setting
    gets a private folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other executors, so a private folder is shared by all of them.
        folder = tempfile.mkdtemp(prefix="ridelog-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{work_root(spark)}/ridelog/{job}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several branches read, so their
    common input is scanned and parsed once, and a lost executor never forces
    that work to be redone.
    """
    work_root(frame.sparkSession)
    return frame.checkpoint(eager=True)
