"""Small stored summaries of the stations used each day, which answer for any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.trip_json import is_calendar_date

# Sketches keep 2**14 registers: a standard error of 0.8 %, in 16 kB a day at most.
SKETCH_SIZE = 14
SPANS = (1, 7, 30)


def store_day_summaries(clean: DataFrame, folder: str) -> None:
    """Add a summary of the stations used on each real trip day to ``folder``, each day in its own sub-folder.

    Days stored earlier stay as they are. A day that gets more trips later has several
    summaries, which count a station once together, so repeating trips or runs does no harm.
    """
    used = clean.where(is_calendar_date(F.col("date")) & (F.col("date") != "1970-01-01"))
    stations = used.select(F.to_date("date", "yyyy-MM-dd").alias("date"), F.explode(F.array("from_station", "to_station")).alias("station"))
    sketches = stations.where(F.col("station") != "null").groupBy("date").agg(F.hll_sketch_agg("station", F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.write.mode("append").partitionBy("date").parquet(folder)


def read_day_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summaries: ``date, sketch``."""
    return spark.read.schema("sketch binary, date date").parquet(folder).select("date", "sketch")


def default_spans(summaries: DataFrame) -> DataFrame:
    """The day, week and thirty days that end with each stored day: ``last_date, days``."""
    return summaries.select(F.col("date").alias("last_date")).distinct().select("last_date", F.explode(F.array(*map(F.lit, SPANS))).alias("days"))


def stations_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated number of different stations used on the ``days`` days that end with ``last_date``, from summaries alone."""
    dates = F.sequence(F.date_sub("last_date", F.col("days") - 1), F.col("last_date"))
    covered = spans.select("last_date", "days", F.explode(dates).alias("date")).join(summaries, "date")
    merged = covered.groupBy("last_date", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("last_date", "days", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_stations"))
