"""Final trip counts of days that still receive late trips, estimated from how earlier days filled up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.trip_json import is_calendar_date, utc_day

CLOSED_DAYS = 28
MIN_CLOSED = 14


def daily_arrivals(clean: DataFrame) -> DataFrame:
    """The arrival triangle: trips ``n`` of each real trip ``date`` by the UTC day ``seen_on`` of their message.

    The first day of 1970 is what a device shows after a reset and is left out.
    """
    dated = clean.where(is_calendar_date(F.col("date")) & (F.col("date") != "1970-01-01"))
    return dated.groupBy(F.to_date("date", "yyyy-MM-dd").alias("date"), utc_day(F.col("timestamp")).alias("seen_on")).agg(F.count("*").alias("n"))


def nowcast_trips(arrivals: DataFrame, latest: dt.date) -> DataFrame:
    """Expected final trips of each date at each age up to four weeks: ``date, age, seen, final, nowcast``.

    At an age of so many days, a date's trips ``seen`` so far are divided by the share that
    closed dates, four weeks old or older, had at that age. Both come from messages up to that
    day only; ``final`` has all. Dates are left out while fewer than two weeks of dates are closed.
    The triangle has a few rows a day, so running totals over it are small however many trips there are.
    """
    late = F.datediff("seen_on", "date")
    first_seen = F.min("seen_on").over(Window.partitionBy("date"))
    aged = arrivals.withColumn("is_first", (F.col("seen_on") == first_seen).cast("int")).withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(CLOSED_DAYS - 1)))
    )
    early = F.when(late <= F.col("age"), F.col("n")).otherwise(0)
    dates = aged.groupBy("age", "date").agg(F.sum(early).alias("seen"), F.sum("n").alias("final"))
    dates = dates.where("seen > 0").withColumn("day", F.date_add("date", F.col("age")))
    # A trip counts among the closed ones from the day on which its date is closed and its message there.
    closed_on = F.greatest(F.date_add("date", CLOSED_DAYS), F.col("seen_on"))
    closed = aged.groupBy("age", closed_on.alias("day")).agg(
        F.sum(early).alias("closed_early"), F.sum("n").alias("closed_trips"), F.sum("is_first").alias("closed_dates")
    )
    so_far = Window.partitionBy("age").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("closed_early", "closed_trips", "closed_dates")]
    both = dates.unionByName(closed, allowMissingColumns=True).select("date", "age", "day", "seen", "final", *totals)
    share = F.nullif(F.col("closed_early"), F.lit(0)) / F.col("closed_trips")
    return both.where(F.col("date").isNotNull() & (F.col("day") <= F.lit(latest)) & (F.col("closed_dates") >= MIN_CLOSED)).select(
        "date", "age", "seen", "final", F.coalesce(F.col("seen") / share, F.col("seen")).cast("double").alias("nowcast")
    )
